"""Streaming jobs run over a folder of tables, returning what they published.

Each call runs the job's stream with an ``availableNow`` trigger from the first
file, in a fresh folder under the session's work root (``spark.checkpoint.dir``),
and returns the job's output read back from its tables. Pass ``root`` to resume
an earlier run instead: the stream continues from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotide.functions.time import QUARTER_MS, floor_to, previous_quarter_start, window_label
from geotide.operators import hemisphere as hemi
from geotide.operators.messages import filter_northern, filter_southern, route_by_hemisphere
from geotide.plans import counts, decode
from geotide.plans.common import decoded, geo_messages, sql_floor, with_sql
from geotide.plans.lookups import HEMISPHERE_TOTALS_SQL
from geotide.session import new_run_dir
from geotide.sources.streams import count_record_stream, geo_message_stream, table_path
from geotide.sources.tables import LOOKUPS_SCHEMA, POSITION_ARCHIVE_SCHEMA, read_lookups, read_position_archive
from geotide.streaming import jobs


def _positions(spark: SparkSession, base_dir: str) -> DataFrame:
    return geo_message_stream(spark, table_path(spark, base_dir, "geo_messages"))


def read_geo_stream(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Land the raw position topic, each message once."""
    job = jobs.LandingJob(root or new_run_dir(spark, "read_geo_stream"))
    job.run(_positions(spark, base_dir))
    return job.result(spark)


def deployed_position_job(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Per-id quarter counts, per-id 30-minute counts and published closed quarter totals."""
    job = jobs.DeployedPositionJob(root or new_run_dir(spark, "deployed_position_job"))
    job.run(_positions(spark, base_dir))
    return job.result(spark)


def publish_closed_quarter_totals(
    spark: SparkSession, base_dir: str, root: str | None = None
) -> DataFrame:
    """Publish each closed quarter's total once as 8-byte big-endian key and value."""
    job = jobs.ClosedQuarterJob(root or new_run_dir(spark, "publish_closed_quarter_totals"))
    job.run(_positions(spark, base_dir))
    return job.result(spark)


def export_quarters_since(
    spark: SparkSession, base_dir: str, root: str | None = None, initial_bookmark_ms: int = 0
) -> DataFrame:
    """Publish the quarters closed since the saved bookmark, then move the bookmark."""
    job = jobs.ExportSinceJob(root or new_run_dir(spark, "export_quarters_since"), initial_bookmark_ms)
    job.run(_positions(spark, base_dir))
    return job.result(spark)


def hemisphere_routing_job(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Write northern and southern messages, unchanged, to two outputs; return both."""
    job = jobs.HemisphereRoutingJob(root or new_run_dir(spark, "hemisphere_routing_job"))
    job.run(_positions(spark, base_dir))
    return job.result(spark)


def hemisphere_stats_job(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Keep running hemisphere totals and publish every change; return the current totals."""
    job = jobs.HemisphereStatsJob(root or new_run_dir(spark, "hemisphere_stats_job"))
    job.run(_positions(spark, base_dir))
    return job.result(spark)


def labelled_quarter_counts_job(
    spark: SparkSession, base_dir: str, root: str | None = None
) -> DataFrame:
    """Count per payload-time quarter label and publish after a 15-minute hold."""
    job = jobs.LabelledQuarterJob(root or new_run_dir(spark, "labelled_quarter_counts_job"))
    job.run(_positions(spark, base_dir))
    return job.result(spark)


def rolled_up_quarter_job(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Per-id counts rolled up into quarter totals, published at the ticks in ``lookups``."""
    job = jobs.RolledUpQuarterJob(root or new_run_dir(spark, "rolled_up_quarter_job"))
    job.run(_positions(spark, base_dir))
    ticks = spark.readStream.schema(LOOKUPS_SCHEMA).parquet(table_path(spark, base_dir, "lookups"))
    job.run_ticks(ticks)
    return job.result(spark)


def quarantine_malformed(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Write unreadable messages to a rejects table and valid ones on as positions; return the rejects."""
    job = jobs.QuarantineJob(root or new_run_dir(spark, "quarantine_malformed"))
    job.run(_positions(spark, base_dir))
    return job.result(spark)


def observe_hemispheres(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Pass messages through and report north/south/other counts per batch; return their sums."""
    job = jobs.ObservedRoutingJob(root or new_run_dir(spark, "observe_hemispheres"))
    job.run(_positions(spark, base_dir))
    return job.result(spark)


def _sum_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("hemisphere").agg(F.sum("count").alias("count"))


#: Outputs of the custom job when the caller names none.
HEMISPHERE_OUTPUTS = {
    "northern": jobs.Output(filter_northern, decoded=True),
    "southern": jobs.Output(filter_southern, decoded=True),
    "hemisphere_totals": jobs.Output(hemi.hemisphere_totals, _sum_totals, decoded=True),
}


def custom_outputs_job(
    spark: SparkSession, base_dir: str, root: str | None = None, outputs: Mapping[str, jobs.Output] = HEMISPHERE_OUTPUTS
) -> DataFrame:
    """Feed one read of the position stream to named transformations; return each output's number of rows."""
    job = jobs.CustomOutputsJob(root or new_run_dir(spark, "custom_outputs_job"), outputs)
    job.run(_positions(spark, base_dir))
    return job.result(spark)


def publish_count_topics_job(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Publish hemisphere totals and closed quarters to their topics; return the latest count per topic and key."""
    job = jobs.CountTopicsJob(root or new_run_dir(spark, "publish_count_topics_job"))
    job.run(_positions(spark, base_dir))
    return job.result(spark)


def archive_stream_job(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Add the stream's positions to the archive, each report once; return the whole archive."""
    job = jobs.ArchiveJob(root or new_run_dir(spark, "archive_stream_job"), read_position_archive(spark, base_dir))
    job.run(_positions(spark, base_dir))
    return job.result(spark).select(*POSITION_ARCHIVE_SCHEMA.fieldNames())


def current_positions_job(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Keep every emitter's latest position, starting from the archive; return the positions."""
    archive = read_position_archive(spark, base_dir)
    job = jobs.CurrentPositionsJob(root or new_run_dir(spark, "current_positions_job"), archive)
    job.run(_positions(spark, base_dir))
    return job.result(spark)


def read_count_stream(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Land the count topics from the first record, keys and counts decoded."""
    job = jobs.CountTopicLandingJob(root or new_run_dir(spark, "read_count_stream"))
    job.run(count_record_stream(spark, table_path(spark, base_dir, "count_topic_records")))
    return job.result(spark)



# --- Batch forms of the job outputs, and their DuckDB forms ------------------------


def routed_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch form of the routing job: every message off the equator with its hemisphere."""
    return route_by_hemisphere(geo_messages(spark, base_dir))


def hemisphere_tally(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch form of the observed tally: messages north, south and neither."""
    return hemi.hemisphere_tally(decoded(spark, base_dir))


def ticked_quarter_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch form of the tick publisher: rolled-up totals of the quarters ticks point at."""
    ticks = read_lookups(spark, base_dir).where((F.col("kind") == "tick") & F.col("at_ts").isNotNull())
    quarters = ticks.select(previous_quarter_start(F.unix_millis("at_ts")).alias("window_start_ms")).distinct()
    return quarters.join(counts.rollup_quarter_hour(spark, base_dir), "window_start_ms")


def held_label_counts(spark: SparkSession, base_dir: str, hold_ms: int = QUARTER_MS) -> DataFrame:
    """Batch form of the labelled job: labels whose last message is a full hold before T."""
    msgs = decoded(spark, base_dir).where(F.col("valid"))
    per_label = msgs.groupBy(floor_to("ts_ms", QUARTER_MS).alias("_start")).agg(
        F.count(F.lit(1)).alias("count"), F.max("record_ms").alias("_last")
    )
    t = counts.latest_record_time(spark, base_dir)
    settled = per_label.where(F.col("_last") + F.lit(hold_ms) <= t)
    return settled.select(window_label("_start", QUARTER_MS).alias("window_label"), "count")


QUARANTINE_MALFORMED_SQL = decode.REJECTED_MESSAGES_SQL
READ_GEO_STREAM_SQL = "SELECT DISTINCT msg_partition, msg_offset, key, value, record_ts FROM geo_messages"
DEPLOYED_POSITION_JOB_SQL = counts.CLOSED_QUARTER_COUNTS_SQL
PUBLISH_CLOSED_QUARTER_TOTALS_SQL = counts.CLOSED_QUARTER_COUNTS_SQL
EXPORT_QUARTERS_SINCE_SQL = counts.CLOSED_QUARTER_COUNTS_SQL
HEMISPHERE_STATS_JOB_SQL = HEMISPHERE_TOTALS_SQL
HEMISPHERE_ROUTING_JOB_SQL = with_sql(
    "SELECT CASE WHEN lat0 > 0 THEN 'northern_hemisphere' ELSE 'southern_hemisphere' END AS hemisphere, "
    "msg_partition, msg_offset, key, value, record_ts FROM decoded WHERE lat0 <> 0"
)
CUSTOM_OUTPUTS_JOB_SQL = with_sql(
    "SELECT 'northern' AS output, count(*) FILTER (WHERE lat0 > 0) AS rows FROM decoded "
    "UNION ALL SELECT 'southern', count(*) FILTER (WHERE lat0 < 0) FROM decoded "
    "UNION ALL SELECT 'hemisphere_totals', count(DISTINCT lat0 > 0) FILTER (WHERE lat0 <> 0) FROM decoded"
)
CURRENT_POSITIONS_JOB_SQL = with_sql(
    """, stated AS (
    SELECT key AS id, latitude, longitude, record_ts AS event_time,
           CASE WHEN valid THEN json_extract_string(value, '$.latitude') END AS lat_text,
           CASE WHEN valid THEN json_extract_string(value, '$.longitude') END AS lon_text
    FROM decoded),
  archived AS MATERIALIZED (SELECT id, latitude, longitude, event_time FROM position_archive),
  positions AS (
    SELECT id, latitude, longitude, event_time FROM stated WHERE id IS NOT NULL AND lat_text IS NOT NULL AND lon_text IS NOT NULL
    UNION ALL SELECT * FROM archived WHERE NOT isnan(latitude) AND NOT isnan(longitude))
SELECT id, latitude + 0.0 AS latitude, longitude + 0.0 AS longitude, event_time FROM positions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY event_time DESC, latitude DESC, longitude DESC) = 1"""
)
PUBLISH_COUNT_TOPICS_JOB_SQL = f"""
SELECT 'positions.hemisphere.totals' AS topic, hemisphere AS key, count FROM ({HEMISPHERE_TOTALS_SQL})
UNION ALL
SELECT 'positions.quarter.totals', CAST(window_start_ms AS VARCHAR), count FROM ({counts.CLOSED_QUARTER_COUNTS_SQL})"""
ARCHIVE_STREAM_JOB_SQL = with_sql(
    """, reports AS (
    SELECT key AS id, ts_ms, latitude, longitude, record_ts AS event_time FROM decoded WHERE valid AND key IS NOT NULL
    UNION ALL SELECT id, ts_ms, latitude, longitude, event_time FROM position_archive)
SELECT DISTINCT id, ts_ms, latitude + 0.0 AS latitude, longitude + 0.0 AS longitude, event_time FROM reports"""
)
OBSERVE_HEMISPHERES_SQL = with_sql(
    "SELECT count(*) FILTER (WHERE lat0 > 0) AS northern, count(*) FILTER (WHERE lat0 < 0) AS southern, "
    "count(*) FILTER (WHERE lat0 = 0) AS other FROM decoded"
)
ROLLED_UP_QUARTER_JOB_SQL = f"""
WITH t AS (SELECT DISTINCT {sql_floor('CAST(floor(epoch_us(at_ts) / 1000) AS BIGINT)', QUARTER_MS)} - {QUARTER_MS} AS s
           FROM lookups WHERE kind = 'tick' AND at_ts IS NOT NULL),
     r AS ({counts.ROLLUP_QUARTER_HOUR_SQL})
SELECT r.window_start_ms, r.count FROM r JOIN t ON t.s = r.window_start_ms"""
LABELLED_QUARTER_COUNTS_JOB_SQL = with_sql(
    f"SELECT CAST(s AS VARCHAR) || '/' || CAST(s + {QUARTER_MS} AS VARCHAR) AS window_label, count "
    f"FROM (SELECT {sql_floor('ts_ms', QUARTER_MS)} AS s, count(*) AS count, max(record_ms) AS last_ms "
    f"FROM decoded WHERE valid GROUP BY 1) "
    f"WHERE last_ms + {QUARTER_MS} <= (SELECT max(epoch_ms(record_ts)) FROM geo_messages)"
)
READ_COUNT_STREAM_SQL = """
SELECT DISTINCT topic, msg_partition, msg_offset, record_ts,
       CASE WHEN topic = 'positions.hemisphere.totals' THEN decode(key) END AS key_text,
       CASE WHEN topic = 'positions.quarter.totals' AND octet_length(key) = 8
            THEN CAST(('0x' || hex(key))::UBIGINT::BIGINT AS BIGINT) END AS key_long,
       CASE WHEN octet_length(value) = 8 THEN CAST(('0x' || hex(value))::UBIGINT::BIGINT AS BIGINT) END AS count
FROM count_topic_records
WHERE topic IN ('positions.hemisphere.totals', 'positions.quarter.totals')"""
