"""Backfills and re-publishing from the typed position archive."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotide.functions.codec import bytes_to_long, bytes_to_text, long_to_bytes, text_to_bytes
from geotide.functions.time import DAY_MS, QUARTER_MS
from geotide.operators import archive as arc
from geotide.plans.common import sql_floor
from geotide.session import new_run_dir
from geotide.sources.tables import read_position_archive


def _window_day(df: DataFrame) -> DataFrame:
    """Adds the UTC day of the window start, whatever the session's time zone."""
    day = F.floor(F.col("window_start_ms") / DAY_MS).cast("int")
    return df.withColumn("window_day", F.date_from_unix_date(day))


def write_backfill(reports: DataFrame, out_dir: str) -> dict[str, str]:
    """Writes per-id quarter counts, quarter totals and per-id sliding counts.

    The archive is complete history, so nothing is late and no grace applies.
    Reports are counted once per id and minute; only these counts are kept for the
    three outputs, never the archive itself.
    Outputs are partitioned by the day of the window start, so later reads of a
    time range prune whole folders.
    """
    minutes = arc.minute_counts(reports).persist(StorageLevel.MEMORY_AND_DISK)
    known = minutes.where(F.col("id").isNotNull())
    end = (F.col("window_start_ms") + F.lit(QUARTER_MS)).alias("window_end_ms")
    per_id = arc.quarter_totals(known, "id").select("id", "window_start_ms", end, "count")
    totals = arc.quarter_totals(minutes)
    sliding = arc.half_hour_totals(known)
    paths = {
        "quarter_counts_by_id": f"{out_dir}/quarter_counts_by_id",
        "quarter_totals": f"{out_dir}/quarter_totals",
        "sliding_counts_by_id": f"{out_dir}/sliding_counts_by_id",
    }
    for name, df in (
        ("quarter_counts_by_id", per_id),
        ("quarter_totals", totals),
        ("sliding_counts_by_id", sliding),
    ):
        # Rebalancing by day lets adaptive execution size the files of each day
        # instead of every task writing a small file into every day folder.
        days = _window_day(df).hint("rebalance", "window_day")
        days.write.mode("overwrite").partitionBy("window_day").parquet(paths[name])
    minutes.unpersist()
    return paths


def backfill_archive_counts(
    spark: SparkSession, base_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the three count tables from the archive; returns the per-id quarter counts."""
    out_dir = out_dir or new_run_dir(spark, "backfill_archive_counts")
    reports = arc.distinct_reports(read_position_archive(spark, base_dir))
    paths = write_backfill(reports, out_dir)
    return spark.read.parquet(paths["quarter_counts_by_id"]).select(
        "id", "window_start_ms", "window_end_ms", "count"
    )


def archive_hemisphere_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct archived reports per hemisphere; the equator and NaN latitudes count for neither."""
    reports = arc.distinct_reports(read_position_archive(spark, base_dir))
    return arc.archive_hemisphere_totals(reports)


def publish_geo_json(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write distinct archive reports as keyed JSON messages and return them decoded."""
    out_dir = out_dir or new_run_dir(spark, "publish_geo_json")
    reports = arc.distinct_reports(read_position_archive(spark, base_dir))
    msgs = arc.reports_as_json(reports)
    wire = msgs.select(
        long_to_bytes("key").alias("key"), text_to_bytes("value").alias("value"), "record_ts"
    )
    wire.write.mode("overwrite").parquet(f"{out_dir}/messages")
    landed = spark.read.parquet(f"{out_dir}/messages")
    return landed.select(
        bytes_to_long("key").alias("key"), bytes_to_text("value").alias("value"), "record_ts"
    )


_DISTINCT = "(SELECT DISTINCT id, ts_ms, latitude, longitude, event_time, epoch_ms(event_time) AS record_ms FROM position_archive)"

BACKFILL_ARCHIVE_COUNTS_SQL = (
    f"SELECT id, s AS window_start_ms, s + {QUARTER_MS} AS window_end_ms, count(*) AS count "
    f"FROM (SELECT id, {sql_floor('record_ms', QUARTER_MS)} AS s FROM {_DISTINCT}) GROUP BY 1, 2, 3"
)
# Aggregate FILTER clauses, not WHERE: they are not pushed into the parquet scan,
# whose statistics can hide NaN values from a pushed-down predicate.
ARCHIVE_HEMISPHERE_COUNTS_SQL = f"""
SELECT hemisphere, count FROM (
  SELECT 'northern_hemisphere' AS hemisphere,
         count(*) FILTER (WHERE latitude > 0 AND NOT isnan(latitude)) AS count FROM {_DISTINCT}
  UNION ALL
  SELECT 'southern_hemisphere' AS hemisphere,
         count(*) FILTER (WHERE latitude < 0 AND NOT isnan(latitude)) AS count FROM {_DISTINCT}
) WHERE count > 0"""
