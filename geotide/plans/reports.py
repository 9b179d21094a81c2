"""Data-quality reports over the position topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotide.functions.time import QUARTER_MS
from geotide.operators import lag, quality
from geotide.operators.messages import messages
from geotide.operators.windows import with_stream_time
from geotide.plans.common import SQL_DECODED, decoded, geo_messages, sql_floor, with_sql
from geotide.sources.tables import read_topic_reads


def emitter_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per emitter: messages, rejects, key mismatches, zero-grace late messages, hemispheres, time span.

    Stream time is taken over the messages with a key, the population of the
    per-emitter counts.
    """
    keyed = decoded(spark, base_dir).where(F.col("key").isNotNull())
    return quality.emitter_report(with_stream_time(keyed))


def partition_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: messages, late ones under zero and default grace, largest delay in ms."""
    return quality.partition_lateness(with_stream_time(messages(geo_messages(spark, base_dir))))


def partition_lag_by_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition and closed quarter: how far it trailed then, and the messages it added afterwards."""
    return lag.partition_lag_by_quarter(decoded(spark, base_dir), read_topic_reads(spark, base_dir))


def rejects_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per record-time hour: messages, rejected payloads and missing keys."""
    return quality.rejects_by_hour(decoded(spark, base_dir))


def redelivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per partition: rows, distinct messages, redeliveries and the offset range."""
    return quality.redelivery_report(geo_messages(spark, base_dir))


def clock_disagreements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages whose payload and record clocks fall in different quarter hours."""
    return quality.clock_disagreements(decoded(spark, base_dir))


def key_payload_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages whose key names another emitter than the payload id."""
    return quality.key_payload_mismatches(decoded(spark, base_dir))


REJECTS_BY_HOUR_SQL = with_sql(
    f"SELECT make_timestamp({sql_floor('record_ms', 3600000)} * 1000) AS hour_start, count(*) AS messages, "
    "count(*) FILTER (WHERE NOT valid) AS rejects, count(*) FILTER (WHERE key IS NULL) AS null_keys "
    "FROM decoded GROUP BY 1"
)
REDELIVERY_REPORT_SQL = """
SELECT msg_partition, count(*) AS rows, count(DISTINCT msg_offset) AS messages,
       count(*) - count(DISTINCT msg_offset) AS redelivered,
       min(msg_offset) AS min_offset, max(msg_offset) AS max_offset
FROM geo_messages GROUP BY msg_partition"""
CLOCK_DISAGREEMENTS_SQL = with_sql(
    f"SELECT * FROM (SELECT msg_partition, msg_offset, key, ts_ms, record_ts, "
    f"{sql_floor('ts_ms', 900000)} AS payload_window_start_ms, "
    f"{sql_floor('record_ms', 900000)} AS record_window_start_ms FROM decoded WHERE valid) "
    "WHERE payload_window_start_ms <> record_window_start_ms"
)
KEY_PAYLOAD_MISMATCHES_SQL = with_sql(
    "SELECT msg_partition, msg_offset, key, id, record_ts FROM decoded "
    "WHERE valid AND key IS NOT NULL AND key <> id"
)
EMITTER_REPORT_SQL = with_sql(
    f"""SELECT key AS id, count(*) AS messages,
       count(*) FILTER (WHERE NOT valid) AS rejects,
       count(*) FILTER (WHERE valid AND id <> key) AS key_mismatches,
       count(*) FILTER (WHERE {sql_floor('record_ms', 900000)} + 900000 <= stream_ms) AS late_zero_grace,
       count(*) FILTER (WHERE valid AND latitude > 0) AS northern,
       count(*) FILTER (WHERE valid AND latitude < 0) AS southern,
       min(record_ts) AS first_record_ts, max(record_ts) AS last_record_ts
FROM timed GROUP BY key""",
    SQL_DECODED
    + """,
  timed AS (
    SELECT *, max(record_ms) OVER (PARTITION BY msg_partition ORDER BY msg_offset
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_ms
    FROM decoded WHERE key IS NOT NULL
  )""",
)
PARTITION_LATENESS_SQL = f"""
WITH msgs AS (SELECT DISTINCT msg_partition, msg_offset, epoch_ms(record_ts) AS record_ms FROM geo_messages),
     timed AS (
       SELECT *, max(record_ms) OVER (PARTITION BY msg_partition ORDER BY msg_offset
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_ms
       FROM msgs)
SELECT msg_partition, count(*) AS messages,
       count(*) FILTER (WHERE {sql_floor('record_ms', 900000)} + 900000 <= stream_ms) AS late_zero_grace,
       count(*) FILTER (WHERE {sql_floor('record_ms', 900000)} + 900000 + 85500000 <= stream_ms) AS late_default_grace,
       max(stream_ms - record_ms) AS max_delay_ms
FROM timed GROUP BY msg_partition"""
PARTITION_LAG_BY_QUARTER_SQL = with_sql(
    f""", reached AS (
    SELECT msg_partition, last_offset, min(read_at) OVER (PARTITION BY msg_partition ORDER BY last_offset DESC) AS read_at
    FROM topic_reads),
  timed AS (
    SELECT d.msg_partition, valid, record_ms, epoch_ms(read_at) AS read_ms, {sql_floor("record_ms", QUARTER_MS)} AS s,
           max(CASE WHEN valid THEN record_ms END) OVER (PARTITION BY d.msg_partition ORDER BY d.msg_offset) AS stream_ms
    FROM decoded d ASOF LEFT JOIN reached r ON d.msg_partition = r.msg_partition AND d.msg_offset <= r.last_offset),
  quarters AS (
    SELECT q.s, min(read_ms) AS closed_ms FROM (SELECT DISTINCT s FROM timed) q JOIN timed t ON t.s > q.s
    GROUP BY q.s HAVING min(read_ms) IS NOT NULL),
  state AS (
    SELECT p.msg_partition, q.s, q.closed_ms, max(CASE WHEN t.read_ms <= q.closed_ms THEN t.record_ms END) AS reached,
           count(*) FILTER (WHERE t.s = q.s AND valid AND stream_ms < q.s + {QUARTER_MS}
                            AND (t.read_ms IS NULL OR t.read_ms > q.closed_ms)) AS added_later
    FROM quarters q CROSS JOIN (SELECT DISTINCT msg_partition FROM timed) p JOIN timed t ON t.msg_partition = p.msg_partition
    GROUP BY 1, 2, 3)
SELECT msg_partition, s AS window_start_ms, make_timestamptz(closed_ms * 1000) AS closed_at,
       max(reached) OVER (PARTITION BY s) - reached AS lag_ms, added_later FROM state"""
)
