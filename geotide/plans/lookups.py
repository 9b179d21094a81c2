"""Queries that answer the ``lookups`` table of questions from the count results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotide.functions import time as tb
from geotide.operators import hemisphere as hemi
from geotide.functions.time import QUARTER_GRACE_MS, SLIDING_GRACE_MS
from geotide.operators import lookups as lk
from geotide.operators import windows as win
from geotide.operators.ordering import with_running_maxima
from geotide.plans import counts
from geotide.plans.common import SQL_DECODED, decoded, sql_floor, with_sql
from geotide.sources.tables import read_lookups


def quarter_start(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each asked time floored to its quarter hour."""
    return lk.quarter_starts(read_lookups(spark, base_dir))


def previous_quarter_start(spark: SparkSession, base_dir: str, grace_ms: int = 0) -> DataFrame:
    """Start of the quarter before the one holding each asked time less ``grace_ms``."""
    return lk.previous_quarter_starts(read_lookups(spark, base_dir), grace_ms)


def last_30_minutes_start(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start of the 30 whole minutes before each asked time."""
    return lk.last_30_minutes_starts(read_lookups(spark, base_dir))


def window_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarter holding each asked time, as a start/end label."""
    return lk.window_labels(read_lookups(spark, base_dir))


def hemisphere_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current message count per hemisphere over the whole topic."""
    return hemi.hemisphere_totals(decoded(spark, base_dir))


def count_by_hemisphere(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time message count per hemisphere, in batch; the equator and unreadable payloads excluded."""
    return hemisphere_totals(spark, base_dir)


def hemisphere_count_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current total for each hemisphere question; the name must match exactly."""
    return lk.hemisphere_lookup(read_lookups(spark, base_dir), hemisphere_totals(spark, base_dir))


def quarter_count_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total of the quarter holding each asked time, open or closed."""
    return lk.quarter_total_at(read_lookups(spark, base_dir), counts.count_quarter_hour(spark, base_dir))


def quarter_counts_by_id_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every emitter's count in the quarter holding each asked time, with the sum over emitters."""
    per_id = counts.count_quarter_hour_by_id(spark, base_dir)
    return lk.per_id_at(read_lookups(spark, base_dir), per_id, "quarter_by_id", tb.quarter_start)


def last_30_minutes_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-id 30-minute counts of the asked windows, with their totals."""
    minutes = win.count_by_id_minute(counts.keyed_messages(spark, base_dir), grace_ms=SLIDING_GRACE_MS)
    return lk.last_30_minutes_at(read_lookups(spark, base_dir), minutes)


def answer_lookups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every question answered by its kind in one join against a union of answer tables.

    The messages are decoded once, and one ordered scan gives the stream times
    of both populations the answers need (messages with a key, valid messages).
    """
    msgs = decoded(spark, base_dir)
    timed = with_running_maxima(
        msgs,
        {
            "_keyed_ms": F.when(F.col("key").isNotNull(), F.col("record_ms")),
            "_valid_ms": F.when(F.col("valid"), F.col("record_ms")),
        },
    )
    keyed = timed.where(F.col("key").isNotNull()).withColumnRenamed("_keyed_ms", "stream_ms")
    valid = timed.where(F.col("valid")).withColumnRenamed("_valid_ms", "stream_ms")
    return lk.answer_all(
        read_lookups(spark, base_dir),
        quarter_totals=win.count_tumbling(valid, grace_ms=0),
        quarter_by_id_totals=win.count_tumbling(keyed, grace_ms=QUARTER_GRACE_MS),
        sliding_totals=win.count_sliding(keyed, grace_ms=SLIDING_GRACE_MS),
        rolled_up=win.count_tumbling(keyed, grace_ms=0),
        hemispheres=hemi.hemisphere_totals(msgs),
    )


# --- DuckDB forms -----------------------------------------------------------------

_AT = "CAST(floor(epoch_us(at_ts) / 1000) AS BIGINT)"
_Q = 900000

QUARTER_START_SQL = (
    f"SELECT lookup_id, at_ms, {sql_floor('at_ms', _Q)} AS quarter_start_ms "
    f"FROM (SELECT lookup_id, {_AT} AS at_ms FROM lookups)"
)
PREVIOUS_QUARTER_START_SQL = (
    f"SELECT lookup_id, at_ms, {sql_floor('at_ms', _Q)} - {_Q} AS previous_start_ms "
    f"FROM (SELECT lookup_id, {_AT} AS at_ms FROM lookups)"
)
LAST_30_MINUTES_START_SQL = (
    f"SELECT lookup_id, at_ms, {sql_floor('at_ms', 60000)} - 1800000 AS window_start_ms "
    f"FROM (SELECT lookup_id, {_AT} AS at_ms FROM lookups)"
)
WINDOW_LABEL_SQL = (
    f"SELECT lookup_id, CAST(s AS VARCHAR) || '/' || CAST(s + {_Q} AS VARCHAR) AS window_label "
    f"FROM (SELECT lookup_id, {sql_floor(_AT, _Q)} AS s FROM lookups)"
)

_HEMI_TOTALS = """,
  hemi AS (
    SELECT CASE WHEN lat0 > 0 THEN 'northern_hemisphere' ELSE 'southern_hemisphere' END AS name,
           count(*) AS total
    FROM decoded WHERE lat0 <> 0 GROUP BY 1
  )"""

HEMISPHERE_TOTALS_SQL = with_sql("SELECT name AS hemisphere, total AS count FROM hemi", SQL_DECODED + _HEMI_TOTALS)

COUNT_BY_HEMISPHERE_SQL = HEMISPHERE_TOTALS_SQL

HEMISPHERE_COUNT_LOOKUP_SQL = with_sql(
    "SELECT lookup_id, hemisphere, total AS count FROM lookups "
    "LEFT JOIN hemi ON hemi.name = lookups.hemisphere WHERE kind = 'hemisphere'",
    SQL_DECODED + _HEMI_TOTALS,
)

_QT = counts.COUNT_QUARTER_HOUR_SQL
_PQ = counts.COUNT_QUARTER_HOUR_BY_ID_SQL
_PS = counts.COUNT_LAST_30_MINUTES_BY_ID_SQL
_RU = counts.ROLLUP_QUARTER_HOUR_SQL

QUARTER_COUNT_AT_SQL = f"""
SELECT l.lookup_id, l.s AS window_start_ms, q.count
FROM (SELECT lookup_id, {sql_floor(_AT, _Q)} AS s FROM lookups
      WHERE kind = 'quarter_total' AND at_ts IS NOT NULL) l
LEFT JOIN ({_QT}) q ON q.window_start_ms = l.s"""


def _per_id_at_sql(kind: str, start: str, per_id_sql: str) -> str:
    return f"""
SELECT l.lookup_id, l.s AS window_start_ms, p.id, p.count,
       sum(p.count) OVER (PARTITION BY l.lookup_id)::BIGINT AS total
FROM (SELECT lookup_id, {start} AS s FROM lookups WHERE kind = '{kind}' AND at_ts IS NOT NULL) l
JOIN ({per_id_sql}) p ON p.window_start_ms = l.s"""


QUARTER_COUNTS_BY_ID_AT_SQL = _per_id_at_sql("quarter_by_id", sql_floor(_AT, _Q), _PQ)
LAST_30_MINUTES_AT_SQL = _per_id_at_sql(
    "last_30_minutes", f"{sql_floor(_AT, 60000)} - 1800000", _PS
)

ANSWER_LOOKUPS_SQL = f"""
WITH q AS ({_QT}),
     pq AS (SELECT window_start_ms, sum(count)::BIGINT AS total FROM ({_PQ}) GROUP BY 1),
     ps AS (SELECT window_start_ms, sum(count)::BIGINT AS total FROM ({_PS}) GROUP BY 1),
     ru AS ({_RU}),
     h AS ({with_sql("SELECT name, total FROM hemi", SQL_DECODED + _HEMI_TOTALS)}),
     l AS (SELECT lookup_id, kind, hemisphere, {_AT} AS t FROM lookups)
SELECT l.lookup_id, l.kind,
       CASE l.kind
         WHEN 'quarter_total' THEN (SELECT count FROM q WHERE q.window_start_ms = {sql_floor('l.t', _Q)})
         WHEN 'quarter_by_id' THEN (SELECT total FROM pq WHERE pq.window_start_ms = {sql_floor('l.t', _Q)})
         WHEN 'last_30_minutes' THEN (SELECT total FROM ps WHERE ps.window_start_ms = {sql_floor('l.t', 60000)} - 1800000)
         WHEN 'tick' THEN (SELECT count FROM ru WHERE ru.window_start_ms = {sql_floor('l.t', _Q)} - {_Q})
         WHEN 'hemisphere' THEN (SELECT total FROM h WHERE h.name = l.hemisphere)
       END AS answer
FROM l"""
