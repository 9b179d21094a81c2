"""Windowed counts over the position topic.

Each query first fixes its population of messages (valid payloads, or non-null
keys, or all), then derives stream time over that population, because only the
messages a count receives move its clock. ``T``, the largest record time, is
taken over all messages as a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotide.functions.time import (
    DAY_MS,
    MINUTE_MS,
    QUARTER_GRACE_MS,
    QUARTER_MS,
    SLIDING_GRACE_MS,
    epoch_ms,
    floor_to,
    window_label,
)
from geotide.operators import hemisphere as hemi
from geotide.operators import windows as win
from geotide.operators.messages import messages
from geotide.plans.common import SQL_DECODED, geo_messages, sql_floor, with_sql


def keyed_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages with a non-null key (payload not examined), with stream time."""
    msgs = messages(geo_messages(spark, base_dir))
    return win.with_stream_time(msgs.where(F.col("key").isNotNull()))


def _valid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages with a valid payload, with stream time."""
    msgs = messages(geo_messages(spark, base_dir), decode=True)
    return win.with_stream_time(msgs.where(F.col("valid")))


def _all(spark: SparkSession, base_dir: str) -> DataFrame:
    """All messages, any payload and key, with stream time."""
    return win.with_stream_time(messages(geo_messages(spark, base_dir)))


def latest_record_time(spark: SparkSession, base_dir: str) -> Column:
    """Scalar subquery: largest record time of all messages, epoch ms."""
    raw = geo_messages(spark, base_dir)
    return raw.agg(F.max(epoch_ms("record_ts"))).scalar()


def count_quarter_hour_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per emitter and record-time quarter, with the default one-day grace."""
    return win.count_by_id_tumbling(keyed_messages(spark, base_dir), grace_ms=QUARTER_GRACE_MS)


def count_with_grace(spark: SparkSession, base_dir: str, grace_minutes: int = 1425) -> DataFrame:
    """Per emitter and quarter, late messages counted within ``grace_minutes``."""
    return win.count_by_id_tumbling(keyed_messages(spark, base_dir), grace_ms=grace_minutes * MINUTE_MS)


def count_last_30_minutes_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per emitter in 30-minute windows starting every minute, grace tested per window."""
    return win.count_by_id_sliding(keyed_messages(spark, base_dir), grace_ms=SLIDING_GRACE_MS)


def count_quarter_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid messages per record-time quarter, zero grace, open quarter included."""
    return win.count_tumbling(_valid(spark, base_dir), grace_ms=0)


def quarter_hour_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarter totals with bounds and whether each quarter is final."""
    return win.with_status(count_quarter_hour(spark, base_dir), latest_record_time(spark, base_dir))


def closed_quarter_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Finished quarters and their valid-message counts; the open quarter is left out."""
    totals = count_quarter_hour(spark, base_dir)
    return win.closed_only(totals, latest_record_time(spark, base_dir)).select(
        "window_start_ms", "count"
    )


def rollup_quarter_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-emitter zero-grace quarter counts summed into true totals per quarter."""
    per_id = win.count_by_id_tumbling(keyed_messages(spark, base_dir), grace_ms=0)
    return win.roll_up(per_id)


def count_by_quarter_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid messages per payload-time quarter label; nothing is late."""
    msgs = messages(geo_messages(spark, base_dir), decode=True).where(F.col("valid"))
    counts = msgs.groupBy(floor_to("ts_ms", QUARTER_MS).alias("_start")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return counts.select(window_label("_start", QUARTER_MS).alias("window_label"), "count")


def retain_recent_windows(spark: SparkSession, base_dir: str, retention_ms: int = DAY_MS) -> DataFrame:
    """Per-emitter quarter counts of windows starting after ``T - retention_ms``."""
    per_id = count_quarter_hour_by_id(spark, base_dir)
    t = latest_record_time(spark, base_dir)
    return per_id.where(F.col("window_start_ms") > t - F.lit(retention_ms).cast("long"))


def drop_late_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages a zero-grace quarter count drops, with the stream time that made them late."""
    return win.late_messages(_all(spark, base_dir), QUARTER_MS, 0)


def late_events_by_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per quarter: messages, and those zero-grace and default-grace counts drop."""
    return win.lateness_by_window(_all(spark, base_dir), QUARTER_MS)


def totals_by_quarter_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total over emitters of the per-emitter quarter counts, per window, in window order."""
    return win.totals_by_window(count_quarter_hour_by_id(spark, base_dir))


def totals_by_sliding_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total over emitters per 30-minute window, counted without the per-id expansion."""
    totals = win.count_sliding(keyed_messages(spark, base_dir), grace_ms=SLIDING_GRACE_MS)
    return totals.orderBy("window_start_ms")


def hemisphere_counts_by_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid messages per record-time quarter and hemisphere, nothing late: a history for backfills."""
    msgs = messages(geo_messages(spark, base_dir), decode=True)
    return hemi.hemisphere_counts_by_window(msgs, QUARTER_MS)


def hemisphere_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running total of its hemisphere just after each counted message, as a changelog publishes it."""
    msgs = messages(geo_messages(spark, base_dir), decode=True)
    return hemi.hemisphere_changelog(msgs).drop("record_ts")


# --- DuckDB forms -----------------------------------------------------------------

_Q = 900000
_REC_START = sql_floor("record_ms", _Q)
_T = "(SELECT max(epoch_ms(record_ts)) FROM geo_messages)"

_TIMED_POP = """,
  pop AS (SELECT * FROM decoded WHERE {cond}),
  timed AS (
    SELECT *, max(record_ms) OVER (PARTITION BY msg_partition ORDER BY msg_offset
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_ms
    FROM pop
  )"""


def _timed_sql(cond: str, body: str) -> str:
    return with_sql(body, SQL_DECODED + _TIMED_POP.format(cond=cond))


def _per_id_quarter_sql(grace_ms: int) -> str:
    return (
        f"SELECT key AS id, {_REC_START} AS window_start_ms, {_REC_START} + {_Q} AS window_end_ms, "
        f"count(*) AS count FROM timed WHERE {_REC_START} + {_Q} + {grace_ms} > stream_ms GROUP BY 1, 2, 3"
    )


_SLIDING_SQL = f"""SELECT key AS id, s AS window_start_ms, s + 1800000 AS window_end_ms, count(*) AS count
FROM timed, generate_series(0, 29) AS g(i),
     LATERAL (SELECT {sql_floor('record_ms', 60000)} - i * 60000 AS s)
WHERE s + 1800000 + {SLIDING_GRACE_MS} > stream_ms
GROUP BY 1, 2, 3"""

_QUARTER_TOTALS_SQL = (
    f"SELECT {_REC_START} AS window_start_ms, count(*) AS count FROM timed "
    f"WHERE {_REC_START} + {_Q} > stream_ms GROUP BY 1"
)

COUNT_QUARTER_HOUR_BY_ID_SQL = _timed_sql("key IS NOT NULL", _per_id_quarter_sql(QUARTER_GRACE_MS))
COUNT_WITH_GRACE_SQL = COUNT_QUARTER_HOUR_BY_ID_SQL
COUNT_LAST_30_MINUTES_BY_ID_SQL = _timed_sql("key IS NOT NULL", _SLIDING_SQL)
COUNT_QUARTER_HOUR_SQL = _timed_sql("valid", _QUARTER_TOTALS_SQL)
QUARTER_HOUR_STATUS_SQL = _timed_sql(
    "valid",
    f"SELECT window_start_ms, window_start_ms + {_Q} AS window_end_ms, count, "
    f"window_start_ms + {_Q} <= {_T} AS finalized FROM ({_QUARTER_TOTALS_SQL})",
)
CLOSED_QUARTER_COUNTS_SQL = _timed_sql(
    "valid",
    f"SELECT window_start_ms, count FROM ({_QUARTER_TOTALS_SQL}) WHERE window_start_ms + {_Q} <= {_T}",
)
ROLLUP_QUARTER_HOUR_SQL = _timed_sql(
    "key IS NOT NULL",
    f"SELECT window_start_ms, sum(count)::BIGINT AS count FROM ({_per_id_quarter_sql(0)}) GROUP BY 1",
)
COUNT_BY_QUARTER_LABEL_SQL = with_sql(
    f"SELECT CAST(s AS VARCHAR) || '/' || CAST(s + {_Q} AS VARCHAR) AS window_label, count(*) AS count "
    f"FROM (SELECT {sql_floor('ts_ms', _Q)} AS s FROM decoded WHERE valid) GROUP BY s"
)
RETAIN_RECENT_WINDOWS_SQL = _timed_sql(
    "key IS NOT NULL",
    f"SELECT * FROM ({_per_id_quarter_sql(QUARTER_GRACE_MS)}) WHERE window_start_ms > {_T} - {DAY_MS}",
)
DROP_LATE_EVENTS_SQL = _timed_sql(
    "true",
    f"SELECT msg_partition, msg_offset, key, record_ts, {_REC_START} AS window_start_ms, "
    f"make_timestamp(stream_ms * 1000) AS stream_time FROM timed WHERE {_REC_START} + {_Q} <= stream_ms",
)
LATE_EVENTS_BY_QUARTER_SQL = _timed_sql(
    "true",
    f"SELECT {_REC_START} AS window_start_ms, count(*) AS messages, "
    f"count(*) FILTER (WHERE {_REC_START} + {_Q} <= stream_ms) AS late_zero_grace, "
    f"count(*) FILTER (WHERE {_REC_START} + {_Q} + {QUARTER_GRACE_MS} <= stream_ms) AS late_default_grace "
    f"FROM timed GROUP BY 1",
)
TOTALS_BY_QUARTER_WINDOW_SQL = _timed_sql(
    "key IS NOT NULL",
    f"SELECT window_start_ms, window_end_ms, sum(count)::BIGINT AS count "
    f"FROM ({_per_id_quarter_sql(QUARTER_GRACE_MS)}) GROUP BY 1, 2 ORDER BY 1",
)
TOTALS_BY_SLIDING_WINDOW_SQL = _timed_sql(
    "key IS NOT NULL",
    f"SELECT window_start_ms, window_end_ms, sum(count)::BIGINT AS count FROM ({_SLIDING_SQL}) "
    f"GROUP BY 1, 2 ORDER BY 1",
)
HEMISPHERE_COUNTS_BY_QUARTER_SQL = with_sql(
    f"SELECT {_REC_START} AS window_start_ms, "
    f"CASE WHEN lat0 > 0 THEN 'northern_hemisphere' ELSE 'southern_hemisphere' END AS hemisphere, "
    f"count(*) AS count FROM decoded WHERE valid AND lat0 <> 0 GROUP BY 1, 2"
)
