"""Hemisphere counts over decoded messages.

A message counts for ``northern_hemisphere`` when its latitude is above 0 and for
``southern_hemisphere`` when below; the equator (0.0 and -0.0), unreadable
payloads (read as 0) and NaN count for neither. Counting two keys is a textbook
hot-key case, so totals use partial aggregation and the per-message series uses
the blocked running count instead of one window per hemisphere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotide.functions.time import MINUTE_MS, QUARTER_MS, floor_to
from geotide.operators.messages import hemisphere_of, with_latitude
from geotide.operators.ordering import with_running_count


def with_hemisphere(decoded: DataFrame) -> DataFrame:
    """Decoded messages that count for a hemisphere, with a ``hemisphere`` column."""
    df = with_latitude(decoded).withColumn("hemisphere", hemisphere_of(F.col("lat0")))
    return df.where(F.col("hemisphere").isNotNull())


def hemisphere_totals(decoded: DataFrame) -> DataFrame:
    """Current count per hemisphere: hemisphere, count."""
    return with_hemisphere(decoded).groupBy("hemisphere").agg(F.count(F.lit(1)).alias("count"))


def hemisphere_changelog(decoded: DataFrame, seed: DataFrame | None = None) -> DataFrame:
    """One row per counted message with its hemisphere's running total just after it.

    Messages are numbered in (msg_partition, msg_offset) order inside each
    hemisphere, which keeps every partition's arrival order. ``seed`` is an
    optional (group, seed_count) table of totals from earlier input.
    """
    df = with_hemisphere(decoded).select("msg_partition", "msg_offset", "hemisphere", "record_ts")
    numbered = with_running_count(df, group="hemisphere", seed=seed)
    return numbered.select("msg_partition", "msg_offset", "hemisphere", "count", "record_ts")


def hemisphere_counts_by_window(decoded: DataFrame, size_ms: int = QUARTER_MS) -> DataFrame:
    """Per record-time window and hemisphere, the count of valid messages off the equator."""
    df = with_hemisphere(decoded.where(F.col("valid")))
    df = df.withColumn("window_start_ms", floor_to("record_ms", size_ms))
    return df.groupBy("window_start_ms", "hemisphere").agg(F.count(F.lit(1)).alias("count"))


def hemisphere_tally(decoded: DataFrame) -> DataFrame:
    """One row: how many messages went north, south and neither."""
    lat = F.col("lat0")
    df = with_latitude(decoded)
    return df.agg(
        F.count_if(lat > 0).alias("northern"),
        F.count_if(lat < 0).alias("southern"),
        F.count_if(~((lat > 0) | (lat < 0))).alias("other"),
    )


def hemisphere_crossings(decoded: DataFrame) -> DataFrame:
    """Messages with which an emitter (the message key) entered the other hemisphere, by record time.

    An emitter's messages are compared in order inside each minute, and the first of a
    minute with the last of the emitter's minute before, so a busy emitter is spread over
    many tasks.
    """
    place = F.struct("record_ts", "msg_partition", "msg_offset")
    seen = F.struct("hemisphere", "record_ts")
    moves = with_hemisphere(decoded.where(F.col("key").isNotNull())).select(
        "msg_partition", "msg_offset", F.col("key").alias("id"), "record_ts", "hemisphere", floor_to("record_ms", MINUTE_MS).alias("minute")
    )
    ends = moves.groupBy("id", "minute").agg(F.max_by(seen, place).alias("end"))
    earlier = ends.select("id", "minute", F.lag("end").over(Window.partitionBy("id").orderBy("minute")).alias("earlier"))
    inside = Window.partitionBy("id", "minute").orderBy("record_ts", "msg_partition", "msg_offset")
    before = moves.withColumn("before", F.lag(seen).over(inside)).join(earlier, ["id", "minute"])
    before = before.withColumn("before", F.coalesce("before", "earlier")).where("hemisphere != before.hemisphere")
    return before.select("msg_partition", "msg_offset", "id", "record_ts", F.col("before.record_ts").alias("previous_ts"), "hemisphere")
