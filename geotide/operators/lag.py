"""How far topic partitions trail each other, judged by a log of what a reader had read.

A message is read with the earliest read of its partition that reaches its offset. Both
this and the state of a partition at a given time are as-of lookups. They are answered by
sorting questions and answers together and carrying running maxima from block to block, so
there is no range join, and a busy partition is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotide.functions.time import DAY_MS, QUARTER_MS, epoch_ms, floor_to, ms_to_timestamp
from geotide.operators.ordering import with_running_max, with_running_maxima


def with_read_time(msgs: DataFrame, reads: DataFrame) -> DataFrame:
    """Adds ``read_ms``, the time at which each message had been read; null if it never was."""
    # Going down the offsets, the earliest read so far is the one that counts. A read comes
    # before the message with its own offset.
    answers = reads.select("msg_partition", (F.col("last_offset") * -2 - 1).alias("_down"), (-epoch_ms("read_at")).alias("_answer"))
    asked = msgs.withColumn("_down", F.col("msg_offset") * -2).withColumn("_asked", F.lit(True))
    # Repeated reads may share a place: only the messages' own rows are kept.
    both = asked.unionByName(answers, allowMissingColumns=True)
    found = with_running_maxima(both, {"_earliest": F.col("_answer")}, order="_down")
    return found.where("_asked").withColumn("read_ms", -F.col("_earliest")).select(*msgs.columns, "read_ms")


def partition_lag_by_quarter(decoded: DataFrame, reads: DataFrame) -> DataFrame:
    """Per topic partition and closed quarter, its lag at closing and the counted messages that came later.

    A quarter closes when the first partition reaches its end. ``lag_ms`` is how far the
    partition's largest record time was behind that of the foremost one; null if nothing of it
    had been read. ``added_later`` counts its valid messages of the quarter that aren't late and
    were read only afterwards, or not at all.
    """
    timed = with_running_max(decoded.withColumn("_valid_ms", F.when(F.col("valid"), F.col("record_ms"))), value="_valid_ms")
    own = timed.select("msg_partition", "msg_offset", "valid", "record_ms", "stream_ms")
    msgs = with_read_time(own, reads).withColumn("window_start_ms", floor_to("record_ms", QUARTER_MS))
    end = F.col("window_start_ms") + QUARTER_MS
    # One row for each partition, quarter and time of a read; everything below starts from these.
    counted = F.col("valid") & (F.col("stream_ms") < end)
    read = msgs.groupBy("msg_partition", "window_start_ms", "read_ms").agg(
        F.max("record_ms").alias("reached_ms"), F.count_if(counted).alias("counted")
    )

    # A later quarter's first message closes all quarters before it; there is one row for each quarter.
    first = read.groupBy("window_start_ms").agg(F.min("read_ms").alias("first_ms"))
    later = Window.orderBy(F.desc("window_start_ms")).rowsBetween(Window.unboundedPreceding, -1)
    closed = first.withColumn("closed_ms", F.min("first_ms").over(later)).where("closed_ms IS NOT NULL").drop("first_ms")

    partitions = read.select("msg_partition").distinct()
    names = partitions.agg(F.collect_list("msg_partition")).scalar()
    asked = closed.withColumn("msg_partition", F.explode(names)).withColumn("_order", F.col("closed_ms") * 2 + 1)
    steps = read.where("read_ms IS NOT NULL").select("msg_partition", (F.col("read_ms") * 2).alias("_order"), "reached_ms")
    state = with_running_max(
        asked.unionByName(steps, allowMissingColumns=True), order="_order", value="reached_ms", out="reached", block_offsets=2 * DAY_MS
    ).where("closed_ms IS NOT NULL")
    foremost = state.groupBy("window_start_ms").agg(F.max("reached").alias("foremost"))

    after = read.join(closed, "window_start_ms").where(F.col("read_ms").isNull() | (F.col("read_ms") > F.col("closed_ms")))
    added = after.groupBy("msg_partition", "window_start_ms").agg(F.sum("counted").alias("added"))
    joined = state.join(foremost, "window_start_ms").join(added, ["msg_partition", "window_start_ms"], "left")
    return joined.select(
        "msg_partition",
        "window_start_ms",
        ms_to_timestamp("closed_ms").alias("closed_at"),
        (F.col("foremost") - F.col("reached")).alias("lag_ms"),
        F.coalesce("added", F.lit(0)).cast("long").alias("added_later"),
    )
