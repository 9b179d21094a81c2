"""Windowed counts over record time, with lateness judged by per-partition stream time.

A message's stream time is the largest record time among the messages of its
topic partition up to its own offset (``ordering.with_running_max``). With a grace
period G, a message is dropped from a window when ``window end + G <= stream
time``. All windows are half-open ``[start, end)`` and aligned to the epoch; a
window without counted messages has no row.

Every count is a partial/final hash aggregate, so a hot emitter or a hot quarter
is combined on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotide.functions.time import (
    HALF_HOUR_MS,
    MINUTE_MS,
    QUARTER_GRACE_MS,
    QUARTER_MS,
    SLIDING_GRACE_MS,
    floor_to,
    ms_to_timestamp,
)
from geotide.operators.ordering import with_running_max


def with_stream_time(msgs: DataFrame, seed: DataFrame | None = None) -> DataFrame:
    """Adds ``stream_ms`` to deduplicated messages (needs msg_partition, msg_offset, record_ms)."""
    return with_running_max(msgs, seed=seed)


def kept(window_end: Column, grace_ms: int | None) -> Column:
    """True when a message still counts in a window ending at ``window_end``."""
    if grace_ms is None:
        return F.lit(True)
    return (window_end + F.lit(grace_ms).cast("long")) > F.col("stream_ms")


def _window_rows(df: DataFrame, size_ms: int) -> DataFrame:
    return df.withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms).cast("long"))


def count_by_id_tumbling(
    timed: DataFrame,
    *,
    size_ms: int = QUARTER_MS,
    grace_ms: int | None = QUARTER_GRACE_MS,
    id_col: str = "key",
    time_col: str = "record_ms",
) -> DataFrame:
    """Count per id and tumbling window; rows with a null id are not counted.

    ``timed`` needs ``stream_ms`` unless ``grace_ms`` is None (no lateness).
    Columns: id, window_start_ms, window_end_ms, count.
    """
    start = floor_to(time_col, size_ms)
    df = timed.where(F.col(id_col).isNotNull()).withColumn("window_start_ms", start)
    df = df.where(kept(F.col("window_start_ms") + F.lit(size_ms).cast("long"), grace_ms))
    counts = df.groupBy(F.col(id_col).alias("id"), "window_start_ms").agg(
        F.count(F.lit(1)).alias("count")
    )
    return _window_rows(counts, size_ms).select("id", "window_start_ms", "window_end_ms", "count")


def _sliding_precount(
    timed: DataFrame, *, size_ms: int, slide_ms: int, grace_ms: int | None, by: list, time_col: str
) -> DataFrame:
    """Messages counted per (by, last slide bucket ``_last``, first kept window ``_low``).

    A message in slide bucket ``_last`` belongs to the windows starting in
    ``[_low, _last]``; counting first collapses a busy emitter to one row per
    bucket before any window is expanded.
    """
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    slide = F.lit(slide_ms).cast("long")
    last = floor_to(time_col, slide_ms)
    first = last - F.lit(size_ms - slide_ms).cast("long")
    if grace_ms is None:
        low = first
    else:
        # Windows with start > stream time - size - grace still accept the message.
        cutoff = floor_to(F.col("stream_ms") - F.lit(size_ms + grace_ms).cast("long"), slide_ms) + slide
        low = F.greatest(first, cutoff)
    df = timed.select(*by, last.alias("_last"), low.alias("_low"))
    return (
        df.where(F.col("_low") <= F.col("_last"))
        .groupBy(*by, "_last", "_low")
        .agg(F.count(F.lit(1)).alias("_n"))
    )


def count_by_id_minute(
    timed: DataFrame,
    *,
    size_ms: int = HALF_HOUR_MS,
    slide_ms: int = MINUTE_MS,
    grace_ms: int | None = SLIDING_GRACE_MS,
    id_col: str = "key",
    time_col: str = "record_ms",
) -> DataFrame:
    """What sliding windows need of these messages: id, minute_ms, first_window_ms, count.

    One row per id and minute that has messages, from which every window is summed up when
    it is read. Messages that came too late for some of their windows count from
    ``first_window_ms`` on only, in rows of their own.
    """
    keyed = timed.where(F.col(id_col).isNotNull()).withColumn("id", F.col(id_col))
    pre = _sliding_precount(
        keyed, size_ms=size_ms, slide_ms=slide_ms, grace_ms=grace_ms, by=["id"], time_col=time_col
    )
    return pre.toDF("id", "minute_ms", "first_window_ms", "count")


def sliding_runs(minutes: DataFrame, *, slide_ms: int = MINUTE_MS) -> DataFrame:
    """Runs of neighbouring sliding windows with the same count: id, first_ms, last_ms, count.

    ``minutes`` is as ``count_by_id_minute`` gives it. Each of its rows raises the count from its
    first window on and lowers it again after its last one, so a running sum over these steps
    takes two rows for each minute, where adding up every window would take thirty. Runs end
    where a day does, so that no group holds more than a day of one id.
    """
    day = cut_runs(minutes.select("id", F.col("first_window_ms").alias("first_ms"), F.col("minute_ms").alias("last_ms"), "count"), 1440 * slide_ms, slide_ms)
    up = F.struct(F.col("first_ms").alias("at_ms"), F.col("count").alias("step"))
    down = F.struct((F.col("last_ms") + F.lit(slide_ms)).alias("at_ms"), (-F.col("count")).alias("step"))
    steps = day.select("id", "block_ms", F.inline(F.array(up, down)))
    ordered = Window.partitionBy("id", "block_ms").orderBy("at_ms")
    runs = steps.select(
        "id",
        F.col("at_ms").alias("first_ms"),
        (F.lead("at_ms").over(ordered) - F.lit(slide_ms)).alias("last_ms"),
        F.sum("step").over(ordered).alias("count"),  # with all steps at the same time
    )
    return runs.where((F.col("first_ms") <= F.col("last_ms")) & (F.col("count") > 0))


def cut_runs(runs: DataFrame, block_ms: int, slide_ms: int = MINUTE_MS) -> DataFrame:
    """Cuts runs of windows where a block of time ends, and adds its start as ``block_ms``."""
    blocks = F.sequence(floor_to("first_ms", block_ms), floor_to("last_ms", block_ms), F.lit(block_ms).cast("long"))
    cut = runs.withColumn("block_ms", F.explode(blocks))
    return cut.withColumns(
        {
            "first_ms": F.greatest("first_ms", "block_ms"),
            "last_ms": F.least("last_ms", F.col("block_ms") + F.lit(block_ms - slide_ms)),
        }
    )


def sliding_from_minutes(minutes: DataFrame, *, size_ms: int = HALF_HOUR_MS, slide_ms: int = MINUTE_MS) -> DataFrame:
    """Every sliding window of minute counts; columns as in ``count_by_id_sliding``."""
    starts = F.sequence("first_ms", "last_ms", F.lit(slide_ms).cast("long"))
    counts = sliding_runs(minutes, slide_ms=slide_ms).select("id", F.explode(starts).alias("window_start_ms"), "count")
    return _window_rows(counts, size_ms).select("id", "window_start_ms", "window_end_ms", "count")


def sliding_totals(minutes: DataFrame, *, slide_ms: int = MINUTE_MS) -> DataFrame:
    """Total over ids of every sliding window of minute counts: window_start_ms, count.

    Minutes are summed over the ids before they are spread over their windows.
    """
    whole = minutes.groupBy("first_window_ms", "minute_ms").agg(F.sum("count").alias("count"))
    starts = F.sequence("first_window_ms", "minute_ms", F.lit(slide_ms).cast("long"))
    return roll_up(whole.select(F.explode(starts).alias("window_start_ms"), "count"))


def count_by_id_sliding(
    timed: DataFrame,
    *,
    size_ms: int = HALF_HOUR_MS,
    slide_ms: int = MINUTE_MS,
    grace_ms: int | None = SLIDING_GRACE_MS,
    id_col: str = "key",
    time_col: str = "record_ms",
) -> DataFrame:
    """Count per id in windows of ``size_ms`` starting every ``slide_ms``.

    Each message belongs to ``size_ms / slide_ms`` windows; lateness is tested per
    window, so a message left out of its early windows still counts in later ones.
    Rows with a null id are not counted. Columns: id, window_start_ms,
    window_end_ms, count.
    """
    minutes = count_by_id_minute(
        timed, size_ms=size_ms, slide_ms=slide_ms, grace_ms=grace_ms, id_col=id_col, time_col=time_col
    )
    return sliding_from_minutes(minutes, size_ms=size_ms, slide_ms=slide_ms)


def count_sliding(
    timed: DataFrame,
    *,
    size_ms: int = HALF_HOUR_MS,
    slide_ms: int = MINUTE_MS,
    grace_ms: int | None = SLIDING_GRACE_MS,
    time_col: str = "record_ms",
) -> DataFrame:
    """Total of the given rows per sliding window, the same as summing per-id counts over ids.

    Skips the id dimension, so the expansion is over slide buckets only.
    Columns: window_start_ms, window_end_ms, count.
    """
    pre = _sliding_precount(
        timed, size_ms=size_ms, slide_ms=slide_ms, grace_ms=grace_ms, by=[], time_col=time_col
    )
    totals = sliding_totals(pre.toDF("minute_ms", "first_window_ms", "count"), slide_ms=slide_ms)
    return _window_rows(totals, size_ms).select("window_start_ms", "window_end_ms", "count")


def count_tumbling(
    timed: DataFrame,
    *,
    size_ms: int = QUARTER_MS,
    grace_ms: int | None = 0,
    time_col: str = "record_ms",
) -> DataFrame:
    """Count of all given rows per tumbling window (filter validity before calling).

    Columns: window_start_ms, count.
    """
    df = timed.withColumn("window_start_ms", floor_to(time_col, size_ms))
    df = df.where(kept(F.col("window_start_ms") + F.lit(size_ms).cast("long"), grace_ms))
    return df.groupBy("window_start_ms").agg(F.count(F.lit(1)).alias("count"))


def roll_up(per_id: DataFrame) -> DataFrame:
    """Sum per-id window counts into one total per window: window_start_ms, count."""
    return per_id.groupBy("window_start_ms").agg(F.sum("count").cast("long").alias("count"))


def totals_by_window(per_id: DataFrame) -> DataFrame:
    """Total over ids per window with bounds, ordered by window start."""
    return (
        per_id.groupBy("window_start_ms", "window_end_ms")
        .agg(F.sum("count").cast("long").alias("count"))
        .orderBy("window_start_ms")
    )


def closed_only(totals: DataFrame, t_ms: Column, size_ms: int = QUARTER_MS) -> DataFrame:
    """Windows whose end is at or before ``t_ms``."""
    return totals.where(F.col("window_start_ms") + F.lit(size_ms).cast("long") <= t_ms)


def with_status(totals: DataFrame, t_ms: Column, size_ms: int = QUARTER_MS) -> DataFrame:
    """Adds window_end_ms and ``finalized`` (end at or before ``t_ms``)."""
    df = _window_rows(totals, size_ms)
    return df.select(
        "window_start_ms",
        "window_end_ms",
        "count",
        (F.col("window_end_ms") <= t_ms).alias("finalized"),
    )


def late_messages(timed: DataFrame, size_ms: int = QUARTER_MS, grace_ms: int = 0) -> DataFrame:
    """Messages a tumbling count with ``grace_ms`` drops, with the stream time that made them late."""
    df = timed.withColumn("window_start_ms", floor_to("record_ms", size_ms))
    late = ~kept(F.col("window_start_ms") + F.lit(size_ms).cast("long"), grace_ms)
    return df.where(late).select(
        "msg_partition",
        "msg_offset",
        "key",
        "record_ts",
        "window_start_ms",
        ms_to_timestamp("stream_ms").alias("stream_time"),
    )


def lateness_by_window(timed: DataFrame, size_ms: int = QUARTER_MS) -> DataFrame:
    """Per window: messages, and how many zero-grace and default-grace counts drop."""
    df = timed.withColumn("window_start_ms", floor_to("record_ms", size_ms))
    end = F.col("window_start_ms") + F.lit(size_ms).cast("long")
    return df.groupBy("window_start_ms").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(~kept(end, 0)).alias("late_zero_grace"),
        F.count_if(~kept(end, QUARTER_GRACE_MS)).alias("late_default_grace"),
    )
