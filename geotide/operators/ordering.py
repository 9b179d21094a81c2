"""Order-dependent scans over arrival order, without one task per stream.

Arrival order is ``msg_offset`` within a ``msg_partition``. A single window over a
whole topic partition would put that partition, which may hold a third of all rows,
into one task. These scans cut every ordered sequence into blocks of at most
``block_offsets`` consecutive offsets and work in two passes:

1. aggregate each block (max or count) and take an exclusive prefix over the
   blocks of each sequence; that table has one row per block, so it is small
   (numbering across sequences adds a table of one row per sequence);
2. join the prefix back on the block key and finish with a window inside each
   block, partitioned by the block, so no window partition is larger than one
   block, however large the topic partition.

Running maxima of several row subsets (say, messages with a key and messages
with a valid payload) share one scan: each subset's value is masked to null
outside it, and ``max`` skips nulls.

The join is an ordinary equi-join on the block key: the large side is shuffled
once by that key, which is also the partitioning the in-block window needs. Spark
may still turn it into a broadcast at run time when the measured block table is
small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_OFFSETS = 1 << 15


def _block_start(offset: str, block_offsets: int):
    o = F.col(offset)
    return o - F.pmod(o, F.lit(block_offsets).cast("long"))


def with_running_maxima(
    df: DataFrame,
    values: dict[str, Column],
    *,
    sequence: str = "msg_partition",
    order: str = "msg_offset",
    seeds: dict[str, DataFrame] | None = None,
    block_offsets: int = DEFAULT_BLOCK_OFFSETS,
) -> DataFrame:
    """Adds, for each ``out -> value`` pair, the running max of ``value`` in (sequence, order) order.

    ``df`` must hold one row per (sequence, order). Null values are skipped, so a
    value masked to a subset of rows (``when(cond, x)``) gives that subset's
    running max, and several subsets share one scan. ``seeds`` optionally maps an
    output to a table ``(sequence, seed_max)`` of maxima carried over from
    earlier input, folded into every row of its sequence.
    """
    blk = "_blk"
    outs = list(values)
    keyed = df.withColumn(blk, _block_start(order, block_offsets))
    for out, expr in values.items():
        keyed = keyed.withColumn(f"_v_{out}", expr)
    blocks = keyed.groupBy(sequence, blk).agg(
        *[F.max(f"_v_{out}").alias(f"_b_{out}") for out in outs]
    )
    before = Window.partitionBy(sequence).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    prior = blocks.select(
        sequence, blk, *[F.max(f"_b_{out}").over(before).alias(f"_p_{out}") for out in outs]
    )
    for out, seed in (seeds or {}).items():
        renamed = seed.select(sequence, F.col("seed_max").alias(f"_s_{out}"))
        prior = prior.join(renamed, sequence, "left")
        prior = prior.withColumn(f"_p_{out}", F.greatest(f"_p_{out}", f"_s_{out}")).drop(f"_s_{out}")
    # Every block has a row in ``prior``; a left join keeps both branches' inputs
    # identical, so Spark reuses one shuffle of the messages for both.
    joined = keyed.join(prior, [sequence, blk], "left")
    upto = (
        Window.partitionBy(sequence, blk)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    for out in outs:
        joined = joined.withColumn(out, F.greatest(F.col(f"_p_{out}"), F.max(f"_v_{out}").over(upto)))
    return joined.drop(blk, *[f"_v_{out}" for out in outs], *[f"_p_{out}" for out in outs])


def with_running_max(
    df: DataFrame,
    *,
    sequence: str = "msg_partition",
    order: str = "msg_offset",
    value: str = "record_ms",
    out: str = "stream_ms",
    seed: DataFrame | None = None,
    block_offsets: int = DEFAULT_BLOCK_OFFSETS,
) -> DataFrame:
    """Adds ``out`` = max of ``value`` over rows of the same ``sequence`` with ``order`` up to this row's.

    ``df`` must hold one row per (sequence, order). ``seed`` is an optional table
    ``(sequence, seed_max)`` of maxima carried over from earlier input (used by
    incremental jobs); it is folded into every row of its sequence.
    """
    return with_running_maxima(
        df,
        {out: F.col(value)},
        sequence=sequence,
        order=order,
        seeds={out: seed} if seed is not None else None,
        block_offsets=block_offsets,
    )


def with_running_count(
    df: DataFrame,
    *,
    group: str,
    sequence: str = "msg_partition",
    order: str = "msg_offset",
    out: str = "count",
    seed: DataFrame | None = None,
    block_offsets: int = DEFAULT_BLOCK_OFFSETS,
) -> DataFrame:
    """Adds ``out`` = 1-based position of the row within its ``group``, in (sequence, order) order.

    Rows of one group are numbered 1..N with no gaps; within one sequence a larger
    ``order`` gets a larger number. ``seed`` is an optional table ``(group,
    seed_count)`` of counts already given out, added to every number of that group.
    """
    blk = "_blk"
    keyed = df.withColumn(blk, _block_start(order, block_offsets))
    blocks = keyed.groupBy(group, sequence, blk).agg(F.count(F.lit(1)).alias("_block_n"))
    # Rows before a block inside its own sequence: one window per (group, sequence).
    earlier_blocks = (
        Window.partitionBy(group, sequence).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    )
    within_sequence = blocks.select(
        group,
        sequence,
        blk,
        F.coalesce(F.sum("_block_n").over(earlier_blocks), F.lit(0)).alias("_in_seq"),
    )
    # Rows of the group's earlier sequences: a table of one row per (group, sequence).
    earlier_sequences = (
        Window.partitionBy(group).orderBy(sequence).rowsBetween(Window.unboundedPreceding, -1)
    )
    per_sequence = blocks.groupBy(group, sequence).agg(F.sum("_block_n").alias("_seq_n"))
    sequence_offsets = per_sequence.select(
        group,
        sequence,
        F.coalesce(F.sum("_seq_n").over(earlier_sequences), F.lit(0)).alias("_before_seq"),
    )
    prior = within_sequence.join(sequence_offsets, [group, sequence], "left").select(
        group, sequence, blk, (F.col("_in_seq") + F.col("_before_seq")).alias("_prior")
    )
    if seed is not None:
        prior = prior.join(seed, group, "left").select(
            group,
            sequence,
            blk,
            (F.col("_prior") + F.coalesce(F.col("seed_count"), F.lit(0))).alias("_prior"),
        )
    joined = keyed.join(prior, [group, sequence, blk], "left")
    within = Window.partitionBy(group, sequence, blk).orderBy(order)
    return joined.withColumn(
        out, (F.col("_prior") + F.row_number().over(within)).cast("long")
    ).drop(blk, "_prior")
