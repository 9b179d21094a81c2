"""Interleaves sources to target weights by Pfair scheduling.

A source of weight w should have had w * t blocks after t slots. Its block i is therefore
released at slot floor((i - 1) / w) and due by slot ceil(i / w). Giving each slot to the
released block that is due first keeps every source within one block of its target at
every point. The schedule is made once over the sizes of the sources, in whole numbers, so
that no rounding adds up; every block of every source finds its slot in it.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush, heapreplace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotide.session import new_run_dir

#: Parts into which each source's rows are dealt for numbering, so that a large source is no single task's work.
BUCKETS = 256
#: Blocks of a source whose slots are stored in one row.
RUN = 256
#: Rows of slots that are written at once.
WRITTEN_RUNS = 16_384
#: Weights are whole multiples of this fraction of their sum.
PARTS = 1 << 60


def source_sizes(documents: DataFrame, source: str = "source") -> dict[str | None, int]:
    """Documents of each source."""
    return {r[0]: r[1] for r in documents.groupBy(F.col(source).cast("string")).count().collect()}


def schedule(weights: Mapping[str | None, float], blocks: Mapping[str | None, int]) -> Iterator[tuple[str | None, int]]:
    """Pairs of a source and the slot of its next block, by slot, until every source has had its ``blocks``.

    A source that has run out leaves its slots to others that are released, or empty.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("every source needs a positive weight")
    scale = PARTS / sum(weights.values())
    parts = {s: max(1, round(w * scale)) for s, w in weights.items()}
    total = sum(parts.values())
    names = [s for s in parts if blocks.get(s, 0) > 0]
    share, left = [parts[s] for s in names], [blocks[s] for s in names]
    had = [0] * len(names)

    # Weights such as 0.1 are not exact: times within a millionth of a slot are taken as that slot.
    def due(i: int) -> int:
        return -(((share[i] >> 20) - (had[i] + 1) * total) // share[i])

    ready = [(due(i), i) for i in range(len(names))]
    heapify(ready)
    coming: dict[int, list[int]] = defaultdict(list)
    releases: list[int] = []
    slot = 0
    while ready or releases:
        if not ready:
            slot = max(slot, releases[0])
        while releases and releases[0] <= slot:
            for i in coming.pop(heappop(releases)):
                heappush(ready, (due(i), i))
        i = ready[0][1]
        yield names[i], slot
        slot += 1
        had[i] += 1
        if had[i] == left[i]:
            heappop(ready)
            continue
        release = (had[i] * total + (share[i] >> 20)) // share[i]
        if release <= slot:
            heapreplace(ready, (due(i), i))
        else:
            heappop(ready)
            if release not in coming:
                heappush(releases, release)
            coming[release].append(i)


def _write_schedule(spark: SparkSession, weights: Mapping[str | None, float], blocks: Mapping[str | None, int]) -> DataFrame:
    """The schedule as ``source, run, slots``, where ``slots`` has those of the source's blocks from ``run * RUN`` on."""
    folder = new_run_dir(spark, "mixing")
    schema = pa.schema([("source", pa.string()), ("run", pa.int64()), ("slots", pa.list_(pa.int64()))])
    full: list[tuple[str | None, int, array]] = []

    def write() -> None:
        columns = zip(*full, strict=True) if full else ([], [], [])
        table = pa.table([pa.array(list(c), f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
        spark.createDataFrame(table).write.mode("append").parquet(folder)
        full.clear()

    runs: dict[str | None, int] = defaultdict(int)
    held: dict[str | None, array] = defaultdict(lambda: array("q"))
    for source, slot in schedule(weights, blocks):
        own = held[source]
        own.append(slot)
        if len(own) == RUN:
            full.append((source, runs[source], held.pop(source)))
            runs[source] += 1
            if len(full) == WRITTEN_RUNS:
                write()
    full += [(source, runs[source], own) for source, own in held.items()]
    write()
    return spark.read.parquet(folder)


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float],
    source: str = "source",
    doc_id: str = "doc_id",
    block: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Adds ``slot``, the number of a row's block in the mixed order, and ``place``, the row's place in its block.

    Reading rows by (slot, place) gives each source its weight within less than one block at
    every point, as long as no source has run out. Then the others go on in proportion to
    each other: no row is dropped or repeated. Within a source, rows come in a random order
    that ``seed`` fixes; rows of one id may swap places. The schedule takes the driver a few
    seconds per million blocks, so very large tables are best mixed in larger blocks.

    A null source is a source like others. Every source of the documents needs a weight: a
    missing one raises an error. Columns called ``slot`` and ``place`` are replaced.
    """
    names = [c for c in documents.columns if c not in ("slot", "place")]
    sizes = source_sizes(documents, source)
    for unknown in sizes.keys() - weights.keys():
        raise ValueError(f"no weight for source {'null' if unknown is None else unknown}")
    plan = _write_schedule(documents.sparkSession, weights, {s: -(-n // block) for s, n in sizes.items()})
    plan = plan.select(F.col("source").alias("_planned"), F.col("run").alias("_planned_run"), F.col("slots").alias("_slots"))

    draw = F.xxhash64(F.lit(seed), F.col(doc_id))
    rows = documents.select(*names, F.col(source).cast("string").alias("_own"), draw.alias("_draw"))
    rows = rows.withColumn("_bucket", F.pmod("_draw", F.lit(BUCKETS)))
    counts = rows.groupBy("_own", "_bucket").agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy("_own").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        F.col("_own").alias("_of"), F.col("_bucket").alias("_in"), F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")
    )

    within = F.row_number().over(Window.partitionBy("_own", "_bucket").orderBy("_draw", doc_id)) - 1
    numbered = rows.withColumn("_within", within).join(
        starts, F.col("_own").eqNullSafe(F.col("_of")) & (F.col("_bucket") == F.col("_in"))
    )
    number = F.col("_before") + F.col("_within")
    numbered = numbered.withColumn("_block", F.floor(number / block)).withColumn("_place", (number % block).cast("long"))
    placed = numbered.withColumn("_run", F.floor(F.col("_block") / RUN)).join(
        plan, F.col("_own").eqNullSafe(F.col("_planned")) & (F.col("_run") == F.col("_planned_run"))
    )
    slot = F.get("_slots", (F.col("_block") % RUN).cast("int"))
    return placed.select(*names, slot.alias("slot"), F.col("_place").alias("place"))
