"""Groups near-identical documents with HyperMinHash sketches.

A document is its set of distinct word shingles. Equal sets are folded into one class
first, so exact copies cost nothing further. Each class gets a sketch: the smallest hash
in each of 128 buckets, stored as its leading-zero count plus ten mantissa bits. Classes
whose sketches agree on a band of registers are compared by the estimated Jaccard
similarity, and whatever may reach the threshold is confirmed on the full sets.

No step emits all pairs of a group: tasks compare rows of a bounded block (or pair of
blocks) of a group and return each row's component, which keeps every connection.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotide.llm.components import connect, local_components
from geotide.llm.words import SPACED, grams, whole, words_by_row
from geotide.session import new_run_dir

BUCKETS = 128
BAND_ROWS = 4
BANDS = BUCKETS // BAND_ROWS
#: Chance that registers of different minima agree: a quarter of a mantissa step's mean relative width.
COLLISION = 0.18 / 1024
#: Members of a group that are compared in one task; larger groups are split into pairs of blocks.
BLOCK_ROWS = 1000
BLOCK_BYTES = 16 << 20

_EDGES = np.arange(BUCKETS + 1, dtype=np.uint64) << np.uint64(57)


def registers(hashes: np.ndarray) -> np.ndarray:
    """The 128 registers of a sorted set of hashes; empty buckets borrow from the next full one."""
    at = np.append(np.searchsorted(hashes, _EDGES[:-1]), len(hashes))
    full = np.flatnonzero(at[:-1] < at[1:])
    lowest = (hashes[at[full]] << np.uint64(7)).astype(np.float64)
    codes = np.maximum((lowest.view(np.int64) >> 42) - (1023 << 10), 0)
    source = np.searchsorted(full, np.arange(BUCKETS))
    steps = (np.append(full, full[0] + BUCKETS)[source] - np.arange(BUCKETS)) * 0x9E37
    return (codes[source % len(full)] + steps).astype(np.uint16)


def shingle_sets(texts: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each row; fewer words than a shingle count as one."""
    for _, words, bounds in words_by_row(texts, SPACED):
        hashes = grams(words, shingle)
        for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
            if end - begin >= shingle:
                yield np.unique(hashes[begin : end - shingle + 1])
            else:
                yield np.array([whole(words[begin:end])]) if end > begin else np.empty(0, np.uint64)


def _sketch(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, sketches = [], [], []
            for own in shingle_sets(batch.column(2), shingle):
                counts.append(len(own))
                keys.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
                sketches.append(registers(own).tobytes() if len(own) else None)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(sketches, pa.binary())],
                ["id", "text_key", "n_shingles", "class", "sketch"],
            )

    return run


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroups batches sorted by their first column so that no group is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        group = batch.column(0).to_numpy()
        last = int(np.searchsorted(group, group[-1]))
        if held and last == 0 and held[-1].column(0)[-1].as_py() == group[-1]:
            held.append(batch)
            continue
        if last or held:
            yield pa.Table.from_batches([*held, batch.slice(0, last)]).combine_chunks()
        held = [batch.slice(last)]
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _stars(classes: pa.ChunkedArray, label: np.ndarray) -> pa.RecordBatch:
    """A link from each linked row's class to the class of its component's first row."""
    moved = np.flatnonzero(label != np.arange(len(label)))
    column = classes.combine_chunks()
    return pa.RecordBatch.from_arrays([column.take(pa.array(moved)), column.take(pa.array(label[moved]))], ["a", "b"])


def _likely_links(threshold: float):
    """Links rows of a band whose sketches leave a similarity of ``threshold`` possible."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            group, size = table["group"].to_numpy(), table["n_shingles"].to_numpy()
            sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint16).reshape(-1, BUCKETS)
            a, b, at, step = [], [], np.arange(len(group)), 0
            while len(at):
                step += 1
                at = at[at + step < len(group)]
                at = at[group[at] == group[at + step]]
                low, high = np.minimum(size[at], size[at + step]), np.maximum(size[at], size[at + step])
                near = at[low >= threshold * high]
                for part in np.array_split(near, len(near) // 50_000 + 1):
                    agree = (sketch[part] == sketch[part + step]).mean(axis=1)
                    likeness = (agree - COLLISION) / (1 - COLLISION)
                    least = np.minimum(size[part], size[part + step])
                    spread = np.sqrt(threshold * (1 - threshold) * (1 / BUCKETS + 1.5 / least))
                    part = part[likeness >= threshold - 5 * spread]
                    a.append(part)
                    b.append(part + step)
            if a:
                yield _stars(table["class"], local_components(len(group), np.concatenate(a), np.concatenate(b)))

    return run


def _exact_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Components of the sets whose intersection is at least ``percent`` of their union."""
    size = np.array([len(x) for x in sets])
    owner, hashes = np.repeat(np.arange(len(sets)), size), np.concatenate(sets)
    order = np.argsort(hashes, kind="stable")
    owner, hashes = owner[order], hashes[order]
    new = np.append(True, hashes[1:] != hashes[:-1])
    shared = ~new | np.append(~new[1:], False)
    owner, place = owner[shared], np.cumsum(new[shared]) - 1
    bits = np.zeros((len(sets), (int(place[-1]) >> 6) + 1 if len(place) else 1), np.uint64)
    np.bitwise_or.at(bits, (owner, place >> 6), np.uint64(1) << (place & 63).astype(np.uint64))
    a, b = [], []
    for i in range(len(sets) - 1):
        rest = np.arange(i + 1, len(sets))
        rest = rest[100 * np.minimum(size[i], size[rest]) >= percent * np.maximum(size[i], size[rest])]
        for part in np.array_split(rest, len(rest) * bits.shape[1] // 1_000_000 + 1):
            both = np.bitwise_count(bits[part] & bits[i]).sum(axis=1, dtype=np.int64)
            linked = part[100 * both >= percent * (size[i] + size[part] - both)]
            a.append(np.full(len(linked), i))
            b.append(linked)
    return local_components(len(sets), np.concatenate(a), np.concatenate(b)) if a else np.arange(len(sets))


def _confirmed_links(shingle: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            group = table["group"].to_numpy()
            sets = list(shingle_sets(table["text"].combine_chunks(), shingle))
            begins = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            label = np.arange(len(group))
            for begin, end in zip(begins, [*begins[1:], len(group)], strict=True):
                if end - begin > 1:
                    label[begin:end] = begin + _exact_links(sets[begin:end], percent)
            yield _stars(table["class"], label)

    return run


def _in_blocks(members: DataFrame, group: str, blocks) -> DataFrame:
    """Deals each group's rows to pairs of blocks, so that any two rows of a group meet somewhere.

    A group of one block goes to one task. ``group`` is replaced by a hash of group and pair.
    """
    own = F.pmod(F.xxhash64("class"), F.col("blocks"))
    pair = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = members.withColumn("blocks", blocks.cast("long")).withColumn("own", own).withColumn("other", pair)
    key = F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other"))
    rest = [c for c in members.columns if c not in (group, "group")]
    dealt = dealt.select(key.alias("group"), *rest)
    return dealt.repartition("group").sortWithinPartitions("group")


def text_key(text: str = "text") -> Column:
    """Tells apart documents that share an id or have none."""
    return F.xxhash64(text)


def near_duplicates(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """Per document, the group of near-identical documents that it belongs to.

    Returns ``doc_id, n_shingles, component_id, kept, text_key``. Words are runs without ASCII white
    space, compared without the case of A-Z. Two documents are linked if their shingle sets
    share at least ``percent`` per cent of their union; ``component_id`` is the smallest id
    reachable over links and ``kept`` marks the document with that id, one of each group. Of
    several documents with that id, or without any, it is the one with the smallest ``text_key``.

    Null, empty and blank texts have no shingles and are linked with nothing. A text of
    fewer words than a shingle has one shingle, the whole text. Repeated rows share a
    group. Documents without an id take part, but give a group its id only if it has no other.
    With 32 bands of 4 registers, a pair at 80 % escapes about once in twenty million.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "near-duplicates")
    id_type = documents.schema[doc_id].dataType.simpleString()
    documents.select(doc_id, text_key(text), text).mapInArrow(
        _sketch(shingle), f"id {id_type}, text_key bigint, n_shingles bigint, class binary, sketch binary"
    ).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    classes = (
        sketches.where("class is not null")
        .groupBy("class")
        .agg(F.min(F.struct("id", "text_key")).alias("row"), F.max("n_shingles").alias("n_shingles"), F.max("sketch").alias("sketch"))
    )
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    width = 2 * BAND_ROWS
    bands = F.array(*(F.xxhash64(F.lit(i), F.substring("sketch", 1 + width * i, width)) for i in range(BANDS)))
    banded = classes.select("class", F.explode(bands).alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    members = banded.join(shared, "band").join(classes.drop("row"), "class").select("band", "members", "class", "n_shingles", "sketch")
    likely = _in_blocks(members, "band", F.ceil(F.col("members") / BLOCK_ROWS)).mapInArrow(
        _likely_links(percent / 100), "a binary, b binary"
    )
    groups = connect(spark, likely)

    texts = documents.select(F.col(doc_id).alias("own_id"), text_key(text).alias("own_key"), F.col(text).alias("text"))
    sizes = groups.join(classes, F.col("node") == F.col("class")).select("component", "class", "row.*", "n_shingles")
    total = sizes.groupBy("component").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("shingles"))
    together = (
        sizes.join(total, "component")
        .join(texts, F.col("id").eqNullSafe(F.col("own_id")) & (F.col("text_key") == F.col("own_key")))
        .select("component", "members", "shingles", "class", "text")
    )
    blocks = F.ceil(F.greatest(F.col("members") / BLOCK_ROWS, F.col("shingles") * 8 / BLOCK_BYTES))
    links = _in_blocks(together, "component", blocks).mapInArrow(_confirmed_links(shingle, percent), "a binary, b binary")
    linked = connect(spark, links)

    placed = sketches.join(linked, F.col("class") == F.col("node"), "left").select(
        "id", "text_key", "n_shingles", F.coalesce("component", "class").alias("component")
    )
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key")).alias("least")
    smallest = placed.where("component is not null").groupBy(F.col("component").alias("own")).agg(first)
    alone = F.col("component").isNull()
    component_id = F.when(alone, F.col("id")).otherwise(F.col("least.id"))
    kept = alone | (F.col("id").eqNullSafe(F.col("least.id")) & (F.col("text_key") == F.col("least.text_key")))
    return placed.join(smallest, F.col("component") == F.col("own"), "left").select(
        F.col("id").alias(doc_id), "n_shingles", component_id.alias("component_id"), kept.alias("kept"), "text_key"
    )
