"""Finds passages of a benchmark in a corpus by winnowing.

Every window of ``window`` words contains ``window - k + 1`` runs of ``k`` words; the
smallest hash among them is the window's fingerprint. Equal windows have equal
fingerprints, so joining the fingerprints of both sides finds every shared span of at
least ``window`` words. Hits are then extended to exact word counts on whole texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from geotide.llm.words import ALPHANUMERIC, grams, whole, words_by_row

#: The filter of benchmark fingerprints that every task gets has this many bits (2 MB), whatever the benchmark's size.
FILTER_BITS = 24


def _minima(words: np.ndarray, window: int) -> np.ndarray:
    """Fingerprint of the window that begins at each word."""
    k = window // 2
    hashes = grams(words, k)
    n = max(0, len(words) - window + 1)
    out = hashes[:n].copy()
    for i in range(1, window - k + 1):
        np.minimum(out, hashes[i : i + n], out=out)
    return out


def _inside(rows: np.ndarray, length: int) -> np.ndarray:
    """Which runs of ``length`` words lie within one row; ``rows`` names the row of each word."""
    n = max(0, len(rows) - length + 1)
    return rows[:n] == rows[length - 1 : length - 1 + n]


def _item_fingerprints(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, bounds in words_by_row(batch.column(1), ALPHANUMERIC):
                for i in range(len(bounds) - 1):
                    own = words[bounds[i] : bounds[i + 1]]
                    if not len(own):
                        continue
                    short = len(own) < window
                    prints = np.array([whole(own)]) if short else np.unique(_minima(own, window))
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array(np.full(len(prints), first + i))),
                            pa.array(prints.view(np.int64)),
                            pa.array(np.full(len(prints), len(own) if short else 0, np.int32)),
                        ],
                        ["item", "fingerprint", "short"],
                    )

    return run


def _document_fingerprints(window: int, short: list[int], bits):
    """Fingerprints of documents that pass the filter; the join decides about those."""

    def known(hashes: np.ndarray) -> np.ndarray:
        at = hashes >> np.uint64(64 - FILTER_BITS)
        return (bits.value[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) == 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, bounds in words_by_row(batch.column(1), ALPHANUMERIC):
                rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                found = []
                for length, hashes in [(window, _minima(words, window)), *((n, grams(words, n)) for n in short)]:
                    keep = _inside(rows, length)
                    at = np.flatnonzero(keep)
                    at = at[known(hashes[at])]
                    found.append(np.stack([rows[at].astype(np.uint64), hashes[at]]))
                pairs = np.unique(np.concatenate(found, axis=1), axis=1)
                if pairs.shape[1]:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(pairs[0].astype(np.int64) + first)), pa.array(pairs[1].view(np.int64))],
                        ["doc", "fingerprint"],
                    )

    return run


def _item_windows(text: str, window: int) -> tuple[int, np.ndarray]:
    """Length and hashes of an item's windows; an item of fewer words is one window."""
    parts = [words for _, words, _ in words_by_row(pa.array([text], pa.string()), ALPHANUMERIC)]
    words = np.concatenate(parts)
    length = min(window, len(words))
    return length, np.unique(grams(words, length))


def _extend(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items: dict[str, tuple[int, np.ndarray]] = {}
        for batch in batches:
            counts, hits, names = [], [], []
            candidates = batch.column(2)
            for first, words, bounds in words_by_row(batch.column(1), ALPHANUMERIC):
                for i in range(len(bounds) - 1):
                    own, hit, seen = words[bounds[i] : bounds[i + 1]], 0, set()
                    if candidates[first + i].is_valid:
                        marks, by_length = np.zeros(len(own) + 1, np.int64), {}
                        for item in candidates[first + i].as_py():
                            if item["text"] not in items:
                                if len(items) > 10_000:
                                    items.clear()
                                items[item["text"]] = _item_windows(item["text"], window)
                            length, windows = items[item["text"]]
                            if length not in by_length:
                                by_length[length] = grams(own, length)
                            at = np.flatnonzero(np.isin(by_length[length], windows))
                            if len(at):
                                seen.add(item["item"])
                                np.add.at(marks, at, 1)
                                np.add.at(marks, at + length, -1)
                        hit = int((np.cumsum(marks) > 0).sum())
                    counts.append(len(own))
                    hits.append(hit)
                    names.append(sorted(str(x) for x in seen if x is not None))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(counts, pa.int64()),
                    pa.array(hits, pa.int64()),
                    pa.array(names, pa.list_(pa.string())),
                    pa.array([hashlib.sha256(",".join(x).encode()).hexdigest() for x in names], pa.string()),
                    *(batch.columns[3:]),
                ],
                names=[batch.schema.names[0], "n_words", "n_hit", "items", "items_sha256", *batch.schema.names[3:]],
            )

    return run


def benchmark_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
    window: int = 10,
    carry: bool = False,
) -> DataFrame:
    """Per document, how many of its words lie in passages of the benchmark.

    Returns ``doc_id, n_words, n_hit, items, items_sha256`` and, with ``carry``, ``row``:
    a struct of all the document's columns. Words are runs of ASCII letters, digits and non-ASCII
    characters, compared without the case of A-Z. A word is hit if it lies in an
    occurrence of ``window`` consecutive words of an item; an item of fewer words counts
    as a whole. ``items`` lists the ids found, sorted as strings.

    Null and empty texts have no words. Repeated documents are judged row by row, and
    repeated item ids count once. Items without an id mark words but are not listed.
    An empty benchmark hits nothing.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col(item_id).alias("item"), F.col(text).alias("text"))
    id_type, item_type = documents.schema[doc_id].dataType.simpleString(), items.schema["item"].dataType.simpleString()
    index = items.mapInArrow(
        _item_fingerprints(window), f"item {item_type}, fingerprint bigint, short int"
    )

    place = F.shiftrightunsigned("fingerprint", 64 - FILTER_BITS)
    words = (
        index.groupBy(F.shiftright(place, 6).alias("at"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(fingerprint, {64 - FILTER_BITS}) & 63 as int))")).alias("bits"))
        .collect()
    )
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    if words:
        bits[[r["at"] for r in words]] = np.array([r["bits"] for r in words], np.int64).view(np.uint64)
    short = sorted(r["short"] for r in index.where("short > 0").select("short").distinct().collect())

    found = documents.select(doc_id, text).mapInArrow(
        _document_fingerprints(window, short, spark.sparkContext.broadcast(bits)), f"doc {id_type}, fingerprint bigint"
    )
    pairs = found.join(index.select("item", "fingerprint"), "fingerprint").select("doc", "item").distinct()
    candidates = (
        pairs.join(items.withColumnRenamed("item", "own"), F.col("item").eqNullSafe(F.col("own")))
        .groupBy("doc")
        .agg(F.collect_set(F.struct("item", "text")).alias("candidates"))
    )
    columns = [F.col(doc_id).alias("id"), F.col(text).alias("text")]
    result = StructType(
        [
            StructField(doc_id, documents.schema[doc_id].dataType),
            StructField("n_words", LongType()),
            StructField("n_hit", LongType()),
            StructField("items", ArrayType(StringType())),
            StructField("items_sha256", StringType()),
        ]
    )
    if carry:
        columns.append(F.struct(*(documents[c] for c in documents.columns)).alias("row"))
        result = result.add("row", documents.schema)
    rows = documents.select(*columns)
    joined = rows.join(candidates, F.col("id").eqNullSafe(F.col("doc")), "left")
    return joined.select("id", "text", "candidates", *(["row"] if carry else [])).mapInArrow(_extend(window), result)
