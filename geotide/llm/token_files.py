"""Writes token ids as Parquet list columns and reads them back selectively.

Ids are delta-encoded (or dictionary-encoded, which takes longer to write), row groups
have a set size and pages carry indexes, so a reader can fetch the lengths or metadata of
all documents, or the ids of a few, without touching the rest.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer

#: Unicode's white space. Byte-level tokenizers never join tokens across the start of a run of it.
_WHITE = "\t-\r \u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space and what follows it, without a full stop or comma that ends a plain word.
_CHUNK = re.compile(f"[{_WHITE}]*(?:[A-Za-z]+(?=[.,](?:[{_WHITE}]|$))|[^{_WHITE}]+)|[{_WHITE}]+")
#: Chunks of one Latin word, which byte-level tokenizers hand to their model undivided.
_WORD = re.compile(" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+")
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
#: Byte-level tokenizers write other bytes as the characters from 256 on.
_SYMBOLS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _VISIBLE)}
_CACHED_CHUNKS = 500_000
_PIECE_CHARS = 1 << 20
_HELD_CHUNKS = 200_000
#: Characters that are encoded and handed on at a time; a longer text goes alone.
_BATCH_CHARS = 4 << 20
_SPACE = chr(_SYMBOLS[32])


class Encoder:
    """Encodes texts with a tokenizer, remembering the ids of frequent words where that is exact."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        parts = json.loads(definition)
        split = parts.get("pre_tokenizer") or {}
        self.by_word = (
            split.get("type") == "ByteLevel" and not split.get("add_prefix_space") and split.get("use_regex", True) and not parts.get("normalizer")
        )

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _learn(self, chunks: list[str]) -> None:
        """Words go straight to the tokenizer's model, which takes half the time of a full encoding."""
        tokenize, rest = self.tokenizer.model.tokenize, []
        for chunk in chunks:
            if _WORD.fullmatch(chunk):
                if chunk.isascii():
                    word = chunk.replace(" ", _SPACE)
                else:
                    word = chunk.encode().decode("latin-1").translate(_SYMBOLS)
                self.known[chunk] = array("I", [x.id for x in tokenize(word)]).tobytes()
            else:
                rest.append(chunk)
        self.known.update(zip(rest, self._ids(rest), strict=True))

    def _pieces(self, text: str) -> Iterator[list[str]]:
        begin = 0
        while begin < len(text):
            end = begin + _PIECE_CHARS
            while end < len(text) and not (text[end].isspace() and _CHUNK.fullmatch(text[end - 1 : end + 1]) is None):
                end += 1
            yield _CHUNK.findall(text, begin, min(end, len(text)))
            begin = end

    def _look_up(self, held: list[tuple[int, list[str]]], parts: list[list[bytes]]) -> None:
        new = list(set().union(*(chunks for _, chunks in held)).difference(self.known))
        self._learn(new)
        for i, chunks in held:
            parts[i].append(b"".join(map(self.known.__getitem__, chunks)))
        if len(self.known) > _CACHED_CHUNKS:  # the words met first hold nearly all frequent ones
            for word in new:
                del self.known[word]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        if not self.by_word:
            return self._ids(texts)
        parts: list[list[bytes]] = [[] for _ in texts]
        held: list[tuple[int, list[str]]] = []
        size = 0
        for i, text in enumerate(texts):
            for chunks in self._pieces(text):
                held.append((i, chunks))
                size += len(chunks)
                if size >= _HELD_CHUNKS:
                    self._look_up(held, parts)
                    held, size = [], 0
        self._look_up(held, parts)
        return [b"".join(x) for x in parts]


@lru_cache(maxsize=2)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


def _encode(definition, end_id: int):
    """Replaces the text, the last column, by its place in the partition, its length and its ids."""

    def batch_of(columns: list[pa.Array], names: list[str], at: int, rows: list[bytes]) -> pa.RecordBatch:
        lengths = np.array([len(x) // 4 for x in rows], np.int64)
        ends = np.cumsum(lengths)
        ids = pa.array(np.frombuffer(b"".join(rows), np.int32))
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), ids)
        places = [pa.array(at + ends - lengths), pa.array(lengths), lists]
        return pa.RecordBatch.from_arrays([*columns, *places], names=[*names, "part_start", "n_tokens", "ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, at = _encoder(definition.value), array("I", [end_id]).tobytes(), 0
        for batch in batches:
            texts, names, begin = batch.column(batch.num_columns - 1), batch.schema.names[:-1], 0
            sizes = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False))
            while begin < len(texts):
                done = sizes[begin - 1] if begin else 0
                stop = max(begin + 1, int(np.searchsorted(sizes, done + _BATCH_CHARS, "right")))
                rows = [x + end for x in encoder.encode([x or "" for x in texts[begin:stop].to_pylist()])]
                yield batch_of([c[begin:stop] for c in batch.columns[:-1]], names, at, rows)
                at += sum(map(len, rows)) // 4
                begin = stop

    return run


def write_token_files(
    documents: DataFrame,
    tokenizer_path: str,
    folder: str,
    order: Sequence[str] = ("doc_id",),
    text: str = "text",
    end_id: int = 0,
    row_group_bytes: int = 64 << 20,
    page_rows: int = 1000,
    dictionary: bool = False,
) -> None:
    """Encodes every whole text and writes the ids to ``folder``, in the order of the columns ``order``.

    Each row keeps the document's other columns and gets ``ids`` (the text's tokens, then
    ``end_id``), ``n_tokens``, and its place: ``part`` and ``part_start``, the number of ids
    before it in that part. A null or empty text has only the end id. Rows that tie in
    ``order`` are ordered by text. Columns of these names in the input are replaced.
    """
    spark = documents.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    own = [c for c in documents.columns if c not in (text, "part", "part_start", "n_tokens", "ids")]
    rows = documents.select(*own, text).repartitionByRange(*order).sortWithinPartitions(*order, text)
    rows = rows.select(*own, F.spark_partition_id().alias("part"), text)
    schema = StructType([documents.schema[c] for c in own] + [StructField("part", IntegerType())])
    schema = schema.add("part_start", LongType()).add("n_tokens", LongType()).add("ids", ArrayType(IntegerType()))
    (
        rows.mapInArrow(_encode(definition, end_id), schema)
        .write.option("compression", "zstd")
        .option("parquet.writer.version", "PARQUET_2_0")
        .option("parquet.enable.dictionary#ids.list.element", dictionary)
        .option("parquet.block.size", row_group_bytes)
        .option("parquet.page.row.count.limit", page_rows)
        .parquet(folder)
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The written rows with ``start``, the number of ids of all documents before each one."""
    rows = spark.read.parquet(folder)
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")  # one row for each written file
    starts = totals.select(F.col("part").alias("own_part"), before.alias("before"))
    joined = rows.join(F.broadcast(starts), F.col("part") == F.col("own_part"))
    return joined.withColumn("start", F.col("before") + F.col("part_start")).drop("own_part", "before")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(batch.num_columns - 1)
        values, offsets = ids.values.to_numpy().astype("<u4", copy=False), ids.offsets.to_numpy()
        sums = [zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(np.diff(offsets).astype(np.int64)), pa.array(sums, pa.int64())],
            names=[*batch.schema.names[:-1], "n_tokens", "ids_crc32"],
        )


def token_checksums(tokens: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, start, n_tokens`` and the CRC-32 of each document's ids as unsigned 32-bit integers."""
    schema = StructType([tokens.schema[doc_id], tokens.schema["start"]])
    schema = schema.add("n_tokens", LongType()).add("ids_crc32", LongType())
    return tokens.select(doc_id, "start", "ids").mapInArrow(_checksums, schema)
