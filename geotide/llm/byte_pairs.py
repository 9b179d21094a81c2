"""Byte-level byte-pair encoding of texts and back, with DuckDB queries inside each task.

Spark cuts texts into words; a task turns each distinct word into rows of one token for
every byte. A recursive query joins neighbouring tokens with the table of merges and
contracts each word's leftmost pair of least rank until no pair is left to merge. Words that
are tokens themselves are taken as they are. Decoding joins ids with the vocabulary and
puts the pieces together in their order.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

#: How texts are cut into words: contractions, letters, digits and signs, each with the blank before, and white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bytes of the words that one query encodes, unless a single word is longer.
_QUERY_BYTES = 250_000
#: Words of more bytes are contracted at all places of a pair at once.
_LONG_WORD = 64
#: Words and tokens that are taken at a time, unless a single text has more.
_SLICE = 500_000
#: Words whose ids a task remembers, at most.
_KNOWN_WORDS = 1_000_000

#: Each word's leftmost pair of least rank becomes one token, once a round; a word's last round holds its ids.
MERGE_SQL = """
WITH RECURSIVE tokens(word, place, id, round) AS (
  SELECT word, place, id, 0 FROM bytes
  UNION ALL
  (WITH pairs AS (
     SELECT word, place, id, round, lag(place) OVER own AS before,
            CASE WHEN lead(word) OVER own = word THEN id::BIGINT << 32 | lead(id) OVER own END AS pair
     FROM tokens WINDOW own AS (ORDER BY place)),
   ranked AS MATERIALIZED (SELECT word, place, id, round, before, merged FROM pairs LEFT JOIN merges USING (pair)),
   least AS (SELECT word, min(merged::BIGINT << 32 | place) AS least FROM ranked WHERE merged IS NOT NULL GROUP BY word)
   SELECT word, place, CASE WHEN place = least & 4294967295 THEN merged ELSE id END, round + 1
   FROM ranked JOIN least USING (word) WHERE before IS DISTINCT FROM least & 4294967295)
)
SELECT word, list(id ORDER BY place) AS ids
FROM tokens JOIN (SELECT word, max(round) AS round FROM tokens GROUP BY word) USING (word, round) GROUP BY word"""
#: The same for long words, whose earlier rounds aren't kept. A round also contracts the pair's later places if its
#: token can't join a pair of lower rank; in a run of overlapping pairs, every second one is taken.
MERGE_LONG_SQL = """
WITH RECURSIVE tokens(word, place, id) USING KEY (place) AS (
  SELECT word, place, id FROM bytes
  UNION ALL
  (WITH pairs AS (
     SELECT word, place, id, row_number() OVER own AS nth, lead(id) OVER own AS next_id
     FROM tokens WHERE id IS NOT NULL WINDOW own AS (PARTITION BY word ORDER BY place)),
   ranked AS MATERIALIZED (
     SELECT word, place, id, nth, merged, steady FROM pairs LEFT JOIN merges ON pair = id::BIGINT << 32 | next_id),
   least AS (SELECT word, min(merged::BIGINT << 32 | place) AS least FROM ranked WHERE merged IS NOT NULL GROUP BY word),
   marked AS (
     SELECT ranked.*, merged IS NOT NULL AND merged = least >> 32 AND (steady OR place = least & 4294967295) AS taken
     FROM ranked JOIN least USING (word)),
   runs AS (
     SELECT *, nth - coalesce(max(CASE WHEN NOT taken THEN nth END) OVER (
       PARTITION BY word ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run FROM marked)
   SELECT word, place, CASE WHEN run % 2 = 0 THEN NULL WHEN taken THEN merged ELSE id END FROM runs)
)
SELECT word, list(id ORDER BY place) AS ids FROM tokens WHERE id IS NOT NULL GROUP BY word"""
#: Every row's pieces in their order.
DECODE_SQL = """
SELECT row, string_agg(piece, '' ORDER BY place) AS text
FROM tokens LEFT JOIN vocabulary USING (id) GROUP BY row ORDER BY row"""


@dataclass(frozen=True)
class Vocabulary:
    """Tokens by rank, and the pairs of tokens that merge into another one."""

    tokens: pa.Table
    merges: pa.Table


def read_vocabulary(path: str) -> Vocabulary:
    """Reads a file of lines with a token in base64 and its rank."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    halves = ((whole[:i], whole[i:], rank) for whole, rank in ranks.items() for i in range(1, len(whole)))
    merges = [(ranks[a], ranks[b], rank) for a, b, rank in halves if a in ranks and b in ranks]
    lowering = {part for a, b, rank in merges for part in (a, b) if rank < part}
    return Vocabulary(
        pa.table({"id": pa.array(ranks.values(), pa.int32()), "token": pa.array(ranks, pa.binary())}),
        pa.table(
            {
                "pair": pa.array([a << 32 | b for a, b, _ in merges], pa.int64()),
                "merged": pa.array([rank for *_, rank in merges], pa.int32()),
                "steady": pa.array([rank not in lowering for *_, rank in merges], pa.bool_()),
            }
        ),
    )


class Encoder:
    """Finds the ids of words, remembering those met before."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.db = duckdb.connect(config={"threads": 1})
        self.tokens = vocabulary.tokens
        self.db.register("all_merges", vocabulary.merges)
        self.db.execute("CREATE TABLE merges AS FROM all_merges")
        ids = dict(zip(self.tokens["token"].to_pylist(), self.tokens["id"].to_pylist(), strict=True))
        self.byte_ids = np.array([ids[bytes([b])] for b in range(256)], np.int32)
        self._forget()

    def _forget(self) -> None:
        self.db.register("all_tokens", self.tokens)
        self.db.execute("CREATE OR REPLACE TABLE known AS SELECT token AS word, [id] AS ids FROM all_tokens")
        self.size = len(self.tokens)

    def _learn(self, words: pa.Array, query: str) -> None:
        """Encodes words that aren't known yet."""
        sizes = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        ends, begin = np.cumsum(sizes), 0
        while begin < len(words):
            done = ends[begin - 1] if begin else 0
            stop = max(begin + 1, int(np.searchsorted(ends, done + _QUERY_BYTES, "right")))
            own = words[begin:stop]
            data = np.frombuffer(b"".join(own.to_pylist()), np.uint8)
            word = np.repeat(np.arange(len(own), dtype=np.int32), sizes[begin:stop])
            self.db.register("bytes", pa.table({"word": word, "place": np.arange(len(data), dtype=np.int32), "id": self.byte_ids[data]}))
            self.db.register("own", pa.table({"word": np.arange(len(own), dtype=np.int32), "spelling": own}))
            self.db.execute(f"INSERT INTO known SELECT spelling, ids FROM ({query}) JOIN own USING (word)")
            begin = stop

    def ids(self, words: pa.Array) -> pa.ListArray:
        """The ids of each of the given distinct words."""
        if self.size > _KNOWN_WORDS:
            self._forget()
        self.db.register("asked", pa.table({"nth": np.arange(len(words)), "word": words}))
        new = self.db.sql("SELECT word FROM asked ANTI JOIN known USING (word)").to_arrow_table()["word"].combine_chunks()
        long = pc.greater(pc.binary_length(new), _LONG_WORD)
        self._learn(new.filter(pc.invert(long)), MERGE_SQL)
        self._learn(new.filter(long), MERGE_LONG_SQL)
        self.size += len(new)
        found = self.db.sql("SELECT ids FROM asked JOIN known USING (word) ORDER BY nth").to_arrow_table()["ids"]
        return found.combine_chunks()


def _slices(lists: pa.ListArray) -> Iterator[tuple[int, int]]:
    """Bounds of runs of rows that hold about ``_SLICE`` elements."""
    offsets, begin = lists.offsets.to_numpy(), 0
    while begin < len(lists):
        stop = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + _SLICE, "right")) - 1)
        yield begin, stop
        begin = stop


def _encode(vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replaces the last column, each text's words, by its ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary.value)
        for batch in batches:
            for begin, stop in _slices(batch.column(batch.num_columns - 1)):
                part = batch.slice(begin, stop - begin)
                texts = part.column(part.num_columns - 1)
                words = texts.flatten().cast(pa.binary()).dictionary_encode()
                ids = encoder.ids(words.dictionary).take(words.indices)
                ends = np.append(0, np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False)))
                offsets = ends[texts.offsets.to_numpy() - texts.offsets[0].as_py()].astype(np.int32)
                found = pa.ListArray.from_arrays(offsets, ids.flatten().cast(pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], found], names=[*part.schema.names[:-1], "ids"])

    return run


def encode_texts(documents: DataFrame, vocabulary: Vocabulary, text: str = "text", split: str = SPLIT) -> DataFrame:
    """Replaces each whole text by ``ids``, its tokens' ids; all other columns stay.

    A null or empty text has no ids. Parts of a text that ``split`` doesn't match are left
    out. Repeated rows are encoded each. A column called ``ids`` is replaced.
    """
    own = [F.col(f"`{c}`") for c in documents.columns if c not in (text, "ids")]
    words = F.regexp_extract_all(F.coalesce(F.col(text).cast("string"), F.lit("")), F.lit(f"(?U){split}"), F.lit(0))
    rows = documents.select(*own, words.alias("ids"))
    schema = StructType([*rows.schema.fields[:-1]]).add("ids", ArrayType(IntegerType()))
    return rows.mapInArrow(_encode(documents.sparkSession.sparkContext.broadcast(vocabulary)), schema)


def _decode(vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the decoded bytes of the last column's ids. Inside the query a byte is the character of its number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        db, tokens = duckdb.connect(config={"threads": 1}), vocabulary.value.tokens
        pieces = [x.decode("latin-1") for x in tokens["token"].to_pylist()]
        db.register("pieces", pa.table({"id": tokens["id"], "piece": pieces}))
        db.execute("CREATE TABLE vocabulary AS FROM pieces")
        for batch in batches:
            for begin, stop in _slices(batch.column(batch.num_columns - 1)):
                part = batch.slice(begin, stop - begin)
                lists = part.column(part.num_columns - 1)
                row = pc.list_parent_indices(lists).cast(pa.int32())
                ids = lists.flatten()
                db.register("tokens", pa.table({"row": row, "place": np.arange(len(ids), dtype=np.int32), "id": ids}))
                texts = [b""] * len(part)
                for i, text in db.sql(DECODE_SQL).fetchall():
                    texts[i] = text.encode("latin-1")
                columns = [*part.columns, pa.array(texts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, "decoded"])

    return run


def decode_ids(tokens: DataFrame, vocabulary: Vocabulary, ids: str = "ids") -> DataFrame:
    """Adds ``decoded``, the bytes that a row's ids stand for; all other columns stay.

    Null and empty lists give no bytes. Ids outside the vocabulary and null ids are left
    out. A column called ``decoded`` is replaced.
    """
    own = [F.col(f"`{c}`") for c in tokens.columns if c not in (ids, "decoded")]
    lists = F.coalesce(F.col(ids), F.array().cast("array<int>")).alias(ids)
    rows = tokens.select(*own, lists)
    schema = StructType([*rows.schema.fields]).add("decoded", BinaryType())
    return rows.mapInArrow(_decode(tokens.sparkSession.sparkContext.broadcast(vocabulary)), schema)


def _digests(vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _decode(vocabulary)(batches):
            doc_id, ids, decoded = batch.columns
            values, offsets = ids.values.to_numpy().astype("<u4", copy=False), ids.offsets.to_numpy()
            sums = [hashlib.sha256(values[a:b]).hexdigest() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            texts = [hashlib.sha256(x.as_buffer()).hexdigest() for x in decoded]
            columns = [doc_id, pa.array(np.diff(offsets).astype(np.int64)), pa.array(sums, pa.string()), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=[batch.schema.names[0], "n_tokens", "ids_sha256", "decoded_sha256"])

    return run


def token_digests(tokens: DataFrame, vocabulary: Vocabulary, doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, n_tokens`` and SHA-256 digests of the ids, as unsigned 32-bit integers, and of the bytes they decode to."""
    schema = StructType([tokens.schema[doc_id]]).add("n_tokens", "long").add("ids_sha256", "string").add("decoded_sha256", "string")
    return tokens.select(doc_id, "ids").mapInArrow(_digests(tokens.sparkSession.sparkContext.broadcast(vocabulary)), schema)
