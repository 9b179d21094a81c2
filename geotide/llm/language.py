"""Identifies languages by unigrams of subword pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A word's
probability is the sum over all ways to cut it into pieces, found by a forward pass, so
no single segmentation has to be right. The probabilities are learned by expectation
maximisation from the word counts of all training texts.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from geotide.session import new_run_dir

#: Bytes of a word that are segmented together; longer words are read in parts.
WIDTH = 32
ROUNDS = 2
#: Share of a language's probability that is spread evenly over all pieces.
SMOOTHING = 0.01
UNDETERMINED = "und"
#: Byte classes: a to z, every byte beyond ASCII, and one that stands for none.
_CLASSES = 155
#: Texts are taken in runs of about this many bytes, which bounds a task's memory.
_RUN_BYTES = 16_000_000
#: Numbers held for each byte of a word while words of one length are scored together.
_BLOCK = 80_000
#: Counted words that are segmented together in training.
_TOGETHER = 200_000


def read_pieces(path: str) -> list[bytes]:
    """The distinct pieces of letters in a rank file (base64 token and rank on each line), in lower case."""
    pieces = {bytes([b]) for b in [*range(97, 123), *range(128, 256)]}
    with open(path, encoding="ascii") as file:
        for line in file:
            token = base64.b64decode(line.split()[0]).strip(b" ").lower()
            if token and all(b >= 128 or 97 <= b <= 122 for b in token):
                pieces.add(token)
    return sorted(pieces)


@lru_cache(maxsize=1)
def _tree(pieces: tuple[bytes, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Prefix tree: the child of each node by byte class, and the piece (from 1) that ends at a node."""
    lengths = np.array([len(p) for p in pieces])
    node, size, edges = np.zeros(len(pieces), np.int64), 1, []
    for depth in range(min(WIDTH, lengths.max(initial=0))):
        longer = np.flatnonzero(lengths > depth)
        codes = _codes(np.array([pieces[i][depth] for i in longer]))
        edge, place = np.unique(node[longer] * _CLASSES + codes, return_inverse=True)
        node[longer] = size + place
        size += len(edge)
        edges.append(edge)
    children, ends = np.zeros((size, _CLASSES), np.int32), np.zeros(size, np.int32)
    if edges:
        children.ravel()[np.concatenate(edges)] = np.arange(1, size)
    short = np.flatnonzero(lengths <= WIDTH)
    ends[node[short]] = short + 1
    return children, ends


def _codes(data: np.ndarray) -> np.ndarray:
    """Byte classes of the bytes of lower-case letters."""
    return np.where(data < 128, data.astype(np.int32) - 96, data.astype(np.int32) - 101)


def _matches(codes: np.ndarray, tree: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each start and end, the words that have a piece covering exactly these bytes, and that piece."""
    children, ends = tree
    for start in range(codes.shape[1]):
        word, node = np.arange(len(codes)), children[0][codes[:, start]]
        for end in range(start + 1, codes.shape[1] + 1):
            piece = ends[node]
            found = np.flatnonzero(piece)
            if len(found):
                yield start, end, word[found], piece[found]
            if end == codes.shape[1]:
                break
            node = children[node, codes[word, end]]
            alive = np.flatnonzero(node)
            if not len(alive):
                break
            word, node = word[alive], node[alive]


def _by_length(words: pa.Array, block: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Parts of words in blocks of equal length: places of their words, and their byte classes."""
    if not len(words):
        return
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    parts = -(-np.diff(offsets) // WIDTH)
    word = np.repeat(np.arange(len(words)), parts)
    start = offsets[word] + WIDTH * (np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts))
    length = np.minimum(WIDTH, offsets[word + 1] - start)
    order = np.argsort(length, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(length[order])) + 1):
        for at in range(0, len(same), block):
            some = same[at : at + block]
            yield word[some], _codes(data[start[some, None] + np.arange(length[some[0]])])


def word_scores(words: pa.Array, tree: tuple[np.ndarray, np.ndarray], chances: np.ndarray) -> np.ndarray:
    """Log-probability of each word in each language; ``chances`` has a row for each piece, row 0 is zero."""
    out = np.zeros((len(words), chances.shape[1]))
    for places, codes in _by_length(words, _BLOCK // max(1, chances.shape[1]) + 1):
        sums = np.zeros((codes.shape[1] + 1, len(codes), chances.shape[1]))
        sums[0] = 1
        for start, end, word, piece in _matches(codes, tree):
            sums[end, word] += sums[start, word] * chances[piece]
        np.add.at(out, places, np.log(np.maximum(sums[-1], 1e-300)))
    return out


def expected_pieces(words: pa.Array, language: np.ndarray, counts: np.ndarray, tree, chances: np.ndarray) -> np.ndarray:
    """How often each piece is expected in each language, over all segmentations of counted words."""
    total, flat = np.zeros(chances.size), chances.ravel()
    for places, codes in _by_length(words, _BLOCK):
        own = language[places]
        matches = [(s, e, w, p * len(chances[0]) + own[w]) for s, e, w, p in _matches(codes, tree)]
        ahead, behind = np.zeros((2, codes.shape[1] + 1, len(codes)))
        ahead[0] = behind[-1] = 1
        for start, end, word, at in matches:
            ahead[end, word] += ahead[start, word] * flat[at]
        for start, end, word, at in reversed(matches):
            behind[start, word] += behind[end, word] * flat[at]
        scale = counts[places] / np.maximum(ahead[-1], 1e-300)
        weights = [ahead[s, w] * flat[at] * behind[e, w] * scale[w] for s, e, w, at in matches]
        if matches:
            total += np.bincount(np.concatenate([m[3] for m in matches]), np.concatenate(weights), chances.size)
    total = total.reshape(chances.shape)
    total[0] = 0
    return total


@dataclass(frozen=True)
class Model:
    """The languages, the vocabulary, and each piece's chance in each language."""

    languages: list[str]
    pieces: tuple[bytes, ...]
    chances: np.ndarray


def _runs(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """The texts in runs of bounded size, each with the place of its first text; a longer text is a run of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    firsts = np.flatnonzero(np.diff(ends // _RUN_BYTES, prepend=-1))
    for first, end in zip(firsts, [*firsts[1:], len(texts)], strict=True):
        yield int(first), texts.slice(first, end - first)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """What stands between white space, in lower case: tokens in each text (one at least), their places, distinct tokens."""
    lists = pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    coded = lists.flatten().dictionary_encode()
    return pc.list_value_length(lists).to_numpy(), coded.indices.to_numpy(), coded.dictionary


def _words(tokens: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The runs of letters in tokens, each with the place of its token."""
    lists = pc.split_pattern_regex(tokens, r"[^\pL]+")
    words = lists.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    return pc.list_parent_indices(lists).filter(filled).to_numpy(), words.filter(filled)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts each language's words; tokens are counted first, so that each distinct one is taken apart once."""
    for batch in batches:
        for first, texts in _runs(batch.column(1)):
            langs = batch.column(0).slice(first, len(texts)).dictionary_encode()
            sizes, places, tokens = _tokens(texts)
            owner, words = _words(tokens)
            for lang, name in enumerate(langs.dictionary):
                own = np.repeat(langs.indices.to_numpy() == lang, sizes)
                counts = np.bincount(places[own], minlength=len(tokens))[owner]
                found = pa.array(counts > 0)
                columns = [pa.repeat(name, found.true_count), words.filter(found), pa.array(counts).filter(found)]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "word", "n"])


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches joined to tables of about ``_TOGETHER`` rows, so that each word length has many words."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= _TOGETHER:
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _expect(shared, languages: dict[str, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, chances = shared.value
        total = np.zeros(chances.size)
        for table in _gathered(batches):
            lang = table.column(0).combine_chunks().dictionary_encode()
            own = np.array([languages[x] for x in lang.dictionary.to_pylist()], int)[lang.indices.to_numpy()]
            words = table.column(1).combine_chunks()
            total += expected_pieces(words, own, table.column(2).to_numpy(), _tree(pieces), chances).ravel()
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["at", "n"])

    return run


def train_on(documents: DataFrame, pieces: list[bytes], text: str = "text", lang: str = "lang") -> Model:
    """Learns each language's piece probabilities from all texts with a language.

    Words are counted once on the cluster; each round then reads the counts only. What
    comes back to the driver is one number for each piece and language.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "language")
    rows = documents.where(F.col(lang).isNotNull()).select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))
    counted = rows.mapInArrow(_count_words, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    counted.write.parquet(folder)
    words = spark.read.parquet(folder)
    languages = sorted(r[0] for r in words.select("lang").distinct().collect())
    chances = np.full((len(pieces) + 1, len(languages)), 1 / max(1, len(pieces)))
    chances[0] = 0
    places = {x: i for i, x in enumerate(languages)}
    for _ in range(ROUNDS if languages else 0):
        shared = spark.sparkContext.broadcast((tuple(pieces), chances))
        sums = words.mapInArrow(_expect(shared, places), "at bigint, n double").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
        counts = np.zeros(chances.size)
        counts[sums["at"]] = sums["n"]
        counts = counts.reshape(chances.shape)
        chances = (1 - SMOOTHING) * counts / counts.sum(axis=0) + SMOOTHING / len(pieces)
        chances[0] = 0
    return Model(languages, tuple(pieces), chances)


def text_scores(texts: pa.Array, model: Model) -> np.ndarray:
    """Log-probability of each text in each language; zero where there is no letter."""
    sizes, places, tokens = _tokens(texts)
    owner, found = _words(tokens)
    words = found.dictionary_encode()
    scores = word_scores(words.dictionary, _tree(model.pieces), model.chances)[words.indices.to_numpy()]
    starts = np.cumsum(sizes) - sizes
    sums = [np.add.reduceat(np.bincount(owner, own, len(tokens))[places], starts) for own in scores.T]
    return np.array(sums).reshape(len(model.languages), len(texts)).T


def _identify(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            for first, texts in _runs(batch.column(1)):
                # A last column stands for no language: it wins only where no text has a letter.
                scores = text_scores(texts, model)
                known = scores.any(axis=1)
                scores = np.column_stack([scores, np.where(known, -np.inf, 1)])
                best = scores.argmax(axis=1)
                share = known / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
                ids = batch.column(0).slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([ids, pa.array(names[best], pa.string()), pa.array(share)], names=[batch.schema.names[0], "lang_pred", "score"])

    return run


def identify(documents: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document ``doc_id``, ``lang_pred`` and ``score``, the language's share of the probability.

    The whole text counts. Null texts and texts without letters are ``und`` with score 0,
    as is every text if no language was learned. Repeated rows are judged each.
    """
    result = StructType([documents.schema[doc_id]]).add("lang_pred", StringType()).add("score", DoubleType())
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return documents.select(doc_id, text).mapInArrow(_identify(shared), result)
