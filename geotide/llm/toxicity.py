"""Scores texts for insults with a string-kernel support vector machine.

Two words are alike if they share subsequences of four letters; each letter skipped in
between makes a shared subsequence count less. Words with gaps, inserted characters or
other endings thus stay close to the insult behind them. The machine is trained on the
words of labelled texts: the most toxic word of a toxic text is its example, the most toxic
word of a clean text is a counter-example (multiple-instance learning). Kernel values are
taken with a set of landmark words only (Nystroem's method), which also lets the trained
machine be written as one weight per subsequence. A text scores as its worst word does.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

LETTERS = 32
ORDER = 4
#: Letters that a subsequence may skip, and what each one leaves of its weight.
GAPS = 2
DECAY = 0.5
#: Characters of a word that are compared at once; longer words are read in overlapping parts.
WIDTH = 24
LANDMARKS = 256
#: Labelled texts that the machine is trained on, at most; more are sampled by a hash of their id.
TRAINING_TEXTS = 8000
#: Texts of each class that every subsequence is taken to have occurred in before any is read.
PRIOR = 10.0
_KNOWN_WORDS = 500_000
#: Parts of words that are compared with the machine at a time.
_CHUNK = 20_000
#: Digits and signs that stand in for letters.
_STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
_NOISE = re.compile(r"[^\w@$]+|_+")
_SPELLED = re.compile(r"(?<![^\s])(?:\w[ .\-*]){3,}\w(?![^\s.,!?])")
_OFFSETS = [(0, *rest) for rest in combinations(range(1, ORDER + GAPS), ORDER - 1)]


@lru_cache(maxsize=1)
def _codes() -> np.ndarray:
    """A letter code for each character: 1-26 for Latin letters without accents, 27 for a word's ends, more for others."""
    codes = np.zeros(0x110000, np.int64)
    for c in range(1, 0x3000):
        plain = _STAND_INS.get(chr(c)) or unicodedata.normalize("NFKD", chr(c))[0].lower()
        codes[c] = ord(plain) - 96 if "a" <= plain <= "z" else ord(plain) if plain.isalnum() else 0
    codes[0x3000:] = np.arange(0x3000, 0x110000)
    codes[ord("^")] = 27
    return codes


def words_of(text: str) -> set[str]:
    """Distinct lower-case tokens of a text, with letters that are spelled out one by one joined."""
    words = set(text.lower().split())
    words.update(_NOISE.sub("", m[0].lower()) for m in _SPELLED.finditer(text))
    return words


def _parts(word: str) -> list[str]:
    word = f"^{_NOISE.sub('', word)}^"
    if len(word) <= WIDTH:
        return [word]
    return [word[i : i + WIDTH] for i in range(0, len(word) - WIDTH // 2, WIDTH // 2)]


def _hashed(letters: np.ndarray) -> np.ndarray:
    """A number for each row of letters, with a digit of 28 or more, which Latin letters never give."""
    mixed = np.zeros(len(letters), np.uint64)
    for x in letters.T.astype(np.uint64):
        mixed = (mixed ^ x) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    mixed = (mixed >> np.uint64(8)).astype(np.int64)
    return mixed % LETTERS**ORDER | 28 << 5 * ((mixed >> 40) % ORDER)


def subsequences(parts: list[str]) -> Iterator[tuple[np.ndarray, float]]:
    """For each place and gap pattern, the number of every part's subsequence (0: none) and its weight."""
    codes = _codes()[np.array(parts, f"U{WIDTH}").view(np.uint32).reshape(len(parts), WIDTH)]
    other = np.flatnonzero((codes > 27).any(axis=1))
    other_codes = codes[other]
    longest = max(map(len, parts), default=0)
    for offsets in _OFFSETS:
        for start in range(longest - offsets[-1]):
            letters = [codes[:, start + o] for o in offsets]
            number = letters[0]
            for x in letters[1:]:
                number = number * LETTERS + x
            if len(other):
                own = other_codes[:, [start + o for o in offsets]]
                number[other] = np.where((own > 27).any(axis=1), _hashed(own), number[other])
            yield np.where(letters[-1] > 0, number, 0), DECAY ** (offsets[-1] - ORDER + 1)


def part_scores(parts: list[str], table: np.ndarray) -> np.ndarray:
    """Sum of the subsequences' weights in ``table`` for each part, over the norm of the part."""
    total, norm = np.zeros(len(parts)), np.full(len(parts), 1e-9)
    for number, weight in subsequences(parts):
        total += weight * table[number]
        norm += weight * weight * (number > 0)
    return total / np.sqrt(norm)


def word_scores(words: list[str], table: np.ndarray) -> np.ndarray:
    """The highest score among each word's parts."""
    parts = [_parts(w) for w in words]
    flat = [p for own in parts for p in own]
    scores = np.concatenate([part_scores(flat[i : i + _CHUNK], table) for i in range(0, len(flat), _CHUNK)]) if flat else np.empty(0)
    begins = np.cumsum([0, *map(len, parts)])[:-1]
    return np.maximum.reduceat(scores, begins) if len(words) else scores


@dataclass(frozen=True)
class Machine:
    """One weight per subsequence, and how a text's highest word score becomes a probability."""

    table: np.ndarray
    slope: float
    shift: float

    def probability(self, highest: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * highest + self.shift, -30, 30))))


def _separate(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss; both classes count alike."""
    weight = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())) * len(y)
    w = np.zeros(x.shape[1])
    for _ in range(20):
        active = y * (x @ w) < 1
        xa = x[active] * weight[active, None]
        new = np.linalg.solve(penalty * np.eye(len(w)) + xa.T @ x[active], xa.T @ y[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _features(parts: list[str], landmarks: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Kernel values of parts with the landmarks."""
    total, norm = np.zeros((len(parts), landmarks.shape[1]), np.float32), np.full(len(parts), 1e-9)
    for number, weight in subsequences(parts):
        total += weight * landmarks[column[number]]
        norm += weight * weight * (number > 0)
    return total / np.sqrt(norm)[:, None]


def train(texts: list[tuple[int, list[str]]], rounds: int = 4) -> Machine:
    """Trains on pairs of a label (1: toxic) and the distinct words of a text."""
    parts = [sorted({p for w in words for p in _parts(w)}) for _, words in texts]
    return _train(np.array([label for label, _ in texts], int), pa.array(parts, pa.list_(pa.string())), rounds)


def _part_scores(vocabulary: list[str], table: np.ndarray) -> np.ndarray:
    return np.concatenate([part_scores(vocabulary[i : i + _CHUNK], table) for i in range(0, len(vocabulary), _CHUNK)])


def _train(labels: np.ndarray, texts: pa.ListArray, rounds: int = 4) -> Machine:
    """Trains on labels and the distinct parts of each text's words; only distinct ones become Python strings."""
    empty = Machine(np.zeros(LETTERS**ORDER, np.float32), 1.0, -3.0)
    if not 0 < labels.sum() < len(labels):
        return empty
    parts = texts.flatten().dictionary_encode()
    order = pc.array_sort_indices(parts.dictionary).to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    offsets = texts.offsets.to_numpy()
    bags = np.split(place[parts.indices.to_numpy()], offsets[1:-1] - offsets[0])
    vocabulary = parts.dictionary.take(pa.array(order)).to_pylist()
    if not vocabulary:
        return empty

    # How much more often words and their subsequences occur in toxic texts than in clean ones.
    toxic, clean = np.zeros(len(vocabulary)), np.zeros(len(vocabulary))
    for label, bag in zip(labels, bags, strict=True):
        (toxic if label else clean)[bag] += 1
    share = labels.mean()
    for_, against_ = np.full(LETTERS**ORDER, PRIOR), np.full(LETTERS**ORDER, PRIOR)
    for i in range(0, len(vocabulary), _CHUNK):
        for number, weight in subsequences(vocabulary[i : i + _CHUNK]):
            np.add.at(for_, number, weight * toxic[i : i + _CHUNK] / share)
            np.add.at(against_, number, weight * clean[i : i + _CHUNK] / (1 - share))
    table = np.log(for_ / against_).astype(np.float32)
    table[0] = 0
    scores = _part_scores(vocabulary, table)

    rng = np.random.default_rng(0)
    chosen = np.concatenate([np.argsort(-scores)[: LANDMARKS // 2], rng.permutation(len(vocabulary))[: LANDMARKS // 2]])
    marks = [vocabulary[i] for i in np.unique(chosen)]
    column, dense = np.zeros(LETTERS**ORDER, np.int32), [np.zeros(len(marks), np.float32)]
    norm = np.full(len(marks), 1e-9)
    for number, weight in subsequences(marks):
        norm += weight * weight * (number > 0)
    for number, weight in subsequences(marks):
        for i in np.flatnonzero(number):
            if not column[number[i]]:
                column[number[i]] = len(dense)
                dense.append(np.zeros(len(marks), np.float32))
            dense[column[number[i]]][i] += weight / np.sqrt(norm[i])
    landmarks = np.stack(dense)
    values, vectors = np.linalg.eigh(_features(marks, landmarks, column).astype(float))
    good = values > 1e-3
    project = vectors[:, good] / np.sqrt(values[good])

    worst = lambda s: np.array([bag[np.argmax(s[bag])] if len(bag) else -1 for bag in bags])
    against: set[int] = set(rng.permutation(np.flatnonzero(clean > 0))[:4000].tolist())
    for _ in range(rounds):
        examples = worst(scores)
        against |= set(examples[(labels == 0) & (examples >= 0)].tolist())
        positive = np.array([i for i in examples[labels == 1] if i >= 0 and clean[i] <= share * (clean[i] + toxic[i])], int)
        if not len(positive):
            return empty
        used = np.concatenate([positive, np.array(sorted(against), int)])
        x = _features([vocabulary[i] for i in used], landmarks, column) @ project
        y = np.append(np.ones(len(positive)), -np.ones(len(against)))
        w = _separate(np.column_stack([x, np.ones(len(x))]), y)
        table = (landmarks @ (project @ w[:-1]))[column].astype(np.float32)
        scores = _part_scores(vocabulary, table) + w[-1]
    highest = np.array([scores[bag].max() if len(bag) else w[-1] - 1 for bag in bags])
    goal = np.where(labels > 0, 0.98, 0.02)
    slope, shift, z = 4.0, 0.0, np.column_stack([highest, np.ones(len(highest))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * highest + shift, -30, 30)))
        step = np.linalg.solve(z.T @ (z * (p * (1 - p))[:, None]) + np.eye(2), z.T @ (goal - p) - np.array([slope - 4, shift]))
        slope, shift = slope + np.clip(step[0], -1, 1), shift + np.clip(step[1], -1, 1)
    return Machine(table, float(slope), float(shift + slope * w[-1]))


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [sorted({p for w in words_of(x.as_py() or "") for p in _parts(w)}) for x in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(parts, pa.list_(pa.string()))], names=["label", "parts"])


def train_on(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic") -> Machine:
    """Trains on the labelled documents, or ``TRAINING_TEXTS`` of them if there are more.

    Rows without a label are left out; a document with several labels is used with each.
    """
    known = labels.where(F.col(label).isNotNull()).select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_label"))
    known = known.orderBy(F.xxhash64("_id"), "_id").limit(TRAINING_TEXTS)
    rows = documents.select(doc_id, text).join(known, F.col(doc_id) == F.col("_id")).select("_label", text)
    table = rows.mapInArrow(_split, "label int, parts array<string>").toArrow().combine_chunks()
    if not len(table):
        return train([])
    return _train(table["label"].chunk(0).to_numpy().astype(int), table["parts"].chunk(0))


def _score(machine):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, known = machine.value, {}
        for batch in batches:
            out = []
            for begin in range(0, len(batch), 200):
                bags = [words_of(x.as_py() or "") for x in batch.column(1)[begin : begin + 200]]
                new = list(set().union(*bags).difference(known))
                known.update(zip(new, word_scores(new, own.table).tolist(), strict=True))
                out += [own.probability(max(map(known.__getitem__, bag), default=-1.0)) for bag in bags]
                if len(known) > _KNOWN_WORDS:
                    for word in new:
                        del known[word]
            yield pa.RecordBatch.from_arrays([batch.column(0), *batch.columns[2:], pa.array(out, pa.float64())], names=[batch.schema.names[0], *batch.schema.names[2:], "score"])

    return run


def score_toxicity(documents: DataFrame, machine: Machine, doc_id: str = "doc_id", text: str = "text", carry: bool = False) -> DataFrame:
    """Per document ``doc_id`` and ``score``, from 0 to 1, over the whole text.

    With ``carry``, ``row`` holds all the document's columns. Null and empty texts score as
    texts without any insult. Repeated rows are scored each.
    """
    columns, result = [F.col(doc_id), F.col(text)], StructType([documents.schema[doc_id]])
    if carry:
        columns.append(F.struct(*(documents[c] for c in documents.columns)).alias("row"))
        result = result.add("row", documents.schema)
    shared = documents.sparkSession.sparkContext.broadcast(machine)
    return documents.select(*columns).mapInArrow(_score(shared), result.add("score", DoubleType()))
