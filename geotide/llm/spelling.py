"""Groups spelling variants: words that differ by one letter follow the most frequent one among them.

Words are arranged in a trie by how often they hold each group of letters. One letter more,
less or different changes these counts by one surplus and one deficit at most, so a search
goes down only branches within that budget, and the words at the leaves are compared in
full. Spark deals the words into cells by three coarse counts; a word searches its own cell
and half of the neighbouring ones, as the others find it. All words of a cell are equally
long. Cells that hold very many words are split.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotide.session import new_run_dir

#: Runs of Latin letters, also those with accents, of at least the given length.
LETTER_RUN = "[A-Za-zÀ-ÿ]{%d,}"
LEAST_LETTERS = 7
LEAST_COUNT = 2
#: How many times as frequent as a variant its form is, at least.
DOMINANCE = 10
#: Letters whose counts make the first two coarse groups; all others are the third.
_COARSE = ("aeiou", "bcdlmnp")
#: Code points are grouped by their remainder, which keeps the most frequent letters apart.
GROUPS = 16
#: Words of a cell that one trie holds; larger cells are split.
CELL_WORDS = 100_000
#: Branches that are followed at a time.
_FRONTIER = 200_000
#: How the coarse counts of the cells that a word searches differ from its own.
_VISITED = [(0, 0, 0), (1, 0, 0), (0, 1, 0), (0, 0, 1), (1, -1, 0), (1, 0, -1), (0, 1, -1)]


def document_words(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", letters: int = LEAST_LETTERS) -> DataFrame:
    """``doc_id, word`` for each run of ``letters`` or more Latin letters in the whole texts, with A-Z in lower case."""
    runs = F.regexp_extract_all(text, F.lit(LETTER_RUN % letters), F.lit(0))
    found = documents.select(F.col(doc_id).alias("doc_id"), F.explode(runs).alias("word"))
    return found.withColumn("word", F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def _letters(words: pa.Array, length: int) -> np.ndarray:
    """Code points of equally long words, one row for each, in the smallest type that holds them."""
    letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32).reshape(len(words), length)
    return letters.astype(np.uint8) if letters.max(initial=0) < 256 else letters


def _counts(letters: np.ndarray) -> np.ndarray:
    cells = np.arange(len(letters))[:, None] * GROUPS + letters % GROUPS
    return np.bincount(cells.ravel(), minlength=len(letters) * GROUPS).reshape(-1, GROUPS)


def _one_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words in the same rows of ``a`` and ``b`` differ by exactly one letter."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    long, short = (a, b) if a.shape[1] > b.shape[1] else (b, a)
    n = short.shape[1]
    before = np.cumprod(long[:, :n] == short, axis=1, dtype=np.uint8).sum(axis=1)
    after = np.cumprod((long[:, 1:] == short)[:, ::-1], axis=1, dtype=np.uint8).sum(axis=1)
    return before + after >= n


class Bags:
    """Equally long words, those with equal letter-group counts next to each other."""

    def __init__(self, words: pa.Array, length: int) -> None:
        letters = _letters(words, length)
        counts = _counts(letters)
        self.order = np.lexsort(counts.T[::-1])
        self.letters, counts = letters[self.order], counts[self.order]
        new = np.append(True, (counts[1:] != counts[:-1]).any(axis=1))
        self.counts = counts[new]
        self.bounds = np.append(np.flatnonzero(new), len(words))


class Trie:
    """The distinct counts of equally long words, one level for each letter group."""

    def __init__(self, words: pa.Array, length: int) -> None:
        self.words, self.base, self.levels = Bags(words, length), length + 2, []
        node = np.zeros(len(self.words.counts), np.int64)
        for group in range(GROUPS):
            keys = node * self.base + self.words.counts[:, group]
            first = np.append(True, keys[1:] != keys[:-1])
            self.levels.append(keys[first])
            node = np.cumsum(first) - 1

    def _leaves(self, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a row of ``counts`` and a leaf that one letter more, less or different can lead to."""
        every = np.arange(len(counts))
        stack = [(0, every, np.zeros(len(every), np.int64), np.zeros((2, len(every)), bool))]
        while stack:
            level, asked, node, spent = stack.pop()
            if len(asked) > _FRONTIER:
                half = len(asked) // 2
                stack += [(level, asked[half:], node[half:], spent[:, half:]), (level, asked[:half], node[:half], spent[:, :half])]
                continue
            if level == GROUPS:
                yield asked, node
                continue
            keys, parts = self.levels[level], []
            for step in (0, 1, -1):
                # The trie's word has this many more letters of the group; each sign is paid for once.
                wanted = counts[asked, level] + step
                can = (wanted >= 0) & (wanted < self.base)
                at = np.flatnonzero(can & ~spent[int(step < 0)] if step else can)
                key = node[at] * self.base + wanted[at]
                child = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
                found = keys[child] == key
                at = at[found]
                paid = spent[:, at]
                if step:
                    paid[int(step < 0)] = True
                parts.append((asked[at], child[found], paid))
            rows, nodes, paid = zip(*parts, strict=True)
            if sum(map(len, rows)):
                stack.append((level + 1, np.concatenate(rows), np.concatenate(nodes), np.concatenate(paid, axis=1)))

    def search(self, asked: Bags) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Numbers of the asked words and of the trie's words that are one letter apart."""
        for bag, leaf in self._leaves(asked.counts):
            rows, words = np.diff(asked.bounds)[bag], np.diff(self.words.bounds)[leaf]
            ends = np.cumsum(rows * words)
            for begin in range(0, int(ends[-1]) if len(ends) else 0, _FRONTIER):
                pair = np.arange(begin, min(begin + _FRONTIER, ends[-1]))
                of = np.searchsorted(ends, pair, "right")
                within = pair - (ends - rows * words)[of]
                row = asked.bounds[bag[of]] + within // words[of]
                word = self.words.bounds[leaf[of]] + within % words[of]
                near = _one_apart(asked.letters[row], self.words.letters[word])
                yield asked.order[row[near]], self.words.order[word[near]]


def _find_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Builds a trie of each cell's own words, which come first, and searches it for the words that follow."""
    cell, held, trie, words, counts, size = None, [], None, None, None, 0
    for batch in batches:
        keys = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(5)])
        length = pc.utf8_length(batch.column(5)).to_numpy(zero_copy_only=False)
        changes = np.any(keys[1:] != keys[:-1], axis=1) | (length[1:] != length[:-1])
        bounds = [0, *(np.flatnonzero(changes) + 1).tolist(), len(keys)] if len(keys) else [0]
        for begin, stop in zip(bounds[:-1], bounds[1:], strict=True):
            *own, asks = keys[begin].tolist()
            part = batch.slice(begin, stop - begin)
            if own != cell:
                cell, held, trie, size = own, [], None, sum(own[:3])
            if not asks:
                held.append(part)
                continue
            if not held:
                continue
            if trie is None:
                table = pa.Table.from_batches(held)
                words, counts = table.column(5).combine_chunks(), table.column(6).combine_chunks()
                trie = Trie(words, size)
            _, _, _, _, _, asked, asked_counts, home = part.columns
            for row, word in trie.search(Bags(asked, int(length[begin]))):
                a, b = asked.take(row), words.take(word)
                found = pa.RecordBatch.from_arrays([a, asked_counts.take(row), b, counts.take(word)], names=["a", "a_n", "b", "b_n"])
                # Words of one cell find each other twice.
                yield found.filter(pc.or_(pc.invert(home.take(row)), pc.less(a, b)))


def near_pairs(words: DataFrame, cell_words: int = CELL_WORDS) -> DataFrame:
    """All pairs of distinct words ``a`` and ``b`` that differ by exactly one letter, once each, with their ``n``."""
    coarse = [F.length("word") - F.length(F.translate("word", letters, "")) for letters in _COARSE]
    rest = F.length("word") - coarse[0] - coarse[1]
    cells = words.select(coarse[0].alias("x"), coarse[1].alias("y"), rest.alias("z"), "word", "n")
    # At most one row for every ``cell_words`` words.
    large = cells.groupBy("x", "y", "z").count().where(F.col("count") > cell_words)
    large = F.broadcast(large.select("x", "y", "z", F.ceil(F.col("count") / cell_words).cast("int").alias("parts")))

    own = cells.join(large, ["x", "y", "z"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = own.withColumn("part", F.pmod(F.hash("word"), "parts")).select("x", "y", "z", "part", F.lit(0).alias("asks"), "word", "n", F.lit(True).alias("home"))
    visits = [F.struct(*((F.col(c) + d).alias(c) for c, d in zip("xyz", step, strict=True)), F.lit(not any(step)).alias("home")) for step in _VISITED]
    asking = cells.select("word", "n", F.explode(F.array(*visits)).alias("cell")).select("word", "n", "cell.*")
    asking = asking.where("x >= 0 and y >= 0 and z >= 0").join(large, ["x", "y", "z"], "left")
    asking = asking.withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
    asking = asking.select("x", "y", "z", "part", F.lit(1).alias("asks"), "word", "n", "home")
    dealt = own.unionByName(asking).repartition("x", "y", "z", "part")
    ordered = dealt.sortWithinPartitions("x", "y", "z", "part", "asks", F.length("word"))
    return ordered.mapInArrow(_find_pairs, "a string, a_n long, b string, b_n long")


def _roots(forms: DataFrame, most: int, dominance: int, folder: str) -> DataFrame:
    """``variant, root`` for words with a form; each step is at least ``dominance`` times as frequent as the last."""
    steps = max(1, math.floor(math.log(max(most, 2), dominance) + 1e-9))
    reached = forms.select(F.col("word").alias("variant"), F.col("form").alias("root"))
    for i in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        further = reached.select(F.col("variant").alias("via"), F.col("root").alias("beyond"))
        reached = reached.join(further, F.col("root") == F.col("via"), "left").select("variant", F.coalesce("beyond", "root").alias("root"))
        reached.write.parquet(f"{folder}/roots-{i}")
        reached = forms.sparkSession.read.parquet(f"{folder}/roots-{i}")
    return reached


def spelling_variants(
    occurrences: DataFrame, word: str = "word", letters: int = LEAST_LETTERS, count: int = LEAST_COUNT, dominance: int = DOMINANCE
) -> DataFrame:
    """Groups the words of a table that has one row for each time a word occurs.

    Takes words of at least ``letters`` letters that occur ``count`` times or more. Two are near
    if they differ by exactly one inserted, deleted or replaced letter. Returns for each ``word``
    its occurrences ``n``; ``form``, the most frequent word near it (of several, the first in
    the order of code points), if that occurs at least ``dominance`` times as often, and its
    ``form_n``; ``root``, the end of the chain of forms, or the word itself; and ``n_near``, the number
    of words near it. Null words are left out.
    """
    if dominance < 2:
        raise ValueError("a form must be at least twice as frequent as its variants")
    spark = occurrences.sparkSession
    folder = new_run_dir(spark, "spelling")
    counted = occurrences.where(F.length(word) >= letters).groupBy(F.col(word).alias("word")).agg(F.count("*").alias("n"))
    counted.where(F.col("n") >= count).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")

    pairs = near_pairs(words)
    sides = [F.struct(F.col(x).alias("word"), F.col(y).alias("near"), F.col(f"{y}_n").alias("near_n")) for x, y in ("ab", "ba")]
    links = pairs.select(F.explode(F.array(*sides)).alias("link")).select("link.*")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = links.groupBy(F.col("word").alias("of")).agg(F.count("*").alias("n_near"), best.alias("best"))
    formed = F.col("best.less") * -1 >= dominance * F.col("n")
    joined = words.join(near, F.col("word") == F.col("of"), "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(formed, F.col("best.near")).alias("form"),
        F.when(formed, -F.col("best.less")).alias("form_n"),
    )
    joined.write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    most = words.agg(F.max("n")).first()[0] or 0
    roots = _roots(forms.where("form is not null"), most, dominance, folder)
    done = forms.join(roots, F.col("word") == F.col("variant"), "left")
    return done.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
