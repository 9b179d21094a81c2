"""Spelling variants, held against a comparison of all words. All words are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from geotide.llm.spelling import document_words, near_pairs, spelling_variants


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    form, found = {}, {}
    for word, n in counts.items():
        close = sorted((-m, w) for w, m in counts.items() if near(word, w))
        if close and -close[0][0] >= 10 * n:
            form[word] = close[0][1]
        found[word] = len(close)
    result = {}
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        result[word] = (form.get(word), root, n, found[word], counts.get(form.get(word)))
    return result


def vocabulary(size: int, letters: str, seed: int) -> dict[str, int]:
    rng = random.Random(seed)
    words = {"".join(rng.choices(letters, k=rng.randint(7, 9))) for _ in range(size)}
    for word in sorted(words)[: size // 2]:
        i = rng.randrange(len(word))
        words.add(rng.choice([word[:i] + word[i + 1 :], word[:i] + rng.choice(letters) + word[i:], word[:i] + "é" + word[i + 1 :]]))
    return {w: rng.choice([2, 3, 20, 21, 200, 2000]) for w in sorted(words) if len(w) >= 7}


@pytest.mark.parametrize("cell_words", [100_000, 3])
def test_finds_every_pair_once(spark, cell_words):
    counts = vocabulary(500, "abe", 1)
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = Counter(frozenset((r.a, r.b)) for r in near_pairs(words, cell_words).collect())
    names = sorted(counts)
    assert found == Counter(frozenset((a, b)) for i, a in enumerate(names) for b in names[:i] if near(a, b))


def test_equals_comparison_of_all_words(spark):
    counts = vocabulary(300, "aber", 2) | {"x" * 3000: 5, "x" * 3001: 60, "ab漢字かなééé": 2, "ab漢字かなéé": 20, "seventh": 2}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("single-word",), ("short",), ("short",)]
    done = spelling_variants(spark.createDataFrame(rows, "word string").repartition(5))
    assert {r.word: tuple(r[1:]) for r in done.collect()} == expected(counts)


def test_follows_chains_to_their_end(spark):
    counts = {"aaaaaaa": 2, "aaaaaab": 20, "aaaaabb": 200, "aaaabbb": 2000, "aaabbbb": 20_000}
    rows = spark.createDataFrame(list(counts.items()), "word string, n int").selectExpr("word", "explode(sequence(1, n)) AS n")
    done = {r.word: (r.form, r.root) for r in spelling_variants(rows).collect()}
    assert done["aaaaaaa"] == ("aaaaaab", "aaabbbb")
    assert done["aaabbbb"] == (None, "aaabbbb")


def test_words_of_documents(spark):
    texts = [(1, "Über ÉTRANGER, naïvement×gone O'Connells"), (2, None), (3, ""), (4, "short words"), (4, "Repeated Repeated")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = sorted(tuple(r) for r in document_words(docs).collect())
    assert found == [(1, "connells"), (1, "naïvement×gone"), (1, "Étranger"), (4, "repeated"), (4, "repeated")]


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []
