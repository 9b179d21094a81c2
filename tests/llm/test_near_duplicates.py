"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from geotide.llm import near_duplicates as module
from geotide.llm.components import connect
from geotide.llm.near_duplicates import near_duplicates


def shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def brute(rows, percent=85):
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group[find(i)] = find(j)
    ids = {}
    for i, (doc, _) in enumerate(rows):
        ids.setdefault(find(i), []).append(doc)
    return sorted((doc, len(sets[i]), min(ids[find(i)])) for i, (doc, _) in enumerate(rows))


def corpus():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)] + ["Über", "naïve", "x\x1cy", "a\xa0b"]
    draw = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    texts = [None, "", " \t\n", "one two", "ONE  two", "two one", "a b c d e", "a b c d e"]
    for n in (6, 9, 14, 30, 80, 200, 900):
        for _ in range(4):
            base = draw(n)
            texts.append(" ".join(base))
            for _ in range(6):  # a chain of copies that drift apart
                base = list(base)
                for _ in range(max(1, n // 100)):
                    base[rng.randrange(n)] = rng.choice(vocabulary)
                texts.append("\n".join(base).upper() if rng.random() < 0.3 else " ".join(base))
    rows = [(1000 - i, t) for i, t in enumerate(texts)]
    return rows + [rows[12], (5, " ".join(draw(60_000)))]


def found(spark, rows, percent=85):
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as component", "'x' as class")
    out = near_duplicates(docs, percent=percent).collect()
    assert all(r.kept == (r.doc_id == r.component_id) for r in out)
    return sorted((r.doc_id, r.n_shingles, r.component_id) for r in out)


@pytest.mark.parametrize("percent", [80, 85])
def test_equals_brute_force(spark, percent):
    assert found(spark, corpus(), percent) == brute(corpus(), percent)


def test_groups_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_ROWS", 5)
    rng = random.Random(8)
    base = [f"w{i}" for i in range(150)]
    rows = [(i, " ".join(rng.choice("xyz") * 3 + str(i) if rng.random() < 0.015 else w for w in base)) for i in range(60)]
    assert found(spark, rows) == brute(rows)


def test_missing_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (None, None), (7, "A b c")], "doc_id long, text string")
    got = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {(None, 1, 7, False), (None, 0, None, True), (7, 1, 7, True)}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_repeated_and_missing_ids_keep_their_own_texts(spark):
    base = [f"w{i}" for i in range(104)]
    apart = [*base[:50], "other", *base[51:90], "another", *base[91:]]  # 82 % alike
    close = [*base[:103], "end"]  # 98 % alike
    texts = [" ".join(x) for x in (base, apart, close)]
    docs = spark.createDataFrame([(1, texts[0]), (1, texts[1]), (None, texts[0]), (None, texts[2]), (None, "alone by itself")], "doc_id long, text string")
    rows = near_duplicates(docs, percent=85).collect()
    assert sum(r.kept for r in rows) == 3  # the first text with its near copy, the second one, and the last
    groups = near_duplicates(docs.where("doc_id IS NULL"), percent=85).collect()
    assert sorted((r.n_shingles, r.component_id, r.kept) for r in groups if r.n_shingles == 1) == [(1, None, True)]
    assert sum(r.kept for r in groups) == 2


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (51, 52), (60, 60)], "a long, b long")
    got = {r.node: r.component for r in connect(spark, links).collect()}
    assert got == {i: 0 for i in range(41)} | {50: 50, 51: 50, 52: 50}
