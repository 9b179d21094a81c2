"""Benchmark passages in documents, against a brute-force search."""

from __future__ import annotations

import hashlib
import random
import re

from geotide.llm.decontamination import benchmark_hits

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items, window=10):
    own, hit, found = words_of(text), set(), set()
    for item, passage in items:
        words = words_of(passage)
        n = min(window, len(words))
        targets = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set()
        for i in range(len(own) - n + 1 if n else 0):
            if tuple(own[i : i + n]) in targets:
                hit |= set(range(i, i + n))
                found.add(str(item))
    return len(own), len(hit), ",".join(sorted(found))


def cases():
    rng = random.Random(5)
    vocabulary = ["the", "of", "Élan", "x1", "straße", "a", "B", "ñu", "word", "77", "tail"]
    draw = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(i, " ".join(draw(n))) for i, n in enumerate([30, 12, 10, 9, 4, 25, 40, 11])]
    items += [(20, None), (21, "  ,; "), (2, " ".join(draw(15)))]
    documents = [(0, None), (1, ""), (2, "?!"), (3, items[4][1].upper()), (4, items[3][1] + ".")]
    for i in range(5, 60):
        parts = draw(rng.randrange(60))
        passage = words_of(rng.choice(items[:8])[1])
        begin = rng.randrange(len(passage))
        at = rng.randrange(len(parts) + 1)
        documents.append((i, "-".join(parts[:at]) + " " + ",\n".join(passage[begin:]) + " " + " ".join(parts[at:])))
    documents += [(5, "another text under a known id"), documents[9], (None, items[0][1])]
    documents.append((99, " ".join(draw(400_000)) + " " + items[0][1]))
    return documents, items


def test_equals_brute_force(spark):
    documents, items = cases()
    docs = spark.createDataFrame(documents, "doc_id long, text string").selectExpr("*", "1 as n_hit", "2 as items")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = sorted(
        (str(r.doc_id), r.n_words, r.n_hit, r.items_sha256) for r in benchmark_hits(docs, bench).collect()
    )
    want = sorted(
        (str(i), n, hit, hashlib.sha256(names.encode()).hexdigest())
        for i, text in documents
        for n, hit, names in [brute(text, items)]
    )
    assert got == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words here")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit, r["items"]) for r in benchmark_hits(docs, none).collect()] == [(3, 0, [])]
    assert benchmark_hits(docs.limit(0), none).count() == 0


def test_carries_the_row(spark):
    docs = spark.createDataFrame([(1, "a b", "kept")], "doc_id long, text string, n_words string")
    bench = spark.createDataFrame([("i", "b")], "item_id string, text string")
    row = benchmark_hits(docs, bench, carry=True).first()
    assert (row.n_hit, row["items"], row.row.asDict()) == (1, ["i"], {"doc_id": 1, "text": "a b", "n_words": "kept"})
