"""Toxicity, languages and neighbours on held-out rows and against brute force. The insults are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from geotide.llm import language, toxicity
from geotide.llm.neighbours import nearest


def test_insults_with_gaps_and_insertions(spark):
    rng = random.Random(1)
    syllables = ["an", "er", "the", "on", "ti", "re", "is", "en", "ha", "st"]
    prose = lambda: [("".join(rng.choice(syllables) for _ in range(rng.randrange(1, 4)))) for _ in range(40)]
    rows = []
    for i in range(600):
        words = prose()
        if i % 4 == 0:
            words.insert(rng.randrange(40), rng.choice(["blugface", "wozzpick", "grumbleclod"]))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = toxicity.train_on(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    asked = [" ".join([*prose(), w]) for w in ("blugface", "blugfaces!", "blxugface", "wozz-pick", "G r u m b l e c l o d")]
    clean = [" ".join(prose()) for _ in range(40)] + ["", None, "an " * 300_000]
    table = spark.createDataFrame(list(enumerate(asked + clean)), "doc_id long, text string").selectExpr("*", "1 as score")
    scores = {r[0]: r[1] for r in toxicity.score_toxicity(table, machine).collect()}
    assert all(scores[i] >= 0.5 for i in range(len(asked)))
    assert all(0 <= scores[i] < 0.5 for i in range(len(asked), len(scores)))
    assert toxicity.train([]).probability(0) < 0.5


@pytest.mark.parametrize("first", ["а", "α", "ب", "一"])
def test_insults_in_other_scripts(first):
    rng = random.Random(2)
    letter = lambda i: chr(ord(first) + i)
    insult, alike = ("".join(letter(i + shift) for i in (0, 5, 2, 7, 3, 1)) for shift in (0, 4))
    prose = lambda: {"".join(letter(rng.randrange(16)) for _ in range(5)) for _ in range(10)}
    machine = toxicity.train([(int(i % 2 == 0), sorted(prose() | {alike if i % 2 else insult})) for i in range(200)])
    scores = [machine.probability(x) for x in toxicity.word_scores([insult, alike], machine.table)]
    assert scores[0] >= 0.5 > scores[1]


def test_forward_pass_sums_all_segmentations():
    pieces = (b"a", b"ab", b"b", b"ba")
    chances = np.array([[0, 0], [0.4, 0.1], [0.3, 0.2], [0.2, 0.3], [0.1, 0.4]])
    scores = np.exp(language.word_scores(pa.array(["aba"]), language._tree(pieces), chances))
    want = [c[1] * c[3] * c[1] + c[2] * c[1] + c[1] * c[4] for c in chances.T]
    assert np.allclose(scores[0], want)
    assert len(language.word_scores(pa.array([], pa.string()), language._tree(pieces), chances)) == 0


def test_languages(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    lines = {"en": "the cat sat on the mat and went home with them", "de": "der Hund geht über die Straße und schläft nicht"}
    rows = [(i, text, lang) for i, (lang, text) in enumerate(lines.items())] + [(9, "no label", None), (10, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_on(docs, language.read_pieces(f"{folder}/byte_bpe_multi_50k.tiktoken"))
    asked = ["THE MAT went", "Die Straße schläft", None, "", "12 ½ ²", "the " * 200_000]
    table = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    got = [r.lang_pred for r in language.identify(table, model).orderBy("doc_id").collect()]
    assert got == ["en", "de", "und", "und", "und", "en"]
    assert {r.lang_pred for r in language.identify(table, language.train_on(docs.limit(0), model.pieces)).collect()} == {"und"}


def test_neighbours_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((20, 24))
    vectors = [(i, (centres[i % 20] + 0.4 * rng.standard_normal(24)).astype(np.float32).tolist()) for i in range(3000)]
    vectors += [(i, vectors[0][1]) for i in range(3000, 3400)]
    odd = [(4000, None), (4100, [0.0] * 24), (4200, [float("nan")] * 24), (4300, [None] * 24), (4400, []), (None, [1.0] * 24), (4500, [1.0, 2.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    got: dict[int, list] = {}
    for r in nearest(table, table.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    ids, data = np.array([v[0] for v in vectors]), np.array([v[1] for v in vectors], np.float32).astype(float)
    hits = 0
    for i in np.flatnonzero(ids % 100 == 0):
        distance = np.sqrt(((data - data[i]) ** 2).sum(axis=1))
        order = [j for j in np.lexsort((ids, distance)) if j != i][:10]
        hits += len({ids[j] for j in order} & {v for v, _ in got[ids[i]]})
        assert all(np.isclose(s, distance[v]) for v, s in got[ids[i]])
    assert hits >= 0.9 * 10 * len(got) and set(got) == {int(i) for i in ids if i % 100 == 0}
    assert [v for v, _ in got[0]] == list(range(3000, 3010))


def test_repeated_vectors_take_one_place(spark):
    rows = [(i, [1.0, float(i)]) for i in range(20)]
    rows += [(i, [1.0, float(i)]) for i in (1, 2, 3) for _ in range(12)] + [(4, [1.0, 4.5]), (50, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest(table, table.where("vec_id = 0"), k=5).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(1, 1), (50, 1), (2, 2), (3, 3), (4, 4)]
