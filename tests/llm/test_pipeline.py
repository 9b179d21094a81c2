"""Stages of the corpus pipeline on small tables. All texts are made up for the test."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F


def test_drops_near_copies_from_four_fifths(spark):
    base = [f"w{i}" for i in range(104)]
    near = [*base[:50], "other", *base[51:90], "another", *base[91:]]  # 90 of 110 shingles shared
    far = [*(f"x{i}" for i in range(24)), *base[24:]]  # 76 of 124 shingles shared
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate([base, near, far])], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [0, 2]


def test_rejects_documents_labelled_toxic(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a calm day"), (2, "a calm day"), (3, "a calm day"), (None, "rain")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, 0), (None, 1)], "doc_id long, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.reject_toxic(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {2, 3, None}


def test_drops_documents_with_short_items(spark, tmp_path):
    items = [(1, "Où est l'été?"), (2, "the day"), (3, " ".join(f"w{i}" for i in range(15)))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = ["They ask: où est l'été", "all the day long", "so w2 w3 w4 w5 w6 w7 w8 w9 w10", "so w2 w3 w4 w5 w6 w7 w8 w9 w10 w11", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.decontaminate(spark, docs, str(tmp_path)).collect()} == {1, 2, 4}


def test_whole_run_with_clashing_columns(spark, tmp_path):
    prose = [" ".join(f"t{i}x{j}" for j in range(30)) for i in range(40)]
    rows = [(i, t, "ab"[i % 2], "en", len(t)) for i, t in enumerate(prose)]
    rows += [(100, prose[0], "a", "en", 0), (101, "so " + prose[39], "b", None, 0), (102, "a labelled insult", None, "en", 17), (103, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long")
    clashing = ["slots", "slot", "place", "file", "row", "stored_file", "class", "part", "ids"]
    docs.select("*", *(F.lit("x").alias(c) for c in clashing)).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 0) for i in range(10)] + [(102, 1)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, prose[5])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    done = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()
    assert sorted(r.doc_id for r in done) == [i for i in range(40) if i != 5] + [103]
    assert [r.start for r in done] == [sum(x.n_tokens for x in done[:i]) for i in range(len(done))]
    sources = [r.source for r in done if r.source]
    assert all(abs(sources[:i].count("a") - i / 2) <= 1.5 for i in range(len(sources)))
