"""Byte-pair encoding, held against the tiktoken library. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from geotide.llm.byte_pairs import SPLIT, decode_ids, encode_texts, read_vocabulary, token_digests

TEXTS = [
    None,
    "",
    " ",
    "I'll say it's  fine,\n\n  isn't it?\t",
    "unbelievably antidisestablishmentarianism xqzvkjw",
    "Où est l'été? 東京都に住んでいます。 Привет, мир! 🙂🙃 é",
    "  x　 y\u0085z\x1c\x00 w",
    "=" * 5001 + " " * 3000 + "a" * 777,
    "".join(random.Random(3).choices("abcdefghijklmnopqrstuvwxyz", k=900)),
    "<|endoftext|> 123456789012 3.14",
    " ".join(f"word{i}" for i in range(30_000)),
]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(path):
    tokens = read_vocabulary(path).tokens.to_pydict()
    ranks = dict(zip(tokens["token"], tokens["id"], strict=True))
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_equals_library_and_decodes_to_text(spark, path, library):
    rows = [*enumerate(TEXTS), (1, TEXTS[4]), (None, TEXTS[5])]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, ids string").repartition(3)
    vocabulary = read_vocabulary(path)
    docs = docs.withColumnRenamed("ids", "decoded").withColumn("original", docs.text)
    done = decode_ids(encode_texts(docs, vocabulary), vocabulary).collect()
    assert len(done) == len(rows)
    for row in done:
        assert row.ids == library.encode_ordinary(row.original or "")
        assert bytes(row.decoded) == (row.original or "").encode()


def test_digests(spark, path, library):
    vocabulary = read_vocabulary(path)
    docs = spark.createDataFrame([(1, "so it goes"), (2, None)], "doc_id long, text string")
    done = {r.doc_id: r for r in token_digests(encode_texts(docs, vocabulary), vocabulary).collect()}
    ids = np.array(library.encode_ordinary("so it goes"), "<u4")
    assert done[1][1:] == (len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(b"so it goes").hexdigest())
    assert done[2][1:] == (0, hashlib.sha256(b"").hexdigest(), hashlib.sha256(b"").hexdigest())


def test_unknown_ids_and_empty_table(spark, path):
    vocabulary = read_vocabulary(path)
    lists = spark.createDataFrame([([0, None, 70_000, 1],), (None,), ([],)], "ids array<int>")
    assert sorted(bytes(r.decoded) for r in decode_ids(lists, vocabulary).collect()) == [b"", b"", b'!"']
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert encode_texts(empty, vocabulary).columns == ["doc_id", "ids"]
    assert encode_texts(empty, vocabulary).collect() == []


def test_splits_like_library_at_every_character(spark, path, library):
    chars = [chr(c) for c in range(0x20, 0x3100) if not 0xD800 <= c < 0xE000]
    texts = [f"a{c}b {c} 1{c}{c}2  {c}." for c in chars]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ids = {r.doc_id: r.ids for r in encode_texts(docs, read_vocabulary(path)).collect()}
    assert [hex(ord(c)) for i, c in enumerate(chars) if ids[i] != library.encode_ordinary(texts[i])] == []
