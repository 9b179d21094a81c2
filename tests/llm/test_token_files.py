"""Token files against direct encoding with the tokenizer."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from geotide.llm import token_files
from geotide.llm.token_files import Encoder, read_token_files, token_checksums, write_token_files


@pytest.fixture(scope="module")
def path() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/byte_bpe_50k.json"


def texts() -> list[str]:
    rng = random.Random(2)
    parts = ["a", "word", "it's", "!?", "42", "\u00e9t\u00e9", "\u65e5\u672c", "<|endoftext|>", "x\x1cy", "\x85", "'ll"]
    spaces = [" ", "  ", "\n", "\n\n ", "\t \t", "\u3000", "\xa0", "\x1f", "\u200b", ""]
    return ["".join(rng.choice(parts) + rng.choice(spaces) for _ in range(rng.randrange(60))) for _ in range(300)]


def test_words_encode_like_whole_texts(path, monkeypatch):
    monkeypatch.setattr(token_files, "_PIECE_CHARS", 40)
    monkeypatch.setattr(token_files, "_HELD_CHUNKS", 30)
    monkeypatch.setattr(token_files, "_CACHED_CHUNKS", 50)
    with open(path, encoding="utf-8") as file:
        encoder = Encoder(file.read())
    assert encoder.by_word
    tokenizer = Tokenizer.from_file(path)
    for text in texts():
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_files_hold_the_ids_in_order(spark, path, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "_BATCH_CHARS", 100)
    rows = [(i * 7 % 101, t, "s") for i, t in enumerate(texts()[:100])]
    rows += [(200, None, None), (201, "", "s"), (3, "twice", "s"), (3, "twice", "s"), (None, "no id", "s")]
    rows.append((300, " ".join(["long text"] * 300_000), "s"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(5)
    write_token_files(docs, path, str(tmp_path / "tokens"))
    tokenizer, at, want = Tokenizer.from_file(path), 0, []
    for doc, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((doc, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    tokens = read_token_files(spark, str(tmp_path / "tokens"))
    got = sorted((tuple(r) for r in token_checksums(tokens).collect()), key=lambda r: r[1])
    assert got == want


def test_empty_table(spark, path, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(docs, path, str(tmp_path / "none"))
    assert token_checksums(read_token_files(spark, str(tmp_path / "none"))).count() == 0
