"""Merkle manifests, held against a plain computation. All documents are made up for the test."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from geotide.llm.merkle import verify, write_manifest

FIELDS = ["doc_id", "source", "text"]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    return digest("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and each node's path as pairs of what stands left and right."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            run = k // 16 * 16
            paths[i].append(("".join(nodes[run:k]), "".join(nodes[k + 1 : run + 16])))
        nodes = [digest("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
        at = [k // 16 for k in at]
    return nodes[0], paths


def expected(rows, received):
    trees = defaultdict(list)
    for row in sorted(rows, key=lambda r: r[0]):
        trees[row[1]].append(row)
    sources = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    inner = {s: climb([leaf(r) for r in trees[s]]) for s in sources}
    root, outer = climb([inner[s][0] for s in sources])
    result = {}
    for s, above in zip(sources, outer, strict=True):
        for row, path in zip(trees[s], inner[s][1], strict=True):
            node = leaf(received[row[0]])
            for before, after in path + above:
                node = digest(before + node + after)
            proof = digest("".join(a + b for a, b in path + above))
            result[row[0]] = (leaf(row), inner[s][0], root, proof, node, node == root)
    return result


SIZES = [
    {"one": 1},
    {"a": 16, "": 17, None: 256},
    {"large": 4500, "b": 257, "é": 3, None: 1} | {f"site{i}": 1 for i in range(300)},
]


@pytest.mark.parametrize("sizes", SIZES)
def test_equals_plain_computation(spark, tmp_path, sizes):
    rows, n = [], 0
    for source, size in sizes.items():
        rows += [(n + i, source, None if i % 7 == 3 else f"Text {i} – é") for i in range(size)]
        n += size
    received = {r[0]: (*r[:2], r[2] and r[2].lower()) if r[0] % 5 == 0 else r for r in rows}
    schema = "doc_id long, source string, text string"
    docs = spark.createDataFrame(rows, schema).withColumn("place", F.lit("clashes"))
    write_manifest(docs, f"{tmp_path}/manifest", FIELDS)
    done = verify(spark, f"{tmp_path}/manifest", spark.createDataFrame(list(received.values()), schema), FIELDS)
    assert {r[0]: tuple(r[1:]) for r in done.collect()} == expected(rows, received)


def test_missing_unknown_and_repeated_documents(spark, tmp_path):
    schema = "doc_id long, source string, text string"
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "b", "y"), (None, None, None), (2, "a", "gone")]
    write_manifest(spark.createDataFrame(rows, schema), f"{tmp_path}/manifest", FIELDS)
    copy = spark.createDataFrame([*rows[:4], (3, "a", "new")], schema)
    done = verify(spark, f"{tmp_path}/manifest", copy, FIELDS).collect()
    assert sorted((r.doc_id or 0, r.verified, r.folded_root is None) for r in done) == [
        (0, True, False), (1, True, False), (1, True, False), (1, True, False), (2, False, True), (3, False, True)
    ]


def test_empty_table(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, source string, text string")
    write_manifest(empty, f"{tmp_path}/manifest", FIELDS)
    assert verify(spark, f"{tmp_path}/manifest", empty, FIELDS).collect() == []
