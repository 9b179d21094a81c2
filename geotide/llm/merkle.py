"""A Merkle tree over the documents of each source, and over all sources, as a manifest of a dataset.

Every document is a leaf, every 16 neighbouring nodes have one parent. Nodes are kept in
blocks of 256: a block holds each of its levels as one string of hexadecimal digests, so
that parents are hashes of its substrings and a node's siblings are what stands left and
right of it. The roots of blocks are the nodes of the next pass, until one is left. Paths to
the root are then handed down from block to block, and a copy of the documents is checked
against the manifest one document at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FAN_OUT = 16
BLOCK = FAN_OUT * FAN_OUT
#: Hexadecimal digits of a digest, and of the digests that share a parent.
DIGEST = 64
RUN = FAN_OUT * DIGEST
#: A step of a path: the digests left and right of a node.
_PATH = "array<struct<before: string, after: string>>"


def leaf_digest(fields: Sequence[str | Column]) -> Column:
    """SHA-256 of the fields, each written with its length in bytes; null fields count as ``-``."""
    texts = [F.col(f).cast("string") if isinstance(f, str) else f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _store(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _placed(nodes: DataFrame, order: Sequence[str], path: str) -> DataFrame:
    """Adds each node's ``place`` among the ``size`` nodes of its ``tree``, in the given order.

    Rows are sorted over all partitions; only the number of a tree's rows in each partition
    is added up, so a large tree is spread over many tasks.
    """
    ordered = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    stored = _store(ordered.withColumn("_at", F.monotonically_increasing_id()), path)
    part = F.shiftright("_at", 33)
    runs = stored.groupBy("tree", part.alias("part")).agg(F.min("_at").alias("first"), F.count("*").alias("rows"))
    own = Window.partitionBy("tree")
    earlier = own.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")
    runs = runs.select("tree", F.col("part").alias("_part"), shift.alias("_shift"), F.sum("rows").over(own).alias("size"))
    joined = stored.withColumn("_part", part).join(runs, ["tree", "_part"])
    return joined.withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of ``tree, place, size, node``: the digests of both levels as strings, and the block's own ``root``.

    A tree of one node has no parent, and one of up to 16 nodes has one level of parents only.
    """
    members = F.sort_array(F.collect_list(F.struct("place", "node")))
    grouped = nodes.groupBy("tree", "size", F.floor(F.col("place") / BLOCK).alias("block"))
    level = grouped.agg(F.array_join(F.transform(members, lambda m: m["node"]), "").alias("nodes"))
    last = (F.length("nodes") - 1) / RUN
    parents = F.transform(F.sequence(F.lit(0), last.cast("int")), lambda i: F.sha2(F.substring("nodes", i * RUN + 1, F.lit(RUN)).cast("binary"), 256))
    level = level.withColumn("parents", F.when(F.col("size") > 1, F.array_join(parents, "")).otherwise(""))
    top = F.when(F.col("size") > FAN_OUT, F.sha2(F.col("parents").cast("binary"), 256))
    return level.withColumn("root", top.when(F.col("size") > 1, F.col("parents")).otherwise(F.col("nodes")))


def _siblings(level: str, at: Column) -> Column:
    """The digests left and right of node ``at`` that share its parent."""
    begin, own = F.floor(at / FAN_OUT) * RUN, at % FAN_OUT
    left = F.substring(level, (begin + 1).cast("int"), (own * DIGEST).cast("int"))
    right = F.substring(level, (begin + (own + 1) * DIGEST + 1).cast("int"), ((FAN_OUT - 1 - own) * DIGEST).cast("int"))
    return F.struct(left.alias("before"), right.alias("after"))


def _path(at: Column) -> Column:
    """The steps from node ``at`` of a block to the tree's root, given ``path``, those from the block's own root on."""
    parent = F.floor(at / FAN_OUT)
    steps = F.when(F.col("size") > FAN_OUT, F.array(_siblings("nodes", at), _siblings("parents", parent)))
    return F.concat(steps.when(F.col("size") > 1, F.array(_siblings("nodes", at))).otherwise(F.array().cast(_PATH)), "path")


def _grow(nodes: DataFrame, path: str) -> list[DataFrame]:
    """The blocks of every pass, from the nodes up to the roots of all trees."""
    passes = [_store(_blocks(nodes), f"{path}-0")]
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > BLOCK:
        largest = -(-largest // BLOCK)
        above = passes[-1].select("tree", F.col("block").alias("place"), F.col("root").alias("node"), F.ceil(F.col("size") / BLOCK).alias("size"))
        passes.append(_store(_blocks(above), f"{path}-{len(passes)}"))
    return passes


def _hand_down(passes: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The lowest blocks, each with the columns of ``roots`` for its tree and ``path``, the steps above it."""
    reached = passes[-1].join(roots, "tree")
    for lower in reversed(passes[:-1]):
        places = F.sequence(F.lit(0), (F.length("nodes") / DIGEST - 1).cast("int"))
        given = [c for c in roots.columns if c not in ("tree", "path")]
        children = reached.select("tree", "size", "block", "nodes", "parents", "path", *given, F.explode(places).alias("at"))
        handed = children.select("tree", (F.col("block") * BLOCK + F.col("at")).alias("block"), _path(F.col("at")).alias("path"), *given)
        reached = lower.join(handed, ["tree", "block"])
    return reached


def write_manifest(documents: DataFrame, folder: str, fields: Sequence[str], source: str = "source", doc_id: str = "doc_id") -> None:
    """Writes the manifest of ``documents`` to ``folder``: their leaves, and blocks with the paths to the root.

    Leaves are digests of ``fields``. A source's leaves are ordered by id, then digest;
    sources by their bytes. A null source or id is one like others and comes first.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    leaves = documents.select(F.col(doc_id).alias("doc_id"), tree.alias("tree"), leaf_digest(fields).alias("node"))
    leaves = _store(_placed(leaves, ["doc_id", "node"], f"{folder}/sorted"), f"{folder}/leaves")
    passes = _grow(leaves.select("tree", "place", "size", "node"), f"{folder}/nodes")

    subroots = passes[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("root").alias("node"))
    subroots = _store(_placed(subroots, ["source"], f"{folder}/sorted-sources"), f"{folder}/sources")
    tops = _grow(subroots.select("tree", "place", "size", "node"), f"{folder}/source-nodes")
    root = tops[-1].select("tree", "root", F.array().cast(_PATH).alias("path"))
    above = _hand_down(tops, root.withColumnRenamed("root", "dataset_root")).withColumnRenamed("dataset_root", "dataset")
    placed = subroots.withColumn("block", F.floor(F.col("place") / BLOCK)).drop("size")
    paths = placed.join(above, ["tree", "block"]).select(
        F.col("source").alias("tree"), F.col("node").alias("subroot"), "dataset", _path(F.col("place") % BLOCK).alias("path")
    )
    _hand_down(passes, paths).write.parquet(f"{folder}/blocks")


def _fold(leaf: Column, path: Column) -> Column:
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]).cast("binary"), 256))


def verify(spark: SparkSession, folder: str, received: DataFrame, fields: Sequence[str], doc_id: str = "doc_id") -> DataFrame:
    """Checks a copy of the documents against a manifest.

    Per document of the manifest: ``doc_id``, its ``leaf``, its source's ``subroot`` and the
    dataset's ``root``; ``proof_sha256``, a digest of all siblings on its path; ``folded_root``,
    the root that the received row leads to along this path; and ``verified``, whether that is
    the true one. A document that wasn't received has no folded root. One that the manifest
    doesn't know has only its id. Rows of one id are matched in the order of their digests.
    """
    alike = Window.partitionBy("doc_id").orderBy("node")
    nth = F.row_number().over(alike)
    leaves = spark.read.parquet(f"{folder}/leaves").withColumn("nth", nth)
    own = received.select(F.col(doc_id).alias("doc_id"), leaf_digest(fields).alias("node")).withColumn("nth", nth)
    own = own.select(F.col("doc_id").alias("received_id"), F.col("nth").alias("received_nth"), F.col("node").alias("received"))
    same = F.col("doc_id").eqNullSafe(F.col("received_id")) & (F.col("nth") == F.col("received_nth"))
    pairs = leaves.drop("size").join(own, same, "full_outer").withColumn("block", F.floor(F.col("place") / BLOCK))
    placed = pairs.join(spark.read.parquet(f"{folder}/blocks").drop("root"), ["tree", "block"], "left")
    path = F.when(F.col("nodes").isNotNull(), _path(F.col("place") % BLOCK))
    found = placed.select(
        F.coalesce("doc_id", "received_id").alias("doc_id"), F.col("node").alias("leaf"), "subroot", F.col("dataset").alias("root"), "received", path.alias("path")
    )
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    folded = found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"), _fold(F.col("received"), F.col("path")).alias("folded_root")
    )
    return folded.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
