"""Nearest neighbours by low-dimensional projections in a kd-tree.

A vector's random Gaussian projection to eight dimensions keeps distances in a known way:
projected over true squared distance follows a chi-square law. The upper part of a kd-tree
over projections, fitted on a sample, deals all vectors to cells; each cell's task builds
the rest. A query visits leaves by projected distance, verifies true distances, and stops
when a nearer vector would almost surely have shown up. Cells that may hold nearer vectors
than a query's own cell are searched in a second step.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROJECTED = 8
#: Chance with which a nearer vector must have been met before a search stops.
CONFIDENCE = 0.95
#: Vectors that the upper tree is fitted on, at most; every vector is indexed.
SAMPLE_ROWS = 20_000
CELL_ROWS = 20_000
LEAF_ROWS = 32


def project(vectors: np.ndarray) -> np.ndarray:
    """Gaussian projections; the same for every vector of a length."""
    return vectors @ np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1], PROJECTED))


def surely_farther(box: np.ndarray, distance: float) -> np.ndarray:
    """Whether vectors at a projected squared distance of ``box`` or more are beyond ``distance``, by the chi-square test."""
    half = box / max(2 * distance * distance, 1e-300)
    tail = sum(np.minimum(half, 700) ** i / factorial(i) for i in range(PROJECTED // 2)) * np.exp(-np.minimum(half, 700))
    return (1 - tail >= CONFIDENCE) & (box > 0)


@dataclass(frozen=True)
class Tree:
    """Boxes of a kd-tree's leaves, and the splits that lead to them."""

    splits: list[tuple[int, float, int, int]]
    low: np.ndarray
    high: np.ndarray

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf that each point falls into."""
        out = np.zeros(len(points), np.int64)
        stack = [(0, np.arange(len(points)))] if self.splits else []
        while stack:
            node, rows = stack.pop()
            axis, value, left, right = self.splits[node]
            below = points[rows, axis] <= value
            for child, own in ((left, rows[below]), (right, rows[~below])):
                if child < 0:
                    out[own] = -child - 1
                elif len(own):
                    stack.append((child, own))
        return out

    def distances(self, point: np.ndarray) -> np.ndarray:
        """Squared distance from a point to each leaf's box."""
        return (np.maximum(np.maximum(self.low - point, point - self.high), 0) ** 2).sum(axis=1)


def grow(points: np.ndarray, leaf_rows: int) -> Tree:
    """Splits at the median of the widest axis until leaves have at most ``leaf_rows`` points."""
    splits, low, high = [], [], []

    def place(rows: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> int:
        own = points[rows]
        axis = int(np.argmax(np.ptp(own, axis=0))) if len(rows) > leaf_rows else 0
        value = float(np.median(own[:, axis])) if len(rows) > leaf_rows else 0.0
        below = own[:, axis] <= value
        if len(rows) <= leaf_rows or below.all():
            low.append(lo)
            high.append(hi)
            return -len(low)
        node = len(splits)
        splits.append((axis, value, 0, 0))
        left_hi, right_lo = hi.copy(), lo.copy()
        left_hi[axis] = right_lo[axis] = value
        splits[node] = (axis, value, place(rows[below], lo, left_hi), place(rows[~below], right_lo, hi))
        return node

    place(np.arange(len(points)), np.full(PROJECTED, -np.inf), np.full(PROJECTED, np.inf))
    return Tree(splits, np.array(low), np.array(high))


def _search(k: int, trees):
    """Answers the queries of one cell: the nearest vectors found, and the other cells worth a visit."""

    def run(points: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple] = []
        if len(queries):
            size, cell = int(queries["size"].iloc[0]), int(queries["cell"].iloc[0])
            targets = np.stack(queries["vector"]).astype(np.float64)
            vectors = np.stack(points["vector"]).astype(np.float64) if len(points) else np.empty((0, size))
            ids, flat = points["id"].to_numpy(), project(vectors)
            tree = grow(flat, LEAF_ROWS)
            order = np.argsort(tree.leaf_of(flat), kind="stable")
            bounds = np.searchsorted(tree.leaf_of(flat)[order], np.arange(len(tree.low) + 1))
            cells = trees.value[size]
            for own, target, flat_target, bound in zip(queries["id"], targets, project(targets), queries["bound"], strict=True):
                best, best_ids, reach = np.empty(0), np.empty(0, ids.dtype), bound
                boxes = tree.distances(flat_target)
                for leaf in np.argsort(boxes, kind="stable"):
                    if surely_farther(boxes[leaf], reach):
                        break
                    rows = order[bounds[leaf] : bounds[leaf + 1]]
                    rows = rows[ids[rows] != own]
                    best = np.append(best, np.sqrt(((vectors[rows] - target) ** 2).sum(axis=1)))
                    best_ids = np.append(best_ids, ids[rows])
                    top = np.lexsort((best_ids, best))
                    # An id may be stored with several vectors; its nearest one counts.
                    top = top[np.sort(np.unique(best_ids[top], return_index=True)[1])[:k]]
                    best, best_ids = best[top], best_ids[top]
                    reach = min(bound, best[-1]) if len(best) == k else bound
                more = []
                if np.isinf(bound):
                    others = np.flatnonzero(~surely_farther(cells.distances(flat_target), reach))
                    more = others[others != cell].tolist()
                found += [(own, v, d, None, reach) for v, d in zip(best_ids, best, strict=True)]
                found.append((own, None, None, more, reach))
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score", "more", "reach"]).astype({"vec_id": "Int64"})

    return run


def _cells(trees):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["cell"] = 0
            for size, rows in batch.groupby("size").groups.items():
                batch.loc[rows, "cell"] = trees.value[size].leaf_of(project(np.stack(batch.loc[rows, "vector"]).astype(np.float64)))
            yield batch

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each query, its ``k`` nearest vectors found: ``query_id, rank, vec_id, score``.

    ``score`` is the Euclidean distance of the original vectors in double precision; ties go
    to the smaller id, and a query's own id is never its neighbour. Both tables have integer ids.
    Rows without an id, and vectors that are null, empty, zero, or hold null or non-finite
    components take no part. Vectors are compared with those of their own length. Repeated ids count once.
    """
    spark = vectors.sparkSession

    def usable(table: DataFrame) -> DataFrame:
        rows = table.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector")).where("id is not null")
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(finite & F.exists("vector", lambda x: x != 0)).withColumn("size", F.size("vector"))

    # Of equal vectors, only the first k + 1 ids can be among a query's nearest.
    copies = Window.partitionBy("vector").orderBy("id")
    points = usable(vectors).dropDuplicates(["id", "vector"]).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    asked = usable(queries).dropDuplicates(["id"])

    counts = {r["size"]: r["count"] for r in points.groupBy("size").count().collect()}
    sample = points.select("size", "vector").orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).toPandas()
    trees = {}
    for size, count in counts.items():
        own = sample.loc[sample["size"] == size, "vector"]
        flat = project(np.stack(own).astype(np.float64)) if len(own) else np.empty((0, PROJECTED))
        trees[size] = grow(flat, max(LEAF_ROWS, CELL_ROWS * len(flat) // count))
    shared = spark.sparkContext.broadcast(trees)

    known = asked.where(F.col("size").isin(list(counts))) if counts else asked.limit(0)
    schema = "id bigint, vector array<double>, size int, cell bigint"
    deal = lambda table: table.select("id", F.col("vector").cast("array<double>").alias("vector"), "size").mapInPandas(_cells(shared), schema)
    placed, first = deal(points), deal(known).withColumn("bound", F.lit(float("inf")))
    result = "query_id bigint, vec_id bigint, score double, more array<bigint>, reach double"

    def search(own: DataFrame) -> DataFrame:
        return placed.groupBy("size", "cell").cogroup(own.groupBy("size", "cell")).applyInPandas(_search(k, shared), result)

    near = search(first)
    visits = near.where("more is not null").select(F.col("query_id").alias("id"), F.explode("more").alias("next"), "reach")
    second = visits.join(first.drop("cell", "bound"), "id").select("id", "vector", "size", F.col("next").alias("cell"), F.col("reach").alias("bound"))
    both = near.union(search(second)).where("vec_id is not null").groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return both.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
