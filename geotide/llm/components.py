"""Connected components, within a task on arrays and across the cluster on tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotide.session import new_run_dir


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of ``n`` nodes over the links ``a[i] - b[i]``."""
    label = np.arange(n)
    while len(a):
        la, lb = label[a], label[b]
        low = np.minimum(la, lb)
        np.minimum.at(label, la, low)
        np.minimum.at(label, lb, low)
        while not np.array_equal(label, up := label[label]):
            label = up
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    return label


def connect(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Components of a graph given by links ``a, b`` of any ordered type.

    Returns ``node, component`` for every linked node, where ``component`` is the smallest
    node reachable. Each round moves every node's larger neighbours to its smallest one,
    then its smaller neighbours and itself too (the star contractions of Kiveris et al.),
    so distances shrink quickly and no node gathers its neighbours in one place. Rounds
    are written to the shared checkpoint folder: a lost executor costs one round at most.
    """
    folder, step, state = new_run_dir(spark, "components"), 0, None
    links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().write.parquet(
        f"{folder}/{step}"
    )
    while True:
        current = spark.read.parquet(f"{folder}/{step}")
        now = tuple(current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            break
        state, step = now, step + 1
        both = current.union(current.select("b", "a"))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        large = current.join(least, F.col("b") == F.col("node")).select("a", F.least("b", "low").alias("b")).distinct()
        least = large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        small = large.join(least, F.col("a") == F.col("node"))
        small.select("b", "low").union(least).where("b <> low").toDF("a", "b").distinct().write.parquet(f"{folder}/{step}")
    return current.toDF("node", "component").union(current.select("b", "b").distinct())
