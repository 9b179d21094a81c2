"""Decoding and compacting the published count topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotide.functions.codec import bytes_to_long, bytes_to_text
from geotide.sources.tables import HEMISPHERE_TOPIC, QUARTER_TOPIC

TOPIC_KEY = ["topic", "msg_partition", "msg_offset"]


def decode_count_records(records: DataFrame) -> DataFrame:
    """Typed keys and counts of the two count topics; other topics are skipped.

    One row per (topic, msg_partition, msg_offset). The hemisphere topic has text
    keys, the quarter topic 8-byte big-endian long keys; counts are 8-byte
    big-endian longs, null for deletion markers and values of another length.
    """
    df = records.where(F.col("topic").isin(HEMISPHERE_TOPIC, QUARTER_TOPIC)).dropDuplicates(TOPIC_KEY)
    is_hemi = F.col("topic") == F.lit(HEMISPHERE_TOPIC)
    return df.select(
        "topic",
        "msg_partition",
        "msg_offset",
        "record_ts",
        F.when(is_hemi, bytes_to_text("key")).alias("key_text"),
        F.when(~is_hemi, bytes_to_long("key")).alias("key_long"),
        bytes_to_long("value").alias("count"),
    )


def latest_published(records: DataFrame) -> DataFrame:
    """Compacted view: the latest record per topic and raw key, deletions removing the key.

    Latest means the largest (record_ts, msg_partition, msg_offset). Found with one
    max-of-struct aggregate, which is combined on the map side, so a key published
    very often is never gathered into one task.
    """
    df = records.where(F.col("topic").isin(HEMISPHERE_TOPIC, QUARTER_TOPIC))
    latest = df.groupBy("topic", "key").agg(
        F.max(F.struct("record_ts", "msg_partition", "msg_offset", "value")).alias("_last")
    )
    kept = latest.where(F.col("_last.value").isNotNull())
    is_hemi = F.col("topic") == F.lit(HEMISPHERE_TOPIC)
    key_text = F.when(is_hemi, bytes_to_text("key")).otherwise(bytes_to_long("key").cast("string"))
    return kept.select(
        "topic",
        key_text.alias("key"),
        bytes_to_long("_last.value").alias("count"),
        F.col("_last.record_ts").alias("record_ts"),
    )


def published_quarter_totals(records: DataFrame) -> DataFrame:
    """Latest published count per quarter start on the quarter topic: window_start_ms, published."""
    df = records.where(F.col("topic") == F.lit(QUARTER_TOPIC))
    latest = df.groupBy("key").agg(
        F.max(F.struct("record_ts", "msg_partition", "msg_offset", "value")).alias("_last")
    )
    kept = latest.where(F.col("_last.value").isNotNull())
    return kept.select(
        bytes_to_long("key").alias("window_start_ms"),
        bytes_to_long("_last.value").alias("published"),
    ).where(F.col("window_start_ms").isNotNull())


def reconcile(published: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Full outer comparison of published and recomputed totals per quarter start."""
    rec = recomputed.select("window_start_ms", F.col("count").alias("recomputed"))
    joined = published.join(rec, "window_start_ms", "full_outer")
    return joined.select(
        "window_start_ms",
        "published",
        "recomputed",
        (F.col("published") - F.col("recomputed")).alias("diff"),
    )


def quarter_republications(records: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Quarters published more than once on the quarter topic with differing counts.

    Per quarter key: how many records carry a count, the first and the latest
    published count (by record_ts, msg_partition, msg_offset) and the total
    recomputed from the messages. Deletion markers and values that are not 8
    bytes are left out. All per-key work is partial aggregation.
    """
    df = records.where(F.col("topic") == F.lit(QUARTER_TOPIC)).dropDuplicates(TOPIC_KEY)
    df = df.withColumn("_count", bytes_to_long("value")).where(F.col("_count").isNotNull())
    order = F.struct("record_ts", "msg_partition", "msg_offset", "_count")
    per_key = df.groupBy("key").agg(
        F.count(F.lit(1)).alias("publications"),
        F.min(order).alias("_first"),
        F.max(order).alias("_last"),
        F.min("_count").alias("_low"),
        F.max("_count").alias("_high"),
    )
    changed = per_key.where((F.col("publications") > 1) & (F.col("_low") != F.col("_high")))
    keyed = changed.select(
        bytes_to_long("key").alias("window_start_ms"),
        "publications",
        F.col("_first._count").alias("first_count"),
        F.col("_last._count").alias("latest_count"),
    ).where(F.col("window_start_ms").isNotNull())
    rec = recomputed.select("window_start_ms", F.col("count").alias("recomputed"))
    return keyed.join(rec, "window_start_ms", "left")
