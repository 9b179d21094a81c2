"""Data-quality reports on the raw position topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotide.functions.time import HOUR_MS, QUARTER_GRACE_MS, QUARTER_MS, floor_to, ms_to_timestamp


def rejects_by_hour(decoded: DataFrame) -> DataFrame:
    """Per record-time hour: messages, rejected payloads and null keys."""
    df = decoded.withColumn("_hour_ms", floor_to("record_ms", HOUR_MS))
    counts = df.groupBy("_hour_ms").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(~F.col("valid")).alias("rejects"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
    )
    return counts.select(
        ms_to_timestamp("_hour_ms").alias("hour_start"), "messages", "rejects", "null_keys"
    )


def redelivery_report(raw: DataFrame) -> DataFrame:
    """Per partition: rows delivered, distinct messages, redeliveries and the offset range.

    Counted in two aggregates (per message, then per partition) rather than with a
    distinct count, so every step is a partial/final aggregate.
    """
    per_message = raw.groupBy("msg_partition", "msg_offset").agg(F.count(F.lit(1)).alias("_n"))
    report = per_message.groupBy("msg_partition").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("messages"),
        F.min("msg_offset").alias("min_offset"),
        F.max("msg_offset").alias("max_offset"),
    )
    return report.select(
        "msg_partition",
        "rows",
        "messages",
        (F.col("rows") - F.col("messages")).alias("redelivered"),
        "min_offset",
        "max_offset",
    )


def clock_disagreements(decoded: DataFrame) -> DataFrame:
    """Valid messages whose payload time and record time fall in different quarter hours."""
    df = decoded.where(F.col("valid")).select(
        "msg_partition",
        "msg_offset",
        "key",
        "ts_ms",
        "record_ts",
        floor_to("ts_ms", QUARTER_MS).alias("payload_window_start_ms"),
        floor_to("record_ms", QUARTER_MS).alias("record_window_start_ms"),
    )
    return df.where(F.col("payload_window_start_ms") != F.col("record_window_start_ms"))


def key_payload_mismatches(decoded: DataFrame) -> DataFrame:
    """Valid messages with a key that names another emitter than the payload id."""
    df = decoded.where(F.col("valid") & F.col("key").isNotNull() & (F.col("key") != F.col("id")))
    return df.select("msg_partition", "msg_offset", "key", "id", "record_ts")


def emitter_report(timed: DataFrame) -> DataFrame:
    """Per emitter (message key): activity and data quality in one aggregate.

    ``timed`` holds decoded messages with a key and their stream time. Columns:
    id, messages, rejects, key_mismatches, late_zero_grace, northern, southern,
    first_record_ts, last_record_ts. A hot emitter is combined on the map side.
    """
    end = floor_to("record_ms", QUARTER_MS) + F.lit(QUARTER_MS)
    lat = F.when(F.col("valid"), F.col("latitude"))
    return timed.groupBy(F.col("key").alias("id")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(~F.col("valid")).alias("rejects"),
        F.count_if(F.col("valid") & (F.col("id") != F.col("key"))).alias("key_mismatches"),
        F.count_if(end <= F.col("stream_ms")).alias("late_zero_grace"),
        F.count_if(lat > 0).alias("northern"),
        F.count_if(lat < 0).alias("southern"),
        F.min("record_ts").alias("first_record_ts"),
        F.max("record_ts").alias("last_record_ts"),
    )


def partition_lateness(timed: DataFrame) -> DataFrame:
    """Per topic partition: messages, late ones under zero and default grace, and the largest delay.

    ``timed`` holds messages with their stream time; the delay of a message is
    how far its record time trails the stream time it arrived at.
    """
    end = floor_to("record_ms", QUARTER_MS) + F.lit(QUARTER_MS)
    return timed.groupBy("msg_partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(end <= F.col("stream_ms")).alias("late_zero_grace"),
        F.count_if(end + F.lit(QUARTER_GRACE_MS) <= F.col("stream_ms")).alias("late_default_grace"),
        F.max(F.col("stream_ms") - F.col("record_ms")).alias("max_delay_ms"),
    )
