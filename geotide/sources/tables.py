"""Declared schemas and batch readers for the position tables.

Every reader applies an explicit schema (no inference) and selects only the
columns it returns, so the parquet scan prunes everything else and pushes
filters written later down to the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Raw messages of the position topic: one row per delivered message.
GEO_MESSAGES_SCHEMA = StructType(
    [
        StructField("msg_partition", IntegerType()),
        StructField("msg_offset", LongType()),
        StructField("key", LongType()),
        StructField("value", StringType()),
        StructField("record_ts", TimestampType()),
    ]
)

# Typed position history used for backfills.
POSITION_ARCHIVE_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("ts_ms", LongType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("event_time", TimestampType()),
    ]
)

# Records of the published count topics in wire layout.
COUNT_TOPIC_RECORDS_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("msg_partition", IntegerType()),
        StructField("msg_offset", LongType()),
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("record_ts", TimestampType()),
    ]
)

# Questions asked of the results.
LOOKUPS_SCHEMA = StructType(
    [
        StructField("lookup_id", LongType()),
        StructField("kind", StringType()),
        StructField("at_ts", TimestampType()),
        StructField("hemisphere", StringType()),
    ]
)

# How far a reader of the position topic had come: one row per read of a partition.
TOPIC_READS_SCHEMA = StructType(
    [
        StructField("msg_partition", IntegerType()),
        StructField("last_offset", LongType()),
        StructField("read_at", TimestampType()),
    ]
)

SCHEMAS = {
    "geo_messages": GEO_MESSAGES_SCHEMA,
    "position_archive": POSITION_ARCHIVE_SCHEMA,
    "count_topic_records": COUNT_TOPIC_RECORDS_SCHEMA,
    "lookups": LOOKUPS_SCHEMA,
    "topic_reads": TOPIC_READS_SCHEMA,
}

HEMISPHERE_TOPIC = "positions.hemisphere.totals"
QUARTER_TOPIC = "positions.quarter.totals"


def table_path(base_dir: str, name: str) -> str:
    """Path of a table stored as ``<name>.parquet`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the position tables from ``base_dir`` with its declared schema."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def read_geo_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw position messages."""
    return read_table(spark, base_dir, "geo_messages")


def read_position_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed position history."""
    return read_table(spark, base_dir, "position_archive")


def read_count_topic_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of the published count topics."""
    return read_table(spark, base_dir, "count_topic_records")


def read_topic_reads(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log of a reader of the position topic."""
    return read_table(spark, base_dir, "topic_reads")


def read_lookups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Questions about the results."""
    return read_table(spark, base_dir, "lookups")
