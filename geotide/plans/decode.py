"""Message-level queries: decoding, rejects, routing filters and payload keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geotide.operators import messages as ops
from geotide.plans.common import geo_messages, sql_floor, with_sql


def decode_geo_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed payload fields of every message, with a flag saying whether it decoded."""
    return ops.decode_messages(geo_messages(spark, base_dir))


def rejected_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch form of the quarantine: messages whose payload does not decode, as they arrived."""
    return ops.quarantine_malformed(geo_messages(spark, base_dir))


def extract_latitude(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latitude of every message, 0.0 for an unusable payload."""
    return ops.extract_latitude(geo_messages(spark, base_dir))


def drop_equator(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages off the equator; unreadable payloads read as latitude 0 and are dropped."""
    return ops.drop_equator(geo_messages(spark, base_dir))


def filter_northern(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages with latitude above 0, unchanged."""
    return ops.filter_northern(geo_messages(spark, base_dir))


def filter_southern(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages with latitude below 0, unchanged."""
    return ops.filter_southern(geo_messages(spark, base_dir))


def key_by_hemisphere(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message labelled with its hemisphere name (the equator falls south)."""
    return ops.key_by_hemisphere(geo_messages(spark, base_dir))


def key_by_quarter_start(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message keyed by the start of its payload-time quarter hour."""
    return ops.key_by_quarter_start(geo_messages(spark, base_dir))


def key_by_quarter_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message keyed by its payload-time quarter label "<start>/<end>"."""
    return ops.key_by_quarter_label(geo_messages(spark, base_dir))


_START = sql_floor("ts_ms", 900000)

DECODE_GEO_JSON_SQL = with_sql(
    "SELECT msg_partition, msg_offset, key, record_ts, valid, id, ts_ms, latitude, longitude FROM decoded"
)
REJECTED_MESSAGES_SQL = with_sql(
    "SELECT msg_partition, msg_offset, key, value, record_ts FROM decoded WHERE NOT valid"
)
EXTRACT_LATITUDE_SQL = with_sql("SELECT msg_partition, msg_offset, lat0 AS latitude FROM decoded")
DROP_EQUATOR_SQL = with_sql(
    "SELECT msg_partition, msg_offset, key, value, record_ts FROM decoded WHERE lat0 <> 0"
)
FILTER_NORTHERN_SQL = with_sql(
    "SELECT msg_partition, msg_offset, key, value, record_ts FROM decoded WHERE lat0 > 0"
)
FILTER_SOUTHERN_SQL = with_sql(
    "SELECT msg_partition, msg_offset, key, value, record_ts FROM decoded WHERE lat0 < 0"
)
KEY_BY_HEMISPHERE_SQL = with_sql(
    "SELECT msg_partition, msg_offset, key, record_ts, "
    "CASE WHEN lat0 > 0 THEN 'northern_hemisphere' ELSE 'southern_hemisphere' END AS hemisphere "
    "FROM decoded"
)
KEY_BY_QUARTER_START_SQL = with_sql(
    f"SELECT msg_partition, msg_offset, key, record_ts, {_START} AS window_start_ms FROM decoded"
)
KEY_BY_QUARTER_LABEL_SQL = with_sql(
    f"SELECT msg_partition, msg_offset, key, record_ts, "
    f"CAST({_START} AS VARCHAR) || '/' || CAST({_START} + 900000 AS VARCHAR) AS window_label FROM decoded"
)
