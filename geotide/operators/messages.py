"""Message-level operators on the raw position topic.

A message is one (msg_partition, msg_offset); redelivered copies share that pair
and are exact copies. Every operator here deduplicates with one hash aggregate on
that pair. Spark plans it as a partial aggregate before the shuffle, so copies
collapse on the map side even when one message is copied many times.

When a payload is decoded it is decoded before the deduplication: the shuffle
then carries a few typed columns instead of the JSON text, and the aggregate
acts as a barrier that keeps later filters from re-running the parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotide.functions.payload import latitude_or_zero, parse_payload, payload_columns
from geotide.functions.time import QUARTER_MS, epoch_ms, quarter_start, window_label

MESSAGE_KEY = ["msg_partition", "msg_offset"]
PAYLOAD_FIELDS = ["valid", "id", "ts_ms", "latitude", "longitude"]
NORTH = "northern_hemisphere"
SOUTH = "southern_hemisphere"


def messages(raw: DataFrame, *, decode: bool = False, keep_value: bool = False) -> DataFrame:
    """One row per (msg_partition, msg_offset).

    Columns: msg_partition, msg_offset, key, record_ts, record_ms, then ``value``
    when ``keep_value``, then the payload fields when ``decode``.
    """
    base = ["msg_partition", "msg_offset", "key", "record_ts"]
    cols = base + (["value"] if keep_value or decode else [])
    # The message key is never null; stating it lets every branch of a plan carry
    # the same scan filter, so Spark can reuse one shuffle across branches.
    df = raw.select(*cols).where(F.col("msg_partition").isNotNull() & F.col("msg_offset").isNotNull())
    if decode:
        df = df.withColumn("_parsed", parse_payload("value"))
        fields = payload_columns("value", "_parsed")
        kept = base + (["value"] if keep_value else [])
        df = df.select(*kept, *[fields[name].alias(name) for name in PAYLOAD_FIELDS])
    df = df.dropDuplicates(MESSAGE_KEY)
    return df.withColumn("record_ms", epoch_ms("record_ts"))


def typed_positions(positions: DataFrame) -> DataFrame:
    """The decoded-message frame from a table of already decoded, valid positions.

    ``positions`` has msg_partition, msg_offset, key, record_ts, id, ts_ms,
    latitude and longitude, one row per message (as the quarantine job writes
    them), so the counting operators can run without parsing payloads again.
    """
    return positions.withColumn("valid", F.lit(True)).withColumn("record_ms", epoch_ms("record_ts"))


def decode_messages(raw: DataFrame) -> DataFrame:
    """Typed payload fields and a validity flag for every message."""
    return messages(raw, decode=True).select(
        "msg_partition", "msg_offset", "key", "record_ts", *PAYLOAD_FIELDS
    )


def quarantine_malformed(raw: DataFrame) -> DataFrame:
    """The messages whose payload does not decode, each kept as it arrived."""
    return (
        messages(raw, decode=True, keep_value=True)
        .where(~F.col("valid"))
        .select("msg_partition", "msg_offset", "key", "value", "record_ts")
    )


def with_latitude(decoded: DataFrame, name: str = "lat0") -> DataFrame:
    """Adds the latitude used for routing: 0.0 when the payload is unusable."""
    return decoded.withColumn(name, latitude_or_zero("valid", "latitude"))


def extract_latitude(raw: DataFrame) -> DataFrame:
    """Latitude of every message, 0.0 for an unusable payload; -0.0 is kept."""
    return with_latitude(messages(raw, decode=True)).select(
        "msg_partition", "msg_offset", F.col("lat0").alias("latitude")
    )


def hemisphere_of(lat: Column) -> Column:
    """Hemisphere name for a latitude, null on the equator (0.0 or -0.0) and for NaN."""
    return F.when(F.isnan(lat), F.lit(None)).when(lat > 0, F.lit(NORTH)).when(lat < 0, F.lit(SOUTH))


def _routed(raw: DataFrame) -> DataFrame:
    """Messages with their latitude; those that ``messages`` has decoded before are not decoded again."""
    return with_latitude(raw if "valid" in raw.columns else messages(raw, decode=True, keep_value=True))


RAW_COLUMNS = ["msg_partition", "msg_offset", "key", "value", "record_ts"]


def drop_equator(raw: DataFrame) -> DataFrame:
    """Messages off the equator; unreadable payloads read as latitude 0 and are dropped."""
    return _routed(raw).where(F.col("lat0") != 0).select(*RAW_COLUMNS)


def filter_northern(raw: DataFrame) -> DataFrame:
    """Messages whose latitude is above 0, as they arrived."""
    return _routed(raw).where(F.col("lat0") > 0).select(*RAW_COLUMNS)


def filter_southern(raw: DataFrame) -> DataFrame:
    """Messages whose latitude is below 0, as they arrived."""
    return _routed(raw).where(F.col("lat0") < 0).select(*RAW_COLUMNS)


def route_by_hemisphere(raw: DataFrame) -> DataFrame:
    """Each message off the equator with its hemisphere; equator messages are dropped."""
    df = _routed(raw).withColumn("hemisphere", hemisphere_of(F.col("lat0")))
    return df.where(F.col("hemisphere").isNotNull()).select("hemisphere", *RAW_COLUMNS)


def key_by_hemisphere(raw: DataFrame) -> DataFrame:
    """Hemisphere label of every message; like the grouping key, the equator falls south."""
    df = with_latitude(messages(raw, decode=True))
    label = F.when(F.col("lat0") > 0, F.lit(NORTH)).otherwise(F.lit(SOUTH))
    return df.select("msg_partition", "msg_offset", "key", "record_ts", label.alias("hemisphere"))


def key_by_quarter_start(raw: DataFrame) -> DataFrame:
    """Payload-time quarter start of every message, null when the payload is not valid."""
    df = messages(raw, decode=True)
    return df.select(
        "msg_partition",
        "msg_offset",
        "key",
        "record_ts",
        quarter_start("ts_ms").alias("window_start_ms"),
    )


def key_by_quarter_label(raw: DataFrame) -> DataFrame:
    """Payload-time quarter label ``"<start>/<end>"`` of every message."""
    df = messages(raw, decode=True)
    return df.select(
        "msg_partition",
        "msg_offset",
        "key",
        "record_ts",
        window_label(quarter_start("ts_ms"), QUARTER_MS).alias("window_label"),
    )
