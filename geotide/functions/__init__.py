"""Column expressions: time buckets, payload decoding and wire encodings."""
from geotide.functions.payload import latitude_or_zero, parse_payload, payload_columns
from geotide.functions.time import (
    DAY_MS,
    HALF_HOUR_MS,
    HOUR_MS,
    MINUTE_MS,
    QUARTER_GRACE_MS,
    QUARTER_MS,
    SLIDING_GRACE_MS,
    epoch_ms,
    floor_to,
    last_30_minutes_start,
    ms_to_timestamp,
    previous_quarter_start,
    quarter_start,
    window_label,
)

__all__ = [
    "DAY_MS",
    "HALF_HOUR_MS",
    "HOUR_MS",
    "MINUTE_MS",
    "QUARTER_GRACE_MS",
    "QUARTER_MS",
    "SLIDING_GRACE_MS",
    "epoch_ms",
    "floor_to",
    "last_30_minutes_start",
    "latitude_or_zero",
    "ms_to_timestamp",
    "parse_payload",
    "payload_columns",
    "previous_quarter_start",
    "quarter_start",
    "window_label",
]
