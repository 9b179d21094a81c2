"""Writing small test tables in the same single-file parquet layout as the real ones."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

UTC = dt.timezone.utc
BASE = dt.datetime(2020, 1, 1, tzinfo=UTC)
BASE_MS = 1577836800000

GEO_SCHEMA = pa.schema(
    [
        ("msg_partition", pa.int32()),
        ("msg_offset", pa.int64()),
        ("key", pa.int64()),
        ("value", pa.string()),
        ("record_ts", pa.timestamp("us", tz="UTC")),
    ]
)
LOOKUP_SCHEMA = pa.schema(
    [
        ("lookup_id", pa.int64()),
        ("kind", pa.string()),
        ("at_ts", pa.timestamp("us", tz="UTC")),
        ("hemisphere", pa.string()),
    ]
)


def at(minutes: float) -> dt.datetime:
    return BASE + dt.timedelta(minutes=minutes)


def payload(emitter: int, when: dt.datetime, latitude: float = 45.0, longitude: float = 11.25) -> str:
    ms = int(when.timestamp() * 1000)
    return json.dumps({"id": emitter, "timestamp": ms, "latitude": latitude, "longitude": longitude})


def message(partition: int, offset: int, key, value, when: dt.datetime) -> dict:
    return {"msg_partition": partition, "msg_offset": offset, "key": key, "value": value, "record_ts": when}


def write_geo(folder: str, rows: list[dict]) -> None:
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, GEO_SCHEMA), f"{folder}/geo_messages.parquet")


def write_lookups(folder: str, rows: list[dict]) -> None:
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, LOOKUP_SCHEMA), f"{folder}/lookups.parquet")


def minute_events(count: int, ids: int = 30, latitude: float = 45.0) -> list[dict]:
    """One valid message a minute from 2020-01-01 00:00, record time = payload time."""
    return [message(0, i, i % ids + 1, payload(i % ids + 1, at(i), latitude), at(i)) for i in range(count)]
