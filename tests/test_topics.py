"""Count-topic decoding and compaction on records built by the test."""

from __future__ import annotations

import datetime as dt

from geotide.operators.topics import decode_count_records, latest_published
from geotide.sources.tables import COUNT_TOPIC_RECORDS_SCHEMA

H = "positions.hemisphere.totals"
Q = "positions.quarter.totals"
T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _long(v: int) -> bytearray:
    return bytearray(v.to_bytes(8, "big", signed=True))


def _records(spark):
    # Made-up topic records for the test: ties on time, a deletion marker,
    # a 4-byte value, a redelivered copy and a topic nobody reads.
    rows = [
        (H, 0, 1, bytearray(b"northern_hemisphere"), _long(5), T0),
        (H, 1, 1, bytearray(b"northern_hemisphere"), _long(7), T0),
        (H, 1, 1, bytearray(b"northern_hemisphere"), _long(7), T0),
        (H, 0, 2, bytearray(b"southern_hemisphere"), _long(3), T0),
        (H, 0, 3, bytearray(b"southern_hemisphere"), None, T0 + dt.timedelta(seconds=1)),
        (H, 0, 4, bytearray(b"equator"), bytearray(b"\x00\x00\x00\x09"), T0),
        (Q, 2, 8, _long(1772323200000), _long(15), T0),
        (Q, 2, 9, _long(1772323200000), _long(16), T0),
        (Q, 0, 1, _long(-900000), _long(-1), T0),
        ("other.topic", 0, 1, bytearray(b"x"), _long(1), T0),
    ]
    return spark.createDataFrame(rows, COUNT_TOPIC_RECORDS_SCHEMA)


def test_decoding_skips_other_topics_and_copies(spark):
    rows = decode_count_records(_records(spark)).collect()
    assert len(rows) == 8
    by_key = {(r["topic"], r["msg_partition"], r["msg_offset"]): r for r in rows}
    assert by_key[(H, 0, 4)]["count"] is None
    assert by_key[(H, 0, 3)]["count"] is None
    assert by_key[(Q, 0, 1)]["key_long"] == -900000 and by_key[(Q, 0, 1)]["count"] == -1
    assert by_key[(H, 0, 1)]["key_long"] is None and by_key[(Q, 2, 8)]["key_text"] is None


def test_latest_record_wins_and_deletions_remove_keys(spark):
    got = {(r["topic"], r["key"]): r["count"] for r in latest_published(_records(spark)).collect()}
    assert got == {
        (H, "northern_hemisphere"): 7,
        (H, "equator"): None,
        (Q, "1772323200000"): 16,
        (Q, "-900000"): -1,
    }
