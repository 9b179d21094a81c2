"""Column functions: time buckets, wire codecs and strict payload decoding."""

from __future__ import annotations

import math


from geotide.functions import (
    last_30_minutes_start,
    parse_payload,
    payload_columns,
    previous_quarter_start,
    quarter_start,
    window_label,
)


def _one(spark, expr, value, ddl="v long"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def test_quarter_start_floors_also_before_1970(spark):
    assert _one(spark, quarter_start("v"), 1577837700000) == 1577837700000
    assert _one(spark, quarter_start("v"), 1577837699999) == 1577836800000
    assert _one(spark, quarter_start("v"), -1) == -900000
    assert _one(spark, quarter_start("v"), -900000) == -900000


def test_previous_quarter_start_applies_grace(spark):
    # 00:15:00.000 gives 00:00 with no grace.
    assert _one(spark, previous_quarter_start("v"), 1577837700000) == 1577836800000
    assert _one(spark, previous_quarter_start("v", 60000), 1577837700000) == 1577835900000


def test_last_30_minutes_start_floors_to_the_minute(spark):
    # Asked at 2020-01-01 00:59:23 the window is [00:29, 00:59).
    at = 1577836800000 + 59 * 60000 + 23000
    assert _one(spark, last_30_minutes_start("v"), at) == 1577836800000 + 29 * 60000


def test_window_label_text(spark):
    assert _one(spark, window_label("v"), 1772323200000) == "1772323200000/1772324100000"
    assert _one(spark, window_label("v"), -900000) == "-900000/0"


# Made-up payloads for the test, covering each accepted and rejected form.
PAYLOADS = [
    ('{"id":7,"latitude":45.5,"longitude":11.25,"timestamp":1577836800000}', True, (7, 1577836800000, 45.5, 11.25)),
    ('  {"id": 7, "timestamp": 5, "latitude": -1.5, "longitude": 2}\n', True, (7, 5, -1.5, 2.0)),
    ('{"id":1,"latitude":95.0,"x":3,"note":"caf\\u00e9 } {"}', True, (1, 0, 95.0, 0.0)),
    ('{}', True, (0, 0, 0.0, 0.0)),
    ('{"id":1,"latitude":null}', True, (1, 0, 0.0, 0.0)),
    ('{"id":"12","timestamp":"1772651404734","latitude":"45.1"}', True, (12, 1772651404734, 45.1, 0.0)),
    ('{"id":1,"latitude":-0.0}', True, (1, 0, -0.0, 0.0)),
    ('{"id":1,"latitude":1.5,', False, None),
    ("", False, None),
    ("   ", False, None),
    ("{'id':1,'latitude':1.5}", False, None),
    ('{"id":1,"latitude":NaN}', False, None),
    ('{"latitude":1e999}', False, None),
    ('{"id":1,"latitude":"abc"}', False, None),
    ('{"id":1,"latitude":"NaN"}', False, None),
    ("null", False, None),
    ('{"id":1,"latitude":1.5} x', False, None),
    ('{"id":1} {"id":2}', False, None),
    ('{"id":1},{"id":2}', False, None),
    ('{"id":1}]', False, None),
    ('[{"id":1}]', False, None),
    ("5", False, None),
    ('{"id":1.5}', False, None),
    ('{"id":true}', False, None),
    ('<position id="1" lat="2"/>', False, None),
    (None, False, None),
]


def test_payload_decoding_cases(spark):
    df = spark.createDataFrame([(v,) for v, _, _ in PAYLOADS], "value string")
    df = df.withColumn("_p", parse_payload("value"))
    cols = payload_columns("value", "_p")
    rows = df.select("value", *[cols[k].alias(k) for k in ["valid", "id", "ts_ms", "latitude", "longitude"]]).collect()
    by_value = {r["value"]: r for r in rows}
    for value, valid, fields in PAYLOADS:
        r = by_value[value]
        assert r["valid"] is valid, value
        if valid:
            assert (r["id"], r["ts_ms"], r["latitude"], r["longitude"]) == fields, value
            assert math.copysign(1.0, r["latitude"]) == math.copysign(1.0, fields[2]), value
        else:
            assert r["id"] is None and r["latitude"] is None, value


def test_negative_zero_survives_deduplication(spark):
    from geotide.operators.messages import decode_messages

    # Made-up redelivered message whose latitude is negative zero.
    raw = spark.createDataFrame(
        [(0, 5, 1, '{"id":1,"latitude":-0.0}', None)] * 2,
        "msg_partition int, msg_offset long, key long, value string, record_ts timestamp",
    )
    rows = decode_messages(raw).collect()
    assert len(rows) == 1
    assert math.copysign(1.0, rows[0]["latitude"]) < 0


def test_extreme_payload_times_do_not_fail_queries(spark):
    lowest = -(2**63) + 5
    assert _one(spark, quarter_start("v"), lowest) is None
    assert _one(spark, window_label(quarter_start("v")), 2**63 - 5) is None
