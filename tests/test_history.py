"""Crossings, usual levels and custom outputs on small tables whose results were worked out by hand."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from geotide.plans import history
from geotide.streaming.jobs import CurrentPositionsJob, CustomOutputsJob, Output
from tables import BASE_MS, at, message, payload, write_geo

Q = 900000
ARCHIVE_SCHEMA = pa.schema(
    [("id", pa.int64()), ("ts_ms", pa.int64()), ("latitude", pa.float64()), ("longitude", pa.float64()), ("event_time", pa.timestamp("us", tz="UTC"))]
)


def _write_archive(folder, minutes):
    rows = [{"id": i, "ts_ms": 0, "latitude": 1.0, "longitude": 1.0, "event_time": at(m)} for i, m in enumerate(minutes)]
    pq.write_table(pa.Table.from_pylist(rows, ARCHIVE_SCHEMA), f"{folder}/position_archive.parquet")


def test_crossings_follow_record_time(spark, tmp_path):
    north, south, equator = (payload(1, at(0), lat) for lat in (5.0, -5.0, 0.0))
    write_geo(
        str(tmp_path),
        [
            message(0, 0, 1, north, at(0)),
            message(0, 1, 1, south, at(0.5)),  # enters the south within the minute
            message(0, 2, 1, equator, at(1)),
            message(0, 3, 1, north, at(90)),  # enters the north after a long gap
            message(0, 4, 1, south, at(2)),  # arrives late: still south, no crossing
            message(1, 0, 1, south, at(90)),  # same time, larger partition: comes after
            message(1, 1, 2, south, at(3)),
            message(1, 2, None, north, at(4)),
        ],
    )
    rows = history.hemisphere_crossings(spark, str(tmp_path)).orderBy("record_ts", "msg_partition").collect()
    got = [(r.msg_partition, r.msg_offset, r.hemisphere[:5], (r.record_ts - r.previous_ts).total_seconds()) for r in rows]
    assert got == [(0, 1, "south", 30), (0, 3, "north", 88 * 60), (1, 0, "south", 0)]


def test_quarters_beside_the_usual_level(spark, tmp_path):
    # Two messages in the first quarter, none in the second, one in the third; the last one closes it.
    write_geo(str(tmp_path), [message(0, i, 1, payload(1, at(m)), at(m)) for i, m in enumerate([0, 1, 31, 46])])
    day = 24 * 60
    # First quarter of the day: 4, 0 and 1 reports on three days; second: 2, 0, 2; third: none.
    _write_archive(str(tmp_path), [0, 1, 2, 3, 15, 16, 2 * day, 2 * day + 15, 2 * day + 16])
    rows = history.compare_quarters_with_usual(spark, str(tmp_path)).orderBy("window_start_ms").collect()
    assert [tuple(r) for r in rows] == [(BASE_MS, 2, 1.0, 2.0), (BASE_MS + Q, 0, 2.0, 0.0), (BASE_MS + 2 * Q, 1, 0.0, None)]
    _write_archive(str(tmp_path), [])
    rows = history.compare_quarters_with_usual(spark, str(tmp_path)).collect()
    assert [(r["usual"], r["ratio"]) for r in rows] == [(None, None)] * 3
