"""Edge behaviour: boundaries, gaps, late data, grace, null keys and the equator."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from geotide.operators.ordering import with_running_count, with_running_max
from geotide.plans import counts, decode, jobs
from tables import BASE_MS, at, message, payload, write_geo, write_lookups

Q = 900000


def _in_order(minutes, key=1, partition=0):
    return [message(partition, i, key, payload(key, at(m)), at(m)) for i, m in enumerate(minutes)]


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_boundary_falls_in_the_later_quarter(spark, tmp_path):
    write_geo(str(tmp_path), _in_order([14 + 59.999 / 60, 15, 31]))
    got = _rows(counts.count_quarter_hour(spark, str(tmp_path)), "window_start_ms", "count")
    assert got == [(BASE_MS, 1), (BASE_MS + Q, 1), (BASE_MS + 2 * Q, 1)]


def test_gap_catches_up_and_never_emits_the_open_quarter(spark, tmp_path):
    folder = str(tmp_path)
    write_geo(folder, _in_order([0, 1, 50, 61]))
    got = _rows(counts.closed_quarter_counts(spark, folder), "window_start_ms", "count")
    assert got == [(BASE_MS, 2), (BASE_MS + 3 * Q, 1)]
    assert _rows(jobs.export_quarters_since(spark, folder), "window_start_ms", "count") == got


def test_ticks_publish_the_previous_quarter(spark, tmp_path):
    folder = str(tmp_path)
    write_geo(folder, _in_order([0, 1, 50, 61]))
    write_lookups(
        folder,
        [
            {"lookup_id": 1, "kind": "tick", "at_ts": at(15.1), "hemisphere": None},
            {"lookup_id": 2, "kind": "tick", "at_ts": at(30.1), "hemisphere": None},
            {"lookup_id": 3, "kind": "tick", "at_ts": at(60.1), "hemisphere": None},
            {"lookup_id": 4, "kind": "tick", "at_ts": at(60.2), "hemisphere": None},
            {"lookup_id": 5, "kind": "tick", "at_ts": None, "hemisphere": None},
        ],
    )
    got = _rows(jobs.rolled_up_quarter_job(spark, folder), "window_start_ms", "count")
    assert got == [(BASE_MS, 2), (BASE_MS + 3 * Q, 1)]


def test_late_message_dropped_with_zero_grace(spark, tmp_path):
    folder = str(tmp_path)
    write_geo(folder, _in_order([0, 16, 5, 31]))
    got = _rows(counts.closed_quarter_counts(spark, folder), "window_start_ms", "count")
    assert got == [(BASE_MS, 1), (BASE_MS + Q, 1)]
    late = counts.drop_late_events(spark, folder).collect()
    assert [(r["msg_offset"], r["window_start_ms"]) for r in late] == [(2, BASE_MS)]
    assert late[0]["stream_time"].replace(tzinfo=None) == at(16).replace(tzinfo=None)


def test_late_message_counted_within_grace(spark, tmp_path):
    folder = str(tmp_path)
    write_geo(folder, _in_order([0, 16, 17, 5]))
    got = _rows(counts.count_quarter_hour_by_id(spark, folder), "window_start_ms", "count")
    assert got == [(BASE_MS, 2), (BASE_MS + Q, 2)]
    zero = _rows(counts.count_with_grace(spark, folder, grace_minutes=0), "window_start_ms", "count")
    assert zero == [(BASE_MS, 1), (BASE_MS + Q, 2)]


def test_partitions_are_judged_apart(spark, tmp_path):
    folder = str(tmp_path)
    rows = _in_order([0, 40], partition=0) + _in_order([5], partition=1)
    write_geo(folder, rows)
    assert counts.drop_late_events(spark, folder).count() == 0


def test_null_key_and_equator(spark, tmp_path):
    folder = str(tmp_path)
    # Made-up messages for the test: a null key, the equator twice, an
    # out-of-range latitude and a truncated payload delivered twice.
    rows = [
        message(0, 0, None, payload(1, at(0), 10.0), at(0)),
        message(0, 1, 2, payload(2, at(1), 0.0), at(1)),
        message(0, 2, 3, payload(3, at(2), -0.0), at(2)),
        message(0, 3, 4, payload(4, at(3), 95.0), at(3)),
        message(0, 4, 5, '{"id":5,"latitude":', at(4)),
        message(0, 4, 5, '{"id":5,"latitude":', at(4)),
    ]
    write_geo(folder, rows)
    assert counts.count_quarter_hour_by_id(spark, folder).groupBy().sum("count").first()[0] == 4
    assert _rows(counts.count_quarter_hour(spark, folder), "count") == [(4,)]
    assert _rows(decode.filter_northern(spark, folder), "msg_offset") == [(0,), (3,)]
    assert decode.filter_southern(spark, folder).count() == 0
    assert _rows(decode.drop_equator(spark, folder), "msg_offset") == [(0,), (3,)]
    assert _rows(decode.rejected_messages(spark, folder), "msg_offset") == [(4,)]
    tally = jobs.observe_hemispheres(spark, folder).first()
    assert (tally["northern"], tally["southern"], tally["other"]) == (2, 0, 3)


def test_blocked_scans_match_plain_windows(spark):
    rng = random.Random(7)
    rows = []
    for p in range(3):
        for o in rng.sample(range(1000), 300):
            rows.append((p, o, rng.randrange(0, 10_000), rng.choice(["a", "b"])))
    df = spark.createDataFrame(rows, "msg_partition int, msg_offset long, record_ms long, g string")
    plain = Window.partitionBy("msg_partition").orderBy("msg_offset").rowsBetween(Window.unboundedPreceding, 0)
    expected = df.withColumn("stream_ms", F.max("record_ms").over(plain))
    got = with_running_max(df, block_offsets=16)
    assert sorted(got.select("msg_partition", "msg_offset", "stream_ms").collect()) == sorted(
        expected.select("msg_partition", "msg_offset", "stream_ms").collect()
    )
    numbered = with_running_count(df, group="g", block_offsets=16)
    by_group = {}
    for r in numbered.collect():
        by_group.setdefault(r["g"], []).append(((r["msg_partition"], r["msg_offset"]), r["count"]))
    for items in by_group.values():
        items.sort()
        assert [c for _, c in items] == list(range(1, len(items) + 1))


def test_seeded_scans_continue_earlier_input(spark):
    df = spark.createDataFrame([(0, 10, 5), (0, 11, 3), (1, 4, 1)], "msg_partition int, msg_offset long, record_ms long")
    seed = spark.createDataFrame([(0, 9)], "msg_partition int, seed_max long")
    got = sorted((r[0], r[1], r[2]) for r in with_running_max(df, seed=seed).select("msg_partition", "msg_offset", "stream_ms").collect())
    assert got == [(0, 10, 9), (0, 11, 9), (1, 4, 1)]
