"""Classic cases: an hour of one-a-minute events, a hemisphere split, and questions asked during them."""

from __future__ import annotations

import pytest

from geotide.plans import counts, decode, jobs, lookups
from tables import BASE_MS, at, message, minute_events, payload, write_geo, write_lookups

Q = 900000


@pytest.fixture(scope="module", params=[30, 3])
def hour_of_minutes(tmp_path_factory, request):
    """61 events one a minute from 00:00 to 01:00, plus lookups asked during it."""
    folder = str(tmp_path_factory.mktemp("hour"))
    write_geo(folder, minute_events(61, ids=request.param))
    write_lookups(
        folder,
        [
            {"lookup_id": 1, "kind": "quarter_total", "at_ts": at(43 + 23 / 60), "hemisphere": None},
            {"lookup_id": 2, "kind": "quarter_total", "at_ts": at(64 + 43 / 60), "hemisphere": None},
            {"lookup_id": 3, "kind": "quarter_by_id", "at_ts": at(43 + 23 / 60), "hemisphere": None},
            {"lookup_id": 4, "kind": "quarter_by_id", "at_ts": at(64 + 43 / 60), "hemisphere": None},
        ],
    )
    return folder, request.param


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_four_closed_quarters_of_fifteen(spark, hour_of_minutes):
    folder, _ = hour_of_minutes
    got = _rows(counts.closed_quarter_counts(spark, folder), "window_start_ms", "count")
    assert got == [(BASE_MS + i * Q, 15) for i in range(4)]


def test_open_quarter_holds_one(spark, hour_of_minutes):
    folder, _ = hour_of_minutes
    status = _rows(counts.quarter_hour_status(spark, folder), "window_start_ms", "count", "finalized")
    assert status == [(BASE_MS + i * Q, 15, True) for i in range(4)] + [(BASE_MS + 4 * Q, 1, False)]


def test_streamed_totals_equal_four_rows(spark, hour_of_minutes):
    folder, _ = hour_of_minutes
    got = _rows(jobs.publish_closed_quarter_totals(spark, folder), "window_start_ms", "count")
    assert got == [(BASE_MS + i * Q, 15) for i in range(4)]


def test_lookups_select_the_quarter_not_a_cutoff(spark, hour_of_minutes):
    folder, ids = hour_of_minutes
    at_rows = _rows(lookups.quarter_count_at(spark, folder), "lookup_id", "count")
    assert at_rows == [(1, 15), (2, 1)]
    by_id = lookups.quarter_counts_by_id_at(spark, folder).collect()
    totals = {r["lookup_id"]: r["total"] for r in by_id}
    assert totals == {3: 15, 4: 1}
    per_id = sorted((r["id"], r["count"]) for r in by_id if r["lookup_id"] == 3)
    expected = {}
    for i in range(30, 45):
        expected[i % ids + 1] = expected.get(i % ids + 1, 0) + 1
    assert per_id == sorted(expected.items())


def test_last_30_minutes_sums(spark, tmp_path):
    folder = str(tmp_path)
    write_geo(folder, minute_events(60, ids=3))
    write_lookups(
        folder,
        [
            {"lookup_id": 1, "kind": "last_30_minutes", "at_ts": at(59 + 23 / 60), "hemisphere": None},
            {"lookup_id": 2, "kind": "last_30_minutes", "at_ts": at(78 + 43 / 60), "hemisphere": None},
        ],
    )
    rows = lookups.last_30_minutes_at(spark, folder).collect()
    assert {r["lookup_id"]: r["total"] for r in rows} == {1: 30, 2: 12}
    sliding = counts.count_last_30_minutes_by_id(spark, folder)
    assert sliding.select("window_start_ms").distinct().count() == 89
    assert sliding.groupBy().sum("count").first()[0] == 1800


def test_hemispheres_fifteen_and_ten(spark, tmp_path):
    folder = str(tmp_path)
    north = [message(0, i, i + 1, payload(i + 1, at(i), 10.0 + i), at(i)) for i in range(15)]
    south = [message(0, 15 + i, i + 1, payload(i + 1, at(15 + i), -10.0 - i), at(15 + i)) for i in range(10)]
    write_geo(folder, north + south)
    write_lookups(
        folder,
        [
            {"lookup_id": 1, "kind": "hemisphere", "at_ts": at(30), "hemisphere": "northern_hemisphere"},
            {"lookup_id": 2, "kind": "hemisphere", "at_ts": at(30), "hemisphere": "southern_hemisphere"},
            {"lookup_id": 3, "kind": "hemisphere", "at_ts": None, "hemisphere": " northern_hemisphere"},
        ],
    )
    assert decode.filter_northern(spark, folder).count() == 15
    assert decode.filter_southern(spark, folder).count() == 10
    routed = jobs.hemisphere_routing_job(spark, folder)
    assert _rows(routed.groupBy("hemisphere").count(), "hemisphere", "count") == [
        ("northern_hemisphere", 15),
        ("southern_hemisphere", 10),
    ]
    stats = _rows(jobs.hemisphere_stats_job(spark, folder), "hemisphere", "count")
    assert stats == [("northern_hemisphere", 15), ("southern_hemisphere", 10)]
    answers = _rows(lookups.hemisphere_count_lookup(spark, folder), "lookup_id", "count")
    assert answers == [(1, 15), (2, 10), (3, None)]


def test_rollup_equals_direct_totals_on_clean_input(spark, hour_of_minutes):
    folder, _ = hour_of_minutes
    rolled = _rows(counts.rollup_quarter_hour(spark, folder), "window_start_ms", "count")
    direct = _rows(counts.count_quarter_hour(spark, folder), "window_start_ms", "count")
    assert rolled == direct


def test_retention_and_grace_parameters(spark, hour_of_minutes):
    folder, _ = hour_of_minutes
    # T is 01:00; keeping 40 minutes leaves the windows starting after 00:20.
    kept = counts.retain_recent_windows(spark, folder, retention_ms=40 * 60000)
    assert sorted({r["window_start_ms"] for r in kept.collect()}) == [BASE_MS + i * Q for i in (2, 3, 4)]
    prev = lookups.previous_quarter_start(spark, folder, grace_ms=5 * 60000).collect()
    # Asked at 00:43:23 with 5 minutes of grace: floor(00:38:23) = 00:30, minus a quarter = 00:15.
    assert {r["lookup_id"]: r["previous_start_ms"] for r in prev}[1] == BASE_MS + Q
