"""Laws the results must obey, where no SQL states the exact rows."""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F

from geotide.operators.archive import distinct_reports
from geotide.plans import archive, counts, decode, reports
from geotide.sources.tables import read_position_archive
from geotide.streaming.jobs import HemisphereStatsJob, LabelledQuarterJob


def test_changelog_counts_each_hemisphere_one_to_n(spark, odd):
    rows = counts.hemisphere_changelog(spark, odd).collect()
    totals = {r["hemisphere"]: r["count"] for r in counts.hemisphere_counts_by_quarter(spark, odd).groupBy("hemisphere").agg(F.sum("count").alias("count")).collect()}
    by_hemi = {}
    for r in rows:
        by_hemi.setdefault(r["hemisphere"], []).append(r)
    for name, items in by_hemi.items():
        assert sorted(r["count"] for r in items) == list(range(1, len(items) + 1))
        last = {}
        for r in sorted(items, key=lambda r: (r["msg_partition"], r["msg_offset"])):
            if r["msg_partition"] in last:
                assert r["count"] > last[r["msg_partition"]]
            last[r["msg_partition"]] = r["count"]
    assert len(rows) == decode.drop_equator(spark, odd).count()
    assert set(by_hemi) == set(totals)


def test_counts_never_fall_as_grace_grows(spark, odd):
    def as_map(g):
        return {(r["id"], r["window_start_ms"]): r["count"] for r in counts.count_with_grace(spark, odd, g).collect()}

    small, medium, full = as_map(0), as_map(60), as_map(1425)
    for key, n in small.items():
        assert medium[key] >= n
    for key, n in medium.items():
        assert full[key] >= n
    assert full == {(r["id"], r["window_start_ms"]): r["count"] for r in counts.count_quarter_hour_by_id(spark, odd).collect()}


def test_lateness_is_ordered(spark, odd):
    for r in counts.late_events_by_quarter(spark, odd).collect():
        assert r["late_default_grace"] <= r["late_zero_grace"] <= r["messages"]


def test_rejects_add_up_to_the_quarantine(spark, odd):
    total = reports.rejects_by_hour(spark, odd).groupBy().sum("rejects").first()[0]
    assert total == decode.rejected_messages(spark, odd).count()
    valid = decode.decode_geo_json(spark, odd).where("valid").count()
    assert valid + total == decode.decode_geo_json(spark, odd).count()


def test_published_json_reads_back_as_the_archive(spark, odd):
    out = archive.publish_geo_json(spark, odd).collect()
    expected = {}
    for r in distinct_reports(read_position_archive(spark, odd)).collect():
        if math.isfinite(r["latitude"]) and math.isfinite(r["longitude"]):
            expected[(r["id"], r["ts_ms"], r["event_time"])] = (r["latitude"], r["longitude"])
    assert len(out) == len(expected)
    for r in out:
        body = json.loads(r["value"])
        assert set(body) == {"id", "timestamp", "latitude", "longitude"}
        assert body["id"] == r["key"]
        lat, lon = expected[(body["id"], body["timestamp"], r["record_ts"])]
        assert body["latitude"] == lat and math.copysign(1, body["latitude"]) == math.copysign(1, lat)
        assert body["longitude"] == lon
