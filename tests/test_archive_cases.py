"""The archive backfill and the Kafka form of count records on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from geotide.operators.archive import distinct_reports
from geotide.operators.topics import latest_published
from geotide.plans.archive import write_backfill

MIDNIGHT = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
MINUTE = 60_000


def test_backfill_counts_each_report_once_per_window(spark, tmp_path):
    start = int(MIDNIGHT.timestamp() * 1000)
    seconds = [(1, 0), (1, 0), (1, 59), (1, 14 * 60 + 59), (1, 15 * 60), (2, -1), (None, 5)]
    rows = [(i, start + s * 1000, 1.0, 2.0, MIDNIGHT + dt.timedelta(seconds=s)) for i, s in seconds]
    schema = "id long, ts_ms long, latitude double, longitude double, event_time timestamp"
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        paths = write_backfill(distinct_reports(spark.createDataFrame(rows, schema)), str(tmp_path))
        read = {name: spark.read.parquet(path).collect() for name, path in paths.items()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)

    quarter = 15 * MINUTE
    by_id = {(r["id"], r["window_start_ms"] - start): r["count"] for r in read["quarter_counts_by_id"]}
    assert by_id == {(1, 0): 3, (1, quarter): 1, (2, -quarter): 1}
    totals = {r["window_start_ms"] - start: (r["count"], str(r["window_day"])) for r in read["quarter_totals"]}
    assert totals == {-quarter: (1, "2026-02-28"), 0: (4, "2026-03-01"), quarter: (1, "2026-03-01")}
    sliding = {(r["id"], (r["window_start_ms"] - start) // MINUTE): r["count"] for r in read["sliding_counts_by_id"]}
    assert [sliding.get((1, m)) for m in (-30, -29, -16, -15, -14, 0, 1, 14, 15, 16)] == [None, 2, 2, 3, 4, 4, 2, 2, 1, None]
    assert sum(i == 2 for i, _ in sliding) == 30
