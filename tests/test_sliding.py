"""Counts in sliding windows, worked out by hand."""

from __future__ import annotations

from geotide.functions.time import DAY_MS, MINUTE_MS
from geotide.operators import windows as win
from geotide.operators.archive import half_hour_totals
from tables import BASE_MS, at

MINUTES = "id long, minute_ms long, first_window_ms long, count long"


def _minute(id_: int, minute: int, count: int, first: int | None = None) -> tuple[int, int, int, int]:
    """Messages of a minute that count from the window ``first`` on, or in all thirty windows."""
    return id_, BASE_MS + minute * MINUTE_MS, BASE_MS + (minute - 29 if first is None else first) * MINUTE_MS, count


def test_windows_are_not_added_up_one_by_one(spark):
    day = BASE_MS // DAY_MS * DAY_MS
    rows = [(1, day + 5 * MINUTE_MS, 1, None), (1, day + 7 * MINUTE_MS, 1, None), (1, day + DAY_MS, 1, None)]  # windows on both sides of midnight
    timed = spark.createDataFrame(rows, "key long, record_ms long, n long, stream_ms long")
    counts = win.count_by_id_sliding(timed, grace_ms=None)
    found = {(r.window_start_ms - day) // MINUTE_MS: r["count"] for r in counts.collect()}
    assert found == {m: 1 + (-22 <= m <= 5) for m in range(-24, 8)} | {1440 - m: 1 for m in range(30)}
    # Every message has thirty windows, so an aggregate above their expansion needs thirty times the memory.
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 1


def test_backfill_spreads_minutes_without_adding_up_windows(spark):
    minutes = spark.createDataFrame([(1, BASE_MS, 2), (1, BASE_MS + 20 * MINUTE_MS, 1)], "id long, minute_ms long, count long")
    halves = half_hour_totals(minutes)
    found = {(r.window_start_ms - BASE_MS) // MINUTE_MS: r["count"] for r in halves.collect()}
    assert found == {m: 2 for m in range(-29, -9)} | {m: 3 for m in range(-9, 1)} | {m: 1 for m in range(1, 21)}
    assert "Aggregate" not in halves._jdf.queryExecution().optimizedPlan().toString()
