"""Every query with a DuckDB form matches it on the dirty table copy and on sf0.001."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from conftest_shared import duck_for
from geotide.plans import archive, counts, decode, history, jobs, lookups, reports, topics

CASES = [
    (decode, "decode_geo_json"),
    (decode, "rejected_messages"),
    (decode, "extract_latitude"),
    (decode, "drop_equator"),
    (decode, "filter_northern"),
    (decode, "filter_southern"),
    (decode, "key_by_hemisphere"),
    (decode, "key_by_quarter_start"),
    (decode, "key_by_quarter_label"),
    (counts, "count_quarter_hour_by_id"),
    (counts, "count_last_30_minutes_by_id"),
    (counts, "count_quarter_hour"),
    (counts, "quarter_hour_status"),
    (counts, "closed_quarter_counts"),
    (counts, "rollup_quarter_hour"),
    (counts, "count_by_quarter_label"),
    (counts, "count_with_grace"),
    (counts, "retain_recent_windows"),
    (counts, "drop_late_events"),
    (counts, "late_events_by_quarter"),
    (counts, "totals_by_quarter_window"),
    (counts, "totals_by_sliding_window"),
    (counts, "hemisphere_counts_by_quarter"),
    (lookups, "count_by_hemisphere"),
    (lookups, "quarter_start"),
    (lookups, "previous_quarter_start"),
    (lookups, "last_30_minutes_start"),
    (lookups, "window_label"),
    (lookups, "hemisphere_count_lookup"),
    (lookups, "quarter_count_at"),
    (lookups, "quarter_counts_by_id_at"),
    (lookups, "last_30_minutes_at"),
    (lookups, "answer_lookups"),
    (reports, "rejects_by_hour"),
    (reports, "emitter_report"),
    (reports, "partition_lateness"),
    (reports, "partition_lag_by_quarter"),
    (reports, "redelivery_report"),
    (reports, "clock_disagreements"),
    (reports, "key_payload_mismatches"),
    (archive, "backfill_archive_counts"),
    (archive, "archive_hemisphere_counts"),
    (topics, "latest_published_totals"),
    (topics, "reconcile_published_quarters"),
    (topics, "quarter_republications"),
    (jobs, "read_geo_stream"),
    (jobs, "quarantine_malformed"),
    (jobs, "deployed_position_job"),
    (jobs, "publish_closed_quarter_totals"),
    (jobs, "export_quarters_since"),
    (jobs, "hemisphere_routing_job"),
    (jobs, "hemisphere_stats_job"),
    (jobs, "observe_hemispheres"),
    (jobs, "rolled_up_quarter_job"),
    (jobs, "labelled_quarter_counts_job"),
    (jobs, "read_count_stream"),
    (jobs, "custom_outputs_job"),
    (jobs, "current_positions_job"),
    (jobs, "publish_count_topics_job"),
    (jobs, "archive_stream_job"),
    (history, "hemisphere_crossings"),
    (history, "compare_quarters_with_usual"),
]


@pytest.fixture(scope="module")
def odd_duck(odd):
    return duck_for(odd)


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_duckdb_sql_on_odd_rows(spark, odd, odd_duck, module, name):
    df = getattr(module, name)(spark, odd)
    assert_same_rows(df, odd_duck, getattr(module, f"{name.upper()}_SQL"))


SMALL = ["closed_quarter_counts", "count_last_30_minutes_by_id", "answer_lookups", "hemisphere_count_lookup"]


@pytest.mark.parametrize("name", SMALL)
def test_matches_duckdb_sql_on_sf0_001(spark, tiny, name):
    module = counts if hasattr(counts, name) else lookups
    df = getattr(module, name)(spark, tiny)
    assert_same_rows(df, duck_for(tiny), getattr(module, f"{name.upper()}_SQL"))


def test_batch_forms_of_jobs_match_their_sql(spark, odd, odd_duck):
    assert_same_rows(
        jobs.routed_messages(spark, odd), odd_duck, jobs.HEMISPHERE_ROUTING_JOB_SQL
    )
    assert_same_rows(jobs.hemisphere_tally(spark, odd), odd_duck, jobs.OBSERVE_HEMISPHERES_SQL)
    assert_same_rows(jobs.ticked_quarter_totals(spark, odd), odd_duck, jobs.ROLLED_UP_QUARTER_JOB_SQL)
    assert_same_rows(jobs.held_label_counts(spark, odd), odd_duck, jobs.LABELLED_QUARTER_COUNTS_JOB_SQL)
