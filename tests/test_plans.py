"""Plan shape: the properties that keep the queries scalable stay true."""

from __future__ import annotations

import re

import pytest

from geotide.plans import counts, decode, lookups, reports, topics

BATCH_QUERIES = [
    (decode, "decode_geo_json"),
    (decode, "filter_northern"),
    (counts, "closed_quarter_counts"),
    (counts, "count_last_30_minutes_by_id"),
    (counts, "hemisphere_changelog"),
    (lookups, "answer_lookups"),
    (lookups, "last_30_minutes_at"),
    (reports, "emitter_report"),
    (topics, "reconcile_published_quarters"),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", BATCH_QUERIES, ids=[n for _, n in BATCH_QUERIES])
def test_no_pair_joins_python_or_global_windows(spark, tiny, module, name):
    plan = _plan(getattr(module, name)(spark, tiny))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert not re.search(r"Window \[[^\]]*\], \[\]", plan), "window without a partition key"
    singles = re.findall(r"Exchange SinglePartition", plan)
    # Only the global maximum of record time may be gathered, after partial aggregation.
    assert len(singles) <= 2


def test_decoded_shuffle_is_reused_by_both_scan_branches(spark, tiny):
    df = counts.closed_quarter_counts(spark, tiny)
    df.collect()
    assert "ReusedExchange" in _plan(df)


def test_scan_reads_only_needed_columns(spark, tiny):
    plan = _plan(counts.count_quarter_hour_by_id(spark, tiny))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all("value" not in s for s in schemas)
