"""Outputs of one read of the stream: their own progress, outputs added later, and answers from stored counts."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from geotide.functions.time import QUARTER_GRACE_MS
from geotide.operators import windows as win
from geotide.operators.messages import  filter_northern
from geotide.plans import counts, jobs, lookups
from geotide.sources.tables import read_lookups
from geotide.streaming.jobs import CustomOutputsJob, DeployedPositionJob, Output
from tables import GEO_SCHEMA, at, message, payload


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _append(source, k, offsets):
    source.mkdir(exist_ok=True)
    rows = [message(0, o, o % 2, payload(o % 2, at(o * 7)), at(o * 7)) for o in offsets]
    pq.write_table(pa.Table.from_pylist(rows, GEO_SCHEMA), f"{source}/part-{k}.parquet")


def by_hour(keyed):
    return win.count_by_id_tumbling(keyed, size_ms=3_600_000, grace_ms=QUARTER_GRACE_MS)


def test_answers_from_stored_counts(spark, odd, tmp_path):
    jobs.deployed_position_job(spark, odd, str(tmp_path / "job"))
    job = DeployedPositionJob(str(tmp_path / "job"))
    questions = read_lookups(spark, odd)
    for compacted in (False, True):
        for name in ("quarter_counts_by_id_at", "last_30_minutes_at", "quarter_count_at"):
            got = getattr(job, name)(spark, questions)
            assert _rows(got) == _rows(getattr(lookups, name)(spark, odd)) != Counter()
        if not compacted:
            job.compact(spark)
    assert _rows(job.sliding_counts_by_id(spark)) == _rows(counts.count_last_30_minutes_by_id(spark, odd))
