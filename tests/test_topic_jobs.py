"""Count topics, the growing archive and partition lag on small tables worked out by hand."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from geotide.functions.time import QUARTER_MS
from geotide.operators.lag import partition_lag_by_quarter
from geotide.operators.messages import messages
from geotide.sources.tables import GEO_MESSAGES_SCHEMA, TOPIC_READS_SCHEMA
from geotide.streaming.jobs import ArchiveJob, CountTopicsJob
from tables import BASE_MS, GEO_SCHEMA, at, payload


def _write_file(folder, k: int, rows: list[dict]) -> None:
    pq.write_table(pa.Table.from_pylist(rows, GEO_SCHEMA), f"{folder}/part-{k}.parquet")
    os.utime(f"{folder}/part-{k}.parquet", (k + 1, k + 1))


def test_partition_lag_by_hand(spark):
    good = '{"id":1}'
    # Partition 0 closes the first quarter when it is read at minute 17; partition 1 has then been read up to minute 4.
    rows = [(0, 10, 1), (0, 11, 16), (0, 12, 31), (1, 5, 4), (1, 6, 9), (1, 7, 12), (1, 8, 17), (1, 9, 13), (2, 0, 2)]
    msgs = [(p, o, 1, None if (p, o) == (1, 7) else good, at(m)) for p, o, m in rows]
    reads = [(0, 10, at(2)), (0, 11, at(17)), (0, 11, at(17)), (0, 10, at(18)), (0, 12, at(32)), (1, 5, at(5)), (1, 9, at(20))]
    decoded = messages(spark.createDataFrame(msgs, GEO_MESSAGES_SCHEMA), decode=True)
    done = partition_lag_by_quarter(decoded, spark.createDataFrame(reads, TOPIC_READS_SCHEMA)).collect()
    minute, first, second = 60_000, BASE_MS, BASE_MS + QUARTER_MS
    # Of the first quarter, partition 1 adds minute 9 only: 12 has no payload and 13 is late. Partition 2 is never read.
    assert {(r.msg_partition, r.window_start_ms): (r.lag_ms, r.added_later) for r in done} == {
        (0, first): (0, 0), (1, first): (12 * minute, 1), (2, first): (None, 1),
        (0, second): (0, 0), (1, second): (14 * minute, 0), (2, second): (None, 0),
    }
    assert {r.closed_at.timestamp() for r in done} == {at(17).timestamp(), at(32).timestamp()}
