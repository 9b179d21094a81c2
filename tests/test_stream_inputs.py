"""Streams over files out of offset order and over tables stored as folders."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from geotide.functions.payload import parse_payload, payload_columns
from geotide.plans import jobs as plans
from geotide.sources.tables import GEO_MESSAGES_SCHEMA
from geotide.streaming.jobs import ClosedQuarterJob, DeployedPositionJob, ExportSinceJob, LandingJob
from tables import  at, payload


def _write(spark, offsets, path):
    rows = [(0, o, 7, '{"id":7,"latitude":1.0}') for o in offsets]
    df = spark.createDataFrame(rows, "msg_partition int, msg_offset long, key long, value string")
    df = df.selectExpr("*", "timestamp_millis(1000 * msg_offset) as record_ts")
    df.select(*GEO_MESSAGES_SCHEMA.fieldNames()).coalesce(1).write.mode("append").parquet(path)


def test_table_as_folder(spark, tiny, tmp_path):
    table = spark.read.parquet(f"{tiny}/geo_messages.parquet")
    table.repartition(4).write.parquet(str(tmp_path / "geo_messages.parquet"))
    assert plans.read_geo_stream(spark, str(tmp_path)).count() == plans.read_geo_stream(spark, tiny).count() > 0
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        plans.read_geo_stream(spark, str(tmp_path / "missing"))


def test_payloads_with_hidden_ends_and_other_numbers_are_invalid(spark):
    texts = ['{"id":1,"latitude":5}] garbage }', '{"id":1}],[{"id":2}', '{"latitude":"45.1d"}', '{"latitude":"0x1p3"}']
    texts += [' {"id":1,"latitude":"45.1"} ', '{"latitude":-1.5E1}', "{}"]
    rows = spark.createDataFrame([(t,) for t in texts], "value string").withColumn("parsed", parse_payload("value"))
    valid = [r[0] for r in rows.select(payload_columns("value", "parsed")["valid"]).collect()]
    assert valid == [False] * 4 + [True] * 3
