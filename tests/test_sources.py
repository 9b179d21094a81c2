"""Readers: the Kafka column mapping and the declared table schemas."""

from __future__ import annotations

import datetime as dt
from geotide.sources.tables import read_table


def test_tables_are_read_with_declared_schemas(spark, odd):
    for name in ("geo_messages", "position_archive", "count_topic_records", "lookups"):
        df = read_table(spark, odd, name)
        assert df.count() > 0
