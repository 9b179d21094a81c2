"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0.0:
            return "-0.0" if math.copysign(1.0, v) < 0 else "0.0"
        return repr(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        try:
            if getattr(v, "tzinfo", None) is not None:
                v = v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
        except Exception:
            pass
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def assert_same_rows(spark_df, con, sql: str, *, ordered: bool = False) -> int:
    cols, expected = rows_of_duck(con, sql)
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    got = rows_of_spark(spark_df)
    if ordered:
        assert got == expected
    else:
        cg, ce = Counter(got), Counter(expected)
        if cg != ce:
            missing = list((ce - cg).elements())[:5]
            extra = list((cg - ce).elements())[:5]
            raise AssertionError(
                f"rows differ: {len(got)} vs {len(expected)}; missing {missing}; extra {extra}"
            )
    return len(got)
