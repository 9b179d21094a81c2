"""Fixtures for the suite: a local Spark session and DuckDB copies of the test tables."""

from conftest_shared import data_root, duck_for, odd, sf001, spark, tiny

__all__ = ["data_root", "duck_for", "odd", "sf001", "spark", "tiny"]
