"""Inputs shared by the queries, and SQL fragments of their DuckDB forms.

The DuckDB SQL states each result in the plainest way DuckDB allows (a
``SELECT DISTINCT`` for deduplication, one window per partition for stream
time, JSON functions for the payload). Tests compare the Spark queries with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geotide.operators.messages import messages
from geotide.operators.windows import with_stream_time
from geotide.sources.tables import read_geo_messages


def geo_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw position topic of a folder of tables."""
    return read_geo_messages(spark, base_dir)


def decoded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated messages with payload fields and ``record_ms``."""
    return messages(geo_messages(spark, base_dir), decode=True)


def timed(spark: SparkSession, base_dir: str, *, decode: bool) -> DataFrame:
    """Deduplicated messages with per-partition stream time ``stream_ms``."""
    return with_stream_time(messages(geo_messages(spark, base_dir), decode=decode))


# --- DuckDB fragments -----------------------------------------------------------

def _int_ok(field: str) -> str:
    jt = f"json_type(obj, '$.{field}')"
    txt = f"json_extract_string(obj, '$.{field}')"
    return (
        f"({jt} IS NULL OR {jt} = 'NULL' OR "
        f"({jt} IN ('BIGINT', 'UBIGINT', 'VARCHAR') AND regexp_full_match(trim({txt}), '[+-]?[0-9]+') "
        f"AND TRY_CAST(trim({txt}) AS BIGINT) IS NOT NULL))"
    )


def _real_ok(field: str) -> str:
    jt = f"json_type(obj, '$.{field}')"
    txt = f"json_extract_string(obj, '$.{field}')"
    return (
        f"({jt} IS NULL OR {jt} = 'NULL' OR "
        f"({jt} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') "
        f"AND coalesce(isfinite(TRY_CAST(trim({txt}) AS DOUBLE)), false)))"
    )


SQL_MESSAGES = """
  msgs AS (
    SELECT DISTINCT msg_partition, msg_offset, key, value, record_ts,
           epoch_ms(record_ts) AS record_ms
    FROM geo_messages
  )"""

SQL_DECODED = SQL_MESSAGES + """,
  objs AS (
    SELECT *,
           CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
                THEN value END AS obj
    FROM msgs
  ),
  checked AS (
    SELECT *, (obj IS NOT NULL AND """ + " AND ".join(
    [_int_ok("id"), _int_ok("timestamp"), _real_ok("latitude"), _real_ok("longitude")]
) + """) AS ok
    FROM objs
  ),
  decoded AS (
    SELECT msg_partition, msg_offset, key, value, record_ts, record_ms,
           coalesce(ok, false) AS valid,
           CASE WHEN ok THEN coalesce(TRY_CAST(trim(json_extract_string(obj, '$.id')) AS BIGINT), 0) END AS id,
           CASE WHEN ok THEN coalesce(TRY_CAST(trim(json_extract_string(obj, '$.timestamp')) AS BIGINT), 0) END AS ts_ms,
           CASE WHEN ok THEN coalesce(TRY_CAST(trim(json_extract_string(obj, '$.latitude')) AS DOUBLE), 0.0) END AS latitude,
           CASE WHEN ok THEN coalesce(TRY_CAST(trim(json_extract_string(obj, '$.longitude')) AS DOUBLE), 0.0) END AS longitude,
           CASE WHEN ok THEN coalesce(TRY_CAST(trim(json_extract_string(obj, '$.latitude')) AS DOUBLE), 0.0) ELSE 0.0 END AS lat0
    FROM checked
  )"""

def sql_floor(expr: str, step: int) -> str:
    """DuckDB expression flooring ``expr`` to a multiple of ``step``, also below 0."""
    return f"(({expr}) - ((({expr}) % {step}) + {step}) % {step})"


def with_sql(body: str, fragment: str = SQL_DECODED) -> str:
    """A DuckDB query with the given CTE fragment in front of ``body``."""
    return "WITH" + fragment + "\n" + body
