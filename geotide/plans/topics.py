"""Queries over the published count topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geotide.operators import topics
from geotide.plans import counts
from geotide.sources.tables import read_count_topic_records


def latest_published_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compacted view: the latest published count per topic and key."""
    return topics.latest_published(read_count_topic_records(spark, base_dir))


def reconcile_published_quarters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published quarter totals side by side with totals recomputed from the messages."""
    published = topics.published_quarter_totals(read_count_topic_records(spark, base_dir))
    return topics.reconcile(published, counts.closed_quarter_counts(spark, base_dir))


def quarter_republications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarters published more than once with differing counts, beside the recomputed total."""
    return topics.quarter_republications(
        read_count_topic_records(spark, base_dir), counts.closed_quarter_counts(spark, base_dir)
    )


def _be_long(col: str) -> str:
    # 8 bytes, big-endian, two's complement.
    return (
        f"CASE WHEN octet_length({col}) = 8 THEN "
        f"CAST(('0x' || hex({col}))::UBIGINT::BIGINT AS BIGINT) END"
    )


_LATEST = f"""
  ranked AS (
    SELECT topic, key, value, record_ts,
           row_number() OVER (PARTITION BY topic, key
                              ORDER BY record_ts DESC, msg_partition DESC, msg_offset DESC) AS rn
    FROM count_topic_records
    WHERE topic IN ('positions.hemisphere.totals', 'positions.quarter.totals')
  ),
  latest AS (SELECT * FROM ranked WHERE rn = 1 AND value IS NOT NULL)"""

LATEST_PUBLISHED_TOTALS_SQL = f"""
WITH {_LATEST}
SELECT topic,
       CASE WHEN topic = 'positions.hemisphere.totals' THEN decode(key)
            ELSE CAST({_be_long('key')} AS VARCHAR) END AS key,
       {_be_long('value')} AS count, record_ts
FROM latest"""

RECONCILE_PUBLISHED_QUARTERS_SQL = f"""
WITH {_LATEST},
  published AS (
    SELECT {_be_long('key')} AS window_start_ms, {_be_long('value')} AS published
    FROM latest WHERE topic = 'positions.quarter.totals'
  ),
  recomputed AS ({counts.CLOSED_QUARTER_COUNTS_SQL})
SELECT coalesce(p.window_start_ms, r.window_start_ms) AS window_start_ms, p.published,
       r.count AS recomputed, p.published - r.count AS diff
FROM (SELECT * FROM published WHERE window_start_ms IS NOT NULL) p
FULL OUTER JOIN recomputed r ON p.window_start_ms = r.window_start_ms"""

QUARTER_REPUBLICATIONS_SQL = f"""
WITH recs AS (
    SELECT DISTINCT topic, msg_partition, msg_offset, key, value, record_ts FROM count_topic_records
    WHERE topic = 'positions.quarter.totals'
  ),
  vals AS (SELECT *, {_be_long('value')} AS cnt FROM recs),
  kept AS (SELECT * FROM vals WHERE cnt IS NOT NULL),
  ranked AS (
    SELECT key, cnt,
           row_number() OVER (PARTITION BY key ORDER BY record_ts, msg_partition, msg_offset) AS first_rank,
           row_number() OVER (PARTITION BY key ORDER BY record_ts DESC, msg_partition DESC, msg_offset DESC) AS last_rank,
           count(*) OVER (PARTITION BY key) AS publications,
           min(cnt) OVER (PARTITION BY key) AS low, max(cnt) OVER (PARTITION BY key) AS high
    FROM kept
  ),
  changed AS (
    SELECT {_be_long('key')} AS window_start_ms, any_value(publications) AS publications,
           max(CASE WHEN first_rank = 1 THEN cnt END) AS first_count,
           max(CASE WHEN last_rank = 1 THEN cnt END) AS latest_count
    FROM ranked WHERE publications > 1 AND low <> high GROUP BY key
  ),
  recomputed AS ({counts.CLOSED_QUARTER_COUNTS_SQL})
SELECT c.window_start_ms, c.publications, c.first_count, c.latest_count, r.count AS recomputed
FROM changed c LEFT JOIN recomputed r ON r.window_start_ms = c.window_start_ms
WHERE c.window_start_ms IS NOT NULL"""
