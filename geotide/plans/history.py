"""Histories over whole tables: crossings between hemispheres, and quarters against the usual level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotide.functions.time import DAY_MS, QUARTER_MS
from geotide.operators import archive as arc
from geotide.operators import hemisphere as hemi
from geotide.plans import counts
from geotide.plans.common import SQL_DECODED, decoded, with_sql
from geotide.sources.tables import read_position_archive


def hemisphere_crossings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message with which an emitter (the message key) entered the other hemisphere."""
    return hemi.hemisphere_crossings(decoded(spark, base_dir))


def compare_quarters_with_usual(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each finished quarter's total beside the archive's median total at that time of day.

    Quarters without messages between the first and the last one have count 0, so that an
    outage shows. ``ratio`` is null where the usual total is 0 or the archive is empty.
    """
    closed = counts.closed_quarter_counts(spark, base_dir)
    start = F.col("window_start_ms")
    quarters = arc.every_quarter(closed.agg(F.min(start).alias("first"), F.max(start).alias("last")))
    usual = arc.usual_quarter_totals(arc.distinct_reports(read_position_archive(spark, base_dir)))
    filled = quarters.join(closed, "window_start_ms", "left").withColumn("day_ms", F.pmod(start, F.lit(DAY_MS)))
    return filled.join(usual, "day_ms", "left").select(
        "window_start_ms",
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        "usual",
        F.when(F.col("usual") != 0, F.coalesce("count", F.lit(0)) / F.col("usual")).alias("ratio"),
    )


HEMISPHERE_CROSSINGS_SQL = with_sql(
    """SELECT msg_partition, msg_offset, key AS id, record_ts, previous_ts,
       CASE WHEN lat0 > 0 THEN 'northern_hemisphere' ELSE 'southern_hemisphere' END AS hemisphere
FROM (SELECT *, lag(lat0) OVER w AS previous_lat, lag(record_ts) OVER w AS previous_ts
      FROM decoded WHERE key IS NOT NULL AND lat0 <> 0
      WINDOW w AS (PARTITION BY key ORDER BY record_ts, msg_partition, msg_offset))
WHERE (lat0 > 0) <> (previous_lat > 0)""",
    SQL_DECODED,
)
COMPARE_QUARTERS_WITH_USUAL_SQL = f"""
WITH closed AS ({counts.CLOSED_QUARTER_COUNTS_SQL}),
     reports AS (SELECT DISTINCT * FROM position_archive),
     per_quarter AS (SELECT epoch_ms(event_time) // {QUARTER_MS} AS q, count(*) AS n FROM reports GROUP BY 1),
     days AS (SELECT unnest(range(min(q) // 96, max(q) // 96 + 1)) AS d FROM per_quarter),
     usual AS (SELECT slot, median(coalesce(n, 0)) AS usual
               FROM days CROSS JOIN range(96) AS slots(slot) LEFT JOIN per_quarter ON q = d * 96 + slot GROUP BY slot),
     quarters AS (SELECT unnest(range(min(window_start_ms), max(window_start_ms) + 1, {QUARTER_MS})) AS s FROM closed)
SELECT s AS window_start_ms, coalesce(count, 0) AS count, usual,
       CASE WHEN usual <> 0 THEN coalesce(count, 0) / usual END AS ratio
FROM quarters LEFT JOIN closed ON window_start_ms = s LEFT JOIN usual ON slot = (s // {QUARTER_MS}) % 96"""
