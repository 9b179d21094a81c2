"""Backfills and re-publishing from the typed position archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotide.functions.time import DAY_MS, HALF_HOUR_MS, MINUTE_MS, QUARTER_MS, epoch_ms, floor_to
from geotide.operators.messages import hemisphere_of
from geotide.operators.windows import sliding_from_minutes

ARCHIVE_COLUMNS = ["id", "ts_ms", "latitude", "longitude", "event_time"]
_MAX_DOUBLE = 1.7976931348623157e308


def distinct_reports(archive: DataFrame) -> DataFrame:
    """Rows equal in all columns are one report.

    Grouping keys are normalised by Spark (-0.0 groups with 0.0), so the
    coordinates are carried through ``first`` to keep their exact values.
    """
    df = archive.groupBy(*ARCHIVE_COLUMNS).agg(
        F.first("latitude").alias("_lat"), F.first("longitude").alias("_lon")
    )
    return df.select(
        "id",
        "ts_ms",
        F.col("_lat").alias("latitude"),
        F.col("_lon").alias("longitude"),
        "event_time",
    ).withColumn("record_ms", epoch_ms("event_time"))


def minute_counts(reports: DataFrame) -> DataFrame:
    """Reports per id and minute (id, minute_ms, count), from which all wider windows can be summed."""
    return reports.groupBy("id", floor_to("record_ms", MINUTE_MS).alias("minute_ms")).agg(
        F.count(F.lit(1)).alias("count")
    )


def quarter_totals(minutes: DataFrame, *by: str) -> DataFrame:
    """Sums minute counts per quarter hour and the ``by`` columns."""
    start = floor_to("minute_ms", QUARTER_MS).alias("window_start_ms")
    return minutes.groupBy(*by, start).agg(F.sum("count").cast("long").alias("count"))


def every_quarter(bounds: DataFrame) -> DataFrame:
    """``window_start_ms`` of every quarter hour from ``first`` to ``last``, both included; none if they are null."""
    step = F.lit(QUARTER_MS).cast("long")
    return bounds.select(F.explode(F.sequence("first", "last", step)).alias("window_start_ms"))


def usual_quarter_totals(reports: DataFrame) -> DataFrame:
    """Median number of reports per quarter of the UTC day (``day_ms``, ``usual``) over all days of the archive.

    Days without a report in a quarter count as 0.
    """
    totals = reports.groupBy(floor_to("record_ms", QUARTER_MS).alias("window_start_ms")).agg(F.count(F.lit(1)).alias("count"))
    start = F.col("window_start_ms")
    days = totals.agg(
        floor_to(F.min(start), DAY_MS).alias("first"),
        (floor_to(F.max(start), DAY_MS) + F.lit(DAY_MS - QUARTER_MS)).alias("last"),
    )
    filled = every_quarter(days).join(totals, "window_start_ms", "left")
    return filled.groupBy(F.pmod(start, F.lit(DAY_MS)).alias("day_ms")).agg(F.median(F.coalesce("count", F.lit(0))).alias("usual"))


def half_hour_totals(minutes: DataFrame) -> DataFrame:
    """Minute counts per id summed over the half hours that start at every minute."""
    first = F.col("minute_ms") - F.lit(HALF_HOUR_MS - MINUTE_MS).cast("long")
    return sliding_from_minutes(minutes.withColumn("first_window_ms", first))


def archive_hemisphere_totals(reports: DataFrame) -> DataFrame:
    """Reports per hemisphere; the equator and NaN latitudes count for neither."""
    df = reports.withColumn("hemisphere", hemisphere_of(F.col("latitude")))
    return df.where(F.col("hemisphere").isNotNull()).groupBy("hemisphere").agg(
        F.count(F.lit(1)).alias("count")
    )


def reports_as_json(reports: DataFrame) -> DataFrame:
    """Keyed JSON messages: key = id, value = {id, timestamp, latitude, longitude}.

    JSON has no form for NaN or infinity, so reports with such coordinates are
    left out.
    """
    finite = (F.abs("latitude") <= F.lit(_MAX_DOUBLE)) & (F.abs("longitude") <= F.lit(_MAX_DOUBLE))
    payload = F.to_json(
        F.struct(
            F.col("id").alias("id"),
            F.col("ts_ms").alias("timestamp"),
            F.col("latitude").alias("latitude"),
            F.col("longitude").alias("longitude"),
        )
    )
    return reports.where(finite).select(
        F.col("id").alias("key"), payload.alias("value"), F.col("event_time").alias("record_ts")
    )
