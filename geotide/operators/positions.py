"""The latest known position of every emitter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POSITION_COLUMNS = ["id", "latitude", "longitude", "event_time"]


def message_positions(decoded: DataFrame) -> DataFrame:
    """Positions of decoded messages (with ``value``) that have a key and state both coordinates."""
    stated = [F.get_json_object("value", f"$.{name}").isNotNull() for name in ("latitude", "longitude")]
    known = decoded.where(F.col("valid") & F.col("key").isNotNull() & stated[0] & stated[1])
    return known.select(F.col("key").alias("id"), "latitude", "longitude", F.col("record_ts").alias("event_time"))


def latest_positions(positions: DataFrame) -> DataFrame:
    """Each id's position with the largest event time; ties go to the larger latitude, then longitude.

    Positions with a NaN coordinate are left out, and -0.0 is 0.0. The largest value is
    found by partial aggregation, so a busy emitter needs no task of its own.
    """
    zero = F.lit(0.0)
    place = F.struct("event_time", (F.col("latitude") + zero).alias("latitude"), (F.col("longitude") + zero).alias("longitude"))
    known = positions.where(~F.isnan("latitude") & ~F.isnan("longitude"))
    return known.groupBy("id").agg(F.max(place).alias("last")).select("id", "last.latitude", "last.longitude", "last.event_time")
