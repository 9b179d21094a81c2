"""Time-bucket column expressions.

All arithmetic is on epoch milliseconds held in LONG columns, so results do not
depend on the session time zone. Floors use ``pmod`` so that times before 1970
round down rather than toward zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
QUARTER_MS = 900_000
HOUR_MS = 3_600_000
HALF_HOUR_MS = 1_800_000
DAY_MS = 86_400_000

# Default grace periods: one day of window retention less the window size.
QUARTER_GRACE_MS = DAY_MS - QUARTER_MS
SLIDING_GRACE_MS = DAY_MS - HALF_HOUR_MS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms(ts: Column | str) -> Column:
    """Milliseconds since the epoch of a TIMESTAMP column (sub-ms part floored)."""
    return F.unix_millis(_col(ts))


def floor_to(ms: Column | str, step_ms: int) -> Column:
    """Largest multiple of ``step_ms`` at or below ``ms``; null if that is below the LONG range.

    Payload times come from untrusted text, so the subtraction must not fail a
    whole query under ANSI arithmetic when one row holds an extreme value.
    """
    c = _col(ms)
    return F.try_subtract(c, F.pmod(c, F.lit(step_ms).cast("long")))


def quarter_start(ms: Column | str) -> Column:
    """Start of the quarter hour holding ``ms``."""
    return floor_to(ms, QUARTER_MS)


def previous_quarter_start(ms: Column | str, grace_ms: int = 0) -> Column:
    """Start of the quarter hour before the one holding ``ms - grace_ms``."""
    return quarter_start(_col(ms) - F.lit(grace_ms).cast("long")) - F.lit(QUARTER_MS)


def last_30_minutes_start(ms: Column | str) -> Column:
    """Start of the 30 whole minutes before ``ms``; the current partial minute is left out."""
    return floor_to(ms, MINUTE_MS) - F.lit(HALF_HOUR_MS)


def window_label(start_ms: Column | str, size_ms: int = QUARTER_MS) -> Column:
    """``"<start>/<end>"`` in decimal epoch milliseconds; null if the end overflows."""
    start = _col(start_ms)
    end = F.try_add(start, F.lit(size_ms).cast("long"))
    return F.when(end.isNotNull(), F.concat(start.cast("string"), F.lit("/"), end.cast("string")))


def ms_to_timestamp(ms: Column | str) -> Column:
    """TIMESTAMP of an epoch-millisecond LONG column."""
    return F.timestamp_millis(_col(ms))
