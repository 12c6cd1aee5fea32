"""Time helpers that do not depend on the session time zone.

Timestamps are instants; these functions work on epoch microseconds, so a
"day" or "hour" is always the UTC one whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column | str) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    hours = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_HOUR))
    return F.timestamp_micros(hours * F.lit(_MICROS_PER_HOUR))


def seconds_between(end: Column | str, start: Column | str) -> Column:
    """``end - start`` in fractional seconds (microsecond exact); null if either is null."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)
