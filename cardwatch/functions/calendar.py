"""UTC calendar fields computed from epoch microseconds.

The arithmetic does not depend on the session time zone, so results are the
same whatever zone the caller's session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 UTC."""
    return F.unix_micros(_col(ts))


def _epoch_day(ts: Column | str) -> Column:
    return F.floor(epoch_micros(ts) / F.lit(MICROS_PER_DAY))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of the instant in UTC."""
    return F.date_from_unix_date(_epoch_day(ts).cast("int"))


def hour_of_day(ts: Column | str) -> Column:
    """Hour 0 to 23 in UTC."""
    return F.pmod(F.floor(epoch_micros(ts) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def day_of_week(ts: Column | str) -> Column:
    """1 for Sunday to 7 for Saturday, in UTC (1970-01-01 was a Thursday)."""
    return (F.pmod(_epoch_day(ts) + F.lit(4), F.lit(7)) + F.lit(1)).cast("int")


def is_weekend(ts: Column | str) -> Column:
    """1 on Saturday and Sunday, otherwise 0 (also for NULL)."""
    return F.when(day_of_week(ts).isin(1, 7), F.lit(1)).otherwise(F.lit(0))


def age_in_days(ts: Column | str, as_of: Column) -> Column:
    """Whole days from ``ts`` to ``as_of``, rounded down."""
    return F.floor(
        (epoch_micros(as_of) - epoch_micros(ts)) / F.lit(MICROS_PER_DAY)
    ).cast("int")
