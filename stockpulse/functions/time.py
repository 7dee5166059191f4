"""Time helpers for epoch-millisecond doubles.

Event times are epoch milliseconds stored as doubles with a fraction.  The
helpers work with integer arithmetic on the epoch so that results do not
depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def utc_day(ms) -> Column:
    """UTC calendar date of an epoch-millisecond time (null stays null)."""
    return F.date_from_unix_date(F.floor(_col(ms) / F.lit(MS_PER_DAY)).cast("int"))


def utc_day_of_seconds(seconds) -> Column:
    """UTC calendar date of an epoch-second time."""
    return F.date_from_unix_date(F.floor(_col(seconds) / F.lit(86_400)).cast("int"))


def utc_month(seconds) -> Column:
    """UTC calendar month ``yyyy-MM`` of an epoch-second time."""
    return F.date_format(utc_day_of_seconds(seconds), "yyyy-MM")


def utc_hour_start(ms) -> Column:
    """Timestamp of the UTC hour that contains an epoch-millisecond time."""
    return F.timestamp_seconds(F.floor(_col(ms) / F.lit(MS_PER_HOUR)) * F.lit(3600))


def epoch_ms_of(ts) -> Column:
    """Epoch milliseconds (double) of a timestamp column."""
    return F.unix_micros(_col(ts)) / F.lit(1e3)


def utc_timestamp_ntz(ms) -> Column:
    """Wall-clock UTC time of an epoch-millisecond value, as timestamp_ntz."""
    micros = (_col(ms) * F.lit(1000)).cast("long")
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def format_day_first(ms) -> Column:
    """Format an epoch-millisecond time as UTC ``dd/MM/yyyy HH:mm:ss``.

    This is the ``date_of_query`` format of the lookup answer.
    """
    return F.date_format(utc_timestamp_ntz(ms), "dd/MM/yyyy HH:mm:ss")
