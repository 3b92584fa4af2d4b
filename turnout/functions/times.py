"""UTC date and lead-time helpers, all independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from turnout.functions.exact import Rounding, integer_divide

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def epoch_micros(value: date | datetime) -> int:
    """Convert to Unix microseconds, treating dates as midnight and naive datetimes as UTC."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    return (value.replace(tzinfo=value.tzinfo or UTC) - _EPOCH) // timedelta(
        microseconds=1
    )


def timestamp_literal(value: date | datetime) -> Column:
    """Build a timestamp literal that supports Parquet predicate pushdown."""
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def utc_day(timestamp: Column | str) -> Column:
    """Return a timestamp's UTC date as the number of days since 1970-01-01."""
    micros = F.unix_micros(timestamp)
    return integer_divide(micros - F.pmod(micros, MICROS_PER_DAY), MICROS_PER_DAY).cast(
        "int"
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(utc_day(timestamp))


def is_utc_midnight(timestamp: Column | str) -> Column:
    """Return whether a timestamp is exactly 00:00 UTC."""
    return F.unix_micros(timestamp) % MICROS_PER_DAY == 0


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Return the number of complete 24-hour periods from ``start`` to ``end``."""
    return integer_divide(elapsed_micros(start, end), MICROS_PER_DAY)


def hundredths_of_day(micros: Column, rounding: Rounding) -> Column:
    """Convert a duration to hundredths of a day, as an integer so that sums stay exact."""
    return rounding(micros, MICROS_PER_DAY // 100)
