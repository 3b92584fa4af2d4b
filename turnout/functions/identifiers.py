"""Cleaning of patient IDs, stored in the source as doubles, some with a spurious decimal point."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LONG_LIMIT = 2.0**63


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null."""
    return F.nanvl(number, F.lit(None))


def is_fractional(number: Column) -> Column:
    """Return whether a number is a finite non-integer. Spark treats NaN as equal to itself."""
    return number != F.rint(number)


def to_exact_long(number: Column) -> Column:
    """Cast to a 64-bit integer, returning null unless the cast is lossless."""
    in_range = (number >= -_LONG_LIMIT) & (number < _LONG_LIMIT)
    return F.when(in_range & ~is_fractional(number), number.try_cast("bigint"))


def repaired_id(number: Column) -> Column:
    """Repair a patient ID exported with a spurious decimal point: 12345678.5 becomes 123456785.

    For a fractional value, the original ID is its significant digits, whether Spark formats it in
    plain or scientific notation.
    """
    digits = F.regexp_replace(_to_shortest_string(number), r"\.?0*[Ee].*|\.", "")
    return F.when(is_fractional(number), digits.try_cast("bigint")).otherwise(
        to_exact_long(number)
    )


def _to_shortest_string(number: Column) -> Column:
    """Cast to string, dropping the extra digit that Java 17 prints for some tiny powers of two."""
    default_str = number.cast("string")
    rounded_str = F.format_string("%.15e", number)
    is_too_long = (F.abs(number) < 1e-3) & default_str.rlike(r"\.\d{16}")
    round_trips = rounded_str.try_cast("double") == number
    return F.when(is_too_long & round_trips, rounded_str).otherwise(default_str)
