"""Integer ratios, rounded using integer arithmetic.

When a floating-point quotient is rounded, ties depend on representation error and summation
order. These helpers are deterministic regardless of cluster or partitioning.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Operand = Column | str | int
Rounding = Callable[[Operand, Operand], Column]


def _to_column(value: Operand) -> Column:
    return F.col(value) if isinstance(value, str) else F.lit(value)


def _null_if_zero(value: Operand) -> Column:
    column = _to_column(value)
    return column if isinstance(value, int) else F.when(column != 0, column)


def to_wide_decimal(value: Operand) -> Column:
    """Cast to ``decimal(38, 0)`` to avoid overflow when multiplying counts."""
    return _to_column(value).cast("decimal(38, 0)")


def integer_divide(numerator: Operand, denominator: Operand) -> Column:
    """Divide integers, truncating towards zero."""
    return F.call_function("div", _to_column(numerator), _to_column(denominator))


def half_up(numerator: Operand, denominator: Operand) -> Column:
    """Round the quotient to an integer, ties away from zero. Division by zero returns null."""
    numerator = _to_column(numerator)
    denominator = _null_if_zero(denominator)
    rounding_offset = F.when(numerator < 0, -denominator).otherwise(denominator)
    return integer_divide(numerator * 2 + rounding_offset, denominator * 2)


def half_even(numerator: Operand, denominator: Operand) -> Column:
    """Round the quotient to an integer, ties to even. Division by zero returns null."""
    numerator = _to_column(numerator)
    divisor = _null_if_zero(denominator)
    is_tie_above_even = F.abs(numerator) % (divisor * 2) * 2 == divisor
    return F.when(is_tie_above_even, integer_divide(numerator, divisor)).otherwise(
        half_up(numerator, denominator)
    )


def rounded_ratio(
    numerator: Operand, denominator: Operand, scale: int, rounding: Rounding = half_even
) -> Column:
    """Return ``numerator / denominator`` rounded to ``scale`` decimal places."""
    return rounding(_to_column(numerator) * 10**scale, denominator) / 10**scale


def percent(part: Operand, total: Operand, rounding: Rounding = half_even) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to one decimal place."""
    return rounding(_to_column(part) * 1000, total) / 10


def sortable_fraction(numerator: Operand, denominator: Operand) -> Column:
    """Divide to 24 decimal places, enough to compare fractions of counts up to 10^12 exactly."""
    return _to_column(numerator).cast("decimal(14, 0)") / _null_if_zero(
        denominator
    ).cast("decimal(23, 0)")
