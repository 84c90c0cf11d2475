"""Division and rounding that are independent of row order and floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    nullif,
    try_divide,
    when,
)

# Digits beyond this decimal place are floating-point error from summing doubles.
_PRE_ROUND_DECIMALS = 10


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide two non-negative integers, rounding down."""
    return call_function("div", dividend, lit(divisor))


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide two non-negative integers, rounding up."""
    return floor_div(dividend + (divisor - 1), divisor)


def rounded_ratio(
    numerator: Column, denominator: Column | int, decimals: int
) -> Column:
    """Divide two non-negative integers, rounding half up. Return null for a zero denominator.

    Uses integer arithmetic because a double cannot exactly represent a tie such as 41/40 = 1.025.
    """
    scale = 10**decimals
    divisor = nullif(lit(denominator), lit(0)).cast("decimal(20,0)")
    return (
        floor_div(numerator.cast("decimal(20,0)") * (2 * scale) + divisor, divisor * 2)
        / scale
    )


def percentage(part: Column, whole: Column, decimals: int = 1) -> Column:
    """Return the count ``part`` as a percentage of ``whole``, or null if ``whole`` is zero."""
    return rounded_ratio(part * 100, whole, decimals)


def rounded_mean(
    column: str, decimals: int, unit: int = 1, weight: Column | int = 1
) -> Column:
    """Aggregate an integer column to its rounded mean in multiples of ``unit``, ignoring nulls."""
    non_null_weight = when(col(column).isNotNull(), weight)
    return rounded_ratio(
        F.sum(col(column) * weight), F.sum(non_null_weight) * unit, decimals
    )


def weighted_mean(value: str, weight: str) -> Column:
    """Aggregate ``value`` to its mean weighted by ``weight``, ignoring nulls."""
    non_null_weight = when(col(value).isNotNull(), col(weight))
    return try_divide(F.sum(col(value) * col(weight)), F.sum(non_null_weight))


def round_half_up(mean: Column, decimals: int) -> Column:
    """Round a mean of doubles half up, even if floating-point error left it just below the tie."""
    return F.round(F.round(mean, _PRE_ROUND_DECIMALS), decimals)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))
