"""Totals and ratios.

Amounts are decimals, so that ten shares of 0.2 sum to exactly 2 in any order and truncation is never off by one due
to floating-point error. Division by zero or null returns null.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(20,4)"


def zero_if_null(value: Column | str) -> Column:
    """Return `value`, or 0 if it is null."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Return the exact sum of the non-null values, or null if there are none."""
    return F.sum(value).cast(AMOUNT_TYPE)


def sum_or_zero(value: Column | str) -> Column:
    """Return the exact sum of the non-null values, or 0 if there are none."""
    return zero_if_null(total(value))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def exact_percent(part: Column, whole: Column) -> Column:
    """Return `100 * part / whole` as a decimal, so that ties such as 0.85 stay exact for later rounding."""
    return F.try_divide(part.cast(AMOUNT_TYPE) * 100, whole.cast(AMOUNT_TYPE))


def percent(part: Column, whole: Column) -> Column:
    """Return `100 * part / whole` to one decimal place, rounding half to even."""
    return F.bround(exact_percent(part, whole), 1).cast("double")


def truncated(value: Column) -> Column:
    """Truncate a number toward zero to an integer."""
    return value.cast("bigint")


def log_width(value: Column) -> Column:
    """Return the truncated natural log (null unless positive), so stages of very different sizes fit on one chart."""
    return truncated(F.log(value))


def is_finite(value: Column) -> Column:
    """Return whether a double is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf
