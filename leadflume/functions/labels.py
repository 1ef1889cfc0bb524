"""Display formatting for report values. A null value produces a null label."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadflume.functions.numbers import exact_percent


def format_count(value: Column) -> Column:
    """Format a value as an integer with thousands separators, e.g. 1,234."""
    return F.format_number(value, 0)


def format_dollars(value: Column, decimals: int = 0) -> Column:
    """Format a dollar amount with thousands separators and a leading minus if negative, e.g. $1,234 or -$56."""
    return F.concat(
        F.when(value < 0, "-$").otherwise("$"), F.format_number(F.abs(value), decimals)
    )


def format_share(share: Column) -> Column:
    """Format a ratio as a percentage with one decimal place, e.g. 6.3%."""
    return F.concat(F.format_number(share * 100, 1), F.lit("%"))


def format_percent(part: Column, whole: Column) -> Column:
    """Format the exact percentage with one decimal place and no separators, rounding half away from zero."""
    return F.concat(F.round(exact_percent(part, whole), 1).cast("string"), F.lit("%"))
