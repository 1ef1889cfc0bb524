"""Calendar period expressions. Weeks start on Monday, and null dates propagate as null."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("week", "month", "quarter")


def period_start(day: Column, grain: str | Column) -> Column:
    """Truncate `day` to the start of its week, month or quarter."""
    return (
        F.trunc(day, grain)
        if isinstance(grain, str)
        else F.call_function("trunc", day, grain)
    )


def period_starts(prefix: str) -> dict[str, Column]:
    """Derive the `<prefix>_week`, `<prefix>_month` and `<prefix>_quarter` columns from `<prefix>_date`."""
    day = F.col(f"{prefix}_date")
    return {f"{prefix}_{grain}": period_start(day, grain) for grain in GRAINS}


def day_in_period(day: Column, grain: str | Column) -> Column:
    """Return the 1-based index of `day` within its period."""
    return F.datediff(day, period_start(day, grain)) + 1


def is_in_period_to_date(day: Column, grain: str | Column, today: date) -> Column:
    """Return whether the day-in-period index of `day` is at most that of `today`."""
    return day_in_period(day, grain) <= day_in_period(F.lit(today), grain)


def explode_grains() -> Column:
    """Explode each row into one row per grain."""
    return F.explode(F.lit(list(GRAINS)))


def explode_date_range(start: Column, end: Column, step: str = "1 day") -> Column:
    """Explode the dates from `start` to `end` inclusive. Produces no rows if `end` is null or before `start`."""
    return F.explode(
        F.when(start <= end, F.sequence(start, end, F.expr(f"INTERVAL {step}")))
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal that is unaffected by the session or system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
