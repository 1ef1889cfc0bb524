"""Anomaly detection for daily metrics by city."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflume.functions.numbers import ratio, total, sum_or_zero

HISTORY_WEEKS = 8
# Enough scale for a mean of two means of amounts, with precision low enough to square without rounding.
EXACT_DECIMAL_TYPE = "decimal(18,6)"


def detect_daily_anomalies(
    facts: DataFrame, as_of: date, threshold: float = 4
) -> DataFrame:
    """Return the days up to `as_of` whose absolute anomaly score exceeds `threshold`, per measure and city.

    `expected` is the median for the same weekday over the previous eight weeks, and `spread` is the median absolute
    deviation (MAD). The score is the deviation from `expected` divided by the larger of `spread` and the square root of
    `expected` (Poisson noise). Each daily total is exploded to the eight later dates that use it as history, so days
    with no facts are also scored.
    """
    group_keys = ["measure", "city"]
    weeks = F.col("weeks")
    daily = (
        facts.where(F.col("funnel_date") <= as_of)
        .groupBy(*group_keys, "funnel_date")
        .agg(total("value").alias("value"))
    )
    current, *lagged = (
        sum_or_zero(F.when(weeks == lag, F.col("value")))
        for lag in range(HISTORY_WEEKS + 1)
    )
    daily_stats = (
        daily.withColumn("weeks", F.explode(F.sequence(F.lit(0), F.lit(HISTORY_WEEKS))))
        .withColumn("report_date", F.col("funnel_date") + weeks * 7)
        .where(F.col("report_date") <= as_of)
        .groupBy(*group_keys, "report_date")
        .agg(current.alias("total"), F.array(*lagged).alias("history"))
        .withColumn("expected", _median(F.col("history")))
        .withColumn(
            "spread",
            _median(
                F.transform("history", lambda value: F.abs(value - F.col("expected")))
            ),
        )
    )
    # Compare as decimals so that rounding never flags a score exactly equal to the threshold.
    expected = F.col("expected")
    spread = F.col("spread")
    cutoff = Decimal(str(threshold))
    deviation = (F.col("total") - expected).cast(EXACT_DECIMAL_TYPE)
    anomalies = daily_stats.where(
        (expected > 0)
        & (F.abs(deviation) > spread * cutoff)
        & (deviation * deviation > expected * cutoff**2)
    )
    score = ratio(deviation, F.greatest(spread.cast("double"), F.sqrt(expected))).alias(
        "score"
    )
    return anomalies.select(
        *group_keys,
        "report_date",
        "total",
        expected.cast("double"),
        spread.cast("double"),
        score
    )


def _median(history: Column) -> Column:
    sorted_values = F.sort_array(history)
    middle = HISTORY_WEEKS // 2
    return ((sorted_values[middle - 1] + sorted_values[middle]) / 2).cast(
        EXACT_DECIMAL_TYPE
    )
