"""Exact distinct visitor counts for web traffic.

Visits are deduplicated to one row per visitor and day or week before any window function. This limits skew: even an ID
with a third of all visits has at most one row per calendar day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflume.functions.calendar import period_start
from leadflume.functions.numbers import ratio
from leadflume.operators.filters import filter_not_null
from leadflume.operators.spans import Span, sum_active_spans

ACTIVITY_WINDOWS_DAYS = (1, 7, 28)


def filter_identified_visits(visits: DataFrame) -> DataFrame:
    """Keep visits with a non-null visitor ID and date."""
    return filter_not_null(visits, "anonymous_id", "dau_date")


def aggregate_visitor_days(visits: DataFrame) -> DataFrame:
    """Aggregate to one row per visitor and day, with `paid` set if any of the visits came from an ad."""
    any_paid = F.bool_or(F.col("true_paid").eqNullSafe(1))
    return (
        filter_identified_visits(visits)
        .groupBy("anonymous_id", "dau_date")
        .agg(any_paid.alias("paid"))
    )


def compute_weekly_retention(visits: DataFrame) -> DataFrame:
    """Compute visitor retention by first-visit week and number of weeks elapsed."""
    visitor_weeks = (
        filter_identified_visits(visits)
        .select("anonymous_id", period_start(F.col("dau_date"), "week").alias("week"))
        .distinct()
    )
    weeks_since = (F.datediff("week", "cohort_week") / 7).cast("int")
    return (
        visitor_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("anonymous_id"))
        )
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(F.count("*").alias("visitors"))
        .withColumn(
            "cohort_size",
            F.first("visitors").over(
                Window.partitionBy("cohort_week").orderBy("weeks_since")
            ),
        )
        .withColumn("retention", ratio(F.col("visitors"), F.col("cohort_size")))
    )


def count_rolling_active_visitors(visits: DataFrame) -> DataFrame:
    """Count distinct visitors over the trailing 1, 7 and 28 days for every calendar day.

    Each visit starts an activity span that ends when the window expires or at the next visit. A visitor's spans never
    overlap, so the distinct count reduces to a sum. This avoids exploding each visit into the 28 windows containing it.
    """
    day = F.col("dau_date")
    next_visit_date = F.lead(day).over(Window.partitionBy("anonymous_id").orderBy(day))
    gap_counts = (
        aggregate_visitor_days(visits)
        .select(
            day,
            F.least(
                F.datediff(next_visit_date, day), F.lit(max(ACTIVITY_WINDOWS_DAYS))
            ).alias("gap"),
        )
        .groupBy(day, "gap")
        .count()
    )
    spans = [
        Span(
            day,
            day + F.least(F.col("gap"), F.lit(days)),
            {f"visitors_{days}d": F.col("count")},
        )
        for days in ACTIVITY_WINDOWS_DAYS
    ]
    last_visit_date = F.max(F.when(F.col("visitors_1d") > 0, F.col("day"))).over(
        Window.partitionBy()
    )
    return (
        sum_active_spans(gap_counts, [], spans)
        .withColumn("observed", F.col("day") <= last_visit_date)
        .where("observed")
        .drop("observed")
        .withColumnRenamed("day", "report_date")
        .withColumn("stickiness", ratio(F.col("visitors_1d"), F.col("visitors_28d")))
    )
