"""Acquisition cohort analysis: maturation, spend payback and funnel velocity."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflume.functions.calendar import period_start
from leadflume.functions.numbers import AMOUNT_TYPE, ratio, sum_or_zero
from leadflume.operators.filters import filter_not_null, filter_measures
from leadflume.operators.quantiles import value_counts
from leadflume.operators.reshape import pivot_measures, unpivot
from leadflume.operators.spans import Span, sum_active_spans
from leadflume.rules import (
    LEADS,
    OPPORTUNITIES,
    REVENUE,
    SPEND,
    TOUR_CREATED,
    TOUR_SCHEDULED,
    WON,
)

OUTCOMES = (OPPORTUNITIES, TOUR_SCHEDULED, WON, REVENUE)
MATURATION_MEASURES = (LEADS, *OUTCOMES)
PAYBACK_MEASURES = (SPEND, REVENUE)
MILESTONES = (OPPORTUNITIES, TOUR_CREATED, TOUR_SCHEDULED, WON)


def compute_cohort_maturation(facts: DataFrame, today: date) -> DataFrame:
    """Build the cohort triangle: cumulative outcomes at each month of a cohort's age to date, in total and per lead.

    Events dated before their cohort month are counted at age 0.
    """
    dated_facts = filter_not_null(
        filter_measures(facts, MATURATION_MEASURES), "cohort_month", "funnel_month"
    )
    dated_facts = dated_facts.withColumn(
        "month", F.greatest("funnel_month", "cohort_month")
    )
    monthly = pivot_measures(
        dated_facts, ["cohort_month", "month"], MATURATION_MEASURES
    )

    next_month = F.add_months(F.lit(today.replace(day=1)), 1)
    to_date_span = Span(
        F.col("month"),
        next_month,
        {measure: F.col(measure) for measure in MATURATION_MEASURES},
    )
    running_totals = sum_active_spans(
        monthly, ["cohort_month"], [to_date_span], "1 month"
    ).where(F.col(LEADS) > 0)
    return unpivot(
        running_totals,
        {outcome: outcome for outcome in OUTCOMES},
        "measure",
        "cumulative",
    ).select(
        "cohort_month",
        "measure",
        F.months_between("day", "cohort_month").cast("int").alias("age_months"),
        F.col(LEADS).cast(AMOUNT_TYPE),
        F.col("cumulative").cast(AMOUNT_TYPE),
        ratio(F.col("cumulative"), F.col(LEADS)).alias("per_lead"),
    )


def compute_cohort_payback(facts: DataFrame) -> DataFrame:
    """Find the first date on which cumulative revenue covers spend, per cohort month, city and product with spend."""
    group_keys = ["cohort_month", "city", "product"]
    dated_facts = filter_not_null(
        filter_measures(facts, PAYBACK_MEASURES), "cohort_month", "funnel_date"
    )
    cohort_window = Window.partitionBy(*group_keys)
    daily = pivot_measures(
        dated_facts, [*group_keys, "funnel_date"], PAYBACK_MEASURES
    ).withColumns(
        {
            "marketing_spend": F.sum("marketing_spend")
            .over(cohort_window)
            .cast(AMOUNT_TYPE),
            "earned": F.sum(REVENUE).over(cohort_window.orderBy("funnel_date")),
        }
    )
    breakeven_date = F.when(
        F.col("earned") >= F.col("marketing_spend"), F.col("funnel_date")
    )
    return (
        daily.where(F.col("marketing_spend") > 0)
        .groupBy(*group_keys, "marketing_spend")
        .agg(
            sum_or_zero(REVENUE).alias(REVENUE),
            F.min(breakeven_date).alias("payback_date"),
        )
        .withColumn("payback_days", F.datediff("payback_date", "cohort_month"))
    )


def compute_funnel_velocity(events: DataFrame) -> DataFrame:
    """Compute the mean, median and 90th percentile of days since acquisition, per cohort quarter and milestone.

    Durations are integers bounded by the date range, so exact percentiles are computed from a small histogram.
    """
    durations = filter_measures(events, MILESTONES).select(
        period_start(F.col("cohort_date"), "quarter").alias("cohort_quarter"),
        "measure",
        F.datediff("funnel_date", "cohort_date").alias("days"),
    )
    group_keys = ["cohort_quarter", "measure"]
    days = F.col("value")
    frequency = F.col("frequency")
    return (
        value_counts(durations.where(F.col("days") >= 0), group_keys, "days")
        .groupBy(*group_keys)
        .agg(
            F.sum(frequency).alias("n"),
            ratio(F.sum(days * frequency), F.sum(frequency)).alias("mean_days"),
            F.percentile(days, 0.5, frequency).alias("median_days"),
            F.percentile(days, 0.9, frequency).alias("p90_days"),
        )
    )
