"""Inside sales rep reports on assigned contacts (the summary table) and engagements (the detail table)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflume.functions.calendar import period_start
from leadflume.functions.numbers import is_finite, zero_if_null, ratio
from leadflume.operators.filters import filter_not_null, filter_activity
from leadflume.operators.joins import lookup
from leadflume.operators.quantiles import exact_quantiles, value_counts
from leadflume.rules import CONVERTED_OUTCOMES
from leadflume.selection import Selection

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5
RESPONSE_THRESHOLDS_HOURS = (1, 4, 24)
TASK_HOURS = "time_to_first_completed_task"
CONTACT_HOURS = "time_to_first_engagement"


def is_converted() -> Column:
    """Check whether a summary row's outcome is a booked tour or a won deal; false if the outcome is null."""
    return F.coalesce(F.col("isr_review").isin(*CONVERTED_OUTCOMES), F.lit(False))


def has_valid_response_time() -> Column:
    """Check whether a summary row's time to first contact is finite and non-negative."""
    return is_finite(F.col(CONTACT_HOURS)) & (F.col(CONTACT_HOURS) >= 0)


def assigned_contacts(summary: DataFrame, selection: Selection) -> DataFrame:
    """Filter summary rows to the selection, using the first task's creation date."""
    return filter_activity(summary, "first_task_create_date", selection)


def summary_metrics(contacts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute distinct contacts, converted rows, conversion rate, mean hours to first contact and open tasks.

    A contact can be assigned and converted more than once, so the rate can exceed 1. Null IDs count as one contact.
    Without `by`, the result has exactly one row, even for empty input.
    """
    hours = F.col(CONTACT_HOURS)
    customers = F.count_distinct("contact_id") + F.least(
        F.count_if(F.col("contact_id").isNull()), F.lit(1)
    )
    converters = F.count_if(is_converted())
    return contacts.groupBy(*by).agg(
        customers.alias("customers"),
        converters.alias("converters"),
        ratio(converters, customers).alias("conversion"),
        F.bround(F.avg(F.when(is_finite(hours), hours)), 1).alias("time_to_contact"),
        (
            zero_if_null(F.sum("num_tasks")) - zero_if_null(F.sum("completed_tasks"))
        ).alias("open_tasks"),
    )


def resolution_counts(contacts: DataFrame) -> DataFrame:
    """Count rows per non-null outcome."""
    return (
        filter_not_null(contacts, "isr_review")
        .groupBy("isr_review")
        .agg(F.count("*").alias("n"))
    )


def task_time_distribution(contacts: DataFrame) -> DataFrame:
    """Compute exact box plot statistics of hours to first completed task, per outcome."""
    counts = value_counts(
        _filter_valid_task_times(contacts), ["isr_review"], TASK_HOURS
    )
    quartiles = exact_quantiles(counts, ["isr_review"], QUARTILES)
    hours = F.col("value")
    iqr_margin = (F.col("q3") - F.col("q1")) * IQR_MULTIPLIER
    is_inlier = hours.between(F.col("q1") - iqr_margin, F.col("q3") + iqr_margin)
    return (
        lookup(counts, quartiles, "isr_review", "inner")
        .groupBy(*quartiles.columns)
        .agg(
            F.min(F.when(is_inlier, hours)).alias("lower_whisker"),
            F.max(F.when(is_inlier, hours)).alias("upper_whisker"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("frequency"))).alias("outliers"),
        )
    )


def estimated_task_times(contacts: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Approximate task time quartiles and p95 per outcome in a single pass, with relative rank error `rank_error`."""
    quantiles = {**QUARTILES, "p95": 0.95}
    estimates = F.percentile_approx(
        TASK_HOURS, list(quantiles.values()), int(1 / rank_error)
    )
    return (
        _filter_valid_task_times(contacts)
        .groupBy("isr_review")
        .agg(
            F.count("*").alias("n"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def speed_to_lead(summary: DataFrame) -> DataFrame:
    """Compute the conversion rate per quarter and response time bucket, and its `lift` over the quarter's overall rate."""
    hours = F.col(CONTACT_HOURS)
    bucket = F.coalesce(
        *(
            F.when(hours < limit, f"under_{limit}h")
            for limit in RESPONSE_THRESHOLDS_HOURS
        ),
        F.lit("slower"),
    )
    bucket_counts = (
        filter_not_null(summary, "first_task_create_date")
        .groupBy(
            period_start(F.col("first_task_create_date"), "quarter").alias(
                "quarter_start"
            ),
            F.when(has_valid_response_time(), bucket)
            .otherwise("unknown")
            .alias("speed"),
        )
        .agg(
            F.count("*").alias("assigned"),
            F.count_if(is_converted()).alias("converters"),
        )
    )
    quarter_window = Window.partitionBy("quarter_start")
    conversion_rate = ratio(F.col("converters"), F.col("assigned"))
    overall_rate = ratio(
        F.sum("converters").over(quarter_window), F.sum("assigned").over(quarter_window)
    )
    return bucket_counts.withColumns(
        {"conversion": conversion_rate, "lift": ratio(conversion_rate, overall_rate)}
    )


def engagement_total(detail: DataFrame, selection: Selection) -> DataFrame:
    """Return exactly one row with the total engagements in the selection."""
    return filter_activity(detail, "engagement_date", selection).agg(engagement_sum())


def engagement_trend(detail: DataFrame, selection: Selection) -> DataFrame:
    """Sum the selected engagements, grouped and sorted by period and type. Missing combinations are not filled in."""
    timespan = period_start(F.col("engagement_date"), selection.grain).alias("timespan")
    return (
        filter_activity(detail, "engagement_date", selection)
        .groupBy(timespan, "engagement_type")
        .agg(engagement_sum())
        .orderBy("timespan", F.asc_nulls_last("engagement_type"))
    )


def engagement_sum() -> Column:
    """Return an aggregate expression that sums the non-null `engagements`, defaulting to 0."""
    return zero_if_null(F.sum("engagements")).alias("engagements")


def _filter_valid_task_times(contacts: DataFrame) -> DataFrame:
    return filter_not_null(contacts, "isr_review").where(is_finite(F.col(TASK_HOURS)))
