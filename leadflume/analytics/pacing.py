"""Period-to-date pacing and trailing cost trends."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflume.functions.calendar import (
    explode_grains,
    period_start,
    is_in_period_to_date,
)
from leadflume.functions.numbers import AMOUNT_TYPE, ratio, total, sum_or_zero
from leadflume.operators.filters import filter_not_null, filter_measures
from leadflume.operators.spans import Span, sum_active_spans
from leadflume.rules import LEADS, SPEND


def compare_periods_to_date(facts: DataFrame, today: date) -> DataFrame:
    """Compare period-to-date totals with the same days of the previous period, per grain, measure and city."""
    day = F.col("funnel_date")
    grain = F.col("grain")
    value = F.col("value")
    today_col = F.lit(today)
    recent_facts = facts.where(
        day.between(
            period_start(period_start(today_col, "quarter") - 1, "quarter"), today_col
        )
    )
    daily = recent_facts.groupBy("funnel_date", "measure", "city").agg(
        total(value).alias("value")
    )

    current_start = period_start(today_col, grain)
    current = sum_or_zero(F.when(day >= current_start, value))
    previous = sum_or_zero(F.when(day < current_start, value))
    return (
        daily.withColumn("grain", explode_grains())
        .where(
            (day >= period_start(current_start - 1, grain))
            & is_in_period_to_date(day, grain, today)
        )
        .groupBy("grain", "measure", "city")
        .agg(
            current.alias("current_total"),
            previous.alias("previous_total"),
            ratio(current - previous, previous).alias("relative_change"),
        )
    )


def compute_trailing_cost_per_lead(
    facts: DataFrame, window_days: int = 28
) -> DataFrame:
    """Compute spend, leads and cost per lead over the trailing `window_days`, per day and advertised city and product.

    Every calendar day in the range gets a row. The windows run over daily totals, so their size depends on the date
    range and the number of cities, not on the number of fact rows.
    """
    day = F.col("funnel_date")
    value = F.col("value")
    is_spend = F.col("measure") == SPEND
    group_keys = ["city", "product"]
    global_window = Window.partitionBy()
    daily = (
        filter_not_null(filter_measures(facts, [SPEND, LEADS]), "funnel_date")
        .groupBy(*group_keys, "funnel_date", "measure")
        .agg(total(value).alias("value"))
        .withColumns(
            {
                "first_day": F.min(day).over(global_window),
                "end_day": F.max(day).over(global_window) + 1,
                "advertised": F.bool_or(is_spend).over(Window.partitionBy(*group_keys)),
            }
        )
    )
    amounts = {
        "marketing_spend": F.when(is_spend, value),
        "leads": F.when(~is_spend, value),
    }
    trailing_span = Span(day, F.least(day + window_days, F.col("end_day")), amounts)
    date_spine_span = Span(F.col("first_day"), F.col("end_day"), {})
    return sum_active_spans(
        daily.where("advertised"), group_keys, [trailing_span, date_spine_span]
    ).select(
        F.col("day").alias("report_date"),
        *group_keys,
        *(F.col(name).cast(AMOUNT_TYPE) for name in amounts),
        ratio(F.col("marketing_spend"), F.col("leads")).alias("cost_per_lead"),
    )
