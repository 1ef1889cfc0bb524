"""Trend reports: all measures aggregated by period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflume.functions.calendar import (
    explode_grains,
    period_start,
    is_in_period_to_date,
)
from leadflume.functions.labels import format_dollars, format_percent
from leadflume.functions.numbers import zero_if_null, ratio, total, truncated
from leadflume.operators.filters import filter_facts
from leadflume.operators.reshape import pivot_measures
from leadflume.rules import (
    LEADS,
    MEASURES,
    OPPORTUNITIES,
    REVENUE,
    SPEND,
    TOUR_CREATED,
    TRAFFIC,
    WON,
    column_name,
)
from leadflume.selection import Selection, validate_choice

TOTALS = tuple(column_name(measure) for measure in MEASURES)
MONEY = (column_name(SPEND), REVENUE)
CONVERSIONS = {
    "visit_conversion": (LEADS, TRAFFIC),
    "lead_to_oppty_conversion": (OPPORTUNITIES, LEADS),
    "lead_to_won_conversion": (WON, LEADS),
}
METRICS = tuple(name for name in (*TOTALS, *CONVERSIONS) if name != TOUR_CREATED)


def trend(facts: DataFrame, selection: Selection) -> DataFrame:
    """Return one row per period (`timespan`) with facts: truncated totals and the conversion rates between them."""
    return _build_trend(filter_facts(facts, selection), selection, selection.grain)


def trend_by_grain(facts: DataFrame, selection: Selection) -> DataFrame:
    """Compute the trend for every `grain` in a single scan by pre-aggregating the facts to daily totals."""
    daily = (
        filter_facts(facts, selection)
        .groupBy(selection.date_column, "measure")
        .agg(total("value").alias("value"))
    )
    return _build_trend(
        daily.withColumn("grain", explode_grains()),
        selection,
        F.col("grain"),
        ["grain"],
    )


def metric_series(
    facts: DataFrame, selection: Selection, metric: str = TRAFFIC
) -> DataFrame:
    """Return one trend metric as (timespan, metric_value). Raises ValueError if `metric` is not in `METRICS`."""
    validate_choice("metric", metric, METRICS)
    return trend(facts, selection).select(
        "timespan", F.col(metric).cast("double").alias("metric_value")
    )


def format_trend(table: DataFrame) -> DataFrame:
    """Format a trend's currency columns as whole dollars and its conversion rates as percentages."""
    amounts = {name: format_dollars(F.col(name)) for name in MONEY}
    rates = {
        name: format_percent(F.col(num), F.col(denom))
        for name, (num, denom) in CONVERSIONS.items()
    }
    return table.withColumns(amounts | rates)


def _build_trend(
    facts: DataFrame, selection: Selection, grain: str | Column, by: Sequence[str] = ()
) -> DataFrame:
    date_col = F.col(selection.date_column)
    if selection.to_date is not None:
        facts = facts.where(is_in_period_to_date(date_col, grain, selection.to_date))
    return (
        pivot_measures(
            facts.withColumn("timespan", period_start(date_col, grain)),
            [*by, "timespan"],
        )
        .withColumns({name: zero_if_null(truncated(F.col(name))) for name in TOTALS})
        .withColumns(
            {
                name: ratio(F.col(num), F.col(denom))
                for name, (num, denom) in CONVERSIONS.items()
            }
        )
        .orderBy(*by, "timespan")
    )
