"""Allocation of ad spend whose market maps to no city and would otherwise be excluded from city-level reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflume.functions.numbers import AMOUNT_TYPE, sum_or_zero
from leadflume.operators.filters import filter_not_null, filter_measures
from leadflume.operators.proportional import fit_margins, allocate_by_weight
from leadflume.rules import SPEND, TRAFFIC, UNSPECIFIED

ALLOCATION_KEYS = ("funnel_month", "city", "product")


def allocate_unplaced_spend(facts: DataFrame) -> DataFrame:
    """Allocate unplaced spend (spend with no city) across cities per month and product, based on paid traffic.

    A city's shortfall is total monthly spend times its share of all cities' paid traffic, minus its own spend. City
    totals are proportional to positive shortfalls. Within those margins, products are weighted by `paid_traffic` plus 1,
    so that a product with no traffic can still be allocated. `fitted` is that solution, and `allocated` is the same
    amount rounded to sum exactly to each product's unplaced spend. Products without positive unplaced spend are omitted.
    """
    agg_exprs = (
        sum_or_zero(F.when(F.col("measure") == measure, F.col("value"))).alias(name)
        for name, measure in {"spend": SPEND, "paid_traffic": TRAFFIC}.items()
    )
    paid_facts = filter_not_null(
        filter_measures(facts, [SPEND, TRAFFIC]), "funnel_month"
    ).where("true_paid = 1")
    has_city = F.col("city") != UNSPECIFIED
    city_traffic = _monthly_total(F.col("paid_traffic"), "city")
    total_traffic = _monthly_total(F.when(has_city, F.col("paid_traffic")))
    margins = {
        "seed": F.col("paid_traffic") + 1,
        "column_total": _monthly_total(F.when(~has_city, F.col("spend")), "product"),
        # Scale the shortfall by total traffic to avoid division, so that a zero shortfall is exactly 0.
        "row_weight": F.when(
            has_city & (city_traffic > 0),
            _monthly_total(F.col("spend")) * city_traffic
            - _monthly_total(F.col("spend"), "city") * total_traffic,
        ),
    }
    cells = (
        paid_facts.groupBy(*ALLOCATION_KEYS)
        .agg(*agg_exprs)
        .repartition("funnel_month")
        .withColumns(margins)
    )
    fitted = fit_margins(
        cells.where("row_weight > 0 AND column_total > 0"),
        ["funnel_month"],
        "city",
        "product",
    )
    allocated = allocate_by_weight(
        fitted,
        "allocated",
        "column_total",
        "fitted",
        ["funnel_month", "product"],
        "city",
    )
    return allocated.select(*ALLOCATION_KEYS, "paid_traffic", "fitted", "allocated")


def _monthly_total(amount: Column, *partition_cols: str) -> Column:
    """Sum `amount` by month and `partition_cols`. Windows are small, since a month has one row per city and product."""
    return (
        F.sum(amount)
        .over(Window.partitionBy("funnel_month", *partition_cols))
        .cast(AMOUNT_TYPE)
    )
