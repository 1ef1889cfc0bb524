"""Comparisons of the same facts across geographic levels, attribution models and web trackers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflume.functions.numbers import AMOUNT_TYPE, ratio, total, sum_or_zero
from leadflume.operators.filters import filter_not_null, filter_measures
from leadflume.operators.reshape import pivot_measures, union_all
from leadflume.rules import LEADS, PRODUCTS, REVENUE, SPEND, WON, column_name

HIERARCHY = ("region", "city", "unit")
ROLLUP_MEASURES = (SPEND, LEADS, WON, REVENUE)


def build_geography_rollup(facts: DataFrame) -> DataFrame:
    """Roll up spend, leads, wins and revenue by unit, city, region and overall, with cost per lead and ROAS."""
    units = pivot_measures(
        filter_measures(facts, ROLLUP_MEASURES), HIERARCHY, ROLLUP_MEASURES
    )
    agg_exprs = [
        total(column_name(measure)).alias(column_name(measure))
        for measure in ROLLUP_MEASURES
    ]
    subtotals = units.groupingSets(
        [HIERARCHY[:depth] for depth in (3, 2, 1)], *HIERARCHY
    ).agg(*agg_exprs)

    # A rollup returns no rows for empty input, whereas a global aggregate always returns the grand total row.
    level = F.coalesce(
        *(F.when(F.col(name).isNotNull(), name) for name in reversed(HIERARCHY)),
        F.lit("all")
    )
    return union_all([subtotals, units.agg(*agg_exprs)], pad=True).select(
        level.alias("geo_level"),
        "*",
        ratio(F.col("marketing_spend"), F.col(LEADS)).alias("cost_per_lead"),
        ratio(F.col(REVENUE), F.col("marketing_spend")).alias("roas"),
    )


def compare_attribution_models(facts: DataFrame) -> DataFrame:
    """Return blended and explicit attribution totals and their difference, per cohort month, measure and product."""
    product_totals = (
        filter_not_null(facts, "cohort_month")
        .groupBy(
            "cohort_month",
            "measure",
            "product_orig",
            F.col("product").alias("allocated_to"),
        )
        .agg(total("value").alias("value"))
    )
    product, value = F.col("product"), F.col("value")
    blended = sum_or_zero(F.when(F.col("allocated_to") == product, value))
    explicit = sum_or_zero(F.when(F.col("product_orig").contains(product), value))
    return (
        product_totals.withColumn("product", F.explode(F.lit(list(PRODUCTS))))
        .groupBy("cohort_month", "measure", "product")
        .agg(
            blended.alias("blended_total"),
            explicit.alias("explicit_total"),
            (explicit - blended).cast(AMOUNT_TYPE).alias("difference"),
        )
    )


def compare_traffic_trackers(
    visitor_facts: DataFrame, session_facts: DataFrame
) -> DataFrame:
    """Return visitor traffic, session traffic and sessions per visitor, by month and city."""
    trackers = {"visitor_traffic": visitor_facts, "session_traffic": session_facts}
    combined = union_all(
        (facts.withColumnRenamed("value", name) for name, facts in trackers.items()),
        pad=True,
    )
    return (
        filter_not_null(combined, "funnel_month")
        .groupBy("funnel_month", "city")
        .agg(*(sum_or_zero(name).alias(name) for name in trackers))
        .withColumn(
            "sessions_per_visitor",
            ratio(F.col("session_traffic"), F.col("visitor_traffic")),
        )
    )
