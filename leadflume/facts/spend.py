"""Advertising spend events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflume.facts.geography import with_region
from leadflume.facts.layout import EVENT_COLUMNS
from leadflume.functions.numbers import AMOUNT_TYPE, zero_if_null
from leadflume.functions.text import find_first_match
from leadflume.operators.reshape import conform_to_schema
from leadflume.rules import (
    DEFAULT_RULES,
    PRODUCTS,
    SPEND,
    UNSPECIFIED,
    Rules,
    column_name,
)


def parse_market_city(market: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Extract the target city from a campaign's free-text market, defaulting to "Not Specified"."""
    return F.coalesce(find_first_match(market, rules.markets), F.lit(UNSPECIFIED))


def total_daily_cost() -> Column:
    """Sum a spend row's cost across all products, treating nulls as 0."""
    return (zero_if_null("team") + zero_if_null("share") + zero_if_null("meet")).cast(
        AMOUNT_TYPE
    )


def build_spend_events(
    spend: DataFrame, geo: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build one allocated event per spend row.

    Spend is already split by product, is always flagged as paid, and uses the campaign date as its cohort date.
    """
    campaign_date = F.col("campaign_date")
    return conform_to_schema(
        with_region(
            spend.withColumn("city", parse_market_city(F.col("market"), rules)), geo
        ),
        [*(name for name in EVENT_COLUMNS if name != "credit"), *PRODUCTS],
        measure=F.lit(SPEND),
        funnel_date=campaign_date,
        cohort_date=campaign_date,
        true_paid=F.lit(1),
        unit=F.lit(UNSPECIFIED),
        product_orig=F.col("product"),
        amount=total_daily_cost(),
        **{product: F.col(column_name(product)) for product in PRODUCTS},
    )
