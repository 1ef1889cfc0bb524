"""Row filters. They are plain predicates on stored columns, so Spark pushes them down to the Parquet scans."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflume.functions.text import contains_any
from leadflume.rules import CLOSED_WON, MARKETING_CHANNEL
from leadflume.selection import Selection


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all `columns` are non-null. Unlike `dropna`, this supports predicate pushdown."""
    return df.where(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def filter_marketing_sourced(df: DataFrame) -> DataFrame:
    """Keep contacts or deals acquired through the marketing channel."""
    return df.where(F.col("acquisition_channel") == MARKETING_CHANNEL)


def filter_closed_won(deals: DataFrame) -> DataFrame:
    """Keep deals in the closed-won stage."""
    return deals.where(F.col("pipeline_stage") == CLOSED_WON)


def filter_measures(facts: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Keep facts for `measures`. Stored fact tables are partitioned by measure, so other partitions are pruned."""
    return facts.where(F.col("measure").isin(*measures))


def in_date_range(date_column: str, selection: Selection) -> Column:
    """Return a predicate for dates within the selected range, inclusive."""
    return F.col(date_column).between(selection.start, selection.end)


def matches_choices(column: str, choices: Sequence[str]) -> Column:
    """Return a predicate for text containing any of `choices`, or for any non-null text if `choices` is empty."""
    return (
        contains_any(F.col(column), choices) if choices else F.col(column).isNotNull()
    )


def filter_segment(facts: DataFrame, selection: Selection) -> DataFrame:
    """Filter facts to the selected products and cities, regardless of date."""
    return facts.where(
        matches_choices(selection.product_column, selection.products)
        & matches_choices("city", selection.cities)
    )


def filter_facts(facts: DataFrame, selection: Selection) -> DataFrame:
    """Filter facts to the selected dates, products and cities. Row groups outside the date range are skipped."""
    return filter_segment(facts, selection).where(
        in_date_range(selection.date_column, selection)
    )


def filter_activity(df: DataFrame, date_column: str, selection: Selection) -> DataFrame:
    """Filter sales-rep activity, which has one date and one product column, by date, product and city."""
    in_segment = matches_choices("product", selection.products) & matches_choices(
        "city", selection.cities
    )
    return df.where(in_date_range(date_column, selection) & in_segment)
