"""The event schema and the transforms that convert events to fact rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflume.functions.allocation import product_values
from leadflume.functions.calendar import day_in_period, period_starts
from leadflume.functions.numbers import AMOUNT_TYPE
from leadflume.operators.reshape import conform_to_schema, fill_unspecified, unpivot
from leadflume.rules import DEFAULT_RULES, PRODUCTS, Rules
from leadflume.sources.schemas import FACT_SCHEMA

FACT_COLUMNS = tuple(FACT_SCHEMA.names)
DIMENSIONS = ("unit", "city", "region", "product_orig")

# `funnel_date` is the event date and `cohort_date` is the visitor's or contact's acquisition date. `amount` is the
# value before allocation, and `credit` determines which product it is allocated to (see `functions.allocation`).
EVENT_COLUMNS = (
    "measure",
    "funnel_date",
    "cohort_date",
    "true_paid",
    *DIMENSIONS,
    "amount",
    "credit",
)

DAY_IN_PERIOD_COLUMNS = {
    "funnel_wtd": "week",
    "funnel_mtd": "month",
    "funnel_qtd": "quarter",
}


def to_events(
    rows: DataFrame,
    measure: str | Column,
    amount: Column,
    keep: Sequence[str] = (),
    **columns: Column
) -> DataFrame:
    """Conform source rows to the event schema. Event columns that are not given are selected from `rows` by name."""
    return conform_to_schema(
        rows,
        [*EVENT_COLUMNS, *keep],
        measure=F.lit(measure),
        amount=amount.cast(AMOUNT_TYPE),
        **columns
    )


def allocate(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Replace `credit` with one column per product, holding that product's share of the amount."""
    return events.withColumns(
        product_values(F.col("amount"), F.col("credit"), rules)
    ).drop("credit")


def with_calendar(events: DataFrame) -> DataFrame:
    """Add period starts for the funnel and cohort dates, and the funnel date's day number within each period."""
    funnel_date = F.col("funnel_date")
    day_numbers = {
        name: day_in_period(funnel_date, grain)
        for name, grain in DAY_IN_PERIOD_COLUMNS.items()
    }
    return events.withColumns(
        {**period_starts("funnel"), **day_numbers, **period_starts("cohort")}
    )


def unpivot_products(allocated: DataFrame) -> DataFrame:
    """Unpivot to one row per event and product. Zeros are kept so their stages and periods appear in reports."""
    return unpivot(
        allocated, {product: product for product in PRODUCTS}, "product", "value"
    )


def to_facts(allocated: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert allocated events to fact rows, appending any columns listed in `keep`."""
    enriched = with_calendar(fill_unspecified(allocated, *DIMENSIONS))
    return conform_to_schema(unpivot_products(enriched), [*FACT_COLUMNS, *keep])
