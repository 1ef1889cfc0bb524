"""A pre-aggregated cube that serves most dashboard selections without scanning the fact table."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflume.functions.calendar import explode_grains, period_start
from leadflume.functions.numbers import total, sum_or_zero
from leadflume.operators.filters import filter_not_null
from leadflume.operators.reshape import unpivot
from leadflume.reports.trend import trend
from leadflume.selection import DATE_COLUMNS, Selection
from leadflume.sources.store import Store


def build_totals_cube(facts: DataFrame) -> DataFrame:
    """Aggregate each measure by date basis, grain, period, city and product. A null city or product marks a subtotal.

    Facts are pre-aggregated by day, so only the daily totals fan out into the twelve grain and subtotal combinations.
    """
    daily_totals = (
        filter_not_null(unpivot(facts, DATE_COLUMNS, "date_basis", "day"), "day")
        .groupBy("date_basis", "day", "measure", "city", "product")
        .agg(total("value").alias("value"))
        .withColumn("grain", explode_grains())
        .withColumn("timespan", period_start(F.col("day"), F.col("grain")))
    )
    base_cols = ["date_basis", "grain", "timespan", "measure"]
    dimension_sets = [["city", "product"], ["city"], ["product"], []]
    grouped = daily_totals.groupingSets(
        [base_cols + dims for dims in dimension_sets], *base_cols, "city", "product"
    )
    return grouped.agg(sum_or_zero("value").alias("total"))


def publish_cube(facts: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the `totals` table with the cube built from `facts` and read it back."""
    return (
        Store(facts.sparkSession, output_dir)
        .replace({"totals": build_totals_cube(facts)})
        .read("totals")
    )


def cube_trend(cube: DataFrame, selection: Selection) -> DataFrame:
    """The trend that the facts would give. Raises a ValueError for a selection that needs more than the cube holds."""
    bounds = (selection.start, selection.end + timedelta(days=1))
    if selection.to_date is not None or not all(
        _is_period_start(day, selection.grain) for day in bounds
    ):
        raise ValueError(
            f"the cube holds whole periods only, so the range must be whole {selection.grain}s"
        )
    if selection.products and selection.attribution != "blended":
        raise ValueError("the cube holds blended attribution only")

    slice_filter = (F.col("date_basis") == selection.date_basis) & (
        F.col("grain") == selection.grain
    )
    detail_rows = filter_not_null(cube.where(slice_filter), "city", "product")
    return trend(
        detail_rows.withColumnsRenamed(
            {"timespan": selection.date_column, "total": "value"}
        ),
        selection,
    )


def _is_period_start(day: date, grain: str) -> bool:
    return (
        day.weekday() == 0
        if grain == "week"
        else day.day == 1 and (grain == "month" or day.month % 3 == 1)
    )
