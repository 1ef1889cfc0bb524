"""Daily totals over active date ranges, computed without a range join."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflume.functions.calendar import explode_date_range
from leadflume.functions.numbers import zero_if_null


class Span(NamedTuple):
    """Values that a row contributes over the half-open date range [`first`, `end`)."""

    first: Column
    end: Column
    values: Mapping[str, Column]


def sum_active_spans(
    df: DataFrame, group_cols: Sequence[str], spans: Sequence[Span], step: str = "1 day"
) -> DataFrame:
    """Sum the values of active spans per group and `day`, from the group's earliest start to its latest end.

    Each span emits a positive delta at its start and a negative delta at its end. Deltas are aggregated by day before
    sorting, so the size of each window partition depends on the number of days rather than the number of rows. Spans
    that are empty or have a null bound are ignored, and null values count as 0.
    """
    value_cols = list(dict.fromkeys(name for span in spans for name in span.values))

    def build_delta(span: Span, day: Column, values: Mapping[str, Column]) -> Column:
        fields = [values.get(name, F.lit(0)).alias(name) for name in value_cols]
        return F.struct(F.when(span.first < span.end, day).alias("since"), *fields)

    start_deltas = [build_delta(span, span.first, span.values) for span in spans]
    end_deltas = [
        build_delta(
            span, span.end, {name: -value for name, value in span.values.items()}
        )
        for span in spans
    ]
    daily_deltas = (
        df.select(*group_cols, F.inline(F.array(*start_deltas, *end_deltas)))
        .where(F.col("since").isNotNull())
        .groupBy(*group_cols, "since")
        .agg(*(F.sum(name).alias(name) for name in value_cols))
    )
    window = Window.partitionBy(*group_cols).orderBy("since")
    running_totals = daily_deltas.withColumns(
        {
            "through": F.lead("since").over(window) - 1,
            **{name: zero_if_null(F.sum(name).over(window)) for name in value_cols},
        }
    )
    return running_totals.select(
        *group_cols,
        explode_date_range(F.col("since"), F.col("through"), step).alias("day"),
        *value_cols
    )
