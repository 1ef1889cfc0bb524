"""Helpers to pivot, unpivot and union DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflume.functions.numbers import total
from leadflume.rules import MEASURES, UNSPECIFIED, column_name


def conform_to_schema(
    rows: DataFrame, layout: Sequence[str], **derived: Column
) -> DataFrame:
    """Select the columns in `layout`, computing those named in `derived` and passing the others through."""
    if derived:
        rows = rows.withColumns(derived)
    return rows.selectExpr(*(f"`{name}`" for name in layout))


def union_all(dfs: Iterable[DataFrame], *, pad: bool = False) -> DataFrame:
    """Union DataFrames by column name. If `pad` is set, missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=pad), dfs)


def fill_unspecified(rows: DataFrame, *columns: str) -> DataFrame:
    """Replace null by "Not Specified" in text columns."""
    return rows.fillna(UNSPECIFIED, list(columns))


def unpivot(
    rows: DataFrame, columns: Mapping[str, str], label_column: str, value_column: str
) -> DataFrame:
    """Unpivot to one row per entry in `columns`, which maps labels to source columns. Zeros and nulls are kept."""
    id_columns = [name for name in rows.columns if name not in columns.values()]
    return rows.unpivot(
        id_columns,
        [F.col(column).alias(name) for name, column in columns.items()],
        label_column,
        value_column,
    )


def pivot_measures(
    facts: DataFrame,
    group_keys: Sequence[str | Column],
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Pivot to one row per group with a column of totals per measure, null where the group has no value for it.

    If `group_keys` is empty, the result has exactly one row, even for empty input.
    """
    pivoted = (
        facts.groupBy(*group_keys).pivot("measure", list(measures)).agg(total("value"))
    )
    return pivoted.withColumnsRenamed(
        {measure: column_name(measure) for measure in measures}
    )


def position_in(value: Column, sort_order: Sequence[str]) -> Column:
    """Return the 1-based position of `value` in a business-defined sort order."""
    return F.array_position(F.lit(list(sort_order)), value).cast("int")
