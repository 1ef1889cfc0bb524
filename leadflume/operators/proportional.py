"""Iterative proportional fitting (Deming and Stephan, 1940) and pro rata allocation of monetary amounts."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from leadflume.functions.numbers import AMOUNT_TYPE, zero_if_null
from leadflume.sources.shipping import ship_library

# Maximum change to the logarithm of any scaling factor in one Newton step.
MAX_STEP = 2.0
# Allocations are first cast to this type so that floating-point error does not affect how exact halves are rounded.
ROUNDING_DECIMAL_TYPE = "decimal(24,7)"


def fit_margins(
    cells: DataFrame, group_keys: Sequence[str], row_key: str, column_key: str
) -> DataFrame:
    """Add `fitted`: each cell's `seed` scaled by a row factor and a column factor to match the margins.

    Each group is one table. Its columns sum to their `column_total`, and its row sums are proportional to `row_weight`.
    Seeds, totals and weights must be positive and every cell present, which makes the solution unique. Tables are
    fitted in parallel, each within one task, so `row_key` and `column_key` should have bounded cardinality.
    """
    ship_library(cells.sparkSession)
    schema = StructType(
        [*cells.schema, StructField("fitted", DoubleType())]
    ).toNullable()
    return cells.groupBy(*group_keys).applyInArrow(
        lambda group: _fit_group(group, row_key, column_key), schema
    )


def fit_table(
    seeds: np.ndarray, row_weights: np.ndarray, column_totals: np.ndarray
) -> np.ndarray:
    """Alternately scale rows and columns until the error in the column sums stops decreasing in floating point.

    Scaling converges slowly on nearly block-diagonal tables, so a Newton step is used whenever it gives a lower error.
    """
    if not all((values > 0).all() for values in (seeds, row_weights, column_totals)):
        raise ValueError(
            "seeds, weights and totals must be positive, and no cell may be missing"
        )
    row_totals = (row_weights / row_weights.sum() * column_totals.sum())[:, None]

    def rescale(table: np.ndarray, column_factors: np.ndarray) -> np.ndarray:
        scaled = table * column_factors
        return scaled / scaled.sum(axis=1, keepdims=True) * row_totals

    def compute_error(table: np.ndarray) -> float:
        return np.ptp(np.log(table.sum(axis=0) / column_totals))

    table = rescale(seeds, column_totals / seeds.sum(axis=0))
    while True:
        column_sums = table.sum(axis=0)
        step = np.linalg.lstsq(
            np.diag(column_sums) - table.T @ (table / row_totals),
            column_totals - column_sums,
        )[0]
        newton_factors = np.exp(step * MAX_STEP / max(np.abs(step).max(), MAX_STEP))
        candidate = min(
            map(partial(rescale, table), (column_totals / column_sums, newton_factors)),
            key=compute_error,
        )
        if not compute_error(candidate) < compute_error(table):
            return table
        table = candidate


def allocate_by_weight(
    df: DataFrame,
    output_column: str,
    total_column: str,
    weight_column: str,
    group_keys: Sequence[str],
    order_by: str,
) -> DataFrame:
    """Allocate each group's total pro rata by positive weights, so that `output_column` sums to the total exactly.

    Rounding is applied to the running total, so no allocation is negative or off by more than the last decimal place.
    """
    group_window = Window.partitionBy(*group_keys).orderBy(order_by)

    def aggregate_up_to(frame_end: int, aggregate: Column) -> Column:
        return aggregate.over(
            group_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    running_weight, total_weight = (
        aggregate_up_to(frame_end, F.sum(weight_column))
        for frame_end in (Window.currentRow, Window.unboundedFollowing)
    )
    running_amount = F.when(
        running_weight < total_weight,
        F.least(
            (running_weight / total_weight * F.col(total_column))
            .cast(ROUNDING_DECIMAL_TYPE)
            .cast(AMOUNT_TYPE),
            total_column,
        ),
    )
    running_totals = df.withColumn(
        output_column, F.coalesce(running_amount, total_column)
    )
    return running_totals.withColumn(
        output_column,
        (
            F.col(output_column) - zero_if_null(F.lag(output_column).over(group_window))
        ).cast(AMOUNT_TYPE),
    )


def _fit_group(cells: pa.Table, row_key: str, column_key: str) -> pa.Table:
    encoded_keys = (
        cells[name].combine_chunks().dictionary_encode(null_encoding="encode")
        for name in (row_key, column_key)
    )
    cell_indices = tuple(encoded.indices.to_numpy() for encoded in encoded_keys)
    seeds, weights, totals = np.zeros(
        (3, *(indices.max() + 1 for indices in cell_indices))
    )
    for values, name in (
        (seeds, "seed"),
        (weights, "row_weight"),
        (totals, "column_total"),
    ):
        values[cell_indices] = cells[name].cast(pa.float64()).to_numpy()
    return cells.append_column(
        "fitted", pa.array(fit_table(seeds, weights[:, 0], totals[0])[cell_indices])
    )
