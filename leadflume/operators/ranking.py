"""Distributed row numbering that avoids processing a whole group in a single window partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflume.operators.joins import lookup
from leadflume.sources.scratch import materialize


def with_position(
    df: DataFrame,
    order_by: Sequence[str],
    group_keys: Sequence[str] = (),
    weight: Column | int = 1,
) -> DataFrame:
    """Add `position`: the total `weight` of the preceding rows in each row's group. Nulls sort first.

    `order_by` must be unique within each group. Rows are range partitioned and numbered per partition. Only the
    per-partition totals are summed in a single task, so groups can be of any size.
    """
    # Range boundaries are sampled, so materialize to give both consumers below the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*group_keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_keys = [*group_keys, "_range"]
    row_weight = F.lit(weight)

    range_totals = partitioned.groupBy(*range_keys).agg(
        F.sum(row_weight).alias("_size")
    )
    running_total = F.sum("_size").over(
        Window.partitionBy(*group_keys).orderBy("_range")
    )
    offsets = range_totals.select(
        *range_keys, (running_total - F.col("_size")).alias("_offset")
    )

    range_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_positions = partitioned.withColumn(
        "position", F.sum(row_weight).over(range_window) - row_weight
    )
    with_offsets = lookup(local_positions, offsets, range_keys, match_nulls=True)
    return with_offsets.withColumn(
        "position", F.col("position") + F.col("_offset")
    ).drop("_range", "_offset")
