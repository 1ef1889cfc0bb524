"""Build one mergeable sketch per group for large inputs with few groups."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MERGE_BRANCHES = 512


def aggregate_sketches(
    df: DataFrame,
    group_keys: Sequence[str],
    sketch_agg: Column,
    merge_fn: Callable[[Column], Column],
) -> DataFrame:
    """Return each group's row count (`rows`) and a `sketch` built by `sketch_agg`.

    Every scan task emits one sketch per group. A two-level tree aggregation spreads the merging across tasks, so that
    no single task has to merge all of a group's sketches.
    """
    partial_sketches = (
        df.withColumn("branch", F.spark_partition_id() % MERGE_BRANCHES)
        .groupBy(*group_keys, "branch")
        .agg(F.count("*").alias("rows"), sketch_agg.alias("sketch"))
    )
    return partial_sketches.groupBy(*group_keys).agg(
        F.sum("rows").alias("rows"), merge_fn(F.col("sketch")).alias("sketch")
    )
