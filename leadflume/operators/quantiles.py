"""Exact quantiles for groups of any size.

Spark's `percentile` collects all distinct values of a group in one task. This module counts values in order-preserving
buckets instead. Only the few buckets containing a target rank are refined, first into finer buckets and then into
individual values, so window functions only ever process a histogram.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflume.operators.joins import lookup

# Buckets per unit of log(1 + |value|). A coarse bucket is 0.4% wide and contains 65,536 fine buckets.
RESOLUTIONS = (2**8, 2**24)


def value_counts(df: DataFrame, group_keys: Sequence[str], column: str) -> DataFrame:
    """Count the `frequency` of each `value` in a column, per group."""
    return df.groupBy(*group_keys, F.col(column).alias("value")).agg(
        F.count("*").alias("frequency")
    )


def exact_quantiles(
    counts: DataFrame, group_keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's size `n` and a quantile column per entry in `probabilities`.

    `counts` is the output of `value_counts` over finite values. The quantile at p is at zero-based position (n - 1) p
    of the sorted values, linearly interpolated between its two neighbours.
    """
    value = F.col("value")
    offset = F.col("before")
    size = F.col("size")
    positions = {
        name: (F.col("n") - 1) * probability
        for name, probability in probabilities.items()
    }
    contains_target_rank = F.exists(
        F.array(*positions.values()),
        lambda pos: (pos > offset - 1) & (pos < offset + size),
    )
    signed_log = F.signum(value) * F.log1p(F.abs(value))

    target_buckets, parent_bucket = None, None
    for bucket in [
        *(F.floor(signed_log * resolution) for resolution in RESOLUTIONS),
        value,
    ]:
        if target_buckets is None:
            histogram = counts.groupBy(*group_keys, bucket.alias("cell")).agg(
                F.sum("frequency").alias("size")
            )
            histogram = histogram.withColumns(
                {
                    "n": F.sum(size).over(Window.partitionBy(*group_keys)),
                    "before": F.lit(0),
                }
            )
        else:
            candidates = lookup(
                counts.withColumn("cell", parent_bucket),
                target_buckets,
                [*group_keys, "cell"],
                "inner",
                match_nulls=True,
            )
            histogram = candidates.groupBy(
                *group_keys, "n", "before", bucket.alias("cell")
            ).agg(F.sum("frequency").alias("size"))
        local_offset = (
            F.sum(size).over(Window.partitionBy(*group_keys, "before").orderBy("cell"))
            - size
        )
        target_buckets = (
            histogram.withColumn("before", offset + local_offset)
            .where(contains_target_rank)
            .drop("size")
        )
        parent_bucket = bucket

    return target_buckets.groupBy(*group_keys, "n").agg(
        *(_interpolate_quantile(pos).alias(name) for name, pos in positions.items())
    )


def _interpolate_quantile(position: Column) -> Column:
    lower_rank = F.floor(position)
    lower = F.max(F.when(F.col("before") <= lower_rank, F.col("cell")))
    upper = F.max(F.when(F.col("before") <= F.ceil(position), F.col("cell")))
    return lower + (upper - lower) * (position - lower_rank)
