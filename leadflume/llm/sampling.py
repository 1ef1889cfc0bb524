"""Deterministic, bounded-size training samples that are independent of row order and partitioning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflume.operators.joins import lookup_dimension
from leadflume.sources.scratch import materialize

# The prefilter oversamples to about SURPLUS * size + MARGIN rows, so sampling variance is unlikely to leave too few.
SURPLUS, MARGIN = 2, 64


def bounded_sample(
    df: DataFrame, size: int, stratum_col: str | None = None
) -> DataFrame:
    """Return up to `size` distinct rows with the lowest hashes, overall or per non-null value of `stratum_col`.

    A first pass estimates the distinct row count, so duplicates count once. The estimate sets a hash threshold that
    is applied during the scan, so little more than the sample itself is shuffled.
    """
    normalized_hash = F.shiftrightunsigned(F.xxhash64(*df.columns), 11) / float(2**53)
    distinct_count = F.approx_count_distinct(normalized_hash).alias("_population")
    if stratum_col is None:
        candidates = df.where(
            normalized_hash * df.agg(distinct_count).first()[0]
            < SURPLUS * size + MARGIN
        )
        return candidates.distinct().orderBy(normalized_hash).limit(size)

    with_counts = lookup_dimension(
        df,
        materialize(df.groupBy(stratum_col).agg(distinct_count)),
        stratum_col,
        "inner",
    )
    candidates = (
        with_counts.where(
            normalized_hash * F.col("_population") < SURPLUS * size + MARGIN
        )
        .drop("_population")
        .distinct()
    )
    row_number = F.row_number().over(
        Window.partitionBy(stratum_col).orderBy(normalized_hash)
    )
    ranked = candidates.select(F.struct("*").alias("row"), row_number.alias("place"))
    return ranked.where(F.col("place") <= size).select("row.*")
