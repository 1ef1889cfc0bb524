"""Compare two versions of a table as multisets, partition by partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row hashes are split into limbs of this many bits so that their sums cannot overflow.
LIMB_BITS = 16


def compute_partition_digests(
    df: DataFrame, partition_keys: Sequence[str]
) -> DataFrame:
    """Compute `n_rows` and a `digest` per logical partition. The digest reflects both values and duplicate counts.

    The digest is a sum of row hashes, so it is independent of row order and physical layout, and only a few numbers per
    partition are shuffled. It detects accidental changes but does not resist deliberate collisions.
    """
    # xxhash64 skips nulls, so hash the null flags too in order to distinguish (x, null) from (null, x).
    hashed = df.select(
        *partition_keys,
        F.xxhash64(*df.columns, *map(F.isnull, df.columns)).alias("_hash")
    )
    limb_sums = [
        F.sum(F.shiftright("_hash", shift).bitwiseAND(2**LIMB_BITS - 1))
        for shift in range(0, 64, LIMB_BITS)
    ]
    return hashed.groupBy(*partition_keys).agg(
        F.count("*").alias("n_rows"),
        F.concat_ws("-", *map(F.hex, limb_sums)).alias("digest"),
    )


def find_changed_partitions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the keys of partitions added, removed or changed between two `compute_partition_digests` results."""
    unmatched = (
        before.unionByName(after).groupBy(*before.columns).count().where("count = 1")
    )
    return unmatched.drop("n_rows", "digest", "count").distinct()


def multiset_difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each distinct row whose `copies_before` and `copies_after` differ, using null-safe comparison."""
    combined = before.withColumn("_later", F.lit(False)).unionByName(
        after.withColumn("_later", F.lit(True))
    )
    count_exprs = F.count_if(~F.col("_later")).alias("copies_before"), F.count_if(
        "_later"
    ).alias("copies_after")
    return (
        combined.groupBy(*before.columns)
        .agg(*count_exprs)
        .where("copies_before != copies_after")
    )
