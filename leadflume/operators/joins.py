"""Join helpers that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 8 * 1024 * 1024
# Maximum number of 64-bit words in a bitmap of key hashes, regardless of key cardinality.
BITMAP_WORDS = 2**21


def estimate_size_bytes(table: DataFrame) -> int:
    """Estimate table size from plan statistics without running a job. An unknown size is reported as very large."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_if_small(
    table: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint to `table` if its estimated size is within the limit.

    A larger table, or one of unknown size, is returned unchanged and uses a shuffle join.
    """
    return F.broadcast(table) if estimate_size_bytes(table) <= limit_bytes else table


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join potentially skewed `rows` to a `table` with one or a few rows per join key.

    Adaptive query execution (AQE) only splits skewed partitions when both join inputs come directly from shuffles. A
    table just aggregated by the join key would reuse the aggregation's shuffle, disabling that optimization.
    Null-safe equality partitions by expressions other than the bare key, which forces a separate shuffle on each side.

    Null keys never match unless `match_nulls` is set. The result keeps only the key columns from `rows`.
    """
    key_aliases = {
        key: f"_table_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    conditions = [f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()]
    if not match_nulls:
        # Spark pushes these predicates down to whichever sides the join type allows it to filter.
        non_null_keys = [
            *key_aliases.values(),
            *(key_aliases if how in ("inner", "left_semi") else ()),
        ]
        conditions += [f"`{key}` IS NOT NULL" for key in non_null_keys]
    return rows.join(
        table.withColumnsRenamed(key_aliases), F.expr(" AND ".join(conditions)), how
    ).drop(*key_aliases.values())


def lookup_dimension(
    rows: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Run `lookup` against a dimension table, broadcasting it when small enough to avoid shuffling `rows`."""
    return lookup(rows, broadcast_if_small(dimension), on, how)


def semi_join_keys(
    rows: DataFrame, keys: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Filter `rows` with a null-safe semi join on `keys`. Intended for large tables where few rows match.

    If `keys` is too large to broadcast, a fixed-size bitmap of key hashes is used as a prefilter. It drops nearly all
    non-matching rows before the shuffle, and an exact join removes the false positives.
    """
    hinted_keys = broadcast_if_small(keys, limit_bytes)
    if hinted_keys is keys:
        rows, _ = split_by_candidate_keys(rows, keys)
    return lookup(rows, hinted_keys, keys.columns, "left_semi", match_nulls=True)


def split_by_candidate_keys(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into (possible matches, definite non-matches) for `keys` without shuffling `rows`."""
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(BITMAP_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = F.broadcast(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    is_candidate = (word_index == F.col("_word")) & (
        bit_mask.bitwiseAND(F.col("_bits")) != 0
    )
    return rows.join(bitmap, is_candidate, "left_semi"), rows.join(
        bitmap, is_candidate, "left_anti"
    )
