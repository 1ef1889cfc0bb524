"""Z-order clustering, so that a range filter on either of two date columns reads few Parquet row groups.

A lexicographic sort only helps filters on the first column. Z-ordering interleaves the bits of both, so nearby rows are
close in both dates, and min/max statistics let most queries skip a given row group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dates are encoded as months since 1970 (high bits) and day of month (low bits), aligning the curve to month boundaries.
DAY_BITS, MONTH_BITS = 5, 11
# Rows are shuffled by tile, each covering 2 ** 3 months per axis.
TILE_BITS = DAY_BITS + 3
# Smaller inputs produce too few files to benefit from file skipping.
MIN_GATHERED_BYTES = 2**30

# Row groups hold one row per this many input bytes, within these limits: small tables need small groups for data skipping.
INPUT_BYTES_PER_ROW = 1024
MIN_GROUP_ROWS, MAX_GROUP_ROWS = 2**10, 2**17


def with_z_order(rows: DataFrame, date_cols: Sequence[str]) -> DataFrame:
    """Add `curve`, the row's Z-order value over up to three `date_cols`. Null dates sort first."""
    axes = {
        f"_axis_{index}": _date_to_coordinate(F.col(name))
        for index, name in enumerate(date_cols)
    }
    bit_exprs = [
        f"shiftleft({axis} & {1 << bit}L, {bit * (len(axes) - 1) + index})"
        for index, axis in enumerate(axes)
        for bit in range(DAY_BITS + MONTH_BITS)
    ]
    return rows.withColumns(axes).selectExpr(
        *(f"`{name}`" for name in rows.columns), f"{' | '.join(bit_exprs)} AS curve"
    )


def cluster_by_z_order(
    rows: DataFrame,
    date_cols: Sequence[str],
    input_bytes: int,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add `curve` and rebalance large tables by Z-order tile. Callers should sort partitions by `curve` before writing.

    Sorting alone enables row group skipping, and rebalancing also enables file skipping. Adaptive query execution
    coalesces small partitions and splits large ones, so each file holds `spark.sql.adaptive.advisoryPartitionSizeInBytes`
    of shuffled rows regardless of skew. No sampling or second scan is needed.
    """
    indexed = with_z_order(rows, date_cols)
    if input_bytes < MIN_GATHERED_BYTES:
        return indexed
    tiled = indexed.withColumn(
        "_tile", F.shiftright("curve", TILE_BITS * len(date_cols))
    )
    return tiled.hint("rebalance", *within, "_tile").drop("_tile")


def row_group_options(input_bytes: int) -> dict[str, int]:
    """Return Parquet writer options that size a clustered table's row groups based on `input_bytes`."""
    row_limit = min(
        max(input_bytes // INPUT_BYTES_PER_ROW, MIN_GROUP_ROWS), MAX_GROUP_ROWS
    )
    return {"parquet.block.row.count.limit": row_limit}


def _date_to_coordinate(day: Column) -> Column:
    """Encode a date as a Z-order coordinate. Dates outside the 170-year range are clamped, which only weakens clustering."""
    months = (F.year(day).cast("long") - 1970) * 12 + F.month(day) - 1
    return F.least(
        F.greatest(months * 2**DAY_BITS + F.day(day), F.lit(0)),
        F.lit(2 ** (DAY_BITS + MONTH_BITS) - 1),
    )
