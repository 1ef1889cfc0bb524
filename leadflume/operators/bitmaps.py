"""Exact sets of dense integer IDs, stored as bitmaps with one row of 64 `bits` per `word` index.

Only non-empty words are stored. Rows for the same word are merged with bitwise OR, which is order-independent and
idempotent, and set expressions are evaluated per word. As a result, even the largest sets are partitioned without skew.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflume.functions.numbers import zero_if_null

WORD_SHIFT, WORD_BITS = 6, 64


@dataclass(frozen=True, eq=False)
class Segment:
    """A set expression over bitmaps. Create one with `Segment.where`, and combine segments with `|`, `&` and `-`."""

    bits: Column
    rows_needed: Column

    @classmethod
    def where(cls, condition: Column | str) -> "Segment":
        """Create a segment from the union of all bitmap rows matching `condition`."""
        condition = F.expr(condition) if isinstance(condition, str) else condition
        return cls(zero_if_null(F.bit_or(F.when(condition, F.col("bits")))), condition)

    def __or__(self, other: "Segment") -> "Segment":
        return Segment(
            self.bits.bitwiseOR(other.bits), self.rows_needed | other.rows_needed
        )

    def __and__(self, other: "Segment") -> "Segment":
        return Segment(
            self.bits.bitwiseAND(other.bits), self.rows_needed | other.rows_needed
        )

    def __sub__(self, other: "Segment") -> "Segment":
        return Segment(
            bitmap_and_not(self.bits, other.bits), self.rows_needed | other.rows_needed
        )


def to_bitmaps(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Encode each group's zero-based `number` values as a bitmap, returning `group_cols`, `word` and `bits`."""
    bit_mask = F.expr(f"shiftleft(1L, int(number % {WORD_BITS}))")
    return df.groupBy(
        *group_cols, F.shiftright("number", WORD_SHIFT).alias("word")
    ).agg(F.bit_or(bit_mask).alias("bits"))


def bitmap_and_not(bits: Column, other_bits: Column) -> Column:
    """Return the bits set in `bits` but not in `other_bits`."""
    return bits.bitwiseAND(F.bitwise_not(other_bits))


def bitmap_cardinality(bits: Column) -> Column:
    """Return an aggregate that counts a bitmap's set bits. Expects one row per word."""
    return zero_if_null(F.sum(F.bit_count(bits)))


def segment_sizes(
    bitmaps: DataFrame, segments: Mapping[str, Segment], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the members of each named segment, overall or per group. Only rows the segments reference are read."""
    filtered = bitmaps.where(reduce(or_, segments.values()).rows_needed)
    words = filtered.groupBy(*group_cols, "word").agg(
        F.array(*(segment.bits for segment in segments.values())).alias("bits")
    )
    sizes = (
        bitmap_cardinality(F.col("bits")[index]).alias(name)
        for index, name in enumerate(segments)
    )
    return words.groupBy(*group_cols).agg(*sizes)


def segment_members(bitmaps: DataFrame, segment: Segment) -> DataFrame:
    """Decode a segment into one row per member, with its ID in `number`."""
    words = (
        bitmaps.where(segment.rows_needed)
        .groupBy("word")
        .agg(segment.bits.alias("members"))
        .where("members != 0")
    )
    bit_positions = words.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.lit(WORD_BITS - 1)))
    )
    return bit_positions.where("bit_get(members, place) = 1").selectExpr(
        f"word * {WORD_BITS} + place AS number"
    )
