"""A bitmap index of visitors by view, for exact segment counts and membership without rescanning the visits.

Visitors get dense integer IDs in first-visit order, and each date and view stores a bitmap of those IDs. Most visitors
are only active around their first visit, so the IDs for a view are clustered and share bitmap words.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflume.analytics.visitors import filter_identified_visits
from leadflume.facts.traffic import VIEW_COLUMNS
from leadflume.functions.calendar import period_start
from leadflume.functions.numbers import zero_if_null
from leadflume.operators.bitmaps import (
    Segment,
    bitmap_cardinality,
    segment_members,
    segment_sizes,
    to_bitmaps,
    bitmap_and_not,
)
from leadflume.operators.joins import lookup
from leadflume.operators.ranking import with_position
from leadflume.sources.schemas import EXTRACT_SCHEMAS, LONG, TEXT, make_schema
from leadflume.sources.scratch import materialize
from leadflume.sources.tables import KeyedTable

VIEW_TYPES = {name: EXTRACT_SCHEMAS["visits"][name].dataType for name in VIEW_COLUMNS}


class VisitorIndex:
    """Persisted integer visitor IDs and bitmaps. A `Segment` can filter on any of `VIEW_COLUMNS`."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = make_schema(**VIEW_TYPES, word=LONG, bits=LONG)
        key_columns = [*VIEW_COLUMNS, "word"]
        self._bitmaps = KeyedTable(
            spark, f"{folder}/bitmaps", schema, key_columns, {"bits": F.bit_or}
        )
        self.numbers = KeyedTable(
            spark,
            f"{folder}/numbers",
            make_schema(anonymous_id=TEXT, number=LONG),
            ["anonymous_id"],
        )

    def add(self, visits: DataFrame) -> None:
        """Index the visits that have a visitor and a date, regardless of their age.

        IDs are stable and bitmaps merge by bitwise OR, so batches may overlap and an interrupted run is safe to retry.
        """
        views = filter_identified_visits(visits).select("anonymous_id", *VIEW_COLUMNS)
        visitors = materialize(
            views.groupBy("anonymous_id").agg(
                F.min(F.struct("dau_date", "city")).alias("first_view")
            )
        )
        new_visitors = visitors.join(
            self.numbers.read(only=visitors), "anonymous_id", "left_anti"
        )
        ranked = materialize(
            with_position(new_visitors, ["first_view", "anonymous_id"]).drop(
                "first_view"
            )
        )

        latest = self.numbers.store.latest()
        id_offset = latest.notes["visitors"] if latest else 0
        self.numbers.upsert(
            ranked.withColumn("number", F.col("position") + id_offset),
            visitors=id_offset + ranked.count(),
        )
        bitmaps = to_bitmaps(
            lookup(views, self.numbers.read(only=visitors), "anonymous_id", "inner"),
            VIEW_COLUMNS,
        )
        self._bitmaps.upsert(bitmaps.sortWithinPartitions(*VIEW_COLUMNS, "word"))

    def bitmaps(self) -> DataFrame:
        """Return the view columns, `word` and `bits`. Each (view, word) key can have one row per batch."""
        return self._bitmaps.read_unmerged()

    def sizes(
        self, segments: Mapping[str, Segment], by: Sequence[str] = ()
    ) -> DataFrame:
        """Count the visitors in each named segment, optionally grouped by view columns."""
        return segment_sizes(self.bitmaps(), segments, by)

    def members(self, segment: Segment) -> DataFrame:
        """Return the `anonymous_id` of each visitor in a segment."""
        member_ids = segment_members(self.bitmaps(), segment)
        return (
            self.numbers.read_unmerged()
            .join(member_ids, "number", "left_semi")
            .select("anonymous_id")
        )


def monthly_flow(bitmaps: DataFrame) -> DataFrame:
    """Compute visitor acquisition, retention and churn per `month` and city.

    `visitors` are split into `new` to the city, `retained` from the previous month, and `returned` after a longer gap.
    `exclusive` visitors viewed no other city that month. `lapsed` visitors were active the previous month but not this one.
    """
    month = period_start(F.col("dau_date"), "month").alias("month")
    monthly = bitmaps.groupBy(month, "city", "word").agg(F.bit_or("bits").alias("bits"))
    # Partition by word: each has at most one row per month and city, and only the final aggregation spans words.
    exploded = monthly.repartition("word").withColumn("age", F.explode(F.lit([0, 1])))
    words = exploded.groupBy(
        F.add_months("month", F.col("age")).alias("month"), "city", "word"
    ).agg(
        Segment.where("age = 0").bits.alias("present"),
        Segment.where("age = 1").bits.alias("previous"),
    )

    def union_preceding(partition_col: str, order_col: str) -> Column:
        window = (
            Window.partitionBy("word", partition_col)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return zero_if_null(F.bit_or("present").over(window))

    present = F.col("present")
    previous = F.col("previous")
    earlier = F.col("earlier")
    windowed = words.withColumns(
        {
            "earlier": union_preceding("city", "month"),
            "elsewhere": union_preceding("month", "city"),
        }
    )
    in_multiple_cities = F.bit_or(present.bitwiseAND(F.col("elsewhere"))).over(
        Window.partitionBy("word", "month")
    )
    segment_bitmaps = {
        "visitors": present,
        "new": bitmap_and_not(present, earlier),
        "retained": present.bitwiseAND(previous),
        "returned": bitmap_and_not(present.bitwiseAND(earlier), previous),
        "exclusive": bitmap_and_not(present, F.col("in_two_cities")),
        "lapsed": bitmap_and_not(previous, present),
    }
    sizes = (
        bitmap_cardinality(bits).alias(name) for name, bits in segment_bitmaps.items()
    )
    return (
        windowed.withColumn("in_two_cities", in_multiple_cities)
        .groupBy("month", "city")
        .agg(*sizes)
    )
