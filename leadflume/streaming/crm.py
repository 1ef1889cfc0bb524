"""Structured Streaming jobs for CRM data."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadflume.facts.layout import FACT_COLUMNS
from leadflume.facts.meetings import (
    BOOKING_KEY,
    aggregate_bookings,
    get_booking_times,
    aggregate_start_times,
)
from leadflume.facts.table import build_facts
from leadflume.functions.calendar import period_start
from leadflume.operators.filters import filter_not_null
from leadflume.operators.joins import lookup, lookup_dimension
from leadflume.operators.reshape import conform_to_schema
from leadflume.reports.sales_reps import engagement_sum
from leadflume.rules import OPPORTUNITIES, REVENUE, WON
from leadflume.sources.extracts import Tables
from leadflume.sources.schemas import DATE, FACT_SCHEMA, LONG, TEXT, TIME, make_schema
from leadflume.sources.scratch import materialize
from leadflume.sources.tables import KeyedTable
from leadflume.streaming.job import StreamJob, upsert_into


class DealFacts(StreamJob):
    """Appends opportunity, win and revenue facts to a fact table for each incoming deal row."""

    def start(self, deals: DataFrame) -> StreamingQuery:
        """Start a stateless query on the deals stream. The file sink's metadata log makes batch replays idempotent."""
        facts = build_facts({"deals": deals}, [OPPORTUNITIES, WON, REVENUE], self.rules)
        writer = facts.writeStream.format("parquet").partitionBy("measure")
        return self._start(writer.option("path", f"{self.folder}/result"))

    def read(self) -> DataFrame:
        return conform_to_schema(
            self.spark.read.schema(FACT_SCHEMA).parquet(f"{self.folder}/result"),
            FACT_COLUMNS,
        )


class TourBookings(StreamJob):
    """Tracks each contact's tours and calls, with their latest and earliest start times and a rescheduled flag."""

    @cached_property
    def table(self) -> KeyedTable:
        """The bookings table. Start times are merged with min and max, so arrival order does not matter."""
        schema = make_schema(
            contact_id=LONG,
            meeting_type=TEXT,
            create_time=TIME,
            tour_time=TIME,
            earliest_time=TIME,
        )
        merge_funcs = {"tour_time": F.max, "earliest_time": F.min}
        return KeyedTable(
            self.spark, f"{self.folder}/result", schema, BOOKING_KEY, merge_funcs
        )

    def start(self, meetings: DataFrame, tables: Tables) -> StreamingQuery:
        """Start the query on the meetings stream.

        `tables` holds the static meeting-contact links, engagements and contacts. They are joined once up front and
        materialized as a narrow table, so a small micro-batch only has to scan it.
        """
        links = lookup(
            tables["meeting_contacts"],
            tables["contacts"].select("contact_id"),
            "contact_id",
            "inner",
        )
        attendees = materialize(
            lookup(
                links,
                get_booking_times(tables["engagements"]),
                "engagement_id",
                "inner",
            )
        )

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            joined = lookup_dimension(
                attendees,
                aggregate_start_times(batch_df, self.rules),
                "engagement_id",
                "inner",
            )
            self.table.upsert(aggregate_bookings(joined), batch_id)

        return self._start(meetings.writeStream.foreachBatch(upsert_batch))

    def read(self) -> DataFrame:
        return self.table.read().withColumn(
            "rescheduled", F.expr("tour_time IS DISTINCT FROM earliest_time")
        )


class EngagementTrend(StreamJob):
    """Aggregates sales rep engagements by week, city and engagement type."""

    KEY = ("week_start", "city", "engagement_type")

    @cached_property
    def table(self) -> KeyedTable:
        """The engagement totals table."""
        schema = make_schema(
            week_start=DATE, city=TEXT, engagement_type=TEXT, engagements=LONG
        )
        return KeyedTable(self.spark, f"{self.folder}/result", schema, self.KEY)

    def start(self, activities: DataFrame) -> StreamingQuery:
        """Start the query on the activity stream. Each micro-batch upserts only the totals that changed."""
        totals = (
            filter_not_null(activities, "engagement_date", "product", "city")
            .withColumn("week_start", period_start(F.col("engagement_date"), "week"))
            .groupBy(*self.KEY)
            .agg(engagement_sum())
        )
        return self._start(
            totals.writeStream.outputMode("update").foreachBatch(
                upsert_into(self.table)
            )
        )

    def read(self) -> DataFrame:
        return self.table.read()
