"""Structured Streaming jobs for the two web tracking sources."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadflume.facts.geography import filter_known_cities
from leadflume.facts.sessions import market_column_name, market_flags
from leadflume.functions.calendar import period_start
from leadflume.operators.filters import filter_not_null
from leadflume.operators.reshape import fill_unspecified, union_all
from leadflume.sources.schemas import DATE, LONG, TEXT, make_schema
from leadflume.sources.tables import KeyedTable
from leadflume.streaming.job import StreamJob, deduplicate_stream, upsert_into
from leadflume.streaming.state import span_changes


class DailyVisitors(StreamJob):
    """Computes exact distinct counts of all visitors and paid-traffic visitors by day, known city and product."""

    KEY = ("dau_date", "city", "product_orig")

    @cached_property
    def table(self) -> KeyedTable:
        """The visitor counts table."""
        schema = make_schema(
            dau_date=DATE,
            city=TEXT,
            product_orig=TEXT,
            visitors=LONG,
            paid_visitors=LONG,
        )
        return KeyedTable(self.spark, f"{self.folder}/result", schema, self.KEY)

    def start(self, visits: DataFrame, geo: DataFrame) -> StreamingQuery:
        """Start the query on the visits stream.

        Each visit is exploded into one row per applicable metric, then deduplicated so a visitor counts once per group
        and metric. State is keyed by the entire row, which spreads a hot visitor or city across partitions.
        """
        valid_visits = fill_unspecified(
            filter_known_cities(filter_not_null(visits, "dau_date"), geo),
            "product_orig",
        )
        metrics = ["visitors", "paid_visitors"]
        applicable_metrics = F.when(F.col("true_paid") == 1, F.lit(metrics)).otherwise(
            F.lit(metrics[:1])
        )
        visitor_metrics = valid_visits.select(
            *self.KEY, "anonymous_id", F.explode(applicable_metrics).alias("claim")
        )
        totals = (
            deduplicate_stream(visitor_metrics)
            .groupBy(*self.KEY)
            .agg(*_claim_counts(metrics))
        )
        return self._start(
            totals.writeStream.outputMode("update").foreachBatch(
                upsert_into(self.table)
            )
        )

    def read(self) -> DataFrame:
        return self.table.read()


class CohortSizes(StreamJob):
    """Counts visitors and returning visitors (seen on more than one day) by week of first visit."""

    @cached_property
    def table(self) -> KeyedTable:
        """The cohort sizes table, updated by adding each micro-batch's signed deltas."""
        schema = make_schema(cohort_week=DATE, visitors=LONG, returning_visitors=LONG)
        merge_funcs = {"visitors": F.sum, "returning_visitors": F.sum}
        return KeyedTable(
            self.spark, f"{self.folder}/result", schema, ["cohort_week"], merge_funcs
        )

    def start(self, visits: DataFrame) -> StreamingQuery:
        """Start the query on the visits stream.

        The state store holds each visitor's visit dates. When the first or last date changes, the visitor's previous
        contribution is retracted and the new one is added, so a late-arriving earlier visit can change their cohort.
        """
        changes = span_changes(
            filter_not_null(visits, "dau_date"), "anonymous_id", "dau_date"
        )
        return self._start(
            changes.writeStream.outputMode("update").foreachBatch(self._apply)
        )

    def read(self) -> DataFrame:
        return self.table.read().where(F.col("visitors") > 0)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        deltas = batch_df.groupBy(
            period_start(F.col("first_day"), "week").alias("cohort_week")
        ).agg(
            F.sum("weight").alias("visitors"),
            F.expr("sum(weight * int(last_day > first_day))").alias(
                "returning_visitors"
            ),
        )
        upsert_into(self.table)(deltas, batch_id)


class SessionMarkets(StreamJob):
    """Counts distinct sessions per day, in total and for each market whose pages were viewed."""

    @cached_property
    def counts(self) -> list[str]:
        """The names of the count columns."""
        return ["visits", *(market_column_name(city) for city in self.rules.markets)]

    @cached_property
    def table(self) -> KeyedTable:
        """The session counts table, incremented by the sessions newly matched in each micro-batch."""
        schema = make_schema(visit_date=DATE, **dict.fromkeys(self.counts, LONG))
        merge_funcs = dict.fromkeys(self.counts, F.sum)
        return KeyedTable(
            self.spark, f"{self.folder}/result", schema, ["visit_date"], merge_funcs
        )

    def start(self, sessions: DataFrame, hits: DataFrame) -> StreamingQuery:
        """Start a stream-stream join of sessions and hits. Either stream may lag behind the other.

        The join inputs are first deduplicated, on (id, date) and (id, metric) respectively. The join therefore emits
        each (id, date, metric) exactly once and keeps only a few state rows per id, even for crawler traffic.
        """
        valid_sessions = filter_not_null(sessions, "visit_start_time")
        session_dates = valid_sessions.select(
            "visit_id", F.to_date("visit_start_time").alias("visit_date")
        )
        markets = [
            F.when(flag, name)
            for name, flag in market_flags(F.col("page_path"), self.rules).items()
        ]
        session_metrics = union_all(
            [
                filter_not_null(
                    hits.select(
                        "visit_id", F.explode(F.array(*markets)).alias("claim")
                    ),
                    "claim",
                ),
                valid_sessions.select("visit_id", F.lit("visits").alias("claim")),
            ]
        )
        joined = deduplicate_stream(session_dates).join(
            deduplicate_stream(session_metrics), "visit_id"
        )
        return self._start(joined.writeStream.foreachBatch(self._apply))

    def read(self) -> DataFrame:
        return self.table.read()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert_into(self.table)(
            batch_df.groupBy("visit_date").agg(*_claim_counts(self.counts)), batch_id
        )


def _claim_counts(metrics: list[str]) -> list[Column]:
    return [F.count_if(F.col("claim") == metric).alias(metric) for metric in metrics]
