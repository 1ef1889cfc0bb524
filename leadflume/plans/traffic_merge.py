"""Incrementally merge newly received visits into the stored traffic facts.

A late-arriving visit can add to a past date, duplicate a visitor who was already counted, or move all of a visitor's
activity to an earlier cohort. Because visitors are counted independently, a merge recounts only the visitors in the
batch, with and without the new visits, and applies the delta to the stored counts of the affected months. No other
visitors are recounted and no other months are rewritten.

To support this, deduplicated views are stored in monthly partitions, with an extra partition for each visitor's first
visit date. A merge reads that partition and those from the batch's earliest month onward, and appends only new rows.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadflume.facts.geography import filter_known_cities
from leadflume.facts.layout import FACT_COLUMNS, allocate, to_facts
from leadflume.facts.traffic import (
    COUNT_KEY,
    VIEW_COLUMNS,
    build_cohort_views,
    count_cohort_views,
    deduplicate_views,
    get_first_visits,
    build_traffic_events,
)
from leadflume.functions.numbers import zero_if_null, sum_or_zero
from leadflume.operators.joins import lookup, semi_join_keys
from leadflume.operators.reshape import conform_to_schema, union_all
from leadflume.rules import DEFAULT_RULES, PRODUCTS, Rules
from leadflume.sources.schemas import (
    EXTRACT_SCHEMAS,
    FACT_SCHEMA,
    LONG,
    TEXT,
    make_schema,
)
from leadflume.sources.scratch import materialize
from leadflume.sources.store import Store, unsorted_writes
from leadflume.sources.tables import (
    UNDATED,
    MonthlyTable,
    rebalance_by_month,
    distinct_months,
)

VIEW_SCHEMA = StructType(
    [EXTRACT_SCHEMAS["visits"][name] for name in ("anonymous_id", *VIEW_COLUMNS)]
)
FIRST_DAYS = "first-days"
MAX_PARTS = 32

# Facts fill null dimensions and have no value for unknown products, so each fact also stores its source count.
ORIGIN_SCHEMA = make_schema(stated_unit=TEXT, stated_product=TEXT, visitors=LONG)


class TrafficStore:
    """Traffic facts partitioned by month, stored with their source visits. Changing `geo` requires a new folder."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        geo: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ):
        self.table = MonthlyTable(
            spark, folder, StructType([*FACT_SCHEMA, *ORIGIN_SCHEMA]), "funnel_month"
        )
        self._geo = geo
        self._rules = rules

    def read(self, months: Collection[date | None] | None = None) -> DataFrame:
        """Read the current facts, optionally limited to `months`."""
        return conform_to_schema(self.table.read(months), FACT_COLUMNS)

    def merge(self, visits: DataFrame) -> list[date | None]:
        """Merge a batch of visits, which may overlap earlier batches, and return the restated months.

        The visits and the restated months are committed atomically, so an interrupted merge is safe to retry.
        """
        store = self.table.store
        latest = store.latest()
        history = _History(store, latest.notes["shelves"] if latest else {})
        if latest:
            incoming = materialize(deduplicate_views(visits))
            views = materialize(_merge_views(history.relevant_to(incoming), incoming))
            cohorts = materialize(_old_and_new_cohorts(views))
            deltas = materialize(self._count_changes(views, cohorts))
            months = distinct_months(deltas, "dau_date")
            counts = self._restated_counts(deltas, months)
            changed_cohorts = cohorts.where(
                "old_cohort IS DISTINCT FROM new_cohort"
            ).select("anonymous_id", "new_cohort")
            manifest = history.extended(
                views.where("NOT counted").drop("counted"),
                changed_cohorts.hint("rebalance"),
            )
        else:
            months = []
            views = materialize(build_cohort_views(visits))
            counts = count_cohort_views(filter_known_cities(views, self._geo))
            manifest = history.extended(
                views.drop("cohort_date"), get_first_visits(views)
            )
        # Rebalance the counts before expanding them to one fact per product, each with its calendar columns.
        facts = self._facts(rebalance_by_month(counts, "dau_date"))
        self.table.replace_months(facts, months, gathered=True, shelves=manifest)
        return months

    def _count_changes(self, views: DataFrame, cohorts: DataFrame) -> DataFrame:
        is_counted = F.col("counted")
        decrement = F.struct(
            F.col("old_cohort").alias("cohort_date"),
            (-is_counted.cast("int")).alias("change"),
        )
        increment = F.struct(
            F.col("new_cohort").alias("cohort_date"), F.lit(1).alias("change")
        )
        return (
            lookup(
                filter_known_cities(views, self._geo),
                cohorts,
                "anonymous_id",
                "inner",
                match_nulls=True,
            )
            .where("NOT counted OR old_cohort IS DISTINCT FROM new_cohort")
            .select(*VIEW_COLUMNS, F.inline(F.array(decrement, increment)))
            .groupBy(*COUNT_KEY)
            .agg(F.sum("change").alias("change"))
            .where("change != 0")
        )

    def _restated_counts(
        self, deltas: DataFrame, months: Collection[date | None]
    ) -> DataFrame:
        stored = conform_to_schema(
            self.table.read(months).where(F.col("product") == PRODUCTS[0]),
            [*COUNT_KEY, "visitors"],
            dau_date=F.col("funnel_date"),
            unit=F.col("stated_unit"),
            product_orig=F.col("stated_product"),
        )
        # A city mapped to two regions stores the same count twice, so use max instead of sum.
        visitors = zero_if_null(F.max("visitors")) + zero_if_null(F.sum("change"))
        restated = (
            union_all([stored, deltas], pad=True)
            .groupBy(*COUNT_KEY)
            .agg(visitors.alias("visitors"))
        )
        return restated.where(F.col("visitors") > 0)

    def _facts(self, counts: DataFrame) -> DataFrame:
        events = build_traffic_events(counts, self._geo).selectExpr(
            "*",
            "unit AS stated_unit",
            "product_orig AS stated_product",
            "bigint(amount) AS visitors",
        )
        return to_facts(allocate(events, self._rules), keep=ORIGIN_SCHEMA.names)


def changed_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the before and after totals for each (event date, cohort date) pair whose total changed."""
    snapshots = {"total_before": before, "total_after": after}
    return (
        union_all(
            (
                facts.withColumnRenamed("value", name)
                for name, facts in snapshots.items()
            ),
            pad=True,
        )
        .groupBy("funnel_date", "cohort_date")
        .agg(*(sum_or_zero(name).alias(name) for name in snapshots))
        .where("total_before != total_after")
    )


@dataclass(frozen=True)
class _History:
    """Stored views and first visit dates. `shelves` is the manifest that maps each partition to its directories."""

    store: Store
    shelves: dict[str, list[str]]

    def relevant_to(self, incoming: DataFrame) -> DataFrame:
        """Return the stored views needed to recount the visitors in an incoming batch.

        Views before the batch's earliest date, which are the vast majority, cannot be duplicated or change cohort.
        They are represented by each visitor's first visit date: a placeholder view with no city, which is not counted.
        """
        min_date = incoming.agg(F.min("dau_date")).first()[0] or date.max
        view_date = F.col("dau_date")
        months = [name for name in self.shelves if name not in (FIRST_DAYS, UNDATED)]
        recent = self._read(
            [
                *(
                    name
                    for name in months
                    if name >= min_date.replace(day=1).isoformat()
                ),
                UNDATED,
            ]
        )
        stored = [
            recent.where((view_date >= min_date) | view_date.isNull()),
            self._read([FIRST_DAYS]).where(view_date < min_date),
        ]
        return semi_join_keys(
            union_all(stored), incoming.select("anonymous_id").distinct()
        )

    def extended(
        self, views: DataFrame, first_visits: DataFrame
    ) -> dict[str, list[str]]:
        """Append new views and first visit dates, compact fragmented partitions, and return the manifest to commit."""
        month = F.coalesce(F.trunc("dau_date", "month").cast("string"), F.lit(UNDATED))
        to_compact = [
            name for name, parts in self.shelves.items() if len(parts) >= MAX_PARTS
        ]
        to_write = [
            views.withColumn("shelf", month),
            *(
                self._read([name]).withColumn("shelf", F.lit(name))
                for name in to_compact
            ),
        ]
        # First visit dates all go to one partition, so they do not need rebalancing.
        first_visit_rows = first_visits.toDF("anonymous_id", "dau_date").withColumn(
            "shelf", F.lit(FIRST_DAYS)
        )
        rows = union_all(
            [union_all(to_write).hint("rebalance", "shelf"), first_visit_rows], pad=True
        )
        with unsorted_writes(self.store.spark):
            version = self.store.draft().write(
                {"views": rows}, partition_by={"views": "shelf"}
            )
        manifest = {
            name: [] if name in to_compact else list(parts)
            for name, parts in self.shelves.items()
        }
        for name in version.partitions("views"):
            manifest.setdefault(name, []).append(f"{version.name}/views/shelf={name}")
        return manifest

    def _read(self, partitions: list[str]) -> DataFrame:
        return self.store.read_parts(
            [part for name in partitions for part in self.shelves.get(name, [])],
            VIEW_SCHEMA,
        )


def _merge_views(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    combined = union_all(
        [
            stored.withColumn("counted", F.lit(True)),
            incoming.withColumn("counted", F.lit(False)),
        ]
    )
    return combined.groupBy(*VIEW_SCHEMA.names).agg(
        F.bool_or("counted").alias("counted")
    )


def _old_and_new_cohorts(views: DataFrame) -> DataFrame:
    old_cohort = F.min(F.when(F.col("counted"), F.col("dau_date")))
    return views.groupBy("anonymous_id").agg(
        old_cohort.alias("old_cohort"), F.min("dau_date").alias("new_cohort")
    )
