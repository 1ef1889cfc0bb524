"""Diff the facts of two snapshots to find what a rebuild changed.

Most historical data is unchanged between builds. The snapshots' digests identify which measures and months differ,
so only those facts are read and compared.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflume.functions.numbers import AMOUNT_TYPE, sum_or_zero
from leadflume.operators.differences import find_changed_partitions, multiset_difference
from leadflume.operators.joins import semi_join_keys
from leadflume.operators.reshape import union_all
from leadflume.plans.snapshot import Snapshot, read_snapshot, read_snapshot_version
from leadflume.sources.scratch import materialize
from leadflume.sources.store import Store, Version

MONTH_COLUMNS = ("funnel_month", "cohort_month")


def restated_facts(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return each distinct fact whose occurrence count changed, with `copies_before` and `copies_after`.

    Facts have no primary key, so an updated value appears as one removed fact and one added fact.
    """
    changed_partitions = materialize(
        find_changed_partitions(before.digests, after.digests)
    )
    # Wrap months in structs so collect_set keeps nulls. The collected size is bounded by the number of calendar months.
    changed_months = (
        changed_partitions.groupBy("measure")
        .agg(*(F.collect_set(F.struct(name))[name] for name in MONTH_COLUMNS))
        .collect()
    )
    predicates = [
        (F.col("measure") == measure)
        & _isin_null_safe("funnel_month", event_months)
        & _isin_null_safe("cohort_month", cohort_months)
        for measure, event_months, cohort_months in changed_months
    ]

    def filter_to_changed_partitions(facts: DataFrame) -> DataFrame:
        return semi_join_keys(
            union_all(map(facts.where, predicates or [F.lit(False)])),
            changed_partitions,
        )

    return multiset_difference(
        filter_to_changed_partitions(before.facts),
        filter_to_changed_partitions(after.facts),
    )


def restated_totals(differences: DataFrame) -> DataFrame:
    """Aggregate `restated_facts` by measure and event month into facts added, facts removed and net value change."""
    count_delta = F.col("copies_after") - F.col("copies_before")
    return differences.groupBy("measure", "funnel_month").agg(
        F.sum(F.greatest(count_delta, F.lit(0))).alias("facts_added"),
        F.sum(F.greatest(-count_delta, F.lit(0))).alias("facts_removed"),
        sum_or_zero((count_delta * F.col("value")).cast(AMOUNT_TYPE)).alias(
            "value_change"
        ),
    )


def publish_restatement(
    spark: SparkSession, before_dir: str | None, after_dir: str, output_dir: str
) -> Version:
    """Compare two stored snapshots without modifying them, and publish the `differences` and `totals` tables.

    If `before_dir` is None, the snapshot in `after_dir` is compared with its previous version.
    """
    before_version = (
        Store(spark, after_dir).previous()
        if before_dir is None
        else Store(spark, before_dir).current()
    )
    before = read_snapshot_version(before_version)
    after = read_snapshot(spark, after_dir)
    draft = (
        Store(spark, output_dir)
        .draft()
        .write({"differences": restated_facts(before, after)})
    )
    draft.write({"totals": restated_totals(draft.read("differences"))})
    return draft.publish(built_before=before.built_at, built_after=after.built_at)


def _isin_null_safe(column: str, months: Collection[date | None]) -> Column:
    matches_non_null = F.col(column).isin(
        [month for month in months if month is not None]
    )
    return matches_non_null | F.isnull(column) if None in months else matches_non_null
