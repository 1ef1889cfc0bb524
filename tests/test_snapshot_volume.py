"""Shuffle volume and sorting in snapshot builds, and consistent results for hot and non-hot visitor keys."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from itertools import product
from time import sleep

import pytest

from leadflume import Extracts
from leadflume.facts.traffic import (
    build_cohort_views,
    deduplicate_views,
    count_visitors,
    with_cohort,
)
from leadflume.operators import hot_keys
from leadflume.plans.snapshot import write_snapshot
from leadflume.sources.store import (
    MAX_CONCURRENT_WRITERS,
    MAX_WRITERS_SETTING,
    Store,
    Version,
    unsorted_writes,
)
from tests.datasets import EDGE_CASE_GEO
from tests.support import SimulatedCrash, assert_same_rows, make_df, initial_plan


def count_shuffled_rows(node):
    """Return the total number of shuffle records written by an executed plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(node.plan())
    records_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "Exchange"
        else 0
    )
    return records_written + sum(
        count_shuffled_rows(node.children().apply(i))
        for i in range(node.children().size())
    )


def test_visits_without_hot_keys_are_shuffled_once(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    visits = spark.range(0, 20_000, 1, 4).selectExpr(
        "string(id DIV 2) AS anonymous_id",
        "DATE '2024-01-01' + int(id % 10) AS dau_date",
        "'Annex' AS unit",
        "'Londonmere' AS city",
        "'Team' AS product_orig",
        "1 AS true_paid",
    )
    counts = count_visitors(visits, make_df(spark, "geo", EDGE_CASE_GEO))
    assert sum(row.visitors for row in counts.collect()) == 20_000
    assert (
        20_000
        <= count_shuffled_rows(counts._jdf.queryExecution().executedPlan())
        < 32_000
    )


@pytest.mark.parametrize("hot_visitor", ["a", None])
def test_hot_key_split_preserves_views_and_cohorts(spark, monkeypatch, hot_visitor):
    monkeypatch.setattr(hot_keys, "MIN_HOT_ROWS", 100)
    views = list(
        product(
            ["2024-03-01", None, "2024-01-05"],
            [None, ""],
            ["Dallas", None],
            [None, "Team"],
            [None, 1],
        )
    )
    rows = [
        (visitor, *view)
        for visitor in ("a", "a", "", "", None, None, hot_visitor)
        for view in views
    ]
    visits = make_df(
        spark, "visits", [*rows, ("undated",), ("undated",), ("late", "2024-06-01")]
    )
    non_hot_df, hot_df = hot_keys.split_hot_keys(visits, "anonymous_id")
    assert_same_rows(
        hot_df.groupBy("anonymous_id").count(), [(hot_visitor, 3 * len(views))]
    )
    assert non_hot_df.count() == 4 * len(views) + 3
    assert_same_rows(
        build_cohort_views(visits), with_cohort(deduplicate_views(visits), visits)
    )


def test_facts_are_sorted_only_before_expand(spark, worked, tmp_path, monkeypatch):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    captured = {}

    def capture_plan_and_crash(version, tables, **kwargs):
        captured.update(
            plan=initial_plan(tables["facts"]),
            open_files=int(spark.conf.get(config_key)),
        )
        raise SimulatedCrash

    monkeypatch.setattr(Version, "write", capture_plan_and_crash)
    with pytest.raises(SimulatedCrash):
        write_snapshot(Extracts(spark, worked), tmp_path, datetime(2025, 2, 13))
    downstream_plan, _, upstream_plan = captured["plan"].partition("Expand")
    assert "Sort" not in downstream_plan and "Sort [measure" in upstream_plan
    assert captured["open_files"] > 8 and spark.conf.get(config_key) == "0"


def test_overlapping_writes_restore_config_after_last_exit(spark, settings):
    settings({MAX_WRITERS_SETTING: "2"})
    first = unsorted_writes(spark)
    second = unsorted_writes(spark)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        limit_during_write = spark.conf.get(MAX_WRITERS_SETTING)
    assert (limit_during_write, spark.conf.get(MAX_WRITERS_SETTING)) == (
        str(MAX_CONCURRENT_WRITERS),
        "2",
    )


def test_concurrent_write_can_finish_after_unsorted_writes_context_exits(
    spark, tmp_path
):
    started_marker = tmp_path / "started"
    release_marker = tmp_path / "released"

    def block_until_released(batches):
        started_marker.touch()
        while not release_marker.exists():
            sleep(0.05)
        yield from batches

    df = spark.range(0, 20, 1, 1).selectExpr("id", "id % 2 AS part")
    blocking_df = df.mapInArrow(block_until_released, df.schema).repartition(1)
    with ThreadPoolExecutor(1) as pool:
        with unsorted_writes(spark):
            future = pool.submit(
                Store(spark, tmp_path / "store").replace,
                {"rows": blocking_df},
                {"rows": "part"},
            )
            while not (started_marker.exists() or future.done()):
                sleep(0.05)
        release_marker.touch()
    assert_same_rows(future.result().read("rows"), df)
    assert spark.conf.get(MAX_WRITERS_SETTING) == "0"
