"""Check shuffle placement and output file layout for traffic merges."""

from pathlib import Path

from leadflume.plans.traffic_merge import TrafficStore
from leadflume.sources.store import Version
from tests.datasets import EDGE_CASE_GEO
from tests.support import make_df, initial_plan


def test_merge_repartitions_by_month_before_expanding_counts_into_facts(
    spark, tmp_path, monkeypatch, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    original_write, plans = Version.write, []

    def capture_plan_and_write(version, tables, *args, **kwargs):
        if "rows" in tables:
            plans.append(initial_plan(tables["rows"]))
        return original_write(version, tables, *args, **kwargs)

    monkeypatch.setattr(Version, "write", capture_plan_and_write)
    store = TrafficStore(spark, tmp_path, make_df(spark, "geo", EDGE_CASE_GEO))
    for months in ((2, 3), (1, 2)):
        visits = [
            (str(day), f"2024-0{month}-{day}", None, "Dallas")
            for month in months
            for day in range(10, 28)
        ]
        store.merge(make_df(spark, "visits", visits))

    assert len(plans) == 2 and not any(
        "Exchange" in plan.partition("Expand")[0] for plan in plans
    )
    partition_dirs = sorted(
        Path(file).parent.name for file in store.read().inputFiles()
    )
    assert partition_dirs == [
        "month=2024-01-01",
        "month=2024-02-01",
        "month=2024-03-01",
    ]
    assert (
        store.read()
        .where("cohort_month = DATE '2024-01-01'")
        .groupBy()
        .sum("value")
        .first()[0]
        == 54
    )
