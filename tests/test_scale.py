"""Tests for the physical plan properties that let jobs scale to large, skewed inputs."""

import pytest

from leadflume.catalog import QUERIES
from leadflume.facts.meetings import build_contact_bookings
from leadflume.facts.traffic import count_visitors
from leadflume.operators.clustering import cluster_by_z_order
from leadflume.operators.patterns import extend_matches
from leadflume.sources.scratch import materialize
from tests.datasets import EDGE_CASE_GEO
from tests.support import final_plan, make_df, initial_plan, write_extracts

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
TINY_PARTITIONS_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.shuffle.partitions": "16",
}
CONSUMER_PACKAGES = ("facts", "reports", "analytics", "audit")
CONSUMER_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] in CONSUMER_PACKAGES
]


@pytest.mark.parametrize("name", CONSUMER_QUERIES)
def test_plan_has_no_cross_joins_or_python_udfs(spark, awkward, name):
    plan = initial_plan(QUERIES[name](spark, awkward))
    assert not any(
        node in plan
        for node in ("Cartesian", "NestedLoop", "Python", "Pandas", "Arrow")
    )


@pytest.mark.parametrize(
    "name", ["fact_leads", "fact_opportunities", "fact_won", "fact_revenue"]
)
def test_contact_and_deal_facts_need_no_shuffle(spark, awkward, settings, name):
    settings(NO_AUTO_BROADCAST_CONF)
    assert "Exchange hashpartitioning" not in initial_plan(
        QUERIES[name](spark, awkward)
    )


def test_report_scans_only_required_extracts_and_pushes_down_filters(
    spark, awkward, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    roas = QUERIES["kpi_roas"](spark, awkward)
    assert {path.rpartition("/")[2] for path in roas.inputFiles()} == {
        "deals.parquet",
        "spend.parquet",
        "geo.parquet",
    }
    plan = initial_plan(roas)
    for predicate in (
        "EqualTo(pipeline_stage,Closed Won)",
        "(close_date,2024-02-13)",
        "(campaign_date,2025-02-12)",
    ):
        assert predicate in plan
    assert "acquisition_source" not in plan


def test_event_date_report_scans_visits_once(spark, awkward):
    plan = initial_plan(QUERIES["kpi_visit_to_lead"](spark, awkward))
    assert plan.count("FileScan parquet [anonymous_id") == 1


@pytest.mark.parametrize(
    "name",
    [
        "funnel_stages",
        "trend_table",
        "trend_metric",
        "kpi_cost_per_visitor",
        "kpi_scorecard",
    ],
)
def test_cohort_report_pushes_date_filters_to_both_visit_scans(
    spark, awkward, settings, name
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = initial_plan(QUERIES[name](spark, awkward))
    assert (
        plan.count("Or(GreaterThanOrEqual(dau_date,2024-02-13),IsNull(dau_date))") == 1
    )
    assert plan.count("LessThanOrEqual(dau_date,2025-02-12)") == 1


def test_date_filter_pushdown_preserves_cohorts(spark, tmp_path):
    dates_by_visitor = {
        "early": ["2024-02-12", "2024-06-01"],
        "inside": ["2025-02-12", "2025-03-01", None],
        "late": ["2025-02-13"],
    }
    visits = [
        (visitor, day, None, "Dallas")
        for visitor, dates in dates_by_visitor.items()
        for day in dates
    ]
    stages = QUERIES["funnel_stages"](
        spark, write_extracts(tmp_path, geo=EDGE_CASE_GEO, visits=visits)
    )
    assert [(row.stage, row.total) for row in stages.collect()] == [("web_traffic", 3)]


@pytest.mark.parametrize(
    "name", ["fact_funnel", "lead_scope_totals", "fact_reconciliation"]
)
def test_deals_are_scanned_once(spark, awkward, settings, name):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    assert initial_plan(QUERIES[name](spark, awkward)).count("deals.parquet") == 1


def test_iterative_result_survives_loss_of_shuffle_output_and_cache(spark, awkward):
    groups = QUERIES["contact_buying_groups"](spark, awkward)
    expected = groups.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert sorted(groups.select("*").collect()) == sorted(expected)


def test_skew_join_splits_hot_visitor_key(spark, awkward, settings):
    settings(NO_AUTO_BROADCAST_CONF | TINY_PARTITIONS_CONF)
    visits = spark.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id)) AS anonymous_id",
        "DATE '2023-01-01' + int(id % 700) AS dau_date",
        "md5(string(id)) AS unit",
        "'Londonmere' AS city",
        "'Team' AS product_orig",
        "1 AS true_paid",
    )
    totals = count_visitors(visits, make_df(spark, "geo", EDGE_CASE_GEO)).selectExpr(
        "sum(visitors)", "max(unit)"
    )
    assert "skew=true" in final_plan(totals)
    assert totals.first()[0] == 90_000


@pytest.mark.parametrize("hot", ["engagement_id", "contact_id"])
def test_skew_join_splits_hot_meeting_or_contact_key(spark, settings, hot):
    settings(NO_AUTO_BROADCAST_CONF | TINY_PARTITIONS_CONF)
    ids = spark.range(0, 90_000, 1, 8)
    timestamp_expr = "CAST(timestamp_seconds(hash(id)) AS timestamp_ntz)"
    key_exprs = {
        "engagement_id": "xxhash64(id)",
        "contact_id": "xxhash64(id)",
        hot: "xxhash64(IF(id % 3 = 0, 0, id))",
    }
    tables = {
        "meetings": ids.selectExpr(
            "xxhash64(id) AS engagement_id",
            "'excited for your tour' AS title",
            f"{timestamp_expr} AS start_time",
        ),
        "engagements": ids.selectExpr(
            "xxhash64(id) AS id", f"{timestamp_expr} AS created_at"
        ),
        "meeting_contacts": ids.selectExpr(
            *(f"{expr} AS {name}" for name, expr in key_exprs.items())
        ),
    }
    bookings = build_contact_bookings(
        tables, ids.selectExpr("xxhash64(id) AS contact_id")
    )
    assert "skew=true" in final_plan(bookings.selectExpr("max(hash(*))"))


def test_skew_join_splits_crawler_path_when_extending_patterns(spark, settings):
    settings(NO_AUTO_BROADCAST_CONF | TINY_PARTITIONS_CONF)
    ids = spark.range(0, 90_000, 1, 8)
    patterns = make_df(spark, "pattern array<string>", [(["/"],)])
    steps = ids.selectExpr(
        "IF(id % 3 = 0, 0, id) AS path",
        "hash(id) AS position",
        "'/' AS item",
        "true AS marked",
    )
    match_ends = ids.selectExpr(
        "id AS path", "true AS marked", "array('/') AS pattern", "0 AS end"
    )
    matches = extend_matches(materialize(steps), materialize(match_ends), patterns)
    assert "skew=true" in final_plan(matches.selectExpr("max(hash(*))"))


def test_large_z_order_tile_is_split_by_size(spark, settings):
    settings(TINY_PARTITIONS_CONF)
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "DATE '2024-03-01' AS day", "DATE '2024-01-01' AS cohort"
    )
    rows = (
        cluster_by_z_order(df, ["day", "cohort"], input_bytes=2**40)
        .selectExpr("spark_partition_id()", "id")
        .collect()
    )
    assert len({partition_id for partition_id, _ in rows}) == 8
