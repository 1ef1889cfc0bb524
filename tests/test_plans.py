"""Tests for the outputs of write jobs and their recovery from interruptions."""

import json
import shutil
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from leadflume import Extracts, Selection
from leadflume.definitions import load_statement, expand
from leadflume.facts.queries import fact_spend, fact_web_traffic
from leadflume.operators import clustering
from leadflume.plans import cube, dashboard, quality, queries
from leadflume.plans.snapshot import read_snapshot, refresh_snapshot, write_snapshot
from leadflume.plans.spend_backfill import SpendStore
from leadflume.plans.traffic_merge import TrafficStore
from leadflume.plans.visitor_cohorts import VisitorCohorts
from leadflume.presets import PAST_YEAR
from leadflume.reports.trend import trend
from leadflume.sources.extracts import override_tables
from leadflume.sources.schemas import SchemaError
from leadflume.sources.store import Store
from tests.datasets import EDGE_CASE_GEO
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    file_mtimes,
    final_plan,
    make_df,
    collect_tuples,
    run_sql,
    stopped_at_publish,
    write_extracts,
)

MORNING = datetime(2025, 2, 13, 6)
YEAR_SELECTION = Selection(date(2024, 1, 1), date(2024, 12, 31))


@pytest.fixture(scope="module")
def snapshot_dir(spark, awkward, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("snapshot"))
    write_snapshot(Extracts(spark, awkward), output_dir, MORNING)
    return output_dir


def test_snapshot_stores_sales_rep_tables_unchanged(spark, awkward, snapshot_dir):
    snapshot = read_snapshot(spark, snapshot_dir)
    tables = Extracts(spark, awkward)
    assert snapshot.isr_summary.exceptAll(tables["isr_summary"]).isEmpty()
    assert snapshot.isr_summary.count() == tables["isr_summary"].count()
    assert_same_rows(snapshot.isr_detail, tables["isr_detail"])


def test_snapshot_rebuilds_only_when_stale_and_survives_failed_rebuild(
    spark, worked, empty, tmp_path
):
    assert refresh_snapshot(spark, worked, tmp_path, MORNING)
    initial_mtimes = file_mtimes(tmp_path)
    assert not refresh_snapshot(spark, empty, tmp_path, MORNING + timedelta(hours=24))
    assert file_mtimes(tmp_path) == initial_mtimes

    failing_df = spark.range(1).select(
        F.raise_error("source went away").cast("long").alias("engagements")
    )
    with pytest.raises(PySparkException, match="source went away"):
        write_snapshot(
            override_tables(Extracts(spark, empty), isr_detail=failing_df),
            tmp_path,
            MORNING + timedelta(hours=25),
        )
    retained = read_snapshot(spark, tmp_path)
    assert (retained.built_at, retained.facts.count()) == (MORNING, 54)

    assert refresh_snapshot(spark, empty, tmp_path, MORNING + timedelta(hours=26))
    rebuilt = read_snapshot(spark, tmp_path)
    assert (rebuilt.built_at, rebuilt.facts.count()) == (
        MORNING + timedelta(hours=26),
        0,
    )


def test_invalid_extract_schema_fails_jobs_before_writing(spark, tmp_path):
    extracts_dir = write_extracts(tmp_path / "extracts")
    pq.write_table(pa.table({"deal_id": [1]}), f"{extracts_dir}/deals.parquet")
    for job in (queries.funnel_snapshot_build, queries.extract_validation):
        with pytest.raises(SchemaError, match="deals"):
            job(spark, extracts_dir, str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()


@pytest.mark.parametrize("problem", ["is missing", "is double"])
def test_invalid_schema_in_one_part_file_fails_jobs_before_writing(
    spark, worked, tmp_path, problem
):
    extracts_dir = shutil.copytree(
        worked, tmp_path / "extracts", ignore=shutil.ignore_patterns("deals.parquet")
    )
    deals = pq.read_table(f"{worked}/deals.parquet")
    deals_dir = extracts_dir / "deals.parquet"
    deals_dir.mkdir()
    for i in range(3):
        pq.write_table(deals, deals_dir / f"part {i}.parquet")
    assert Extracts(spark, str(extracts_dir))["deals"].count() == 9

    invalid_deals = deals.drop_columns("monthly_amount")
    if problem == "is double":
        invalid_deals = invalid_deals.append_column(
            "monthly_amount", deals["monthly_amount"].cast(pa.float64())
        )
    pq.write_table(invalid_deals, deals_dir / "part 1.parquet")
    for job in (
        queries.funnel_snapshot_build,
        queries.scoped_snapshot_build,
        queries.extract_validation,
    ):
        with pytest.raises(
            SchemaError, match=f"deals: monthly_amount {problem}.*1.parquet"
        ):
            job(spark, str(extracts_dir), str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()


def test_large_month_partition_is_written_by_multiple_tasks(
    spark, empty, tmp_path, settings, monkeypatch
):
    monkeypatch.setattr(clustering, "MIN_GATHERED_BYTES", 0)
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"})
    tables = Extracts(spark, empty)
    march_date_expr = "DATE '2024-03-01' + int(id % 31) AS campaign_date"
    spend_df = spark.range(0, 40_000, 1, 8).selectExpr(
        march_date_expr, "int(id) AS team"
    )
    write_snapshot(
        override_tables(tables, spend=tables["spend"].unionByName(spend_df, True)),
        tmp_path,
        MORNING,
    )
    assert len(read_snapshot(spark, tmp_path).facts.inputFiles()) > 2


def test_scoped_snapshot_filters_facts_and_is_not_reused_for_other_scopes(
    spark, awkward, snapshot_dir, tmp_path
):
    facts = queries.scoped_snapshot_build(spark, awkward, str(tmp_path))
    all_facts = read_snapshot(spark, snapshot_dir).facts
    is_unscoped = F.col("measure").isin("marketing spend", "web_traffic")
    assert (
        facts.exceptAll(all_facts).isEmpty()
        and facts.where(is_unscoped).count() == all_facts.where(is_unscoped).count()
    )
    totals = (
        facts.where(~is_unscoped)
        .groupBy("measure", "cohort_month")
        .agg(F.sum("value").alias("total"))
    )
    expected_sql = expand(
        "SELECT measure, cohort_month, scoped_total FROM {{lead_scope_totals}} WHERE scoped_total != 0"
    )
    assert_same_rows(totals.where("total != 0"), run_sql(awkward, expected_sql))

    reordered_scope = replace(
        queries.ACTIVE_SCOPE, products=queries.ACTIVE_SCOPE.products[::-1]
    )
    assert not refresh_snapshot(
        spark, "nowhere", tmp_path, MORNING, scope=reordered_scope
    )
    for output_dir, scope in ((tmp_path, None), (snapshot_dir, reordered_scope)):
        with pytest.raises(PySparkException, match="nowhere"):
            refresh_snapshot(spark, "nowhere", output_dir, MORNING, scope=scope)


def test_display_values_match_reports(spark, awkward, snapshot_dir, tmp_path):
    display_df = dashboard.publish_display(
        spark, snapshot_dir, PAST_YEAR, "won", tmp_path
    ).read("display")
    expected_sql = """
        SELECT 'tile', kpi, value FROM {{kpi_scorecard}}
        UNION ALL SELECT 'tile', unnest(['customers', 'conversion', 'time_to_contact', 'open_tasks']),
            unnest([customers, conversion, time_to_contact, open_tasks]) FROM {{isr_conversion}}
        UNION ALL SELECT 'tile', 'engagements', engagements FROM {{isr_engagement_total}}
        UNION ALL SELECT 'stage', stage, total FROM {{funnel_stages}}
        UNION ALL SELECT 'metric', CAST(timespan AS VARCHAR), won FROM {{trend_table}}
        UNION ALL SELECT dimension, value, NULL FROM {{dashboard_filter_values}}
    """
    assert_same_rows(display_df.drop("label"), run_sql(awkward, expand(expected_sql)))
    labels = display_df.where("label IS NOT NULL AND section != 'stage'").select(
        "item", "label"
    )
    assert_same_rows(labels, run_sql(awkward, load_statement("dashboard_tiles")))
    with pytest.raises(ValueError, match="unknown metric"):
        dashboard.publish_display(
            spark, snapshot_dir, PAST_YEAR, "tour_created", tmp_path
        )


def test_reports_prune_snapshot_scan_and_push_down_filters(
    spark, snapshot_dir, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = final_plan(
        dashboard.dashboard_results(read_snapshot(spark, snapshot_dir), YEAR_SELECTION)[
            "funnel_stages"
        ]
    )
    assert (
        "IN (web_traffic,leads,opptys,tour_scheduled,won)]"
        in plan.partition("PartitionFilters")[2]
    )
    assert "GreaterThanOrEqual(cohort_date,2024-01-01)" in plan
    assert (
        "ReadSchema: struct<city:string,product:string,value:decimal(20,4),cohort_date:date>"
        in plan
    )


def test_each_dashboard_result_is_published_as_separate_table(
    spark, snapshot_dir, tmp_path
):
    published = dashboard.publish_dashboard(
        spark, snapshot_dir, YEAR_SELECTION, tmp_path
    )
    results = dashboard.dashboard_results(
        read_snapshot(spark, snapshot_dir), YEAR_SELECTION
    )
    assert {path.name for path in Path(published.folder).iterdir()} == set(
        results
    ) and len(results) == 8
    assert_same_rows(
        Store(spark, tmp_path).current().read("trend_table"), results["trend_table"]
    )
    assert (published.notes["data_updated"], published.notes["selection"]["end"]) == (
        str(MORNING),
        "2024-12-31",
    )


def test_cube_trends_match_fact_trends(spark, snapshot_dir, tmp_path):
    facts = read_snapshot(spark, snapshot_dir).facts
    totals = cube.publish_cube(facts, tmp_path)
    weekly_selection = replace(
        YEAR_SELECTION,
        end=date(2024, 12, 29),
        grain="week",
        date_basis="event",
        cities=["London"],
    )
    for selection in (
        YEAR_SELECTION,
        weekly_selection,
        replace(YEAR_SELECTION, grain="quarter", products=["Meet", "Share"]),
    ):
        assert_same_rows(cube.cube_trend(totals, selection), trend(facts, selection))
    for overrides in (
        {"grain": "week"},
        {"to_date": YEAR_SELECTION.end},
        {"products": ["Team"], "attribution": "explicit"},
    ):
        with pytest.raises(ValueError, match="the cube holds"):
            cube.cube_trend(totals, replace(YEAR_SELECTION, **overrides))


def test_trend_export_writes_single_formatted_csv(spark, worked, tmp_path):
    queries.trend_csv_export(spark, worked, str(tmp_path), YEAR_SELECTION)
    assert (tmp_path / "trend.csv").read_text().splitlines()[1:] == [
        '2024-01-01,$300,3,2,1,1,1,1,"$1,200",66.7%,50.0%,50.0%',
        "2024-02-01,$300,2,1,1,0,0,1,$300,50.0%,100.0%,100.0%",
    ]


def test_validation_stores_full_record_and_failed_rule(spark, worked, tmp_path):
    quality.validate_extracts(Extracts(spark, worked), tmp_path)
    failure_rows = collect_tuples(Store(spark, tmp_path).current().read("failures"))
    failures = {
        (table, rule): json.loads(record) for table, rule, record in failure_rows
    }
    assert failures.keys() == {
        ("visits", "unknown_city"),
        ("contacts", "unknown_location"),
    }
    assert (
        failures["visits", "unknown_city"].items()
        >= {"anonymous_id": "b", "city": "Berlin", "unit": None}.items()
    )


def test_reconciliation_detects_missing_facts(spark, awkward, snapshot_dir):
    def get_unallocated_leads(facts):
        return (
            quality.reconcile(facts, Extracts(spark, awkward))
            .where("measure = 'leads'")
            .first()
            .unallocated
        )

    facts = read_snapshot(spark, snapshot_dir).facts
    assert (
        get_unallocated_leads(facts)
        == 0
        < get_unallocated_leads(facts.where("product != 'Meet'"))
    )


def test_reconciliation_matches_for_stored_and_rebuilt_facts(
    spark, awkward, snapshot_dir
):
    tables = Extracts(spark, awkward)
    facts = read_snapshot(spark, snapshot_dir).facts
    assert_same_rows(
        quality.reconcile_rebuild(tables), quality.reconcile(facts, tables)
    )


def test_geo_enrichment_preserves_source_columns(spark, awkward, tmp_path):
    queries.isr_geo_enrich(spark, awkward, str(tmp_path))
    for table, enriched_df in Store(spark, tmp_path).current().tables().items():
        assert enriched_df.columns == [
            *Extracts(spark, awkward)[table].columns,
            "geo_city",
            "geo_unit",
        ]


def test_cohort_upsert_resumes_from_first_incomplete_batch(spark, awkward, tmp_path):
    visits = Extracts(spark, awkward)["visits"]
    # The staged visits and three quarters are published before the interruption.
    with stopped_at_publish(5):
        VisitorCohorts(spark, tmp_path).catch_up(visits)
    cohorts = VisitorCohorts(spark, tmp_path)
    assert cohorts.catch_up(visits) == [
        date(2024, 4, 1),
        date(2024, 7, 1),
        date(2024, 10, 1),
        date(2025, 1, 1),
    ]
    assert cohorts.catch_up(visits) == [date(2025, 1, 1)]
    assert_matches_sql(cohorts.read(), awkward, load_statement("visitor_cohort_upsert"))


def test_late_arriving_rows_in_open_quarter_are_merged(spark, tmp_path):
    def make_visit(visitor_id, visit_date, received_at):
        return {
            "anonymous_id": visitor_id,
            "dau_date": visit_date,
            "received_at": received_at,
        }

    initial_visits = [
        make_visit("a", "2024-03-30", "2024-03-30"),
        make_visit("b", "2024-04-02", "2024-04-02"),
    ]
    late_visits = [
        make_visit("a", "2024-03-01", "2024-04-20"),
        make_visit("b", "2024-03-02", "2024-04-20"),
    ]
    cohorts = VisitorCohorts(spark, tmp_path)
    cohorts.catch_up(make_df(spark, "visits", initial_visits))
    cohorts.catch_up(make_df(spark, "visits", initial_visits + late_visits))
    q1_start = date(2024, 1, 1)
    q2_start = date(2024, 4, 1)
    expected = [
        ("a", date(2024, 3, 1), q1_start, q2_start),
        ("b", date(2024, 3, 2), q2_start, None),
    ]
    assert_same_rows(cohorts.table.read(), expected)


def test_traffic_merge_matches_full_rebuild_after_interruption_and_replay(
    spark, awkward, tmp_path
):
    tables = Extracts(spark, awkward)
    visits = tables["visits"]
    traffic = TrafficStore(spark, tmp_path, tables["geo"])
    traffic.merge(visits.where("received_at < '2024-06-01'"))
    initial_rows = collect_tuples(traffic.read())
    with stopped_at_publish(1):
        traffic.merge(visits.where("received_at >= '2024-06-01'"))
    assert_same_rows(traffic.read(), initial_rows)

    traffic.merge(visits.where("received_at >= '2024-11-01'"))
    for _ in range(2):
        traffic.merge(
            visits.where("received_at >= '2024-05-01' AND received_at < '2024-12-01'")
        )
        assert_same_rows(traffic.read(), fact_web_traffic(spark, awkward))


def test_uncounted_late_visit_reassigns_visitor_and_clears_previous_cohort(
    spark, tmp_path
):
    traffic = TrafficStore(spark, tmp_path, make_df(spark, "geo", EDGE_CASE_GEO))
    traffic.merge(
        make_df(
            spark,
            "visits",
            [("a", "2024-05-01", None, "Dallas"), ("b", "2024-01-01", None, "Dallas")],
        )
    )
    january_files = set(traffic.read([date(2024, 1, 1)]).inputFiles())
    traffic.merge(make_df(spark, "visits", [("a", "2024-03-01", None, "Nowhere")]))
    assert {row.cohort_date for row in traffic.read().collect()} == {
        date(2024, 1, 1),
        date(2024, 3, 1),
    }
    assert january_files and january_files <= set(traffic.read().inputFiles())
    assert traffic.merge(make_df(spark, "visits", [("a", None, None, "Dallas")])) == [
        None
    ]
    assert {row.cohort_date for row in traffic.read([None]).collect()} == {
        date(2024, 3, 1)
    }


def test_traffic_merge_skips_older_partitions_and_deduplicates_views(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("leadflume.plans.traffic_merge.MAX_PARTS", 2)
    traffic = TrafficStore(spark, tmp_path, make_df(spark, "geo", EDGE_CASE_GEO))
    traffic.merge(
        make_df(
            spark,
            "visits",
            [("a", "2024-01-05", None, "Dallas"), ("b", "2024-05-01", None, "Dallas")],
        )
    )
    (january_file,) = tmp_path.rglob("shelf=2024-01-01/*.parquet")
    # Corrupt the file so that any attempt to read it fails.
    january_file.write_bytes(b"not Parquet")

    batch_df = make_df(
        spark,
        "visits",
        [("a", "2024-05-02", None, "Dallas"), ("b", "2024-05-01", None, "Dallas")],
    )
    assert (traffic.merge(batch_df), traffic.merge(batch_df)) == (
        [date(2024, 5, 1)],
        [],
    )
    (may_path,) = traffic.table.store.current().notes["shelves"]["2024-05-01"]
    assert spark.read.parquet(f"{tmp_path}/{may_path}").count() == 2
    totals = traffic.read().groupBy("cohort_date").sum("value")
    assert_same_rows(totals, [(date(2024, 1, 5), 2), (date(2024, 5, 1), 1)])


def test_backfill_rewrites_only_affected_months_and_is_idempotent(
    spark, sample, tmp_path
):
    tables = Extracts(spark, sample)
    since = datetime(2025, 1, 1)
    store = SpendStore(spark, tmp_path, tables["geo"])
    store.write(tables["spend"].where("received_at < '2025-01-01'"))
    initial_files = set(store.read().inputFiles())
    for _ in range(2):
        replaced_months = store.backfill(tables["spend"], since)
        assert_same_rows(store.read(), fact_spend(spark, sample))
    assert (
        date(2024, 12, 1) in replaced_months and date(2024, 6, 1) not in replaced_months
    )
    assert set(store.read().inputFiles()) - initial_files == set(
        store.table.read(replaced_months).inputFiles()
    )
