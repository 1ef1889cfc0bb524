"""Job entry points that write tables and return the written data or a summary of it.

Each job writes under `output_dir`, which defaults to a new directory in the cluster's shared scratch space.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflume.facts.geography import filter_known_cities
from leadflume.facts.scope import Scope
from leadflume.facts.table import build_facts_for_totals
from leadflume.functions.calendar import timestamp_ntz_literal
from leadflume.operators.bitmaps import Segment
from leadflume.plans import cube, dashboard, enrichment, quality
from leadflume.plans.place_repair import MAX_DISTANCE, publish_repairs
from leadflume.plans.restatement import publish_restatement
from leadflume.plans.snapshot import read_snapshot, write_snapshot
from leadflume.plans.spend_backfill import SpendStore, month_changes
from leadflume.plans.traffic_merge import TrafficStore, changed_totals
from leadflume.plans.visitor_cohorts import VisitorCohorts
from leadflume.plans.visitor_index import VisitorIndex, monthly_flow
from leadflume.presets import (
    DELIVERY_START,
    OPEN_LOCATIONS,
    PAST_YEAR,
    SOLD_PRODUCTS,
    TODAY,
    YESTERDAY,
    past_year,
)
from leadflume.reports.trend import METRICS
from leadflume.rules import DEFAULT_RULES, SHARED_COOKIE, Rules
from leadflume.selection import Selection, validate_choice
from leadflume.sources.extracts import Extracts, filter_arrived_before, read_extract
from leadflume.sources.scratch import new_scratch_path
from leadflume.sources.store import Store
from leadflume.sources.tables import in_months

START_OF_TODAY = datetime.combine(TODAY, time())
WEEKLY_BY_EVENT_DATE = past_year(date_basis="event", grain="week")
ACTIVE_SCOPE = Scope(OPEN_LOCATIONS, SOLD_PRODUCTS)
LONDON = past_year(cities=("London",))
LONDON_OFFICE_QUARTERS = Selection(
    date(2024, 1, 1),
    date(2024, 12, 31),
    products=("Team",),
    cities=("London",),
    grain="quarter",
)


def funnel_snapshot_build(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    now: datetime = START_OF_TODAY,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild the reporting snapshot from the extracts and return the stored fact table."""
    target_dir = output_dir or new_scratch_path(spark, "snapshot")
    write_snapshot(Extracts(spark, input_dir), target_dir, now, rules)
    return read_snapshot(spark, target_dir).facts


def scoped_snapshot_build(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    scope: Scope = ACTIVE_SCOPE,
    now: datetime = START_OF_TODAY,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild the snapshot for the locations and products in `scope`, excluding outreach, and return its fact table."""
    target_dir = output_dir or new_scratch_path(spark, "snapshot")
    write_snapshot(Extracts(spark, input_dir), target_dir, now, rules, scope)
    return read_snapshot(spark, target_dir).facts


def snapshot_restatement(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    since: date = DELIVERY_START.date(),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write a snapshot as of the start of `since` and a current one, and return the facts that differ."""
    target_dir = output_dir or new_scratch_path(spark, "restatement")
    tables = Extracts(spark, input_dir)
    before_dir = f"{target_dir}/earlier"
    after_dir = f"{target_dir}/later"
    write_snapshot(
        filter_arrived_before(tables, since),
        before_dir,
        datetime.combine(since, time()),
        rules,
        digests=True,
    )
    write_snapshot(tables, after_dir, START_OF_TODAY, rules, digests=True)
    return publish_restatement(
        spark, before_dir, after_dir, f"{target_dir}/results"
    ).read("differences")


def snapshot_dashboard_display(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    selection: Selection = LONDON,
    metric: str = "lead_to_oppty_conversion",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write a snapshot and use only it to publish the tiles, funnel labels, filter options and one trend metric."""
    validate_choice("metric", metric, METRICS)
    target_dir = output_dir or new_scratch_path(spark, "display")
    write_snapshot(
        Extracts(spark, input_dir), f"{target_dir}/snapshot", START_OF_TODAY, rules
    )
    version = dashboard.publish_display(
        spark, f"{target_dir}/snapshot", selection, metric, f"{target_dir}/results"
    )
    return version.read("display")


def dashboard_report_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    selection: Selection = PAST_YEAR,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write a snapshot, publish all dashboard results from it, and return their metrics in long format."""
    target_dir = output_dir or new_scratch_path(spark, "dashboard")
    write_snapshot(
        Extracts(spark, input_dir), f"{target_dir}/snapshot", START_OF_TODAY, rules
    )
    version = dashboard.publish_dashboard(
        spark, f"{target_dir}/snapshot", selection, f"{target_dir}/results"
    )
    return dashboard.to_long_format(version.tables())


def dashboard_cube(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write measure totals by date basis, grain, city and product, so selections can avoid scanning the facts."""
    facts = build_facts_for_totals(
        Extracts(spark, input_dir), ["funnel_date", "cohort_date"], rules=rules
    )
    return cube.publish_cube(facts, output_dir or new_scratch_path(spark, "cube"))


def trend_from_cube(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    selection: Selection = LONDON_OFFICE_QUARTERS,
) -> DataFrame:
    """Write the cube and compute a trend over complete periods using only the cube."""
    return cube.cube_trend(dashboard_cube(spark, input_dir, output_dir), selection)


def trend_csv_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    selection: Selection = WEEKLY_BY_EVENT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Export the trend to `trend.csv` with dollar and percentage formatting, and return the exported rows."""
    target_dir = output_dir or new_scratch_path(spark, "export")
    facts = build_facts_for_totals(
        Extracts(spark, input_dir),
        [selection.date_column],
        rules=rules,
        within=selection,
    )
    return dashboard.export_trend(facts, selection, f"{target_dir}/trend.csv")


def extract_validation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the source rows the fact build would drop, duplicate or leave undated, and return their counts by rule."""
    return quality.validate_extracts(
        Extracts(spark, input_dir), output_dir or new_scratch_path(spark, "validation")
    )


def place_name_repair(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Write visits and contacts with place names repaired, and return the match result for each unknown spelling."""
    target_dir = output_dir or new_scratch_path(spark, "places")
    return publish_repairs(Extracts(spark, input_dir), target_dir, max_distance).read(
        "repairs"
    )


def fact_reconciliation(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile each measure's facts against their source, reporting unallocated and undated value."""
    return quality.reconcile_rebuild(Extracts(spark, input_dir), rules)


def late_arrival_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile how many days late spend and visit rows arrive, to show how long daily metrics keep changing."""
    return quality.arrival_delays(Extracts(spark, input_dir))


def isr_geo_enrich(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both sales-rep tables enriched with their location's city and unit, and return their union."""
    store = Store(spark, output_dir or new_scratch_path(spark, "activity"))
    return enrichment.activity_log(
        store.replace(
            enrichment.enrich_activity_with_geo(Extracts(spark, input_dir))
        ).tables()
    )


def visitor_cohort_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert visits into the first-visit table, batched by quarter received, and return the table."""
    cohorts = VisitorCohorts(spark, output_dir or new_scratch_path(spark, "cohorts"))
    cohorts.catch_up(read_extract(spark, input_dir, "visits"))
    return cohorts.read()


def visitor_audience_flow(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    through: date = YESTERDAY,
) -> DataFrame:
    """Return exact new, retained, returned, exclusive and lapsed visitor counts by city and month from the index."""
    bitmaps = (
        _build_visitor_index(spark, input_dir, output_dir)
        .bitmaps()
        .where(F.col("dau_date") <= through)
    )
    return monthly_flow(
        filter_known_cities(bitmaps, read_extract(spark, input_dir, "geo"))
    ).where(F.col("month") <= through)


def retargeting_audience(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    through: date = YESTERDAY,
    product: str = "Team",
    recent_days: int = 90,
    quiet_days: int = 28,
) -> DataFrame:
    """Return visitors with a recent `product` view and a recent paid visit, but no visit in the last `quiet_days`."""

    def in_last_days(days: int) -> Column:
        return F.col("dau_date").between(through - timedelta(days - 1), through)

    product_viewers = Segment.where(
        in_last_days(recent_days) & (F.col("product_orig") == product)
    )
    paid_visitors = Segment.where(in_last_days(recent_days) & (F.col("true_paid") == 1))
    audience = (product_viewers & paid_visitors) - Segment.where(
        in_last_days(quiet_days)
    )
    return (
        _build_visitor_index(spark, input_dir, output_dir)
        .members(audience)
        .where(F.col("anonymous_id") != SHARED_COOKIE)
    )


def web_traffic_late_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    received_since: datetime = DELIVERY_START,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Merge visits received at or after `received_since` into the stored traffic facts and return the changed totals.

    An empty store first gets an initial load from the visits received before `received_since`.
    """
    tables = Extracts(spark, input_dir)
    is_new = F.col("received_at") >= timestamp_ntz_literal(received_since)
    traffic_store = TrafficStore(
        spark, output_dir or new_scratch_path(spark, "traffic"), tables["geo"], rules
    )
    if traffic_store.table.store.latest() is None:
        traffic_store.merge(tables["visits"].where(~is_new))
    before = traffic_store.read()
    in_restated_months = in_months(
        "funnel_month", traffic_store.merge(tables["visits"].where(is_new))
    )
    return changed_totals(
        before.where(in_restated_months), traffic_store.read().where(in_restated_months)
    )


def spend_late_backfill(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    received_since: datetime = DELIVERY_START,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Backfill the spend months with rows received at or after `received_since` and return the change per month.

    An empty store first gets an initial load from the rows received before `received_since`.
    """
    tables = Extracts(spark, input_dir)
    spend_store = SpendStore(
        spark, output_dir or new_scratch_path(spark, "spend"), tables["geo"], rules
    )
    if spend_store.table.store.latest() is None:
        spend_store.write(
            tables["spend"].where(
                F.col("received_at") < timestamp_ntz_literal(received_since)
            )
        )
    before = spend_store.read()
    replaced_months = spend_store.backfill(tables["spend"], received_since)
    return month_changes(before, spend_store.read(), replaced_months)


def _build_visitor_index(
    spark: SparkSession, input_dir: str, output_dir: str | None
) -> VisitorIndex:
    index = VisitorIndex(spark, output_dir or new_scratch_path(spark, "visitor-index"))
    index.add(read_extract(spark, input_dir, "visits"))
    return index
