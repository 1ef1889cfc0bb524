"""Build and publish dashboard results from a stored snapshot."""

from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from leadflume.functions.numbers import total
from leadflume.operators.filters import in_date_range
from leadflume.operators.reshape import union_all, unpivot
from leadflume.plans.snapshot import Snapshot, read_snapshot
from leadflume.reports import funnel, kpis, sales_reps, tiles, trend
from leadflume.rules import TRAFFIC
from leadflume.selection import Selection, validate_choice
from leadflume.sources.csv import read_csv_file, write_csv_file
from leadflume.sources.schemas import DATE, LONG, TEXT, make_schema
from leadflume.sources.scratch import materialize
from leadflume.sources.store import Store, Version

ITEM_COLUMNS = ("stage", "kpi", "engagement_type", "isr_review")
TREND_CSV_SCHEMA = make_schema(
    timespan=DATE,
    **{name: TEXT if name in trend.MONEY else LONG for name in trend.TOTALS},
    **dict.fromkeys(trend.CONVERSIONS, TEXT),
)


def dashboard_results(snapshot: Snapshot, selection: Selection) -> dict[str, DataFrame]:
    """Return all dashboard result tables for a selection, keyed by name."""
    assigned_contacts = sales_reps.assigned_contacts(snapshot.isr_summary, selection)
    return {
        "funnel_stages": funnel.stage_funnel(snapshot.facts, selection),
        "trend_table": trend.trend(snapshot.facts, selection),
        "kpi_scorecard": kpis.scorecard(snapshot.facts, selection),
        "isr_conversion": sales_reps.summary_metrics(assigned_contacts),
        "isr_engagement_total": sales_reps.engagement_total(
            snapshot.isr_detail, selection
        ),
        "isr_engagement_trend": sales_reps.engagement_trend(
            snapshot.isr_detail, selection
        ),
        "isr_task_time_distribution": sales_reps.task_time_distribution(
            assigned_contacts
        ),
        "isr_resolution_counts": sales_reps.resolution_counts(assigned_contacts),
    }


def publish_dashboard(
    spark: SparkSession, snapshot_dir: str, selection: Selection, output_dir: str
) -> Version:
    """Compute the results for a selection using only the snapshot, and publish each as a separate table.

    The version's notes record the selection and the snapshot build time for display on the dashboard.
    """
    snapshot = read_snapshot(spark, snapshot_dir)
    return _publish(
        dashboard_results(snapshot, selection), snapshot, selection, output_dir
    )


def display_items(
    snapshot: Snapshot, selection: Selection, metric: str = TRAFFIC
) -> DataFrame:
    """Return the dashboard's display items as (section, item, value, label).

    The sections are `tile`, `stage`, `metric` (the chosen trend column per period), and the `product` and `city` filter
    options, which ignore the selection. Raises ValueError if `metric` is not in `trend.METRICS`.
    """
    validate_choice("metric", metric, trend.METRICS)
    facts = _daily_totals(snapshot.facts, selection)
    null_label = "CAST(NULL AS string)"
    rep_metrics = sales_reps.summary_metrics(
        sales_reps.assigned_contacts(snapshot.isr_summary, selection)
    )
    rep_tiles = tiles.sales_rep_tiles(
        rep_metrics, sales_reps.engagement_total(snapshot.isr_detail, selection)
    )
    stages = funnel.with_labels(funnel.stage_funnel(facts, selection))
    series = trend.metric_series(facts, selection, metric)
    sections = [
        union_all(
            [tiles.kpi_tiles(kpis.scorecard(facts, selection)), rep_tiles]
        ).selectExpr("'tile'", "*"),
        stages.selectExpr("'stage'", "stage", "double(total)", "label"),
        series.selectExpr("'metric'", "string(timespan)", "metric_value", null_label),
        funnel.get_filter_options(facts).selectExpr(
            "dimension", "value", "CAST(NULL AS double)", null_label
        ),
    ]
    return union_all(
        section.toDF("section", "item", "value", "label") for section in sections
    )


def publish_display(
    spark: SparkSession,
    snapshot_dir: str,
    selection: Selection,
    metric: str,
    output_dir: str,
) -> Version:
    """Publish `display_items` as the `display` table, using only the snapshot."""
    snapshot = read_snapshot(spark, snapshot_dir)
    return _publish(
        {"display": display_items(snapshot, selection, metric)},
        snapshot,
        selection,
        output_dir,
    )


def to_long_format(results: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the numeric columns of all results into one table: (report, timespan, item, metric, value)."""

    def unpivot_metrics(report: str, df: DataFrame) -> DataFrame:
        metrics = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
        timespan_expr = "timespan" if "timespan" in df.columns else "CAST(NULL AS date)"
        item_expr = next(
            (name for name in ITEM_COLUMNS if name in df.columns),
            "CAST(NULL AS string)",
        )
        metric_exprs = [f"CAST({name} AS double) AS {name}" for name in metrics]
        wide_df = df.selectExpr(
            f"{timespan_expr} AS timespan", f"{item_expr} AS item", *metric_exprs
        )
        long_df = unpivot(wide_df, {name: name for name in metrics}, "metric", "value")
        return long_df.select(F.lit(report).alias("report"), "*")

    return union_all(unpivot_metrics(report, df) for report, df in results.items())


def export_trend(facts: DataFrame, selection: Selection, path: str) -> DataFrame:
    """Write the formatted trend to the CSV file at `path`, overwriting any previous export, and read it back."""
    write_csv_file(
        trend.format_trend(trend.trend(facts, selection)), path, order_by="timespan"
    )
    return read_csv_file(facts.sparkSession, path, TREND_CSV_SCHEMA)


def _daily_totals(facts: DataFrame, selection: Selection) -> DataFrame:
    """Pre-aggregate the facts in one scan into a small table that yields identical reports for this selection.

    The selected date column keeps daily granularity within the range. Rates use the event date; unless that is the
    selected column, it only records whether the event falls in the range.
    """
    date_exprs = {
        "funnel_date": F.lit(selection.start),
        selection.date_column: F.col(selection.date_column),
    }
    date_cols = (
        F.when(in_date_range(name, selection), expr).alias(name)
        for name, expr in date_exprs.items()
    )
    group_cols = dict.fromkeys(["measure", "city", "product", selection.product_column])
    return materialize(
        facts.groupBy(*group_cols, *date_cols).agg(total("value").alias("value"))
    )


def _publish(
    results: Mapping[str, DataFrame],
    snapshot: Snapshot,
    selection: Selection,
    output_dir: str,
) -> Version:
    draft = Store(snapshot.facts.sparkSession, output_dir).draft().write(results)
    scope = snapshot.scope and asdict(snapshot.scope)
    return draft.publish(
        selection=asdict(selection), scope=scope, data_updated=snapshot.built_at
    )
