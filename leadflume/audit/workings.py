"""Intermediate report results: filtered facts, the effect of each selection setting, and totals before truncation."""

from collections.abc import Iterable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflume.facts.scope import CRM_MEASURES
from leadflume.facts.table import build_facts, build_facts_for_totals
from leadflume.functions.calendar import period_start, is_in_period_to_date
from leadflume.functions.labels import format_count, format_dollars, format_percent
from leadflume.functions.numbers import (
    log_width,
    zero_if_null,
    percent,
    ratio,
    total,
    truncated,
)
from leadflume.operators.filters import (
    in_date_range,
    filter_measures,
    filter_facts,
    filter_segment,
)
from leadflume.operators.reshape import pivot_measures, union_all, unpivot
from leadflume.presets import PAST_YEAR, TODAY, past_year
from leadflume.reports import funnel, sales_reps, trend
from leadflume.reports.queries import STATED_OFFICES
from leadflume.rules import LEADS, MEASURES, REVENUE, SPEND, WON, column_name
from leadflume.selection import (
    DATE_COLUMNS,
    PRODUCT_COLUMNS,
    TOUR_MEASURES,
    Selection,
    funnel_order,
)
from leadflume.sources.extracts import Extracts, read_extract

WEEKLY = past_year(grain="week")


def money_facts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the facts measured in dollars: spend and revenue."""
    return filter_measures(build_facts(Extracts(spark, input_dir)), [SPEND, REVENUE])


def crm_facts_in_range(
    spark: SparkSession, input_dir: str, selection: Selection = PAST_YEAR
) -> DataFrame:
    """Filter CRM facts to a selection's date range."""
    return _build_crm_facts(spark, input_dir).where(
        in_date_range(selection.date_column, selection)
    )


def crm_facts_in_segment(
    spark: SparkSession, input_dir: str, selection: Selection = STATED_OFFICES
) -> DataFrame:
    """Filter CRM facts to a selection's products and cities, using substring matching."""
    return filter_segment(_build_crm_facts(spark, input_dir), selection)


def totals_by_attribution(
    spark: SparkSession, input_dir: str, selection: Selection = STATED_OFFICES
) -> DataFrame:
    """Compute a selection's CRM totals under each attribution model."""
    return _aggregate_by_setting(
        _build_crm_facts(spark, input_dir), selection, "attribution", PRODUCT_COLUMNS
    )


def totals_by_date_basis(
    spark: SparkSession, input_dir: str, selection: Selection = PAST_YEAR
) -> DataFrame:
    """Compute a selection's CRM totals by cohort date and by event date."""
    return _aggregate_by_setting(
        _build_crm_facts(spark, input_dir), selection, "date_basis", DATE_COLUMNS
    )


def stages_by_tour_basis(
    spark: SparkSession, input_dir: str, selection: Selection = PAST_YEAR
) -> DataFrame:
    """Compute a selection's CRM stage totals by event date, for both the scheduled and booked tour bases."""
    facts = filter_facts(
        _build_crm_facts(spark, input_dir), replace(selection, date_basis="event")
    )
    return union_all(
        funnel.stage_totals(facts, funnel_order(basis)).withColumn(
            "tour_basis", F.lit(basis)
        )
        for basis in TOUR_MEASURES
    )


def leads_by_grain(
    spark: SparkSession, input_dir: str, selection: Selection = PAST_YEAR
) -> DataFrame:
    """Aggregate a selection's leads by week, month and quarter."""
    leads = build_facts(Extracts(spark, input_dir), [LEADS])
    return trend.trend_by_grain(leads, selection).select("grain", "timespan", LEADS)


def month_to_date_cuts(
    spark: SparkSession, input_dir: str, today: date = TODAY
) -> DataFrame:
    """Compute each CRM measure's full-month and month-to-date totals, using today's day of month as the cutoff."""
    value_to_date = F.when(
        is_in_period_to_date(F.col("funnel_date"), "month", today), F.col("value")
    )
    monthly_groups = _build_crm_facts(spark, input_dir).groupBy(
        "measure", "funnel_month"
    )
    return monthly_groups.agg(
        total("value").alias("total"), total(value_to_date).alias("total_to_date")
    )


def monthly_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each measure's exact total per event month over the full history."""
    facts = build_facts_for_totals(Extracts(spark, input_dir), ["funnel_month"])
    return facts.groupBy("measure", "funnel_month").agg(total("value").alias("total"))


def ordered_totals(
    spark: SparkSession, input_dir: str, selection: Selection = PAST_YEAR
) -> DataFrame:
    """Return a selection's total per measure, sorted by funnel stage from spend to revenue."""
    return funnel.stage_totals(
        _build_selected_facts(spark, input_dir, selection), MEASURES
    ).orderBy("stage_order")


def kpi_operands(
    spark: SparkSession, input_dir: str, selection: Selection = STATED_OFFICES
) -> DataFrame:
    """Pivot a selection's measure totals into the single row used to compute its unit costs."""
    return pivot_measures(_build_selected_facts(spark, input_dir, selection), [])


def untruncated_trend(
    spark: SparkSession, input_dir: str, selection: Selection = PAST_YEAR
) -> DataFrame:
    """Return trend totals before truncation, with null where a period has no value for a measure."""
    timespan = period_start(F.col(selection.date_column), selection.grain).alias(
        "timespan"
    )
    return pivot_measures(
        _build_selected_facts(spark, input_dir, selection), [timespan]
    )


def dense_trend(
    spark: SparkSession, input_dir: str, selection: Selection = WEEKLY
) -> DataFrame:
    """Unpivot trend totals to long format, with a row for every measure in every period that has facts."""
    measure_columns = {measure: column_name(measure) for measure in MEASURES}
    unpivoted = unpivot(
        untruncated_trend(spark, input_dir, selection),
        measure_columns,
        "measure",
        "total",
    )
    return unpivoted.withColumn("total", zero_if_null("total"))


def quarterly_funnels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute stage conversion rates per cohort quarter to show variation that a longer date range hides."""
    stages = funnel_order()
    group_columns = ["cohort_quarter"]
    return funnel.segmented_funnel(
        build_facts_for_totals(Extracts(spark, input_dir), group_columns, stages),
        stages,
        group_columns,
    )


def product_ratios(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute all-time leads, wins and revenue per city and product, with unrounded win rate and revenue per win."""
    measures = [LEADS, WON, REVENUE]
    totals = pivot_measures(
        build_facts(Extracts(spark, input_dir), measures), ["city", "product"], measures
    )
    return totals.withColumns(
        {
            "win_rate": ratio(F.col(WON), F.col(LEADS)),
            "revenue_per_win": ratio(F.col(REVENUE), F.col(WON)),
        }
    )


def product_roundings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute truncated leads, log-scaled funnel chart width and rounded win rate per city and product."""
    leads = F.col(LEADS)
    return product_ratios(spark, input_dir).select(
        "city",
        "product",
        leads,
        truncated(leads).alias("whole_leads"),
        log_width(leads).alias("log_width"),
        percent(F.col(WON), leads).alias("win_percent"),
    )


def product_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format leads, win rate and revenue as display labels per city and product."""
    return product_ratios(spark, input_dir).select(
        "city",
        "product",
        format_count(truncated(F.col(LEADS))).alias("leads_label"),
        format_percent(F.col(WON), F.col(LEADS)).alias("win_label"),
        format_dollars(truncated(F.col(REVENUE))).alias("revenue_label"),
    )


def all_time_workload(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row of all-time assigned contacts and open tasks for reps, including rows no selection matches."""
    return sales_reps.summary_metrics(
        read_extract(spark, input_dir, "isr_summary")
    ).select("customers", "open_tasks")


def converters_by_city(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count converted assignments per raw rep-entered city to show which values a city filter misses."""
    return sales_reps.summary_metrics(
        read_extract(spark, input_dir, "isr_summary"), ["city"]
    ).select("city", "converters")


def contact_hours_by_outcome(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute mean hours to first contact per outcome, ignoring missing values."""
    outcome_metrics = sales_reps.summary_metrics(
        read_extract(spark, input_dir, "isr_summary"), ["isr_review"]
    )
    return outcome_metrics.select("isr_review", "time_to_contact")


def _build_crm_facts(spark: SparkSession, input_dir: str) -> DataFrame:
    return build_facts(Extracts(spark, input_dir), CRM_MEASURES)


def _build_selected_facts(
    spark: SparkSession, input_dir: str, selection: Selection
) -> DataFrame:
    facts = build_facts_for_totals(
        Extracts(spark, input_dir), [selection.date_column], within=selection
    )
    return filter_facts(facts, selection)


def _aggregate_by_setting(
    facts: DataFrame, selection: Selection, setting: str, values: Iterable[str]
) -> DataFrame:
    variants = (
        filter_facts(facts, replace(selection, **{setting: value})).withColumn(
            setting, F.lit(value)
        )
        for value in values
    )
    return (
        union_all(variants)
        .groupBy(setting, "measure")
        .agg(total("value").alias("total"))
    )
