"""Predefined dashboard reports, computed directly from a directory of extracts.

Each query builds only the facts it needs. To serve many selections, write a snapshot once (`plans.snapshot`) and pass
its tables to the report functions instead.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leadflume.facts.table import build_facts_for_totals
from leadflume.presets import PAST_YEAR, TODAY, past_year
from leadflume.reports import funnel, kpis, sales_reps, tiles, trend
from leadflume.rules import DEFAULT_RULES, MEASURES, TRAFFIC, Rules
from leadflume.selection import Selection, funnel_order
from leadflume.sources.extracts import Extracts, read_extract

BY_EVENT_DATE = past_year(date_basis="event")
OFFICES = past_year(products=("Team",))
OFFICES_AND_DESKS = past_year(products=("Team", "Share"))
STATED_DESKS = past_year(products=("Share",), attribution="explicit")
STATED_OFFICES = past_year(
    products=("Team",), cities=("Dallas", "London"), attribution="explicit"
)
STATED_OFFICES_AS_BOOKED = replace(
    STATED_OFFICES, date_basis="event", tour_basis="created"
)
DESKS_AND_ROOMS_BY_EVENT_DATE = past_year(
    products=("Share", "Meet"), date_basis="event"
)
WEEKLY_ROOMS = past_year(products=("Meet",), grain="week")
US_CITIES = past_year(cities=("Dallas", "Irvine"))
LONDON = past_year(cities=("London",))


def funnel_stages(
    spark: SparkSession,
    input_dir: str,
    selection: Selection = PAST_YEAR,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the main funnel: stage totals from traffic to wins, with stage-to-stage conversion rates."""
    return funnel.stage_funnel(
        _facts(spark, input_dir, selection, rules, selection.stages), selection
    )


def funnel_stages_explicit(
    spark: SparkSession,
    input_dir: str,
    selection: Selection = STATED_OFFICES_AS_BOOKED,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the funnel with labels; by default for explicit office demand in two cities, with tours by booking date."""
    return funnel.with_labels(funnel_stages(spark, input_dir, selection, rules))


def funnel_by_segment(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the all-time funnel for each city, product and paid or unpaid channel."""
    stages = funnel_order()
    segment_columns = ["city", "product", "true_paid"]
    facts = build_facts_for_totals(
        Extracts(spark, input_dir), segment_columns, stages, rules
    )
    return funnel.segmented_funnel(facts, stages, segment_columns)


def dashboard_filter_values(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the products and cities available in the dashboard filters."""
    return funnel.get_filter_options(
        build_facts_for_totals(Extracts(spark, input_dir), [], rules=rules)
    )


def trend_table(
    spark: SparkSession,
    input_dir: str,
    selection: Selection = PAST_YEAR,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return all eight measures and three conversion rates per period; by default per monthly cohort."""
    return trend.trend(_facts(spark, input_dir, selection, rules), selection)


def trend_table_to_date(
    spark: SparkSession,
    input_dir: str,
    today: date = TODAY,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the past year's week-, month- and quarter-to-date trends by event date, each aligned to `today`."""
    selection = Selection.past_year(today, date_basis="event", to_date=today)
    return trend.trend_by_grain(_facts(spark, input_dir, selection, rules), selection)


def trend_metric(
    spark: SparkSession,
    input_dir: str,
    selection: Selection = WEEKLY_ROOMS,
    metric: str = TRAFFIC,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one trend metric as a time series; by default the weekly traffic attributed to meeting rooms."""
    return trend.metric_series(
        _facts(spark, input_dir, selection, rules), selection, metric
    )


def kpi_scorecard(
    spark: SparkSession,
    input_dir: str,
    selection: Selection = PAST_YEAR,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return all eight KPIs with their health bands, or the missing measure when one cannot be computed."""
    date_columns = ["funnel_date", selection.date_column]
    facts = build_facts_for_totals(
        Extracts(spark, input_dir),
        date_columns,
        kpis.KPI_MEASURES,
        rules,
        within=selection,
    )
    return kpis.scorecard(facts, selection)


def kpi_visit_to_lead(
    spark: SparkSession,
    input_dir: str,
    selection: Selection = OFFICES,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute leads as a percentage of web traffic."""
    return _kpi(spark, input_dir, selection, rules, "visit_to_lead")


def kpi_lead_to_tour(
    spark: SparkSession,
    input_dir: str,
    selection: Selection = US_CITIES,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute scheduled tours as a percentage of leads."""
    return _kpi(spark, input_dir, selection, rules, "lead_to_tour")


def kpi_lead_to_won(
    spark: SparkSession,
    input_dir: str,
    selection: Selection = STATED_DESKS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute won deals as a percentage of leads."""
    return _kpi(spark, input_dir, selection, rules, "lead_to_won")


def kpi_cost_per_visitor(
    spark: SparkSession,
    input_dir: str,
    selection: Selection = LONDON,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute ad spend per web visitor, counting both paid and unpaid traffic."""
    return _kpi(spark, input_dir, selection, rules, "cost_per_visitor")


def kpi_cost_per_lead(
    spark: SparkSession,
    input_dir: str,
    selection: Selection = OFFICES_AND_DESKS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute ad spend per lead."""
    return _kpi(spark, input_dir, selection, rules, "cost_per_lead")


def kpi_cost_per_tour(
    spark: SparkSession,
    input_dir: str,
    selection: Selection = BY_EVENT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute ad spend per scheduled tour."""
    return _kpi(spark, input_dir, selection, rules, "cost_per_tour")


def kpi_cost_per_customer(
    spark: SparkSession,
    input_dir: str,
    selection: Selection = STATED_OFFICES,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute ad spend per won deal."""
    return _kpi(spark, input_dir, selection, rules, "cost_per_customer")


def kpi_roas(
    spark: SparkSession,
    input_dir: str,
    selection: Selection = DESKS_AND_ROOMS_BY_EVENT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute return on ad spend: contract revenue per dollar spent."""
    return _kpi(spark, input_dir, selection, rules, "roas")


def isr_contacts(
    spark: SparkSession, input_dir: str, selection: Selection = STATED_OFFICES
) -> DataFrame:
    """Return the contacts assigned to inside sales reps for the selected dates, products and cities."""
    return sales_reps.assigned_contacts(
        read_extract(spark, input_dir, "isr_summary"), selection
    )


def isr_conversion(
    spark: SparkSession, input_dir: str, selection: Selection = PAST_YEAR
) -> DataFrame:
    """Summarize the reps' assigned contacts, conversions, mean hours to first contact and open tasks."""
    return sales_reps.summary_metrics(isr_contacts(spark, input_dir, selection))


def isr_resolution_counts(
    spark: SparkSession, input_dir: str, selection: Selection = PAST_YEAR
) -> DataFrame:
    """Count assigned contacts per outcome."""
    return sales_reps.resolution_counts(isr_contacts(spark, input_dir, selection))


def isr_task_time_distribution(
    spark: SparkSession, input_dir: str, selection: Selection = PAST_YEAR
) -> DataFrame:
    """Compute box plot statistics of hours to first completed task, per outcome."""
    return sales_reps.task_time_distribution(isr_contacts(spark, input_dir, selection))


def approx_task_time_quartiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate quartiles and p95 of hours to first completed task, over the full history."""
    return sales_reps.estimated_task_times(
        read_extract(spark, input_dir, "isr_summary")
    )


def isr_speed_to_lead(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the conversion rate per quarter and rep response time bucket."""
    return sales_reps.speed_to_lead(read_extract(spark, input_dir, "isr_summary"))


def isr_engagement_total(
    spark: SparkSession, input_dir: str, selection: Selection = PAST_YEAR
) -> DataFrame:
    """Return the reps' total number of emails, calls, tasks, notes and meetings."""
    return sales_reps.engagement_total(
        read_extract(spark, input_dir, "isr_detail"), selection
    )


def isr_engagement_trend(
    spark: SparkSession, input_dir: str, selection: Selection = PAST_YEAR
) -> DataFrame:
    """Return the reps' engagement counts per period and type."""
    return sales_reps.engagement_trend(
        read_extract(spark, input_dir, "isr_detail"), selection
    )


def dashboard_tiles(
    spark: SparkSession,
    input_dir: str,
    selection: Selection = PAST_YEAR,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the thirteen marketing and sales rep summary metrics, formatted for display."""
    marketing_tiles = tiles.kpi_tiles(kpi_scorecard(spark, input_dir, selection, rules))
    engagement_total = isr_engagement_total(spark, input_dir, selection)
    rep_tiles = tiles.sales_rep_tiles(
        isr_conversion(spark, input_dir, selection), engagement_total
    )
    return marketing_tiles.unionByName(rep_tiles).drop("value")


def _facts(
    spark: SparkSession,
    input_dir: str,
    selection: Selection,
    rules: Rules,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    return build_facts_for_totals(
        Extracts(spark, input_dir),
        [selection.date_column],
        measures,
        rules,
        within=selection,
    )


def _kpi(
    spark: SparkSession, input_dir: str, selection: Selection, rules: Rules, name: str
) -> DataFrame:
    kpi = kpis.KPIS[name]
    return kpis.single_kpi(
        _facts(spark, input_dir, kpi.applied(selection), rules, kpi.measures),
        selection,
        name,
    )
