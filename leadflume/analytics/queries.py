"""Predefined analytics queries over a directory of extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leadflume.analytics import (
    anomalies,
    attribution,
    audience,
    booking_paths,
    cohorts,
    comparisons,
    deal_book,
    journeys,
    ordered_funnel,
    outlook,
    pacing,
    visitors,
)
from leadflume.facts.queries import fact_session_traffic
from leadflume.facts.table import build_events, build_facts, build_facts_for_totals
from leadflume.presets import TODAY, YESTERDAY
from leadflume.rules import (
    DEFAULT_RULES,
    LEADS,
    MEASURES,
    REVENUE,
    SPEND,
    TRAFFIC,
    Rules,
)
from leadflume.sources.extracts import Extracts, read_extract
from leadflume.sources.scratch import new_scratch_path
from leadflume.sources.store import Store


def cohort_maturation(
    spark: SparkSession, input_dir: str, today: date = TODAY
) -> DataFrame:
    """Compute cumulative opportunities, tours, wins and revenue per lead by monthly cohort and cohort age."""
    return cohorts.compute_cohort_maturation(
        build_facts(Extracts(spark, input_dir), cohorts.MATURATION_MEASURES), today
    )


def cohort_outcome_projection(
    spark: SparkSession, input_dir: str, today: date = TODAY
) -> DataFrame:
    """Project each monthly cohort's final opportunities, tours, wins and revenue from the growth of older cohorts."""
    tables = Extracts(spark, input_dir)
    facts = build_facts(tables, cohorts.MATURATION_MEASURES)
    return outlook.project_cohorts(facts, build_facts(tables, [SPEND]), today)


def cohort_payback(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the first day on which each monthly cohort's revenue covered its ad spend, per city and product."""
    return cohorts.compute_cohort_payback(
        build_facts(Extracts(spark, input_dir), cohorts.PAYBACK_MEASURES)
    )


def stage_velocity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute days from acquisition to opportunity, tour and win, per cohort quarter."""
    return cohorts.compute_funnel_velocity(
        build_events(Extracts(spark, input_dir), cohorts.MILESTONES)
    )


def period_to_date_change(
    spark: SparkSession, input_dir: str, today: date = TODAY
) -> DataFrame:
    """Compare week-, month- and quarter-to-date totals per measure and city with the same days of the prior period."""
    return pacing.compare_periods_to_date(
        build_facts_for_totals(Extracts(spark, input_dir), ["funnel_date"]), today
    )


def funnel_anomaly_alerts(
    spark: SparkSession, input_dir: str, through: date = YESTERDAY, limit: float = 4
) -> DataFrame:
    """Detect days on which a city's traffic, leads, opportunities, tours or wins were anomalous for the weekday."""
    count_measures = [
        measure for measure in MEASURES if measure not in (SPEND, REVENUE)
    ]
    facts = build_facts_for_totals(
        Extracts(spark, input_dir), ["funnel_date"], count_measures
    )
    return anomalies.detect_daily_anomalies(facts, through, limit)


def rolling_cost_per_lead(
    spark: SparkSession, input_dir: str, days: int = 28
) -> DataFrame:
    """Compute daily cost per lead over a trailing window, per advertised city and product."""
    return pacing.compute_trailing_cost_per_lead(
        build_facts(Extracts(spark, input_dir), [SPEND, LEADS]), days
    )


def open_deal_backlog(
    spark: SparkSession, input_dir: str, through: date = YESTERDAY
) -> DataFrame:
    """Compute the daily backlog of open marketing deals per city, with their monthly value and age."""
    return deal_book.compute_daily_backlog(
        read_extract(spark, input_dir, "deals"), through
    )


def open_pipeline_forecast(
    spark: SparkSession,
    input_dir: str,
    through: date = YESTERDAY,
    horizon_days: int = 90,
) -> DataFrame:
    """Forecast near-term revenue for each open marketing deal from historical outcomes by product and deal age."""
    return outlook.forecast_open_deals(
        read_extract(spark, input_dir, "deals"), through, horizon_days
    )


def revenue_schedule(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute active, new and expiring monthly revenue from won contracts, per city."""
    return deal_book.compute_monthly_revenue(read_extract(spark, input_dir, "deals"))


def geo_rollup_costs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up spend, leads, wins and revenue from units to cities, regions and a grand total."""
    return comparisons.build_geography_rollup(
        build_facts(Extracts(spark, input_dir), comparisons.ROLLUP_MEASURES)
    )


def attribution_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare explicit and blended attribution per cohort month, measure and product."""
    return comparisons.compare_attribution_models(
        build_facts_for_totals(Extracts(spark, input_dir), ["cohort_month"])
    )


def traffic_definition_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare visitor-based and session-based traffic per month and city to evaluate a tracker migration."""
    visitor_facts = build_facts_for_totals(
        Extracts(spark, input_dir), ["funnel_month"], [TRAFFIC]
    )
    return comparisons.compare_traffic_trackers(
        visitor_facts, fact_session_traffic(spark, input_dir)
    )


def visitor_retention(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute weekly retention of web visitors by first-visit week."""
    return visitors.compute_weekly_retention(read_extract(spark, input_dir, "visits"))


def active_visitors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact distinct visitor counts per day and over the trailing 7 and 28 days."""
    return visitors.count_rolling_active_visitors(
        read_extract(spark, input_dir, "visits")
    )


def approx_visitor_reach(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct visitors per week, month and quarter from stored daily sketches."""
    tables = Extracts(spark, input_dir)
    store = Store(spark, output_dir or new_scratch_path(spark, "reach"))
    published = store.replace(
        {"sketches": audience.build_daily_sketches(tables["visits"], tables["geo"])}
    )
    return audience.estimate_reach(published.read("sketches"))


def approx_city_audience_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the size of the visitor union and intersection for each pair of cities."""
    tables = Extracts(spark, input_dir)
    return audience.estimate_city_overlap(tables["visits"], tables["geo"])


def approx_heavy_visitors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find shared or automated visitor IDs that account for 0.2% or more of a month's visit rows."""
    return audience.find_heavy_hitters(read_extract(spark, input_dir, "visits"))


def contact_journeys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per marketing lead with its milestones from first web visit to first win."""
    return journeys.build_lead_milestones(Extracts(spark, input_dir))


def ordered_journey_funnel(
    spark: SparkSession,
    input_dir: str,
    through: date = YESTERDAY,
    max_days: int = 90,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count visitors per monthly cohort who reach lead, deal, tour and win in order, within the conversion window."""
    furthest_stages = ordered_funnel.compute_furthest_stages(
        Extracts(spark, input_dir), through, max_days, rules
    )
    return ordered_funnel.build_cohort_funnels(furthest_stages)


def deal_last_tour(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each won marketing deal to its contact's last tour before the deal closed."""
    return journeys.get_last_tour_before_close(Extracts(spark, input_dir))


def lead_time_to_win_curve(
    spark: SparkSession, input_dir: str, through: date = YESTERDAY
) -> DataFrame:
    """Estimate the cumulative win rate of paid and unpaid leads by age in days, accounting for right-censoring."""
    tables = Extracts(spark, input_dir)
    return journeys.estimate_win_curve(tables["contacts"], tables["deals"], through)


def contact_buying_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group contacts linked by a shared email or meeting, which the funnel counts as separate leads."""
    return journeys.find_buying_groups(Extracts(spark, input_dir))


def lead_touch_attribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Attribute monthly leads to paid or unpaid traffic using first-touch, last-touch and linear models."""
    tables = Extracts(spark, input_dir)
    return attribution.attribute_leads_by_touch(tables["contacts"], tables["visits"])


def campaign_ranking(
    spark: SparkSession, input_dir: str, places: int = 10
) -> DataFrame:
    """Rank the top paid campaigns by bookings in each quarter, with their cost per booking."""
    tables = Extracts(spark, input_dir)
    return attribution.rank_top_campaigns(
        tables["spend"], tables["sessions"], tables["hits"], places
    )


def page_conversion_probability(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the probability that each web page leads to a booking."""
    return attribution.compute_page_values(read_extract(spark, input_dir, "hits"))


def booking_path_patterns(
    spark: SparkSession, input_dir: str, min_share: float = 0.01, min_bookings: int = 5
) -> DataFrame:
    """Mine frequent page sequences that precede a booking, with their lift in session booking rate."""
    return booking_paths.mine_booking_patterns(
        read_extract(spark, input_dir, "hits"), min_share, min_bookings
    )


def channel_removal_attribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Attribute bookings to each traffic medium by its removal effect on booking probability."""
    tables = Extracts(spark, input_dir)
    return attribution.compute_removal_effects(tables["sessions"], tables["hits"])
