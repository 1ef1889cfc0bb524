"""Predefined queries that build facts from a directory of extracts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from leadflume.facts import sessions
from leadflume.facts.layout import allocate, to_facts
from leadflume.facts.meetings import build_meeting_extract
from leadflume.facts.scope import Scope, compute_scope_totals
from leadflume.facts.table import build_facts
from leadflume.presets import OPEN_LOCATIONS, SOLD_PRODUCTS
from leadflume.rules import (
    DEFAULT_RULES,
    LEADS,
    OPPORTUNITIES,
    REVENUE,
    SPEND,
    TOUR_CREATED,
    TOUR_SCHEDULED,
    TRAFFIC,
    WON,
    Rules,
)
from leadflume.sources.extracts import Extracts, read_extract


def tours_and_calls(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each contact's booked tours and introductory calls, using the latest start time if rescheduled."""
    return build_meeting_extract(Extracts(spark, input_dir), rules)


def fact_spend(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return advertising spend by day, city and product."""
    return build_facts(Extracts(spark, input_dir), [SPEND], rules)


def fact_web_traffic(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return daily distinct visitors by visit date and first-visit date, allocated to products."""
    return build_facts(Extracts(spark, input_dir), [TRAFFIC], rules)


def fact_leads(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one lead per marketing contact, mapped to its location and allocated to products."""
    return build_facts(Extracts(spark, input_dir), [LEADS], rules)


def fact_opportunities(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one opportunity per marketing deal, with the deal and contact creation dates."""
    return build_facts(Extracts(spark, input_dir), [OPPORTUNITIES], rules)


def fact_tours(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return a booked and a scheduled event per tour of a marketing contact, in that contact's cohort."""
    return build_facts(
        Extracts(spark, input_dir), [TOUR_CREATED, TOUR_SCHEDULED], rules
    )


def fact_won(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one win per closed-won marketing deal, with its close date and contact creation date."""
    return build_facts(Extracts(spark, input_dir), [WON], rules)


def fact_revenue(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the total contract value of each closed-won marketing deal, allocated to products."""
    return build_facts(Extracts(spark, input_dir), [REVENUE], rules)


def fact_funnel(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the full fact table without writing it to storage."""
    return build_facts(Extracts(spark, input_dir), rules=rules)


def session_market_counts(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count web sessions per day and traffic source, in total and by market viewed."""
    tables = Extracts(spark, input_dir)
    return sessions.count_sessions_by_market(tables["sessions"], tables["hits"], rules)


def session_market_allocation(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Allocate web sessions to cities. A city named in a campaign receives all of that campaign's sessions."""
    return sessions.allocate_sessions_to_markets(
        session_market_counts(spark, input_dir, rules), rules
    )


def fact_session_traffic(
    spark: SparkSession,
    input_dir: str,
    continents: Sequence[str] = sessions.AUDIENCE_CONTINENTS,
    excluded_campaign: str | None = sessions.EXCLUDED_CAMPAIGN,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return traffic facts that count sessions instead of visitors."""
    allocation = session_market_allocation(spark, input_dir, rules)
    geo = read_extract(spark, input_dir, "geo")
    return to_facts(
        allocate(
            sessions.build_session_events(
                allocation, geo, continents, excluded_campaign, rules
            ),
            rules,
        )
    )


def lead_scope_totals(
    spark: SparkSession,
    input_dir: str,
    locations: Sequence[str] = OPEN_LOCATIONS,
    products: Sequence[str] = SOLD_PRODUCTS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Sum each CRM measure per cohort month, overall and for the given locations and products excluding outreach."""
    return compute_scope_totals(
        Extracts(spark, input_dir), Scope(locations, products), rules
    )
