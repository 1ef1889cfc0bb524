"""Marketing-sourced CRM events: leads, opportunities, tours, wins and revenue.

An event's cohort date is its contact's creation date. Duplicate rows produce separate events. Source columns listed
in `keep` are appended after the event columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflume.facts.geography import with_location
from leadflume.facts.layout import to_events
from leadflume.facts.meetings import build_contact_bookings, filter_tours
from leadflume.functions.allocation import (
    contract_value,
    count_credit,
    paid_flag,
    revenue_credit,
)
from leadflume.functions.text import strip_brand
from leadflume.operators.filters import filter_closed_won, filter_marketing_sourced
from leadflume.operators.reshape import unpivot
from leadflume.rules import (
    CLOSED_WON,
    DEFAULT_RULES,
    LEADS,
    OPPORTUNITIES,
    REVENUE,
    TOUR_CREATED,
    TOUR_SCHEDULED,
    WON,
    Rules,
)
from leadflume.sources.extracts import Tables

DEAL_MEASURES = (OPPORTUNITIES, WON, REVENUE)


def build_lead_events(
    contacts: DataFrame,
    geo: DataFrame,
    rules: Rules = DEFAULT_RULES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build one lead event per marketing-sourced contact, using the contact's location."""
    return _build_count_events(
        with_location(filter_marketing_sourced(contacts), geo),
        LEADS,
        F.col("create_date"),
        rules,
        keep,
    )


def get_marketing_tours(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the tours of marketing-sourced contacts, joined with the contact columns."""
    return filter_tours(
        build_contact_bookings(
            tables, filter_marketing_sourced(tables["contacts"]), rules
        )
    )


def unpivot_tour_timestamps(tours: DataFrame) -> DataFrame:
    """Unpivot each tour into two (`measure`, `moment`) rows: its booking time and its scheduled start time."""
    return unpivot(
        tours,
        {TOUR_CREATED: "create_time", TOUR_SCHEDULED: "tour_time"},
        "measure",
        "moment",
    )


def build_tour_events(
    tables: Tables, rules: Rules = DEFAULT_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Build a booked and a scheduled event per tour (not per person), using the contact's location."""
    tour_timestamps = unpivot_tour_timestamps(
        with_location(get_marketing_tours(tables, rules), tables["geo"])
    )
    return _build_count_events(
        tour_timestamps, F.col("measure"), F.to_date("moment"), rules, keep
    )


def build_deal_events(
    deals: DataFrame,
    measures: Sequence[str] = DEAL_MEASURES,
    rules: Rules = DEFAULT_RULES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build events for the requested `DEAL_MEASURES` in a single scan of the marketing-sourced deals.

    Every deal produces an opportunity on its creation date. A closed-won deal also produces a win and a revenue event
    for its full contract value, both on its close date.
    """
    df = (
        filter_marketing_sourced(deals)
        if OPPORTUNITIES in measures
        else filter_closed_won(filter_marketing_sourced(deals))
    )
    # Use a literal for a single measure, so that date predicates can still be pushed down to the scan.
    df = df.withColumn(
        "measure",
        F.explode(F.lit(list(measures))) if len(measures) > 1 else F.lit(measures[0]),
    )
    is_opportunity = F.col("measure") == OPPORTUNITIES
    is_revenue = F.col("measure") == REVENUE
    eligible = df.where(is_opportunity | (F.col("pipeline_stage") == CLOSED_WON))

    event_date = F.when(is_opportunity, F.col("create_date")).otherwise(
        F.col("close_date")
    )
    columns = _crm_columns(event_date, "contact_create_date", rules)
    value = contract_value(
        F.col("monthly_amount"), F.col("lease_term"), F.col("product"), rules
    )
    product = columns["product_orig"]
    credit = F.when(is_revenue, revenue_credit(product, rules)).otherwise(
        count_credit(product)
    )
    return to_events(
        eligible,
        F.col("measure"),
        F.when(is_revenue, value).otherwise(1),
        keep,
        credit=credit,
        **columns
    )


def _build_count_events(
    df: DataFrame,
    measure: str | Column,
    event_date: Column,
    rules: Rules,
    keep: Sequence[str],
) -> DataFrame:
    columns = _crm_columns(event_date, "create_date", rules)
    return to_events(
        df,
        measure,
        F.lit(1),
        keep,
        credit=count_credit(columns["product_orig"]),
        **columns
    )


def _crm_columns(
    event_date: Column, cohort_column: str, rules: Rules
) -> dict[str, Column]:
    return {
        "funnel_date": event_date,
        "cohort_date": F.col(cohort_column),
        "true_paid": paid_flag(F.col("digital_channel")),
        "product_orig": strip_brand(F.col("product"), rules.brand_prefix),
    }
