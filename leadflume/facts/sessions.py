"""Web traffic from the legacy tracker, which records sessions and their page hits instead of visitors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflume.facts.geography import with_region
from leadflume.facts.layout import to_events
from leadflume.functions.text import (
    find_first_match,
    contains_any_ignore_case,
    strip_query_string,
)
from leadflume.operators.joins import lookup
from leadflume.operators.reshape import conform_to_schema, unpivot
from leadflume.rules import (
    BOOKING_PAGE,
    DEFAULT_RULES,
    PRODUCTS,
    TRAFFIC,
    UNSPECIFIED,
    Rules,
    column_name,
)

TRAFFIC_SOURCE_KEY = ("visit_date", "medium", "source", "campaign", "continent")

# Target audience continents, and the substring that identifies campaigns reported elsewhere.
AUDIENCE_CONTINENTS = ("Americas", "Europe", "(not set)")
EXCLUDED_CAMPAIGN = "uk-"


def market_column_name(city: str) -> str:
    """Return the name of a market's session count column."""
    return f"{column_name(city)}_visits"


def market_flags(page_path: Column, rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Map each market's column name to whether the path matches its page pattern. Multiple markets can match."""
    return {
        market_column_name(city): page_path.rlike(f"(?s){pattern}")
        for city, pattern in rules.market_pages.items()
    }


def count_sessions_by_market(
    sessions: DataFrame, hits: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count distinct sessions per day and traffic source, in total (`visits`) and by market viewed.

    Hits are aggregated to one row of flags per session before the join, so crawler hits cannot cause a fan-out.
    """
    flags = market_flags(F.col("page_path"), rules)
    market_hits = hits.withColumns(flags).where(F.array_contains(F.array(*flags), True))
    session_flags = market_hits.groupBy("visit_id").agg(
        *(F.bool_or(name).alias(name) for name in flags)
    )
    distinct_sessions = conform_to_schema(
        sessions,
        [*TRAFFIC_SOURCE_KEY, "visit_id"],
        visit_date=F.to_date("visit_start_time"),
    ).distinct()
    return (
        lookup(distinct_sessions, session_flags, "visit_id")
        .groupBy(*TRAFFIC_SOURCE_KEY)
        .agg(
            F.count("*").alias("visits"),
            *(F.count_if(name).alias(name) for name in flags),
        )
    )


def allocate_sessions_to_markets(
    counts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Share out each row of `market_counts` among the markets and "Not Specified".

    A city gets all sessions of a campaign that names it, and otherwise those that viewed its pages. "Not Specified"
    gets the remainder, which is negative where sessions count for several cities, so the rows keep their total.
    """
    visits = F.col("visits")
    shares = {
        city: F.when(
            contains_any_ignore_case(F.col("campaign"), city), visits
        ).otherwise(F.col(market_column_name(city)))
        for city in rules.markets
    }
    shares[UNSPECIFIED] = visits - sum(shares.values())
    wide = conform_to_schema(counts, [*TRAFFIC_SOURCE_KEY, *shares], **shares)
    return unpivot(wide, {city: city for city in shares}, "city", "visits")


def build_session_events(
    allocation: DataFrame,
    geo: DataFrame,
    continents: Sequence[str] = AUDIENCE_CONTINENTS,
    excluded_campaign: str | None = EXCLUDED_CAMPAIGN,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build traffic events from `allocate_sessions_to_markets` output, parsing the product from the campaign name.

    The tracker does not record first visits, so the visit date is also the cohort date.
    """
    campaign = F.col("campaign")
    visit_date = F.col("visit_date")
    audience = allocation.where(F.col("continent").isin(list(continents)))
    if excluded_campaign:
        audience = audience.where(
            ~contains_any_ignore_case(campaign, excluded_campaign)
        )
    product = F.coalesce(find_first_match(campaign, PRODUCTS), F.lit(UNSPECIFIED))
    return to_events(
        with_region(audience, geo),
        TRAFFIC,
        F.col("visits"),
        funnel_date=visit_date,
        cohort_date=visit_date,
        true_paid=contains_any_ignore_case(F.col("medium"), *rules.paid_media).cast(
            "int"
        ),
        unit=F.lit(UNSPECIFIED),
        product_orig=product,
        credit=product,
    )


def with_booking_flag(sessions: DataFrame, hits: DataFrame) -> DataFrame:
    """Add a `booked` flag that is true if the row's visit_id has a hit on the booking confirmation page."""
    booked_visit_ids = (
        hits.where(strip_query_string(F.col("page_path")) == BOOKING_PAGE)
        .select("visit_id")
        .distinct()
    )
    return lookup(
        sessions, booked_visit_ids.withColumn("booked", F.lit(True)), "visit_id"
    ).fillna(False, ["booked"])
