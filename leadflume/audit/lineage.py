"""Lineage queries that expose source rows at each step of the fact table build."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflume.analytics.visitors import filter_identified_visits
from leadflume.facts import crm, geography, layout, meetings, spend, traffic
from leadflume.facts.scope import Scope, apply_scope
from leadflume.facts.table import build_events
from leadflume.functions.calendar import period_starts
from leadflume.operators.filters import filter_closed_won, filter_marketing_sourced
from leadflume.operators.joins import lookup
from leadflume.operators.reshape import fill_unspecified
from leadflume.presets import OPEN_LOCATIONS, SOLD_PRODUCTS
from leadflume.sources.extracts import Extracts, read_extract

ACTIVE_SCOPE = Scope(OPEN_LOCATIONS, SOLD_PRODUCTS)


def spend_with_region(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich each spend row with the city and region it is attributed to."""
    tables = Extracts(spark, input_dir)
    return geography.with_region(
        tables["spend"].withColumn("city", spend.parse_market_city(F.col("market"))),
        tables["geo"],
    )


def spend_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert spend rows to paid events tagged with their measure, using the event date as the cohort date."""
    tables = Extracts(spark, input_dir)
    return spend.build_spend_events(tables["spend"], tables["geo"])


def spend_by_product(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unpivot each spend event's cost to one row per product, keeping the total `amount`."""
    return layout.unpivot_products(spend_events(spark, input_dir)).select(
        "funnel_date", "city", "amount", "product", "value"
    )


def identified_visits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return visits with a non-null visitor ID and date, the only rows used by the visitor analyses."""
    return filter_identified_visits(read_extract(spark, input_dir, "visits"))


def visits_per_place(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count visit rows per distinct, fully populated place. Places that share a city double-count its visits."""
    tables = Extracts(spark, input_dir)
    city_counts = tables["visits"].groupBy("city").agg(F.count("*").alias("visit_rows"))
    return (
        geography.get_distinct_places(tables["geo"])
        .join(city_counts, "city", "left")
        .fillna(0, ["visit_rows"])
    )


def visits_with_region(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the visits included in traffic counts, enriched with their region."""
    tables = Extracts(spark, input_dir)
    return traffic.with_visit_region(tables["visits"], tables["geo"])


def visitor_first_visits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each visitor's first-visit date with its week, month and quarter."""
    return traffic.get_first_visits(
        read_extract(spark, input_dir, "visits")
    ).withColumns(period_starts("cohort"))


def visits_with_cohort(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich each visit with the visitor's first-visit date."""
    visits = read_extract(spark, input_dir, "visits")
    return traffic.with_cohort(visits, visits)


def traffic_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count distinct visitors per day, view, cohort and region, before null filling and product allocation."""
    tables = Extracts(spark, input_dir)
    return traffic.with_visit_region(
        traffic.count_visitors(tables["visits"], tables["geo"]), tables["geo"]
    )


def contacts_with_location(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich each contact with the unit, city and region of its location."""
    tables = Extracts(spark, input_dir)
    return geography.with_location(
        tables["contacts"].select("contact_id", "location"), tables["geo"]
    )


def contacts_in_scope(
    spark: SparkSession, input_dir: str, scope: Scope = ACTIVE_SCOPE
) -> DataFrame:
    """Filter contacts to the given scope."""
    return apply_scope(Extracts(spark, input_dir), scope)["contacts"]


def lead_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert marketing contacts to the common event schema, including their allocation credit."""
    tables = Extracts(spark, input_dir)
    return crm.build_lead_events(tables["contacts"], tables["geo"])


def tour_and_call_meetings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the meetings classified as a tour or a call by their title."""
    return meetings.filter_tours_and_calls(read_extract(spark, input_dir, "meetings"))


def meeting_guests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join tour and call attendance to existing contacts, before bookings are deduplicated."""
    tables = Extracts(spark, input_dir)
    return lookup(
        meetings.build_attendance(tables),
        tables["contacts"].select("contact_id", "email"),
        "contact_id",
        "inner",
    )


def booking_starts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each booking's latest and earliest start time, including bookings of deleted contacts."""
    return meetings.build_bookings(Extracts(spark, input_dir))


def marketing_tours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per marketing contact and booked tour."""
    tours = crm.get_marketing_tours(Extracts(spark, input_dir))
    return tours.select("contact_id", "create_date", "create_time", "tour_time")


def tour_moments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unpivot each marketing tour into two rows: one for its booking time and one for its start time."""
    return crm.unpivot_tour_timestamps(marketing_tours(spark, input_dir))


def tour_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return tour events in fact table types: timestamps as dates, channel as a flag and count as an amount."""
    return crm.build_tour_events(Extracts(spark, input_dir)).select(
        "measure", "funnel_date", "true_paid", "amount"
    )


def won_marketing_deals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the closed-won marketing deals that feed the win and revenue measures."""
    return filter_closed_won(
        filter_marketing_sourced(read_extract(spark, input_dir, "deals"))
    )


def deal_geography(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each deal with the unit, city and region it is reported under."""
    geo_columns = ("unit", "city", "region")
    return fill_unspecified(
        read_extract(spark, input_dir, "deals").select("deal_id", *geo_columns),
        *geo_columns
    )


def all_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union the events from all sources, with their amounts before allocation."""
    return build_events(Extracts(spark, input_dir)).select(
        "measure", "funnel_date", "cohort_date", "city", "amount"
    )
