"""Contact-level customer journeys, from first visit to signed lease."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflume.facts.meetings import (
    build_bookings,
    build_contact_bookings,
    filter_tours,
)
from leadflume.facts.traffic import get_first_visits
from leadflume.functions.numbers import zero_if_null
from leadflume.functions.text import normalize_text
from leadflume.operators.components import connected_components, build_star_edges
from leadflume.operators.filters import (
    filter_closed_won,
    filter_marketing_sourced,
    filter_not_null,
)
from leadflume.operators.joins import lookup
from leadflume.operators.reshape import union_all
from leadflume.rules import (
    CLOSED_WON,
    DEFAULT_RULES,
    LEADS,
    OPPORTUNITIES,
    PAID_CHANNEL,
    SHARED_COOKIE,
    TOUR_SCHEDULED,
    WON,
    Rules,
)
from leadflume.sources.extracts import Tables


def filter_linkable_visits(visits: DataFrame) -> DataFrame:
    """Keep visits whose cookie identifies a single browser and can therefore be linked to a contact."""
    return visits.where(F.col("anonymous_id") != SHARED_COOKIE)


def classify_channel(is_paid: Column) -> Column:
    """Map `is_paid` to a channel name, treating null as unpaid."""
    return F.when(is_paid, "paid").otherwise("unpaid")


def build_lead_milestones(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per marketing lead with its first milestone dates, deal and tour counts, and furthest stage.

    Visits, deals and tours are each pre-aggregated to one row per join key to avoid fan-out on highly active contacts.
    """
    is_won = F.col("pipeline_stage") == CLOSED_WON
    deals = (
        tables["deals"]
        .groupBy("contact_id")
        .agg(
            F.count_distinct("deal_id").alias("deal_count"),
            F.min("create_date").alias("first_deal_date"),
            F.min(F.when(is_won, F.col("close_date"))).alias("first_won_date"),
            F.bool_or(is_won).alias("has_won"),
        )
    )
    tours = (
        filter_tours(build_bookings(tables, rules))
        .groupBy("contact_id")
        .agg(
            F.count("*").alias("tour_count"),
            F.to_date(F.min("tour_time")).alias("first_tour_date"),
        )
    )
    furthest_stage = (
        F.when(F.col("has_won"), WON)
        .when(F.col("tour_count") > 0, TOUR_SCHEDULED)
        .when(F.col("deal_count") > 0, OPPORTUNITIES)
        .otherwise(LEADS)
    )
    return (
        lookup(
            filter_marketing_sourced(tables["contacts"]),
            get_first_visits(filter_linkable_visits(tables["visits"])),
            "anonymous_id",
        )
        .join(deals, "contact_id", "left")
        .join(tours, "contact_id", "left")
        .select(
            "contact_id",
            F.col("cohort_date").alias("first_visit_date"),
            F.col("create_date").alias("lead_date"),
            "first_deal_date",
            "first_tour_date",
            "first_won_date",
            zero_if_null("deal_count").alias("deal_count"),
            zero_if_null("tour_count").alias("tour_count"),
            furthest_stage.alias("furthest_stage"),
        )
    )


def get_last_tour_before_close(
    tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each won marketing deal with its contact's tour count and latest tour as of the close date.

    Joining deals to tours would be quadratic for an agent with many of both. Instead, tours and close dates are unioned
    into one daily timeline per contact, and each deal is joined to the running aggregates on its close date.
    """
    join_keys = ["contact_id", "close_date"]
    won_deals = filter_closed_won(filter_marketing_sourced(tables["deals"])).select(
        "deal_id", *join_keys
    )
    tours = filter_tours(
        build_contact_bookings(tables, tables["contacts"].select("contact_id"), rules)
    )
    tour_days = tours.select(
        "contact_id", F.to_date("tour_time").alias("close_date"), "tour_time"
    )
    running_window = Window.partitionBy("contact_id").orderBy("close_date")
    timeline = (
        filter_not_null(
            union_all([tour_days, won_deals.select(*join_keys)], pad=True), *join_keys
        )
        .groupBy(*join_keys)
        .agg(F.count("tour_time").alias("tours"), F.max("tour_time").alias("latest"))
        .select(
            *join_keys,
            F.sum("tours").over(running_window).alias("tours"),
            F.max("latest").over(running_window).alias("last_tour_time"),
        )
    )
    return lookup(won_deals.distinct(), timeline, join_keys).select(
        "deal_id",
        *join_keys,
        zero_if_null("tours").alias("tours_before"),
        "last_tour_time",
        F.datediff("close_date", F.to_date("last_tour_time")).alias("days_to_close"),
    )


def with_days_to_win(leads: DataFrame, deals: DataFrame) -> DataFrame:
    """Add `days_to_win`: days from a contact's creation to its first win on or after that date, or null if none."""
    win_dates = (
        filter_not_null(filter_closed_won(deals), "contact_id", "close_date")
        .select("contact_id", "close_date")
        .distinct()
    )
    days = F.datediff("close_date", "create_date")
    return (
        leads.join(win_dates, "contact_id", "left")
        .groupBy(*leads.columns)
        .agg(F.min(F.when(days >= 0, days)).alias("days_to_win"))
    )


def estimate_win_curve(contacts: DataFrame, deals: DataFrame, as_of: date) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of paid and unpaid leads won by each age in days.

    Leads not won by `as_of` are right-censored at their age on that date, so recent leads do not bias the curve
    downward.
    """
    channel = classify_channel(F.col("digital_channel") == PAID_CHANNEL).alias(
        "channel"
    )
    leads = (
        filter_marketing_sourced(contacts)
        .where(F.col("create_date") <= as_of)
        .select("contact_id", "create_date", channel)
    )
    age = F.coalesce("days_to_win", F.datediff(F.lit(as_of), "create_date"))
    durations = (
        with_days_to_win(leads, deals.where(F.col("close_date") <= as_of))
        .groupBy("channel", age.alias("age_days"))
        .agg(F.count("*").alias("leads"), F.count("days_to_win").alias("wins"))
    )
    channel_window = Window.partitionBy("channel")
    at_risk = F.sum("leads").over(channel_window.orderBy(F.desc("age_days")))
    survival_probability = F.product(1 - F.col("wins") / F.col("at_risk")).over(
        channel_window.orderBy("age_days")
    )
    return (
        durations.select("channel", "age_days", at_risk.alias("at_risk"), "wins")
        .where(F.col("wins") > 0)
        .withColumn("won_share", 1 - survival_probability)
    )


def find_buying_groups(tables: Tables) -> DataFrame:
    """Group contacts into connected components by shared emails and meetings, labeled by their smallest contact id."""
    contacts = tables["contacts"]
    contact_ids = contacts.select("contact_id")
    emails = contacts.select(
        "contact_id", normalize_text(F.col("email")).alias("email")
    ).where(F.col("email") != "")
    meeting_ids = tables["meetings"].select("engagement_id").distinct()
    attendees = lookup(
        tables["meeting_contacts"], meeting_ids, "engagement_id", "left_semi"
    )
    attendees = lookup(attendees, contact_ids, "contact_id", "left_semi")
    edges = union_all(
        [
            build_star_edges(emails, "contact_id", "email"),
            build_star_edges(attendees, "contact_id", "engagement_id"),
        ]
    )

    members = connected_components(edges)
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    contact_groups = lookup(members, groups, "component", "inner").withColumnRenamed(
        "node", "contact_id"
    )
    return contact_ids.join(contact_groups, "contact_id", "left").selectExpr(
        "contact_id",
        "coalesce(group_id, contact_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )
