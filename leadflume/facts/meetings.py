"""Tours and introductory calls from the CRM's meeting tables.

A booking is keyed by contact, meeting type and booking time. Reschedules, duplicate rows and repeated form
submissions are all deduplicated into one booking.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflume.functions.text import map_first_match
from leadflume.operators.filters import filter_not_null
from leadflume.operators.joins import lookup
from leadflume.operators.reshape import conform_to_schema
from leadflume.rules import CALL, DEFAULT_RULES, TOUR, Rules
from leadflume.sources.extracts import Tables

BOOKING_KEY = ("contact_id", "meeting_type", "create_time")
EXTRACT_COLUMNS = (
    "contact_id",
    "email",
    "service_interest",
    "location_interest",
    "meeting_type",
    "analytics_source",
    "tour_time",
    "create_time",
)


def meeting_type(title: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return Tour or Call based on the phrase the booking form puts in the title, or null for other meetings."""
    return map_first_match(title, {rules.tour_phrase: TOUR, rules.call_phrase: CALL})


def filter_tours_and_calls(
    meetings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add `meeting_type` and keep only tours and calls."""
    return filter_not_null(
        meetings.withColumn("meeting_type", meeting_type(F.col("title"), rules)),
        "meeting_type",
    )


def aggregate_start_times(
    meetings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the latest (`tour_time`) and earliest (`earliest_time`) start time of each tour or call.

    Aggregating reschedules before any join avoids a fan-out of start times by attendees.
    """
    return (
        filter_tours_and_calls(meetings, rules)
        .groupBy("engagement_id", "meeting_type")
        .agg(
            F.max("start_time").alias("tour_time"),
            F.min("start_time").alias("earliest_time"),
        )
    )


def get_booking_times(engagements: DataFrame) -> DataFrame:
    """Return each engagement's booking time as (engagement_id, create_time)."""
    return engagements.selectExpr("id AS engagement_id", "created_at AS create_time")


def build_attendance(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per link between a contact and a tour or call, with its start times and booking time."""
    meetings = aggregate_start_times(tables["meetings"], rules).join(
        get_booking_times(tables["engagements"]), "engagement_id"
    )
    return lookup(tables["meeting_contacts"], meetings, "engagement_id", "inner")


def aggregate_bookings(attendance: DataFrame) -> DataFrame:
    """Aggregate rows with the `build_attendance` schema to one row per booking."""
    start_time_aggs = F.max("tour_time").alias("tour_time"), F.min(
        "earliest_time"
    ).alias("earliest_time")
    return attendance.groupBy(*BOOKING_KEY).agg(*start_time_aggs)


def build_bookings(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per booking with its latest (`tour_time`) and earliest start. May include deleted contacts."""
    return aggregate_bookings(build_attendance(tables, rules))


def build_contact_bookings(
    tables: Tables, contacts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Inner join bookings to `contacts`, keeping all contact columns."""
    return lookup(build_bookings(tables, rules), contacts, "contact_id", "inner")


def filter_tours(bookings: DataFrame) -> DataFrame:
    """Keep only tour bookings."""
    return bookings.where(F.col("meeting_type") == TOUR)


def build_meeting_extract(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return every tour and call with its contact's email, interests and first traffic source."""
    return conform_to_schema(
        build_contact_bookings(tables, tables["contacts"], rules), EXTRACT_COLUMNS
    )
