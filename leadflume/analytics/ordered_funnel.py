"""Ordered funnel of visitors who complete each stage in sequence within a conversion window.

The dashboard's funnel divides independent totals, so a stage can be larger than the one before it. Here a visitor
counts toward a stage only if their own events match all earlier stages in order.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflume.facts.meetings import build_bookings, filter_tours
from leadflume.functions.calendar import period_start
from leadflume.functions.numbers import ratio
from leadflume.operators.filters import filter_closed_won, filter_marketing_sourced
from leadflume.operators.joins import lookup
from leadflume.operators.sequences import match_in_order
from leadflume.rules import DEFAULT_RULES, SHARED_COOKIE, Rules
from leadflume.selection import funnel_order
from leadflume.sources.extracts import Tables

STAGES = funnel_order()


def compute_furthest_stages(
    tables: Tables, as_of: date, max_days: int, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each visitor's first-visit `cohort_month` and the `stage_order` of the furthest stage reached.

    A sequence runs from any visit to a marketing contact with the same cookie, then to a deal, a tour and a win for
    that contact, each within `max_days` of the previous step. Events after `as_of` are excluded, as is the cookie
    shared by many browsers.
    """

    def select_events(
        df: DataFrame, date_column: Column | str, *keys: str
    ) -> DataFrame:
        return df.select(*keys, F.to_date(date_column).alias("day")).where(
            F.col("day") <= as_of
        )

    has_own_cookie = F.col("anonymous_id") != SHARED_COOKIE
    deals = filter_marketing_sourced(tables["deals"])
    visits = select_events(
        tables["visits"].where(has_own_cookie), "dau_date", "anonymous_id"
    )
    contacts = filter_marketing_sourced(tables["contacts"]).where(has_own_cookie)
    leads = select_events(contacts, "create_date", "anonymous_id", "contact_id")
    web_matches = match_in_order([visits, leads], "anonymous_id", max_days)

    sales_steps = [
        lookup(
            leads,
            web_matches.where("step = 1").drop("step"),
            ["anonymous_id", "day"],
            "left_semi",
        ),
        select_events(deals, "create_date", "contact_id"),
        select_events(
            filter_tours(build_bookings(tables, rules)), "tour_time", "contact_id"
        ),
        select_events(filter_closed_won(deals), "close_date", "contact_id"),
    ]
    sales_matches = match_in_order(sales_steps, "contact_id", max_days).join(
        leads.drop("day"), "contact_id"
    )
    furthest_stages = sales_matches.groupBy("anonymous_id").agg(
        (F.max("step") + 2).alias("stage_order")
    )

    first_month = period_start(F.min("day"), "month").alias("cohort_month")
    cohorts = web_matches.groupBy("anonymous_id").agg(first_month)
    return cohorts.join(furthest_stages, "anonymous_id", "left").fillna(
        1, "stage_order"
    )


def build_cohort_funnels(furthest_stages: DataFrame) -> DataFrame:
    """Aggregate `compute_furthest_stages` output to five rows per cohort: `visitors` and `conversion` per `stage`."""
    stage_counts = [
        F.count_if(F.col("stage_order") >= order) for order in range(1, len(STAGES) + 1)
    ]
    stages = [
        F.struct(F.lit(order), F.lit(stage), visitors, ratio(visitors, previous))
        for order, (stage, visitors, previous) in enumerate(
            zip(STAGES, stage_counts, [F.lit(None), *stage_counts]), 1
        )
    ]
    funnels = furthest_stages.groupBy("cohort_month").agg(
        F.array(*stages).alias("stages")
    )
    return funnels.select(
        "cohort_month",
        F.inline("stages").alias("stage_order", "stage", "visitors", "conversion"),
    )
