"""Attribution of leads and bookings to traffic channels, pages and campaigns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflume.analytics.journeys import classify_channel, filter_linkable_visits
from leadflume.analytics.visitors import aggregate_visitor_days
from leadflume.facts.sessions import with_booking_flag
from leadflume.facts.spend import total_daily_cost
from leadflume.functions.calendar import period_start
from leadflume.functions.numbers import ratio, total
from leadflume.functions.text import strip_query_string, normalize_text
from leadflume.operators.filters import filter_marketing_sourced, filter_not_null
from leadflume.operators.joins import lookup
from leadflume.operators.markov import goal_probabilities
from leadflume.operators.paths import build_paths
from leadflume.operators.reshape import union_all
from leadflume.rules import BOOKING_PAGE

UNTRACKED = "untracked"
NEGLIGIBLE_EFFECT = 1e-9

# Sentinel states for the start and end of a visitor's path. Channel names are lowercased, so they cannot collide.
START, SUCCESS = "START", "SUCCESS"


def attribute_leads_by_touch(contacts: DataFrame, visits: DataFrame) -> DataFrame:
    """Attribute monthly leads to paid, unpaid or untracked traffic using first-touch, last-touch and linear models.

    A touch is a day on which the lead's cookie was seen, up to the lead's creation. Touches and leads are unioned into
    one daily timeline per cookie, so window size is bounded by the date range even when many leads share a cookie.
    """
    keys = ["anonymous_id", "dau_date"]
    leads = filter_not_null(
        filter_marketing_sourced(contacts), "create_date"
    ).withColumnRenamed("create_date", "dau_date")
    lead_visits = lookup(
        filter_linkable_visits(visits),
        leads.select("anonymous_id").distinct(),
        "anonymous_id",
        "left_semi",
    )
    touches = aggregate_visitor_days(lead_visits).select(
        *keys, classify_channel(F.col("paid")).alias("touch")
    )
    timeline = union_all(
        [leads.groupBy(*keys).agg(F.count("*").alias("leads")), touches], pad=True
    )

    running_window = Window.partitionBy("anonymous_id").orderBy("dau_date")
    touch_history = timeline.select(
        period_start(F.col("dau_date"), "month").alias("lead_month"),
        "leads",
        F.coalesce(
            F.first("touch", ignorenulls=True).over(running_window), F.lit(UNTRACKED)
        ).alias("first"),
        F.coalesce(
            F.last("touch", ignorenulls=True).over(running_window), F.lit(UNTRACKED)
        ).alias("last"),
        F.avg((F.col("touch") == "paid").cast("int"))
        .over(running_window)
        .alias("paid_share"),
    ).where(F.col("leads").isNotNull())

    paid_share = F.col("paid_share")
    lead_count = F.col("leads")
    channel = F.col("channel")
    shares = F.create_map(
        F.lit("paid"),
        paid_share,
        F.lit("unpaid"),
        1 - paid_share,
        F.lit(UNTRACKED),
        F.when(paid_share.isNull(), 1.0),
    )
    return (
        touch_history.select("*", F.explode(shares).alias("channel", "share"))
        .where(F.col("share") > 0)
        .groupBy("lead_month", "channel")
        .agg(
            F.sum(F.when(F.col("first") == channel, lead_count).otherwise(0)).alias(
                "first_touch"
            ),
            F.sum(F.when(F.col("last") == channel, lead_count).otherwise(0)).alias(
                "last_touch"
            ),
            F.sum(F.col("share") * lead_count).alias("equal_share"),
        )
    )


def rank_top_campaigns(
    spend: DataFrame, sessions: DataFrame, hits: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` paid campaigns per quarter by bookings, breaking ties by lower cost."""

    def with_campaign_keys(df: DataFrame, date_column: str) -> DataFrame:
        quarter = period_start(F.to_date(date_column), "quarter")
        valid_rows = filter_not_null(df, "campaign", date_column)
        return valid_rows.withColumns(
            {"quarter_start": quarter, "campaign": normalize_text(F.col("campaign"))}
        )

    join_keys = ["quarter_start", "campaign"]
    costs = (
        with_campaign_keys(spend, "campaign_date")
        .groupBy(*join_keys)
        .agg(total(total_daily_cost()).alias("cost"))
    )
    session_stats = (
        with_booking_flag(
            with_campaign_keys(sessions, "visit_start_time")
            .select(*join_keys, "visit_id")
            .distinct(),
            hits,
        )
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("session_count"), F.count_if("booked").alias("bookings")
        )
    )
    rank_window = Window.partitionBy("quarter_start").orderBy(
        F.desc("bookings"), "cost", "campaign"
    )
    return (
        costs.join(session_stats, join_keys)
        .where("cost > 0 AND bookings > 0")
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select(
            "quarter_start", "place", "campaign", "cost", "session_count", "bookings"
        )
        .withColumn("cost_per_booking", ratio(F.col("cost"), F.col("bookings")))
    )


def compute_page_values(hits: DataFrame) -> DataFrame:
    """Return each page's view count up to a booking and its Markov chain probability of leading to one."""
    page = strip_query_string(F.col("page_path"))
    views = (
        filter_not_null(hits, "page_path")
        .select("visit_id", "hit_number", page.alias("state"))
        .distinct()
    )
    steps = views.withColumn("is_goal", F.col("state") == BOOKING_PAGE)
    transitions = build_paths(steps, "visit_id", ["hit_number"])
    return goal_probabilities(transitions, BOOKING_PAGE).toDF(
        "page", "page_views", "booking_chance"
    )


def compute_removal_effects(sessions: DataFrame, hits: DataFrame) -> DataFrame:
    """Compute each traffic medium's removal effect: the share of bookings lost if visitors dropped off there.

    This equals the probability that a converting path includes the medium, so the Markov chain is solved only once for
    all media. `credit_share` normalizes the effects to sum to 1.
    """
    order_columns = ["visit_start_time", "visit_id"]
    channel = F.coalesce(normalize_text(F.col("medium")), F.lit("(none)")).alias(
        "state"
    )
    unique_sessions = (
        filter_not_null(sessions, "visitor_id", *order_columns)
        .select("visitor_id", *order_columns, channel)
        .distinct()
    )
    steps = with_booking_flag(unique_sessions, hits).withColumnRenamed(
        "booked", "is_goal"
    )

    state = F.col("state")
    transitions = F.array(
        F.struct(
            F.when(F.col("is_first"), START).alias("state"), state.alias("next_state")
        ),
        F.struct(
            state,
            F.when(F.col("is_goal"), SUCCESS)
            .otherwise(F.col("next_state"))
            .alias("next_state"),
        ),
        F.struct(
            F.when(F.col("is_goal"), SUCCESS).alias("state"),
            F.lit(None).alias("next_state"),
        ),
    )
    paths = build_paths(steps, "visitor_id", order_columns)
    probabilities = goal_probabilities(
        filter_not_null(paths.select(F.inline(transitions)), "state"), SUCCESS, START
    )

    effect = ratio(
        F.col("via"), probabilities.where(state == START).select("chance").scalar()
    )
    effects = probabilities.where(~state.isin(START, SUCCESS)).select(
        state.alias("channel"),
        F.col("moves").alias("touches"),
        F.when(effect < NEGLIGIBLE_EFFECT, 0.0)
        .otherwise(effect)
        .alias("removal_effect"),
    )
    total_effect = effects.agg(F.sum("removal_effect")).scalar()
    return effects.withColumn(
        "credit_share", ratio(F.col("removal_effect"), total_effect)
    )
