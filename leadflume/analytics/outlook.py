"""Forecasts for recent cohorts and open deals, based on historical outcomes."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflume.analytics.cohorts import compute_cohort_maturation
from leadflume.functions.allocation import contract_value
from leadflume.functions.numbers import zero_if_null, ratio, total
from leadflume.functions.text import find_first_match
from leadflume.operators.filters import filter_marketing_sourced, filter_not_null
from leadflume.operators.joins import lookup
from leadflume.operators.spans import Span, sum_active_spans
from leadflume.rules import CLOSED_LOST, CLOSED_WON, DEFAULT_RULES, UNSPECIFIED, Rules

# Ages are encoded as day offsets from this epoch so that `sum_active_spans` can treat them as dates.
AGE_ZERO = date(2000, 1, 1)


def project_cohorts(facts: DataFrame, spend_facts: DataFrame, today: date) -> DataFrame:
    """Return each monthly cohort's outcomes to date and their projection to the oldest cohort's age.

    Uses the chain-ladder method, with growth factors from older cohorts over the months completed before `today`. All
    windows run over totals per cohort, measure and age, so their size is bounded by the date range.
    """
    age = F.col("age_months")
    cumulative = F.col("cumulative")
    cohort_window = Window.partitionBy("measure", "cohort_month").orderBy(age)
    age_window = Window.partitionBy("measure", age)
    triangle = (
        compute_cohort_maturation(facts, today)
        .where(F.add_months("cohort_month", age) < today.replace(day=1))
        .repartition("measure")
        .withColumns(
            {
                "before": F.lag(cumulative).over(cohort_window),
                "is_latest": F.lead(age).over(cohort_window).isNull(),
            }
        )
    )
    current_total = F.sum(cumulative).over(age_window)
    previous_total = F.sum("before").over(age_window)
    is_oldest_cohort = F.col("cohort_month") == F.min("cohort_month").over(age_window)
    growth = F.when(
        is_oldest_cohort & (current_total > 0) & (previous_total > 0),
        ratio(current_total, previous_total),
    )
    later_ages_window = (
        Window.partitionBy("measure")
        .orderBy(age.desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    projected = cumulative * F.coalesce(
        F.product("growth").over(later_ages_window), F.lit(1.0)
    )
    latest = (
        triangle.withColumn("growth", growth)
        .withColumn("projected", projected)
        .where("is_latest")
    )

    costs = spend_facts.groupBy("cohort_month").agg(total("value").alias("cost"))
    cost = F.col("cost")
    return latest.join(costs, "cohort_month", "left").select(
        "cohort_month",
        "measure",
        age,
        cumulative.alias("observed"),
        "projected",
        zero_if_null(cost).alias("marketing_spend"),
        F.when(cost > 0, ratio(F.col("projected"), cost)).alias("projected_per_dollar"),
    )


def forecast_open_deals(
    deals: DataFrame, as_of: date, horizon_days: int = 90, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each marketing deal open on `as_of` with its probability of being won within `horizon_days`.

    A deal's peers are deals in its product group that were open at the same age and have a fully observed horizon. Each
    deal is a peer over one contiguous age range, so peers are counted with a running total instead of a self-join.
    """
    stage = F.col("pipeline_stage")
    create_date = F.col("create_date")
    close_date = F.col("close_date")
    is_closed = F.coalesce(stage.isin(CLOSED_WON, CLOSED_LOST), F.lit(False))
    product_group = F.coalesce(
        find_first_match(F.col("product"), rules.revenue_precedence), F.lit(UNSPECIFIED)
    )
    marketing_deals = filter_not_null(
        filter_marketing_sourced(deals), "create_date"
    ).withColumn("product_group", product_group)

    epoch = F.lit(AGE_ZERO)
    closing_age = F.when(
        is_closed, epoch + zero_if_null(F.datediff(close_date, create_date))
    )
    span_end = F.least(
        closing_age,
        epoch + F.datediff(F.lit(as_of - timedelta(horizon_days)), create_date) + 1,
    )
    win_span_start = F.when(
        stage == CLOSED_WON, F.greatest(closing_age - horizon_days, epoch)
    )
    spans = [
        Span(epoch, span_end, {"peers": F.lit(1)}),
        Span(win_span_start, span_end, {"peer_wins": F.lit(1)}),
    ]
    peer_counts = sum_active_spans(
        marketing_deals, ["product_group"], spans
    ).withColumn("age_days", F.datediff("day", epoch))

    open_deals = marketing_deals.where(
        (create_date <= as_of) & (~is_closed | (close_date > as_of))
    )
    deals_with_age = open_deals.withColumn(
        "age_days", F.datediff(F.lit(as_of), create_date)
    )
    win_probability = ratio(F.col("peer_wins"), F.col("peers"))
    amount = contract_value(
        F.col("monthly_amount"), F.col("lease_term"), F.col("product"), rules
    )
    return lookup(deals_with_age, peer_counts, ["product_group", "age_days"]).select(
        "deal_id",
        "product_group",
        "age_days",
        zero_if_null("peers").alias("peers"),
        zero_if_null("peer_wins").alias("peer_wins"),
        win_probability.alias("win_chance"),
        amount.alias("amount"),
        (amount * win_probability).alias("expected_revenue"),
    )
