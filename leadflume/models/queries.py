"""Entry points that run each model on a directory of extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leadflume.facts.table import build_facts, build_facts_for_totals
from leadflume.models import (
    forecast,
    leads,
    lease_terms,
    product_split,
    rep_response,
    segments,
    spend_response,
)
from leadflume.models.intervals import bootstrap_kpi_intervals
from leadflume.models.series import WEEK, last_full_week
from leadflume.models.spend_placement import allocate_unplaced_spend
from leadflume.models.traits import load_model, publish_model
from leadflume.presets import FIRST_FULL_WEEK, PAST_YEAR, TODAY, TRAINING_END
from leadflume.rules import DEFAULT_RULES, LEADS, REVENUE, SPEND, TRAFFIC, Rules
from leadflume.selection import Selection
from leadflume.sources.extracts import Extracts, read_extract
from leadflume.sources.scratch import new_scratch_path


def lead_win_score(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    training_end: date = TRAINING_END,
) -> DataFrame:
    """Train and publish a 90-day win model on leads created before `training_end`, then score the later leads."""
    tables = Extracts(spark, input_dir)
    labeled = leads.label_lead_outcomes(tables["contacts"], tables["deals"])
    is_training = leads.created_before(training_end)
    model_dir = output_dir or new_scratch_path(spark, "win-model")
    publish_model(spark, leads.fit_win_model(labeled.where(is_training)), model_dir)
    predictions = leads.with_win_score(
        labeled.where(~is_training), load_model(spark, model_dir)
    )
    return predictions.select("contact_id", "won", "score")


def lead_product_model(
    spark: SparkSession, input_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Train on the form answers and source of leads before `training_end`, then predict each later lead's product split."""
    labeled = leads.label_lead_products(read_extract(spark, input_dir, "contacts"))
    is_training = leads.created_before(training_end)
    predictions = leads.with_product_weights(
        labeled.where(~is_training), leads.fit_product_model(labeled.where(is_training))
    )
    return predictions.select(
        "contact_id", "stated_product", "team_weight", "share_weight", "meet_weight"
    )


def lease_term_model(
    spark: SparkSession, input_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Train on deals created before `training_end`, then return predicted and default lease terms for later deals."""
    deals = read_extract(spark, input_dir, "deals")
    is_training = leads.created_before(training_end)
    model = lease_terms.fit_term_model(deals.where(is_training))
    predictions = lease_terms.with_predicted_term(deals.where(~is_training), model)
    return predictions.select("deal_id", "lease_term", "default_term", "predicted_term")


def product_split_estimate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each city's product split from its leads' stated products, as an alternative to the fixed split."""
    tables = Extracts(spark, input_dir)
    return product_split.estimate_product_split(tables["contacts"], tables["geo"])


def isr_response_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Model a contact's conversion probability as a function of the hours until a rep's first engagement."""
    return rep_response.fit_response_curve(
        read_extract(spark, input_dir, "isr_summary")
    )


def spend_response_model(
    spark: SparkSession,
    input_dir: str,
    first_week: date = FIRST_FULL_WEEK,
    today: date = TODAY,
) -> DataFrame:
    """Estimate same-week and next-week paid leads per extra dollar of weekly spend, for each city with ad spend."""
    facts = build_facts(Extracts(spark, input_dir), [SPEND, LEADS])
    return spend_response.fit_lead_response(
        facts, first_week + WEEK, last_full_week(today)
    )


def marketing_mix_budget(
    spark: SparkSession,
    input_dir: str,
    first_week: date = FIRST_FULL_WEEK,
    today: date = TODAY,
    budget_change: float = 0.0,
    max_shift: float = 0.5,
) -> DataFrame:
    """Recommend next quarter's budget per city and product from fitted adstock and saturation curves."""
    facts = build_facts(Extracts(spark, input_dir), [SPEND, LEADS, REVENUE])
    curves = spend_response.fit_response_curves(
        facts, first_week, last_full_week(today)
    )
    return spend_response.recommend_budget(curves, budget_change, max_shift)


def weekly_traffic_forecast(
    spark: SparkSession, input_dir: str, today: date = TODAY, weeks: int = 8
) -> DataFrame:
    """Backtest each city's traffic forecast over the last `weeks` complete weeks, returning forecasts and actuals."""
    facts = build_facts_for_totals(
        Extracts(spark, input_dir), ["funnel_week"], [TRAFFIC]
    )
    return forecast.forecast_traffic(
        facts, last_full_week(today) - (weeks - 1) * WEEK, weeks
    )


def visitor_segments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each visitor to one of four segments by visit frequency, activity span and paid traffic share."""
    return segments.with_segments(
        segments.compute_visitor_behaviour(read_extract(spark, input_dir, "visits"))
    )


def kpi_confidence_intervals(
    spark: SparkSession,
    input_dir: str,
    selection: Selection = PAST_YEAR,
    level: float = 0.95,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute confidence intervals for conversion, unit-cost and return KPIs, to separate real differences from noise."""
    return bootstrap_kpi_intervals(
        Extracts(spark, input_dir), selection, level, rules=rules
    )


def unplaced_spend_allocation(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Allocate spend that has no city across cities, based on their paid traffic."""
    facts = build_facts_for_totals(
        Extracts(spark, input_dir),
        ["funnel_month", "true_paid"],
        [SPEND, TRAFFIC],
        rules,
    )
    return allocate_unplaced_spend(facts)
