"""Models that predict a lead's win probability and product interest from features available at creation."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflume.analytics.journeys import with_days_to_win
from leadflume.functions.text import strip_brand, normalize_text
from leadflume.models.traits import (
    class_probability,
    fit_hashed_feature_model,
    build_categorical_features,
)
from leadflume.operators.filters import filter_marketing_sourced, filter_not_null
from leadflume.operators.reshape import position_in
from leadflume.rules import DEFAULT_RULES, PRODUCTS, Rules, column_name

WIN_HORIZON_DAYS = 90
WIN_FEATURES = (
    "acquisition_source",
    "analytics_source",
    "digital_channel",
    "product",
    "location",
    "location_interest",
)
PRODUCT_FEATURES = (
    "service_interest",
    "location_interest",
    "acquisition_source",
    "analytics_source",
)

# An L2 penalty of 4 encodes the prior that a single feature rarely shifts the log-odds by more than 1.
L2_PENALTY = 4.0


def created_before(cutoff_date: date) -> Column:
    """Return whether a contact or deal was created before `cutoff_date`. Null dates match neither this nor its negation."""
    return F.col("create_date") < cutoff_date


def label_lead_outcomes(contacts: DataFrame, deals: DataFrame) -> DataFrame:
    """Return marketing leads with their feature columns and a `won` label, true if a deal was won within the horizon."""
    leads = filter_marketing_sourced(contacts).select(
        "contact_id", "create_date", *WIN_FEATURES
    )
    is_won = F.coalesce(F.col("days_to_win") <= WIN_HORIZON_DAYS, F.lit(False))
    return with_days_to_win(leads, deals).withColumn("won", is_won)


def fit_win_model(labeled_leads: DataFrame) -> PipelineModel:
    """Fit a logistic regression of `won` (from `label_lead_outcomes`) on lead source and interest features."""
    training_df = labeled_leads.select(
        _lead_features(WIN_FEATURES), F.col("won").cast("int").alias("label")
    )
    return fit_hashed_feature_model(
        training_df, LogisticRegression(), L2_PENALTY, prior_labels=[0, 1]
    )


def with_win_score(leads: DataFrame, model: PipelineModel) -> DataFrame:
    """Add `score`, the predicted probability of winning the lead."""
    predictions = model.transform(leads.select("*", _lead_features(WIN_FEATURES)))
    return predictions.select(*leads.columns, class_probability(1).alias("score"))


def label_lead_products(contacts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return marketing leads with a `stated_product` label, which is null unless the lead lists exactly one product."""
    product = strip_brand(F.col("product"), rules.brand_prefix)
    return filter_marketing_sourced(contacts).withColumn(
        "stated_product", F.when(product.isin(*PRODUCTS), product)
    )


def fit_product_model(leads: DataFrame) -> PipelineModel:
    """Fit a multinomial regression of `stated_product` (from `label_lead_products`) on form answers and lead source."""
    label = position_in(F.col("stated_product"), PRODUCTS) - 1
    training_df = filter_not_null(leads, "stated_product").select(
        _lead_features(PRODUCT_FEATURES), label.alias("label")
    )
    return fit_hashed_feature_model(
        training_df,
        LogisticRegression(family="multinomial"),
        L2_PENALTY,
        range(len(PRODUCTS)),
    )


def with_product_weights(leads: DataFrame, model: PipelineModel) -> DataFrame:
    """Add each product's predicted probability as `<product>_weight`, a per-lead alternative to the fixed split."""
    weights = [
        class_probability(index).alias(f"{column_name(product)}_weight")
        for index, product in enumerate(PRODUCTS)
    ]
    return model.transform(leads.select("*", _lead_features(PRODUCT_FEATURES))).select(
        *leads.columns, *weights
    )


def _lead_features(columns: tuple[str, ...]) -> Column:
    return build_categorical_features(
        {name: normalize_text(F.col(name)) for name in columns}
    )
