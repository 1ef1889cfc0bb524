"""Lease term prediction for deals with a missing term."""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflume.functions.allocation import default_term
from leadflume.functions.numbers import zero_if_null
from leadflume.functions.text import contains_any_ignore_case, normalize_text
from leadflume.models.traits import fit_hashed_feature_model, build_categorical_features
from leadflume.operators.filters import filter_not_null
from leadflume.rules import DEFAULT_RULES, PRODUCTS, Rules

# A feature seen in about this many deals has its observed effect shrunk by half.
L2_PENALTY = 3.0


def fit_term_model(deals: DataFrame, rules: Rules = DEFAULT_RULES) -> PipelineModel:
    """Fit a ridge regression of the stated term minus the default, so predictions shrink towards the default."""
    residual = F.col("lease_term").cast("double") - _default_term_or_zero(rules)
    training_df = filter_not_null(deals, "lease_term").select(
        _deal_features(), residual.alias("label")
    )
    return fit_hashed_feature_model(
        training_df, LinearRegression(solver="l-bfgs"), L2_PENALTY, prior_labels=[0]
    )


def with_predicted_term(
    deals: DataFrame, model: PipelineModel, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add `default_term`, which is 0 for products without one, and the model's `predicted_term` in months."""
    baseline_term = _default_term_or_zero(rules)
    predicted_term = F.greatest(baseline_term + F.col("prediction"), F.lit(0.0))
    predictions = model.transform(deals.select("*", _deal_features()))
    return predictions.select(
        *deals.columns,
        baseline_term.alias("default_term"),
        predicted_term.alias("predicted_term")
    )


def _default_term_or_zero(rules: Rules) -> Column:
    return zero_if_null(default_term(F.col("product"), rules))


def _deal_features() -> Column:
    products = F.concat_ws(
        "+",
        *(
            F.when(contains_any_ignore_case(F.col("product"), product), product)
            for product in PRODUCTS
        )
    )
    size_bucket = F.floor(F.log2("monthly_amount")).cast("string")
    return build_categorical_features(
        {
            "products": products,
            "size": size_bucket,
            "products and size": F.concat_ws("/", products, size_bucket),
            "city": normalize_text(F.col("city")),
        }
    )
