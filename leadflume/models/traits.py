"""MLlib pipelines for regularised linear models over hashed categorical features."""

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflume.operators.reshape import union_all
from leadflume.sources.scratch import materialize
from leadflume.sources.store import Store

# This many hash buckets per distinct feature keeps the collision rate below 1%.
BUCKETS_PER_FEATURE = 128
TOLERANCE = 1e-4


def build_categorical_features(columns: Mapping[str, Column]) -> Column:
    """Build the `traits` array column, with one "name=value" token per column, or just "name" if the value is null."""
    return F.array(
        *(F.concat_ws("=", F.lit(name), value) for name, value in columns.items())
    ).alias("traits")


def fit_hashed_feature_model(
    training_df: DataFrame,
    estimator: LogisticRegression | LinearRegression,
    l2_penalty: float,
    prior_labels: Sequence[float],
    max_buckets: int = 2**20,
) -> PipelineModel:
    """Fit `estimator` on the `traits` and `label` columns of `training_df`. Rare features are not dropped.

    Features are hashed into at most `max_buckets` buckets, which bounds the model size even for free text.

    `l2_penalty` is relative to the total loss, so its influence decreases as the training set grows. One placeholder row
    is added for each of `prior_labels`, so a model can be fitted even if a class is missing or the input is empty.
    """
    prior_df = training_df.sparkSession.range(0, 1, 1, 1).select(
        F.array(F.lit("prior")).alias("traits"),
        F.explode(F.lit(list(prior_labels))).alias("label"),
    )
    training_df = materialize(
        union_all([training_df, prior_df]).withColumn(
            "label", F.col("label").cast("double")
        )
    )
    (num_features,) = (
        training_df.select(F.explode("traits").alias("trait"))
        .agg(F.approx_count_distinct("trait"))
        .first()
    )
    num_buckets = min(num_features * BUCKETS_PER_FEATURE, max_buckets)
    encoder = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=num_buckets, binary=True
    )

    # Collapse duplicate rows into one weighted row, so solver cost scales with distinct rows rather than input size.
    weighted_df = materialize(
        encoder.transform(training_df).groupBy("features", "label").count()
    )
    estimator.setParams(
        weightCol="count",
        regParam=l2_penalty / training_df.count(),
        standardization=False,
        tol=TOLERANCE,
    )
    return PipelineModel([encoder, estimator.fit(weighted_df)])


def class_probability(class_index: int) -> Column:
    """Return a classifier's predicted probability for the given class."""
    return vector_to_array(F.col("probability"))[class_index]


def publish_model(spark: SparkSession, model: PipelineModel, model_dir: str) -> None:
    """Save a model to `model_dir` and publish it as the current version."""
    draft = Store(spark, model_dir).draft()
    model.save(f"{draft.folder}/model")
    draft.publish()


def load_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the latest published model from `model_dir`."""
    return PipelineModel.load(f"{Store(spark, model_dir).current().folder}/model")
