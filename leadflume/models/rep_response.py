"""Model of contact conversion probability as a function of sales rep response time."""

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflume.reports.sales_reps import (
    CONTACT_HOURS,
    has_valid_response_time,
    is_converted,
)
from leadflume.sources.scratch import materialize

REPORTED_HOURS = (1, 24)


def fit_response_curve(summary: DataFrame) -> DataFrame:
    """Fit an unregularised logistic regression of conversion on log(1 + hours) and return exactly one row.

    The row holds the sample size, conversion count, slope, and fitted probabilities at 1 and 24 hours. A finite fit exists
    only if the response times of converted and unconverted contacts overlap; otherwise the last three values are null.
    """
    training_df = materialize(
        summary.where(has_valid_response_time()).select(
            F.log1p(CONTACT_HOURS).alias("delay"),
            is_converted().cast("double").alias("label"),
        )
    )
    converted_delay, unconverted_delay = (
        F.when(F.col("label") == label, F.col("delay")) for label in (1, 0)
    )
    has_overlap = (F.min(converted_delay) < F.max(unconverted_delay)) & (
        F.min(unconverted_delay) < F.max(converted_delay)
    )
    num_rows, num_converted, can_fit = training_df.agg(
        F.count("*"), F.count(converted_delay), has_overlap
    ).first()

    intercept = slope = F.lit(None).cast("double")
    if can_fit:
        estimator = GeneralizedLinearRegression(
            family="binomial", tol=1e-9, maxIter=100
        )
        model = estimator.fit(
            VectorAssembler(inputCols=["delay"], outputCol="features").transform(
                training_df
            )
        )
        intercept, slope = F.lit(model.intercept), F.lit(float(model.coefficients[0]))
    return summary.sparkSession.range(0, 1, 1, 1).select(
        F.lit(num_rows).cast("bigint").alias("n"),
        F.lit(num_converted).cast("bigint").alias("converters"),
        slope.alias("slope"),
        *(
            (1 / (1 + F.exp(-intercept - slope * math.log1p(h)))).alias(f"chance_{h}h")
            for h in REPORTED_HOURS
        ),
    )
