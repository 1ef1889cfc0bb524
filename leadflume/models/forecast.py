"""Forecast weekly web traffic per city.

The model is an exponentially weighted least-squares trend: recent weeks get more weight, and the slope is damped.
The half-life and trend weight are selected per city to minimize backtest error on its recent history.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflume.functions.numbers import AMOUNT_TYPE, zero_if_null
from leadflume.models.series import WEEK, build_weekly_series

HALF_LIVES_WEEKS = (4, 8, 16)
TREND_WEIGHTS = (0.0, 0.5)
NUM_BACKTESTS = 3


def forecast_traffic(
    facts: DataFrame, first_week: date, horizon_weeks: int = 8, spike_limit: float = 3.0
) -> DataFrame:
    """Return `forecast` and `actual` for `horizon_weeks` from `first_week` (a Monday), trained on all earlier facts.

    Weekly training values are capped at `spike_limit` times the city's upper quartile, so that bot traffic spikes are
    not extrapolated. Pass `math.inf` to disable the cap.
    """
    if first_week.weekday() != 0:
        raise ValueError(f"weeks start on Monday, which {first_week} is not")
    series = build_weekly_series(
        facts,
        ["city"],
        {"actual": F.col("value")},
        having=F.col("funnel_week") < first_week,
        first=None,
        last=first_week + (horizon_weeks - 1) * WEEK,
    ).withColumn("t", F.datediff("week", F.lit(first_week)) / 7)

    t = F.col("t")
    actual = F.col("actual").cast("double")
    origin = F.col("origin")
    city_window = Window.partitionBy("city")
    upper_quartile = F.percentile(F.when((t < 0) & (actual > 0), actual), 0.75).over(
        city_window
    )
    has_launched = F.max(actual).over(city_window.orderBy(t)) > 0
    candidates = (
        series.withColumn(
            "y",
            F.when(
                (t < 0) & has_launched, F.least(actual, upper_quartile * spike_limit)
            ),
        )
        .withColumn("half_life", F.explode(F.lit(list(HALF_LIVES_WEEKS))))
        .withColumn("trend_share", F.explode(F.lit(list(TREND_WEIGHTS))))
        .withColumn(
            "origin",
            F.explode(
                F.lit([-horizon_weeks * fold for fold in range(NUM_BACKTESTS + 1)])
            ),
        )
        .withColumn("forecast", _linear_trend_forecast())
        .where((t >= origin) & (t < origin + horizon_weeks))
    )
    backtest_error = F.sum(F.abs(F.col("forecast") - F.col("y"))).over(
        Window.partitionBy("city", "half_life", "trend_share")
    )
    return (
        candidates.withColumn("miss", backtest_error)
        .where(origin == 0)
        .withColumn(
            "place",
            F.rank().over(
                city_window.orderBy("miss", F.desc("half_life"), "trend_share")
            ),
        )
        .where("place = 1")
        .select(
            "city",
            F.col("week").alias("week_start"),
            F.col("actual").cast(AMOUNT_TYPE),
            "forecast",
        )
    )


def _linear_trend_forecast() -> Column:
    """Predict each row's week from a linear trend fitted to the weeks before its forecast origin."""
    t = F.col("t")
    y = F.col("y")
    fit_window = Window.partitionBy("city", "half_life", "trend_share", "origin")
    weight = F.when(
        (t < F.col("origin")) & y.isNotNull(), F.pow(2.0, t / F.col("half_life"))
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value).over(fit_window) / F.sum(weight).over(fit_window)

    # Adding 1 to the variance regularizes the slope toward 0 for very short histories.
    slope = (weighted_mean(t * y) - weighted_mean(t) * weighted_mean(y)) / (
        weighted_mean(t * t) - weighted_mean(t) * weighted_mean(t) + 1
    )
    return F.greatest(
        zero_if_null(
            weighted_mean(y) + F.col("trend_share") * slope * (t - weighted_mean(t))
        ),
        F.lit(0.0),
    )
