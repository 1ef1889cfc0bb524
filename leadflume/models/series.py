"""Per-group weekly time series and small regressions. All groups are fitted at once using built-in aggregates."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflume.functions.numbers import total
from leadflume.operators.spans import Span, sum_active_spans

WEEK = timedelta(weeks=1)

# Two regressors are treated as collinear if one leaves less than this fraction of the other's variance unexplained.
COLLINEARITY_TOLERANCE = 1e-12


def last_full_week(today: date) -> date:
    """Return the Monday of the last week that ended before `today`."""
    return today - timedelta(days=today.weekday()) - WEEK


def build_weekly_series(
    facts: DataFrame,
    group_cols: Sequence[str],
    metrics: Mapping[str, Column],
    *,
    having: Column,
    first: date | None,
    last: date,
) -> DataFrame:
    """Sum `metrics` per `week` for each group with a fact matching `having`, filling missing weeks with 0.

    If `first` is None, each group starts at the week of its earliest matching fact.
    """
    weekly = facts.groupBy(*group_cols, "funnel_week").agg(
        F.bool_or(having).alias("qualifies"),
        *(total(value).alias(name) for name, value in metrics.items()),
    )
    week = F.col("funnel_week")
    start = week if first is None else F.lit(first)
    week_span = Span(
        F.when(week.between(start, last), week),
        week + 7,
        {name: F.col(name) for name in metrics},
    )
    series_span = Span(
        F.when(F.col("qualifies"), start), F.lit(last + WEEK), {"qualified": F.lit(1)}
    )
    series = sum_active_spans(weekly, group_cols, [week_span, series_span], "7 days")
    return series.where(F.col("qualified") > 0).select(
        *group_cols, F.col("day").alias("week"), *metrics
    )


def fit_grouped_ols(
    df: DataFrame, group_cols: Sequence[str], y: str, regressors: Mapping[str, str]
) -> DataFrame:
    """Fit per-group OLS of `y` on an intercept and two `regressors`, given as a mapping of slope name to input column.

    The result has `intercept`, both slopes and `r_squared`. All are null if the fit is not unique, and `r_squared` is
    also null if `y` is constant.
    """
    (first_slope, u), (second_slope, v) = regressors.items()

    def covariance(left: str, right: str) -> Column:
        both_vary = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
        return F.when(both_vary, F.covar_pop(left, right)).otherwise(0.0)

    pairs = {
        "uu": (u, u),
        "vv": (v, v),
        "yy": (y, y),
        "uv": (u, v),
        "uy": (u, y),
        "vy": (v, y),
    }
    moments = df.groupBy(*group_cols).agg(
        *(covariance(*pair).alias(name) for name, pair in pairs.items()),
        *(
            F.avg(F.col(column).cast("double")).alias(f"mean_{name}")
            for name, column in zip("uvy", (u, v, y))
        ),
    )
    return (
        moments.selectExpr(
            "*",
            f"IF(uu * vv - uv * uv > {COLLINEARITY_TOLERANCE} * uu * vv, uu * vv - uv * uv, NULL) AS det",
        )
        .selectExpr(
            "*", "(uy * vv - vy * uv) / det AS bu", "(vy * uu - uy * uv) / det AS bv"
        )
        .selectExpr(
            *group_cols,
            "mean_y - bu * mean_u - bv * mean_v AS intercept",
            f"bu AS {first_slope}",
            f"bv AS {second_slope}",
            "try_divide(bu * uy + bv * vy, yy) AS r_squared",
        )
    )
