"""Ad spend response models and budget optimisation for the next quarter."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflume.functions.numbers import AMOUNT_TYPE, zero_if_null, ratio
from leadflume.models.series import WEEK, fit_grouped_ols, build_weekly_series
from leadflume.rules import LEADS, REVENUE, SPEND
from leadflume.sources.scratch import materialize

GROUP_KEYS = ["city", "product"]
CURVE_KEYS = [*GROUP_KEYS, "carry_over", "half_saturation"]
SLOPE_COLUMNS = {"gain": "effect", "drift": "time"}
QUARTER_WEEKS = 13

# Grid search values: the fraction of a week's effect that carries over to the next, and the weekly spend that yields
# half the maximum effect, as a multiple of mean spend.
CARRY_OVER_GRID = (0.0, 0.2, 0.4, 0.6, 0.8)
HALF_SATURATION_GRID = (0.5, 1.0, 2.0, 4.0, 8.0)

# Blocked cross-validation: consecutive weeks per block, and the number of folds the blocks rotate through.
HELD_OUT_WEEKS = 4
NUM_FOLDS = 4

# Number of increments in each budget's allowed range. Last quarter's spend is the midpoint.
BUDGET_STEPS = 100


def fit_lead_response(facts: DataFrame, first_week: date, last_week: date) -> DataFrame:
    """Fit OLS of paid leads on same-week and prior-week spend for each city with ad spend."""
    series = _build_paid_series(
        facts, ["city"], {"spend": SPEND, "leads": LEADS}, first_week - WEEK, last_week
    )
    lagged = series.withColumn(
        "prior_spend", F.lag("spend").over(Window.partitionBy("city").orderBy("week"))
    )
    regressors = {"same_week_effect": "spend", "prior_week_effect": "prior_spend"}
    return fit_grouped_ols(
        lagged.where(F.col("week") >= first_week), ["city"], "leads", regressors
    )


def fit_response_curves(
    facts: DataFrame, first_week: date, last_week: date, min_skill: float = 0.05
) -> DataFrame:
    """Fit an adstock and saturation curve to paid leads per city and product with ad spend, chosen by cross-validation.

    Adstock decays geometrically, and an adstock of x yields `max_weekly_leads` * x / (x + `half_saturation`) leads on top
    of a linear trend. `held_out_skill` is the relative reduction in held-out squared error over a trend-only baseline.
    Below `min_skill`, spend is assumed to have no effect. Revenue is too sparse and noisy to model directly, so leads
    are valued at the `revenue_per_lead` of cohorts that have had a quarter to close.
    """
    measures = {"spend": SPEND, "leads": LEADS, "revenue": REVENUE}
    cohort_facts = facts.withColumn("funnel_week", F.col("cohort_week"))
    series = materialize(
        _build_paid_series(cohort_facts, GROUP_KEYS, measures, first_week, last_week)
    )

    is_recent = F.col("week") > last_week - QUARTER_WEEKS * WEEK
    revenue_per_lead = ratio(
        F.sum(F.when(~is_recent, F.col("revenue"))),
        F.sum(F.when(~is_recent, F.col("leads"))),
    )
    group_stats = series.groupBy(*GROUP_KEYS).agg(
        _clip_at_zero(F.sum(F.when(is_recent, F.col("spend"))))
        .cast(AMOUNT_TYPE)
        .alias("last_quarter_spend"),
        _clip_at_zero(revenue_per_lead).alias("revenue_per_lead"),
    )
    return _select_best_curves(series, min_skill).join(group_stats, GROUP_KEYS)


def recommend_budget(
    curves: DataFrame, budget_change: float = 0.0, max_shift: float = 0.5
) -> DataFrame:
    """Reallocate last quarter's total spend, adjusted by the fraction `budget_change`, to maximise expected revenue.

    Curves from `fit_response_curves` are only reliable near observed spend, so each budget changes by at most the
    fraction `max_shift`. Each city and product starts at its minimum budget, and since the curves are concave, increments
    are allocated greedily by return. Increases that return less than they cost rank last. Adds `recommended_spend`,
    expected revenue at the previous and recommended budgets, and the `marginal_return` of one more dollar at the latter.
    """
    if not 0 < max_shift <= 1:
        raise ValueError("max_shift must be above 0 and at most 1")
    if abs(budget_change) > max_shift:
        raise ValueError(
            f"the total can change by at most {max_shift:.0%}, as each of its parts can"
        )
    last_spend = F.col("last_quarter_spend").cast("double")
    min_spend = last_spend * (1 - max_shift)
    step_size = last_spend * (2 * max_shift / BUDGET_STEPS)
    spend_at_step = min_spend + F.col("step") * step_size
    step_return = ratio(
        _quarter_revenue(spend_at_step) - _quarter_revenue(spend_at_step - step_size),
        step_size,
    )
    is_unprofitable_increase = (F.col("step") > BUDGET_STEPS / 2) & (
        zero_if_null(step_return) < 1
    )
    recommended = F.col("recommended_spend").cast("double")

    # Unpartitioned windows are safe here: there is one row per advertised city, product and step, regardless of input size.
    priority_window = Window.orderBy(
        is_unprofitable_increase, F.desc_nulls_last(step_return), "step", *GROUP_KEYS
    )
    available_budget = F.sum(step_size).over(Window.partitionBy()) * (
        (max_shift + budget_change) / (2 * max_shift)
    )
    step_allocation = F.least(
        step_size,
        _clip_at_zero(
            available_budget - F.sum(step_size).over(priority_window) + step_size
        ),
    )
    return (
        curves.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(BUDGET_STEPS))))
        .withColumn("granted", step_allocation)
        .groupBy(*curves.columns)
        .agg(
            (min_spend + F.sum("granted")).cast(AMOUNT_TYPE).alias("recommended_spend")
        )
        .withColumn("revenue_at_last_spend", _quarter_revenue(last_spend))
        .withColumn("revenue_at_recommended", _quarter_revenue(recommended))
        .withColumn(
            "marginal_return",
            _quarter_revenue(recommended + 1) - _quarter_revenue(recommended),
        )
    )


def _select_best_curves(series: DataFrame, min_skill: float) -> DataFrame:
    """Grid search carry-over and half saturation and keep each group's best curve, preferring positive effects."""
    group_window = Window.partitionBy(*GROUP_KEYS)
    spend = _clip_at_zero(F.col("spend").cast("double"))
    carry_over = F.col("carry_over")
    adstock = F.aggregate(
        "history", F.lit(0.0), lambda acc, x: acc * carry_over + x * (1 - carry_over)
    )
    candidates = materialize(
        series.withColumn(
            "history", F.collect_list(spend).over(group_window.orderBy("week"))
        )
        .withColumn("usual_spend", F.avg(spend).over(group_window))
        .withColumn("carry_over", F.explode(F.lit(list(CARRY_OVER_GRID))))
        .withColumn("multiple", F.explode(F.lit(list(HALF_SATURATION_GRID))))
        .withColumn("half_saturation", F.col("multiple") * F.col("usual_spend"))
        .withColumns({"effect": _saturation(adstock), "time": F.unix_date("week")})
        .drop("history")
    )
    gain = F.col("gain")
    skill = F.col("held_out_skill")
    rank_window = group_window.orderBy(
        F.desc_nulls_last(gain > 0), F.desc(skill), *CURVE_KEYS
    )
    validated_gain = _clip_at_zero(F.when(skill >= min_skill, gain))
    return (
        fit_grouped_ols(candidates, CURVE_KEYS, "leads", SLOPE_COLUMNS)
        .join(_cross_validate_curves(candidates), CURVE_KEYS, "left")
        .withColumn("place", F.row_number().over(rank_window))
        .where("place = 1")
        .select(
            *CURVE_KEYS, validated_gain.alias("max_weekly_leads"), "r_squared", skill
        )
    )


def _cross_validate_curves(candidates: DataFrame) -> DataFrame:
    keys = [*CURVE_KEYS, "fold"]
    is_held_out = F.expr(f"fold = pmod(time DIV {7 * HELD_OUT_WEEKS}, {NUM_FOLDS})")
    folds_df = candidates.withColumn(
        "fold", F.explode(F.sequence(F.lit(0), F.lit(NUM_FOLDS - 1)))
    )
    training_df = folds_df.where(~is_held_out)
    trend_coefs = F.regr_intercept("leads", "time").alias("level"), F.regr_slope(
        "leads", "time"
    ).alias("rise")
    fits = fit_grouped_ols(training_df, keys, "leads", SLOPE_COLUMNS).join(
        training_df.groupBy(*keys).agg(*trend_coefs), keys
    )
    curve_sse = F.expr("sum(pow(leads - intercept - gain * effect - drift * time, 2))")
    trend_sse = F.expr(
        "sum(pow(leads - level - rise * time, 2)) FILTER (WHERE gain IS NOT NULL)"
    )
    skill = (1 - ratio(curve_sse, trend_sse)).alias("held_out_skill")
    return folds_df.where(is_held_out).join(fits, keys).groupBy(*CURVE_KEYS).agg(skill)


def _build_paid_series(
    facts: DataFrame,
    group_cols: list[str],
    measures: dict[str, str],
    first: date,
    last: date,
) -> DataFrame:
    metrics = {
        name: F.when(F.col("measure") == measure, F.col("value"))
        for name, measure in measures.items()
    }
    paid_facts = facts.where(F.col("true_paid") == 1)
    return build_weekly_series(
        paid_facts,
        group_cols,
        metrics,
        having=F.col("measure") == SPEND,
        first=first,
        last=last,
    )


def _saturation(weekly_spend: Column) -> Column:
    return zero_if_null(ratio(weekly_spend, weekly_spend + F.col("half_saturation")))


def _quarter_revenue(spend: Column) -> Column:
    return (
        _saturation(spend / QUARTER_WEEKS)
        * F.col("max_weekly_leads")
        * F.col("revenue_per_lead")
        * QUARTER_WEEKS
    )


def _clip_at_zero(value: Column) -> Column:
    return F.greatest(value, F.lit(0))
