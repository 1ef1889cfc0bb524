"""Sketch-based web audience estimates, computed in one pass over the visits without shuffling visitor ids."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflume.analytics.visitors import filter_identified_visits
from leadflume.facts.geography import filter_known_cities
from leadflume.functions.calendar import explode_grains, period_start
from leadflume.operators.filters import filter_not_null
from leadflume.operators.joins import lookup_dimension
from leadflume.operators.sketches import aggregate_sketches
from leadflume.rules import UNSPECIFIED
from leadflume.sources.scratch import materialize

# HyperLogLog with 2^14 registers: at most 16 KB, with a standard error of 0.8%.
REACH_LG_CONFIG_K = 14

# Theta sketches of 2^18 hashes: at most 2 MB, with a standard error of at most 0.2% of a pair's union.
OVERLAP_LG_CONFIG_K = 18


def build_daily_sketches(visits: DataFrame, geo: DataFrame) -> DataFrame:
    """Build an HLL `sketch` of visitors per day and known city, mergeable across any set of days and cities."""
    sketch = F.hll_sketch_agg(F.xxhash64("anonymous_id"), REACH_LG_CONFIG_K)
    return (
        filter_known_cities(filter_identified_visits(visits), geo)
        .groupBy("dau_date", "city")
        .agg(sketch.alias("sketch"))
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate unique visitors per week, month and quarter from the output of `build_daily_sketches`.

    Results are per city, plus a row with a null city that covers all cities.
    """
    periods = sketches.withColumn("grain", explode_grains())
    periods = periods.withColumn(
        "timespan", period_start(F.col("dau_date"), F.col("grain"))
    )
    group_keys = ["grain", "timespan", "city"]
    visitors = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return periods.groupingSets([group_keys, group_keys[:2]], *group_keys).agg(
        visitors.alias("visitors")
    )


def estimate_city_overlap(visits: DataFrame, geo: DataFrame) -> DataFrame:
    """Estimate the size of the audience union and intersection for each pair of visited cities.

    Pairs are built from per-city sketches (at most one per city in `geo`), never at the visitor level.
    """
    cities = geo.where(F.col("city") != UNSPECIFIED).select("city")
    city_visits = lookup_dimension(
        filter_not_null(visits, "anonymous_id"), cities, "city", "left_semi"
    )
    sketch_agg = F.theta_sketch_agg(F.xxhash64("anonymous_id"), OVERLAP_LG_CONFIG_K)
    city_sketches = materialize(
        aggregate_sketches(
            city_visits,
            ["city"],
            sketch_agg,
            lambda sketch: F.theta_union_agg(sketch, OVERLAP_LG_CONFIG_K),
        ).drop("rows")
    )
    following_cities = F.collect_list("city").over(
        Window.orderBy("city").rowsBetween(1, Window.unboundedFollowing)
    )
    pairs = (
        city_sketches.select(
            F.col("city").alias("city_a"), following_cities.alias("later")
        )
        .select("city_a", F.explode("later").alias("city_b"))
        .join(city_sketches.toDF("city_a", "a"), "city_a")
        .join(city_sketches.toDF("city_b", "b"), "city_b")
    )
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", OVERLAP_LG_CONFIG_K))
    intersection_size = F.least(
        F.theta_sketch_estimate(F.theta_intersection("a", "b")), union_size
    )
    return pairs.select(
        "city_a",
        "city_b",
        union_size.alias("either_visitors"),
        intersection_size.alias("shared_visitors"),
    )


def find_heavy_hitters(visits: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find ids with at least `min_share` of a month's visit rows, which indicates a bot or a widely shared cookie.

    The frequent-items sketch has an error below a quarter of `min_share`. A cutoff at three quarters of `min_share`
    therefore returns every such id, and none below half of `min_share`.
    """
    max_items_tracked = F.lit(math.ceil(20 / min_share))
    top_k = F.lit(math.ceil(2 / min_share))
    monthly_sketches = aggregate_sketches(
        filter_identified_visits(visits).withColumn(
            "month_start", period_start(F.col("dau_date"), "month")
        ),
        ["month_start"],
        F.call_function(
            "approx_top_k_accumulate", F.col("anonymous_id"), max_items_tracked
        ),
        lambda sketch: F.call_function(
            "approx_top_k_combine", sketch, max_items_tracked
        ),
    )
    top_items = F.inline(
        F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    )
    return (
        monthly_sketches.select("month_start", top_items, "rows")
        .toDF("month_start", "anonymous_id", "visit_rows", "month_rows")
        .where(F.col("visit_rows") >= F.col("month_rows") * (0.75 * min_share))
    )
