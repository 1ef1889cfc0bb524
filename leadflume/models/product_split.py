"""Per-city product split estimation from leads that list one or more products.

A lead listing several products is allocated among them in proportion to their weights, and every product has a
pseudocount of 1. Fixed-point iteration converges very slowly when most leads list two products, so the weights are
solved for directly.

With three products, a lead lists one product, all but one, or all three (which is uninformative). If `a` leads list
only a given product, including its pseudocount, and `b` list only the other two, its weight w satisfies

    a / w - b / (1 - w) = m

with the same Lagrange multiplier m for all three. For a given m this is a quadratic in w, and w decreases as m
increases, so bisection finds the m at which the weights sum to 1.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflume.facts.geography import with_location
from leadflume.functions.text import contains_any_ignore_case
from leadflume.operators.filters import filter_marketing_sourced
from leadflume.operators.reshape import fill_unspecified
from leadflume.rules import PRODUCTS, column_name

BISECTION_ITERATIONS = 100


def estimate_product_split(contacts: DataFrame, geo: DataFrame) -> DataFrame:
    """Return each city's count of marketing `leads` that list a product, and a `<product>_weight` per product."""
    product_flags = [
        contains_any_ignore_case(F.col("product"), product) for product in PRODUCTS
    ]
    num_products = sum(flag.cast("int") for flag in product_flags)
    lead_counts = [
        F.struct(
            (F.count_if(flag & (num_products == 1)) + 1.0).alias("a"),
            F.count_if(~flag & (num_products == 2)).alias("b"),
        )
        for flag in product_flags
    ]
    leads = fill_unspecified(
        with_location(
            filter_marketing_sourced(contacts).where(num_products > 0), geo, city="city"
        ),
        "city",
    )
    city_counts = leads.groupBy("city").agg(
        F.count("*").alias("leads"), F.array(*lead_counts).alias("evidence")
    )

    def bisect_step(m: Column, iteration: Column) -> Column:
        weight_sum = F.aggregate(
            "evidence", F.lit(0.0), lambda acc, counts: acc + _solve_weight(counts, m)
        )
        return m + F.signum(weight_sum - 1) * (F.col("leads") + len(PRODUCTS)) * F.pow(
            0.5, iteration
        )

    solved = city_counts.withColumn(
        "m",
        F.aggregate(
            F.sequence(F.lit(0), F.lit(BISECTION_ITERATIONS)), F.lit(0.0), bisect_step
        ),
    )
    weights = F.transform("evidence", lambda counts: _solve_weight(counts, F.col("m")))
    weight_cols = [
        weights[index].alias(f"{column_name(product)}_weight")
        for index, product in enumerate(PRODUCTS)
    ]
    return solved.select("city", "leads", *weight_cols)


def _solve_weight(counts: Column, m: Column) -> Column:
    """Return the root of m w^2 - (m + a + b) w + a in [0, 1], using the form that avoids catastrophic cancellation."""
    a, b = counts["a"], counts["b"]
    linear_coef = m + a + b
    sqrt_disc = F.sqrt(F.pow(m - a + b, 2) + a * b * 4)
    return F.when(linear_coef >= 0, a * 2 / (linear_coef + sqrt_disc)).otherwise(
        (linear_coef - sqrt_disc) / (m * 2)
    )
