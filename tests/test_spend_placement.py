"""Compare proportional fitting with iterative row and column scaling, and check that spend totals are preserved."""

from collections import Counter
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest

from leadflume.definitions import expand
from leadflume.models.queries import unplaced_spend_allocation
from leadflume.models.spend_placement import allocate_unplaced_spend
from leadflume.operators.proportional import fit_table, allocate_by_weight
from leadflume.rules import PRODUCTS, SPEND, TRAFFIC, UNSPECIFIED
from tests.support import assert_same_rows, make_df, collect_tuples, run_sql

PAID_TOTALS_SQL = """
    SELECT measure, funnel_month, city, product, coalesce(sum(value), 0) FROM {{fact_funnel}}
    WHERE funnel_month IS NOT NULL AND true_paid = 1 GROUP BY ALL
"""


def compute_reference_cells(data_dir):
    """Yield each (month, city, product) with its paid traffic, fitted spend and the product's unplaced spend."""
    totals = Counter(
        {
            row[:4]: Fraction(row[4])
            for row in run_sql(data_dir, expand(PAID_TOTALS_SQL))
        }
    )
    all_cities = {key[2] for key in totals}
    for month in {key[1] for key in totals}:
        spend, traffic = (
            {
                city: sum(totals[measure, month, city, product] for product in PRODUCTS)
                for city in all_cities
            }
            for measure in (SPEND, TRAFFIC)
        )
        traffic = {
            city: visitors
            for city, visitors in traffic.items()
            if city != UNSPECIFIED and visitors > 0
        }
        shares = {
            city: visitors / sum(traffic.values()) for city, visitors in traffic.items()
        }
        shortfalls = {
            city: sum(spend.values()) * share - spend[city]
            for city, share in shares.items()
        }
        cities = [city for city in shortfalls if shortfalls[city] > 0]
        unplaced = +Counter(
            {
                product: totals[SPEND, month, UNSPECIFIED, product]
                for product in PRODUCTS
            }
        )
        if cities and unplaced:
            table = np.array(
                [
                    [totals[TRAFFIC, month, city, p] + 1 for p in unplaced]
                    for city in cities
                ],
                float,
            )
            for _ in range(500):
                table *= (
                    np.array([shortfalls[city] for city in cities], float)
                    / table.sum(axis=1)
                )[:, None]
                table *= np.array(list(unplaced.values()), float) / table.sum(axis=0)
            for city, row in zip(cities, table.tolist()):
                for (product, total), fitted in zip(unplaced.items(), row):
                    yield month, city, product, totals[
                        TRAFFIC, month, city, product
                    ], fitted, total


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_allocation_matches_reference_and_preserves_spend_totals(spark, request, data):
    data_dir = request.getfixturevalue(data)
    result = unplaced_spend_allocation(spark, data_dir)
    expected = list(compute_reference_cells(data_dir))
    assert [dtype for _, dtype in result.dtypes[3:]] == [
        "decimal(20,4)",
        "double",
        "decimal(20,4)",
    ]
    rows = collect_tuples(result)
    allocated_totals = Counter()
    assert_same_rows([row[:5] for row in rows], [cell[:5] for cell in expected])
    for month, _, product, _, fitted, allocated in rows:
        assert allocated >= 0 and float(allocated) == pytest.approx(fitted, abs=0.00011)
        allocated_totals[month, product] += allocated
    assert allocated_totals == Counter(
        {(cell[0], cell[2]): cell[5] for cell in expected}
    ) and (rows or data == "awkward")


@pytest.mark.parametrize("spread", [1, 4, 10])
def test_fit_table_matches_marginals_of_skewed_tables_using_only_row_and_column_scaling(
    spread,
):
    rng = np.random.default_rng(spread)
    for _ in range(200):
        shape = rng.integers(1, 9), rng.integers(1, 5)
        seeds = 10 ** (spread * rng.integers(0, 2, shape) + rng.random(shape))
        weights, totals = (10 ** (min(spread, 6) * rng.random(size)) for size in shape)
        table = fit_table(seeds, weights, totals)
        assert table.sum(axis=0) == pytest.approx(totals, rel=1e-10)
        assert table.sum(axis=1) == pytest.approx(
            weights / weights.sum() * totals.sum(), rel=1e-10
        )
        log_factors = np.log(table / seeds)
        assert log_factors - log_factors[:1] - log_factors[:, :1] + log_factors[
            0, 0
        ] == pytest.approx(0, abs=1e-9)


def test_fit_table_converges_on_near_diagonal_seed_and_rejects_zero_cells():
    table = fit_table(np.array([[1e9, 1], [1e3, 1e9]]), np.ones(2), np.ones(2))
    assert table[0, 1] == pytest.approx(1 / (1 + 10**7.5), rel=1e-6)
    with pytest.raises(ValueError):
        fit_table(np.eye(2), np.ones(2), np.ones(2))


def test_allocate_by_weight_preserves_very_small_and_very_large_totals(spark):
    totals = [Decimal("0.0001"), Decimal("100"), Decimal("999999999999999.9999")]
    df = make_df(
        spark,
        "total decimal(20,4), n int, size double",
        [(t, n, 1 / 3) for t in totals for n in range(7)],
    )
    shares = allocate_by_weight(df, "share", "total", "size", ["total"], "n")
    assert_same_rows(
        shares.where("share >= 0").groupBy("total").sum("share"), zip(totals, totals)
    )


def test_city_with_zero_spend_shortfall_gets_no_allocation(spark):
    spend = {UNSPECIFIED: 20, "Dallas": 10}
    rows = [(SPEND, city, value) for city, value in spend.items()] + [
        (TRAFFIC, "Dallas", 1),
        (TRAFFIC, "London", 2),
    ]
    facts = make_df(
        spark, "measure string, city string, value decimal(20,4)", rows
    ).selectExpr(
        "*", "DATE '2024-03-01' AS funnel_month", "'Team' AS product", "1 AS true_paid"
    )
    assert [row[1:] for row in collect_tuples(allocate_unplaced_spend(facts))] == [
        ("London", "Team", 2, 20, 20)
    ]
