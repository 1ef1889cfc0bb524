"""Check bootstrap intervals against brute-force contact resampling, and their coverage of known true rates."""

from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from leadflume import Extracts, Selection
from leadflume.facts.table import build_facts
from leadflume.models.intervals import bootstrap_kpi_intervals
from leadflume.models.queries import kpi_confidence_intervals
from leadflume.operators.bootstrap import bootstrap_totals
from leadflume.presets import past_year
from leadflume.reports.kpis import KPIS, scorecard
from tests.support import make_df, collect_tuples, write_extracts

YEAR_SELECTION = Selection(date(2024, 1, 1), date(2024, 12, 31))


def create_amounts_df(spark, rows):
    return make_df(
        spark, ", ".join(f"c{i} decimal(20,4)" for i in range(len(rows[0]))), rows
    )


def test_totals_are_exact_and_invariant_to_row_order_and_partitioning(spark):
    max_amount = Decimal("9999999999999999.9999")
    rows = [
        (1, max_amount, -max_amount, Decimal(i % 400) / 16 if i % 7 else None)
        for i in range(1500)
    ]
    first, second = (
        sorted(collect_tuples(bootstrap_totals(df, 500)))
        for df in (
            create_amounts_df(spark, rows).coalesce(1),
            create_amounts_df(spark, rows[::-1]).repartition(7, "c3"),
        )
    )
    assert first == second and [row[0] for row in first] == list(range(500))
    assert all(
        positive_sum == -negative_sum == weight * max_amount
        for _, weight, positive_sum, negative_sum, _ in first
    )
    weights = np.array([float(row[1]) for row in first])
    assert (weights.mean(), weights.var()) == (
        pytest.approx(1500, abs=7),
        pytest.approx(1500, rel=0.25),
    )


def test_interval_coverage_is_close_to_nominal_level(spark):
    true_rates = np.linspace(0.1, 0.6, 80)
    outcomes = (
        (np.random.default_rng(1).random((600, len(true_rates))) < true_rates)
        .astype(int)
        .tolist()
    )
    totals = np.array(
        collect_tuples(
            bootstrap_totals(
                create_amounts_df(spark, [(1, *row) for row in outcomes]), 400
            )
        ),
        float,
    )
    for level, min_coverage, max_coverage in ((0.95, 0.88, 1), (0.5, 0.33, 0.67)):
        lower, upper = np.quantile(
            totals[:, 2:] / totals[:, 1:2], [(1 - level) / 2, (1 + level) / 2], axis=0
        )
        assert (
            min_coverage
            <= np.mean((lower <= true_rates) & (true_rates <= upper))
            <= max_coverage
        )


def test_bounds_match_contact_level_bootstrap_quantiles(spark, tmp_path):
    day = "2024-03-01"
    marketing = {"acquisition_channel": "Marketing"}
    won_deal = {
        **marketing,
        "pipeline_stage": "Closed Won",
        "contact_create_date": day,
        "close_date": day,
        "lease_term": 1,
    }
    # Contact 0 has many deals. Deal 0 has no contact, appears four times, and its ID collides with that contact's ID.
    deals = [
        *((n, n, 100 + n) for n in range(1, 30)),
        *((100 + n, 0, 500) for n in range(10)),
        *[(0, None, 900)] * 4,
    ]
    data_dir = write_extracts(
        tmp_path,
        geo=[("D1", "Unit", "Dallas", "US", "Americas")],
        spend=[(day, "Dallas", "Team", 6000)],
        visits=[(str(i), day, None, "Dallas", "Team") for i in range(800)],
        contacts=[
            {**marketing, "contact_id": i, "create_date": day} for i in range(200)
        ],
        deals=[
            {
                **won_deal,
                "product": "Team",
                "deal_id": d,
                "contact_id": c,
                "monthly_amount": a,
            }
            for d, c, a in deals
        ],
        engagements=[(i, day) for i in range(60)],
        meetings=[(i, "Excited for your tour", day) for i in range(60)],
        meeting_contacts=[(i, i) for i in range(60)],
    )
    weights = np.random.default_rng(1).poisson(1, (201, 20_000))
    weights[:, 0] = 1
    deal_weights = weights[
        [200 if contact_id is None else contact_id for _, contact_id, _ in deals]
    ]
    totals = {
        "marketing spend": np.full(20_000, 6000),
        "web_traffic": 800,
        "leads": weights[:200].sum(axis=0),
        "tour_scheduled": weights[:60].sum(axis=0),
        "won": deal_weights.sum(axis=0),
        "deal_revenue": [amount for *_, amount in deals] @ deal_weights,
    }
    result = collect_tuples(kpi_confidence_intervals(spark, data_dir, YEAR_SELECTION))
    assert [row[0] for row in result] == list(KPIS)
    for (_, value, lower, upper), kpi in zip(result, KPIS.values()):
        estimates = (
            totals[kpi.numerator] * (100 if kpi.bands else 1) / totals[kpi.denominator]
        )
        limits = np.quantile(estimates, [0.012, 0.04, 0.96, 0.988])
        assert (
            value == estimates[0]
            and limits[0] <= lower <= limits[1]
            and limits[2] <= upper <= limits[3]
        )


def test_point_estimates_match_scorecard_for_custom_selection(spark, sample):
    selection = past_year(products=["Team"], cities=["London"], attribution="explicit")
    scorecard_rows = collect_tuples(
        scorecard(build_facts(Extracts(spark, sample)), selection)
    )
    for (kpi, value, lower, upper), expected in zip(
        collect_tuples(kpi_confidence_intervals(spark, sample, selection)),
        scorecard_rows,
    ):
        assert (
            value == pytest.approx(expected[1], abs=0.05 if KPIS[kpi].bands else 1e-9)
            and lower <= value <= upper
        )
    with pytest.raises(ValueError):
        bootstrap_kpi_intervals(Extracts(spark, sample), selection, level=95)
