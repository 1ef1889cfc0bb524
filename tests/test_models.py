"""Test models for holdout accuracy against simple baselines, data leakage, and recovery of simulated effects."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import fmean

import numpy as np
import pytest

from leadflume.definitions import expand
from leadflume.models import forecast, queries, spend_response
from leadflume.models.product_split import estimate_product_split
from leadflume.models.rep_response import fit_response_curve
from leadflume.models.series import fit_grouped_ols
from leadflume.presets import TRAINING_END
from leadflume.rules import PRODUCTS
from leadflume.sources.schemas import FACT_SCHEMA
from leadflume.sources.store import Store
from tests.support import (
    assert_same_rows,
    make_df,
    read_rows,
    collect_tuples,
    run_sql,
    sample_dir,
    write_extracts,
)

MONDAY = date(2023, 1, 2)


def area_under_curve(scores_and_labels):
    positives, negatives = (
        np.array([score for score, label in scores_and_labels if label == target])
        for target in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def create_weekly_facts(spark, rows):
    """Create a DataFrame of paid facts from (week offset, measure, city, value) tuples."""
    return make_df(
        spark,
        FACT_SCHEMA,
        [
            {
                "measure": measure,
                "city": city,
                "product": "Team",
                "value": f"{value:.4f}",
                "true_paid": 1,
            }
            | dict.fromkeys(
                ["funnel_week", "cohort_week"], MONDAY + timedelta(weeks=week)
            )
            for week, measure, city, value in rows
        ],
    )


def test_win_scores_outperform_source_win_rate_baseline(spark, sample, tmp_path):
    leads = run_sql(
        sample,
        """
        SELECT contact_id, create_date >= DATE '2024-07-01', acquisition_source, EXISTS (
            FROM deals d WHERE d.contact_id = c.contact_id AND pipeline_stage = 'Closed Won'
            AND close_date - c.create_date BETWEEN 0 AND 90
        )
        FROM contacts c WHERE acquisition_channel = 'Marketing' AND create_date IS NOT NULL
        """,
    )
    outcomes_by_source = defaultdict(list)
    for _, is_holdout, source, won in leads:
        if not is_holdout:
            outcomes_by_source[source].append(won)
    baseline = [
        (fmean(outcomes_by_source[source]), won)
        for _, is_holdout, source, won in leads
        if is_holdout
    ]

    result = collect_tuples(queries.lead_win_score(spark, sample, str(tmp_path)))
    assert_same_rows(
        [row[:2] for row in result],
        [(lead, won) for lead, is_holdout, _, won in leads if is_holdout],
    )
    assert all(0 < score < 1 for _, _, score in result)
    assert area_under_curve(
        [(score, won) for _, won, score in result]
    ) > area_under_curve(baseline)
    assert Store(spark, tmp_path).latest() is not None


def test_product_model_is_comparable_to_majority_class_per_service_interest(
    spark, sample
):
    contacts = {row["contact_id"]: row for row in read_rows(sample, "contacts")}
    product_counts = defaultdict(Counter)
    for row in contacts.values():
        if (
            row["acquisition_channel"] == "Marketing"
            and row["create_date"]
            and row["create_date"] < TRAINING_END
        ):
            product_counts[row["service_interest"]][
                (row["product"] or "").replace("Acme ", "")
            ] += 1

    result = collect_tuples(queries.lead_product_model(spark, sample))
    assert all(min(row[2:]) > 0 and sum(row[2:]) == pytest.approx(1) for row in result)
    labelled_rows = [row for row in result if row[1] is not None]
    majority_class = {
        lead: max(PRODUCTS, key=product_counts[row["service_interest"]].__getitem__)
        for lead, row in contacts.items()
    }
    baseline = fmean(
        majority_class[lead] == product for lead, product, *_ in labelled_rows
    )
    assert (
        fmean(
            PRODUCTS[np.argmax(weights)] == product
            for _, product, *weights in labelled_rows
        )
        > baseline - 0.02
    )


def test_lead_models_learn_from_high_cardinality_features(spark, tmp_path):
    contacts, deals = [], []
    for contact_id in range(600 * 12):
        category = contact_id % 600
        day = "2024-01-01" if contact_id < 6000 else "2024-08-01"
        features = {
            "acquisition_source": f"form {category}",
            "service_interest": f"answer {category}",
        }
        lead = {
            "contact_id": contact_id,
            "acquisition_channel": "Marketing",
            "create_date": day,
        }
        contacts.append(lead | features | {"product": PRODUCTS[category % 3]})
        deals += [
            {
                "contact_id": contact_id,
                "pipeline_stage": "Closed Won",
                "close_date": day,
            }
        ] * (category % 2)
    data_dir = write_extracts(tmp_path, contacts=contacts, deals=deals)
    assert (
        area_under_curve(
            [
                (score, won)
                for _, won, score in collect_tuples(
                    queries.lead_win_score(spark, data_dir)
                )
            ]
        )
        > 0.99
    )
    result = collect_tuples(queries.lead_product_model(spark, data_dir))
    assert (
        fmean(
            PRODUCTS[np.argmax(weights)] == product for _, product, *weights in result
        )
        > 0.98
    )


def test_predicted_lease_terms_outperform_defaults(spark, sample):
    labelled_rows = [
        row
        for row in queries.lease_term_model(spark, sample).collect()
        if row.lease_term is not None
    ]
    baseline_mse = fmean(
        (row.default_term - row.lease_term) ** 2 for row in labelled_rows
    )
    assert (
        fmean((row.predicted_term - row.lease_term) ** 2 for row in labelled_rows)
        < 0.7 * baseline_mse
    )


def test_holdout_labels_do_not_leak_into_models(spark, awkward, tmp_path):
    def is_holdout(row):
        return row["create_date"] is not None and row["create_date"] >= TRAINING_END

    contacts, deals = read_rows(awkward, "contacts"), read_rows(awkward, "deals")
    holdout_ids = {row["contact_id"] for row in contacts if is_holdout(row)}
    deals = [
        (
            row | {"pipeline_stage": "Closed Lost"}
            if row["contact_id"] in holdout_ids
            else row
        )
        for row in deals
    ]
    deals = [row | {"lease_term": 99} if is_holdout(row) else row for row in deals]
    relabelled_deals_dir = write_extracts(
        tmp_path / "deals", contacts=contacts, deals=deals
    )
    contacts = [
        row | {"product": "Meet"} if is_holdout(row) else row for row in contacts
    ]
    relabelled_leads_dir = write_extracts(tmp_path / "leads", contacts=contacts)
    for query, label_col, data_dir in [
        (queries.lead_win_score, "won", relabelled_deals_dir),
        (queries.lease_term_model, "lease_term", relabelled_deals_dir),
        (queries.lead_product_model, "stated_product", relabelled_leads_dir),
    ]:
        original = collect_tuples(query(spark, awkward).drop(label_col))
        assert original and all(
            math.isfinite(row[-1]) and row[-1] >= 0 for row in original
        )
        assert_same_rows(query(spark, data_dir).drop(label_col), original)


@pytest.mark.parametrize(
    "stated",
    [
        {"Team": 1},
        {
            "team": 5,
            "Share;Meet": 9,
            "Acme Team;Acme Meet": 2,
            "meet+share+TEAM": 4,
            "Mailbox": 3,
            None: 3,
        },
        {"Team;Share": 50_000, "Team": 2},
        {"Team;Share": 700, "Share;Meet": 700, "Meet;Team": 1},
    ],
)
def test_product_weights_converge_to_fixed_point(spark, stated):
    rows = [
        {"acquisition_channel": "Marketing", "product": product}
        for product in Counter(stated).elements()
    ]
    ((city, lead_count, *weights),) = collect_tuples(
        estimate_product_split(
            make_df(spark, "contacts", rows), make_df(spark, "geo", [])
        )
    )
    mask_counts = [
        (np.array([name.lower() in (text or "").lower() for name in PRODUCTS]), n)
        for text, n in stated.items()
    ]
    expected_counts = sum(
        n * mask * weights / (mask @ weights) for mask, n in mask_counts if mask.any()
    )
    assert (city, lead_count) == ("Not Specified", round(expected_counts.sum()))
    assert weights == pytest.approx((expected_counts + 1) / (lead_count + 3), rel=1e-10)


def test_ambiguous_leads_do_not_dilute_product_weight_ratio(spark):
    rows = [
        {"acquisition_channel": "Marketing", "product": p}
        for p in ["Team;Share"] * 50_000 + ["Team"] * 2
    ]
    split = estimate_product_split(
        make_df(spark, "contacts", rows), make_df(spark, "geo", [])
    ).first()
    assert split.team_weight / split.share_weight == pytest.approx(3)


@pytest.mark.parametrize("data", ["awkward", "sample"])
def test_response_curve_is_maximum_likelihood_fit(spark, request, data):
    data_dir = request.getfixturevalue(data)
    hours, converted = np.array(
        run_sql(
            data_dir,
            """
            SELECT time_to_first_engagement AS waited,
                if(isr_review IN ('Contacted, Tour Booked', 'Contacted, Closed Won'), 1, 0)
            FROM isr_summary WHERE isfinite(waited) AND waited >= 0
            """,
        )
    ).T
    fit = queries.isr_response_model(spark, data_dir).first()
    intercept = math.log(fit.chance_1h / (1 - fit.chance_1h)) - fit.slope * math.log(2)
    residuals = converted - 1 / (1 + np.exp(-intercept - fit.slope * np.log1p(hours)))
    assert (fit.n, fit.converters) == (len(hours), converted.sum())
    assert [residuals.mean(), (residuals * np.log1p(hours)).mean()] == pytest.approx(
        [0, 0], abs=1e-11
    )
    assert fit.chance_24h == pytest.approx(
        1 / (1 + math.exp(-intercept) * 25**-fit.slope)
    )


@pytest.mark.parametrize(
    ("converted", "others"),
    [([1, 2], []), ([1, 2], [3, 4]), ([3, 4], [1, 3]), ([2, 2], [2]), ([2], [2, 5])],
)
def test_response_curve_is_null_without_class_overlap(spark, converted, others):
    rows = [
        {
            "time_to_first_engagement": float(hours),
            "isr_review": "Contacted, Closed Won",
        }
        for hours in converted
    ]
    rows += [{"time_to_first_engagement": float(hours)} for hours in others]
    assert collect_tuples(fit_response_curve(make_df(spark, "isr_summary", rows))) == [
        (len(rows), len(converted), None, None, None)
    ]


def test_grouped_ols_recovers_coefficients_and_returns_null_for_degenerate_fits(spark):
    points = [(1.0, 5.0), (2.0, 3.0), (4.0, 4.0), (7.0, 0.1)]
    rows = [
        *(("exact", 3 + 2 * u - v, u, v) for u, v in points),
        *(("flat", 0.1, u, v) for u, v in points),
        *(("collinear", v, u, 0.3 * u + 1) for u, v in points),
        *(("constant", v, u, 0.1) for u, v in points),
    ]
    series = make_df(
        spark, "name string, y double, u double, v double", rows
    ).repartition(3)
    expected = [("exact", 3.0, 2.0, -1.0, 1.0), ("flat", 0.1, 0.0, 0.0, None)]
    expected += [(name, None, None, None, None) for name in ("collinear", "constant")]
    assert_same_rows(
        fit_grouped_ols(series, ["name"], "y", {"a": "u", "b": "v"}), expected
    )


def test_budget_shifts_toward_stronger_simulated_response(spark):
    rows = []
    for city, carry_over, max_leads in [
        ("Dallas", 0.6, 80),
        ("London", 0.0, 60),
        ("Irvine", 0.0, 0),
    ]:
        adstock = 0
        for week in range(100):
            spend = 500 * (week * 3 % 5)
            adstock = carry_over * adstock + (1 - carry_over) * spend
            leads = 5 + week / 10 + max_leads * adstock / (adstock + 1000)
            rows += [
                (week, "marketing spend", city, spend),
                (week, "leads", city, leads),
            ]
            rows += [(week, "deal_revenue", city, 200 * leads)]
    curves = spend_response.fit_response_curves(
        create_weekly_facts(spark, rows), MONDAY, MONDAY + timedelta(weeks=99)
    )
    budget = {
        row.city: row for row in spend_response.recommend_budget(curves).collect()
    }

    dallas = budget["Dallas"]
    london = budget["London"]
    irvine = budget["Irvine"]
    assert (dallas.carry_over, dallas.half_saturation, london.carry_over) == (
        0.6,
        1000,
        0,
    )
    assert (dallas.max_weekly_leads, dallas.revenue_per_lead) == pytest.approx(
        (80, 200), rel=1e-3
    )
    assert irvine.recommended_spend == irvine.last_quarter_spend / 2
    assert (
        sum(row.recommended_spend - row.last_quarter_spend for row in budget.values())
        == 0
    )
    marginal_returns = [
        row.max_weekly_leads / (float(row.recommended_spend) / 13 + 1000) ** 2
        for row in (dallas, london)
    ]
    assert marginal_returns[0] == pytest.approx(marginal_returns[1], rel=0.02)
    assert (
        sum(
            row.revenue_at_recommended - row.revenue_at_last_spend
            for row in budget.values()
        )
        > 0
    )


def test_budget_decreases_for_cities_with_no_spend_effect(spark):
    rng, rows = np.random.default_rng(0), []
    for city in ["Dallas", *(f"Noise {i}" for i in range(5))]:
        for week, spend in enumerate(rng.uniform(0, 2000, 100)):
            leads = rng.poisson(20 + 40 * (city == "Dallas") * spend / (spend + 1000))
            values = {
                "marketing spend": spend,
                "leads": leads,
                "deal_revenue": 5000 * leads,
            }
            rows += [(week, measure, city, value) for measure, value in values.items()]
    curves = spend_response.fit_response_curves(
        create_weekly_facts(spark, rows), MONDAY, MONDAY + timedelta(weeks=99)
    )
    dallas, *noise_rows = (
        spend_response.recommend_budget(curves, max_shift=0.2).orderBy("city").collect()
    )
    assert dallas.held_out_skill > 0.3 and dallas.marginal_return > 1
    assert float(dallas.recommended_spend / dallas.last_quarter_spend) == pytest.approx(
        1.2
    )
    assert all(
        row.marginal_return == 0 and row.recommended_spend < row.last_quarter_spend
        for row in noise_rows
    )


def test_budget_recommendation_handles_edge_case_extracts(spark, awkward):
    budget = queries.marketing_mix_budget(spark, awkward, budget_change=0.1).collect()
    assert len(budget) == 12 and all(
        row.recommended_spend >= 0 and row.revenue_at_recommended >= 0 for row in budget
    )
    spent, recommended = (
        float(sum(row[name] for row in budget))
        for name in ("last_quarter_spend", "recommended_spend")
    )
    assert recommended == pytest.approx(1.1 * spent)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_is_comparable_to_26_week_mean_baseline(spark, scale):
    data_dir = sample_dir(scale)
    first_week = date(2024, 12, 16)
    sql = expand(
        "SELECT city, funnel_week, coalesce(sum(value), 0) FROM {{fact_web_traffic}} GROUP BY ALL"
    )
    traffic = Counter(
        {(city, week): total for city, week, total in run_sql(data_dir, sql)}
    )
    cities = {city for city, week in traffic if week and week < first_week}
    weeks = [first_week + timedelta(weeks=offset) for offset in range(-26, 8)]

    result = collect_tuples(queries.weekly_traffic_forecast(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in result],
        [(c, week, traffic[c, week]) for c in cities for week in weeks[26:]],
    )
    mean_by_city = {
        city: fmean(traffic[city, week] for week in weeks[:26]) for city in cities
    }
    baseline_mae = fmean(
        abs(float(actual) - mean_by_city[city]) for city, _, actual, _ in result
    )
    assert (
        fmean(abs(float(actual) - predicted) for _, _, actual, predicted in result)
        < 1.1 * baseline_mae
    )


def test_forecast_uses_full_three_year_history(spark):
    rows = [
        (week, "web_traffic", city, 100)
        for week in range(156)
        for city in ("Dallas", "London")
    ]
    facts = create_weekly_facts(spark, [*rows, (0, "web_traffic", "London", 1e9)])
    result = forecast.forecast_traffic(
        facts, MONDAY + timedelta(weeks=156), 1, spike_limit=math.inf
    )
    forecasts = dict(collect_tuples(result.select("city", "forecast")))
    assert forecasts["Dallas"] == pytest.approx(100, abs=1e-8) != forecasts["London"]


def test_forecast_ignores_future_data_and_is_robust_to_spikes(spark):
    rows = [
        (week, "web_traffic", "Dallas", 100_000 if week == 58 or week >= 60 else 100)
        for week in range(68)
    ]
    rows += [(59, "web_traffic", "London", 40), (61, "web_traffic", "Irvine", 40)]
    result = forecast.forecast_traffic(
        create_weekly_facts(spark, rows), MONDAY + timedelta(weeks=60)
    ).collect()
    assert Counter(row.city for row in result) == {"Dallas": 8, "London": 8}
    assert all(100 <= row.forecast < 125 for row in result if row.city == "Dallas")
    assert all(
        row.forecast == pytest.approx(40) for row in result if row.city == "London"
    )


@pytest.mark.parametrize("data", ["awkward", "sample"])
def test_segment_inertia_does_not_exceed_initial_clustering(spark, request, data):
    data_dir = request.getfixturevalue(data)
    result = collect_tuples(queries.visitor_segments(spark, data_dir))
    features_sql = """
        SELECT anonymous_id, count(DISTINCT dau_date) AS active, max(dau_date) - min(dau_date),
            count(DISTINCT dau_date) FILTER (true_paid = 1) / active
        FROM visits WHERE anonymous_id IS NOT NULL AND dau_date IS NOT NULL GROUP BY 1
    """
    assert_same_rows([row[:4] for row in result], run_sql(data_dir, features_sql))
    assert len({row[1:] for row in result}) == len({row[1:4] for row in result})

    active_days, span_days, paid_share, segment = np.array(
        [row[1:] for row in result]
    ).T
    points = np.column_stack([np.log(active_days), np.log1p(span_days), paid_share])

    def compute_inertia(labels):
        return sum(
            points[labels == label].var(axis=0).sum() * (labels == label).sum()
            for label in set(labels)
        )

    assert set(segment) <= {0, 1, 2, 3}
    assert compute_inertia(segment) <= compute_inertia(
        np.select([span_days > 14, span_days > 0], [3, 2], paid_share)
    )
