"""Tests for the dashboard reports against hand-calculated values."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from leadflume import Extracts, Selection
from leadflume.facts.table import build_facts
from leadflume.reports import funnel, kpis, sales_reps, trend
from leadflume.rules import LEADS
from leadflume.sources.schemas import FACT_SCHEMA
from leadflume.sources.scratch import materialize
from tests.support import assert_same_rows, make_df, collect_tuples

YEAR_SELECTION = Selection(date(2024, 1, 1), date(2024, 12, 31))
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
APRIL = date(2024, 4, 1)


@pytest.fixture(scope="module")
def facts(spark, worked):
    return materialize(build_facts(Extracts(spark, worked)))


def create_facts(spark, *totals, day="2024-06-01"):
    defaults = {
        "funnel_date": day,
        "cohort_date": day,
        "city": "Dallas",
        "product": "Team",
        "product_orig": "Team",
    }
    defaults["cohort_month"] = day and f"{day[:7]}-01"
    return make_df(
        spark,
        FACT_SCHEMA,
        [{**defaults, "measure": measure, "value": value} for measure, value in totals],
    )


def get_assigned_contacts(spark, *rows):
    defaults = {
        "first_task_create_date": "2024-06-01",
        "product": "Acme Team",
        "city": "Dallas",
    }
    return sales_reps.assigned_contacts(
        make_df(spark, "isr_summary", [{**defaults, **row} for row in rows]),
        YEAR_SELECTION,
    )


def test_funnel_is_sorted_by_stage(facts):
    assert collect_tuples(
        funnel.with_labels(funnel.stage_funnel(facts, YEAR_SELECTION))
    ) == [
        (1, "web_traffic", 5, 1, None, "5"),
        (2, "leads", 3, 1, 0.6, "3 (60.0%)"),
        (3, "opptys", 2, 0, 2 / 3, "2 (66.7%)"),
        (4, "tour_scheduled", 1, 0, 0.5, "1 (50.0%)"),
        (5, "won", 2, 0, 2, "2 (200.0%)"),
    ]


def test_funnel_skips_missing_stages_and_keeps_zero_totals(spark):
    stages = create_facts(
        spark,
        ("web_traffic", 0),
        ("leads", 8),
        ("tour_scheduled", 2),
        ("deal_revenue", 9),
    )
    assert collect_tuples(funnel.stage_funnel(stages, YEAR_SELECTION)) == [
        (1, "web_traffic", 0, None, None),
        (2, "leads", 8, 2, None),
        (4, "tour_scheduled", 2, 0, 0.25),
    ]


@pytest.mark.parametrize(
    ("day", "stages"),
    [("2024-01-01", 1), ("2024-12-31", 1), ("2025-01-01", 0), (None, 0)],
)
def test_date_range_is_inclusive(spark, day, stages):
    assert (
        funnel.stage_funnel(
            create_facts(spark, ("leads", 1), day=day), YEAR_SELECTION
        ).count()
        == stages
    )


@pytest.mark.parametrize(
    ("attribution", "leads"), [("blended", Decimal("1.8")), ("explicit", 2)]
)
def test_product_filter_respects_attribution_mode(facts, attribution, leads):
    team_funnel = funnel.stage_funnel(
        facts, replace(YEAR_SELECTION, products=["Team"], attribution=attribution)
    )
    assert team_funnel.where("stage = 'leads'").first().total == leads


@pytest.mark.parametrize(
    ("choices", "expected"),
    [
        (
            {},
            [
                (JANUARY, 300, 3, 2, 1, 1, 1, 1, 1200, 2 / 3, 0.5, 0.5),
                (FEBRUARY, 300, 2, 1, 1, 0, 0, 1, 300, 0.5, 1, 1),
            ],
        ),
        (
            {"date_basis": "event"},
            [
                (JANUARY, 300, 1, 2, 0, 1, 0, 0, 0, 2, 0, 0),
                (FEBRUARY, 300, 4, 1, 2, 0, 1, 1, 300, 0.25, 2, 1),
                (APRIL, 0, 0, 0, 0, 0, 0, 1, 1200, None, None, None),
            ],
        ),
        (
            {"date_basis": "event", "to_date": date(2024, 4, 10)},
            [
                (JANUARY, 300, 1, 1, 0, 0, 0, 0, 0, 1, 0, 0),
                (FEBRUARY, 0, 3, 0, 1, 0, 1, 0, 0, 0, None, None),
                (APRIL, 0, 0, 0, 0, 0, 0, 1, 1200, None, None, None),
            ],
        ),
        (
            {"grain": "quarter", "cities": ["Lond"]},
            [(JANUARY, 0, 2, 1, 1, 0, 0, 1, 300, 0.5, 1, 1)],
        ),
    ],
)
def test_trend(facts, choices, expected):
    assert (
        collect_tuples(trend.trend(facts, replace(YEAR_SELECTION, **choices)))
        == expected
    )


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_fractional_leads_sum_exactly_regardless_of_partitioning(spark, partitions):
    rows = [
        {
            "contact_id": n,
            "acquisition_channel": "Marketing",
            "create_date": "2024-01-05",
        }
        for n in range(10)
    ]
    tables = {
        "contacts": make_df(spark, "contacts", rows).repartition(partitions),
        "geo": make_df(spark, "geo", []),
    }
    series = trend.metric_series(
        build_facts(tables, [LEADS]),
        replace(YEAR_SELECTION, products=["Meet"]),
        "leads",
    )
    assert collect_tuples(series) == [(JANUARY, 2.0)]


@pytest.mark.parametrize("metric", ["tour_created", "timespan", "marketing spend"])
def test_metric_series_rejects_unknown_metrics(facts, metric):
    assert len(trend.METRICS) == 10
    with pytest.raises(ValueError, match="unknown metric"):
        trend.metric_series(facts, YEAR_SELECTION, metric)


def test_scorecard(facts):
    assert collect_tuples(kpis.scorecard(facts, YEAR_SELECTION)) == [
        ("visit_to_lead", 60.0, None, None),
        ("lead_to_tour", 33.3, None, "success"),
        ("lead_to_won", 66.7, None, None),
        ("cost_per_visitor", 120, None, None),
        ("cost_per_lead", 200, None, None),
        ("cost_per_tour", 600, None, None),
        ("cost_per_customer", 300, None, None),
        ("roas", 2.5, None, None),
    ]


@pytest.mark.parametrize(
    ("date_basis", "cost_per_visitor"), [("cohort", 150), ("event", 75)]
)
def test_rates_ignore_date_basis_and_single_kpis_match_scorecard(
    facts, date_basis, cost_per_visitor
):
    selection = Selection(FEBRUARY, date(2024, 2, 29), date_basis=date_basis)
    kpi_values = {
        row.kpi: row.value for row in kpis.scorecard(facts, selection).collect()
    }
    assert (kpi_values["visit_to_lead"], kpi_values["cost_per_visitor"]) == (
        25,
        cost_per_visitor,
    )
    assert {
        name: kpis.single_kpi(facts, selection, name).first()[name]
        for name in kpis.KPIS
    } == kpi_values


def test_scorecard_reports_missing_measures(spark):
    def get_missing_measures(*totals):
        return [
            row.missing_measure
            for row in kpis.scorecard(
                create_facts(spark, *totals), YEAR_SELECTION
            ).collect()
        ]

    assert get_missing_measures() == [
        "web_traffic",
        "tour_scheduled",
        "won",
        *["marketing spend"] * 5,
    ]
    assert get_missing_measures(
        ("marketing spend", 5), ("web_traffic", 0), ("won", None), ("tour_scheduled", 1)
    ) == [
        *["leads", "leads", "won"],
        *[None, "leads", None, "won", "deal_revenue"],
    ]


@pytest.mark.parametrize(
    ("leads", "band"),
    [(0, "danger"), (20, "warning"), (45, None), (50, "success"), (151, None)],
)
def test_scorecard_bands(spark, leads, band):
    scorecard = kpis.scorecard(
        create_facts(spark, ("web_traffic", 1000), ("leads", leads)), YEAR_SELECTION
    )
    assert scorecard.first().band == band


@pytest.mark.parametrize("switch", ["date_basis", "grain", "attribution", "tour_basis"])
def test_selection_rejects_unknown_option_values(switch):
    with pytest.raises(ValueError, match="unknown"):
        replace(YEAR_SELECTION, **{switch: "other"})


def test_selection_rejects_string_filter_and_reversed_date_range():
    with pytest.raises(TypeError):
        replace(YEAR_SELECTION, cities="Dallas")
    with pytest.raises(ValueError, match="after its end"):
        Selection(APRIL, JANUARY)


def test_past_year_handles_leap_day():
    assert Selection.past_year(date(2024, 2, 29)) == Selection(
        date(2023, 2, 28), date(2024, 2, 28)
    )


def test_assigned_contacts_excludes_null_city_or_product(spark):
    assert (
        get_assigned_contacts(
            spark, {"city": None}, {"product": None}, {"city": "", "product": ""}
        ).count()
        == 1
    )


def test_summary_metrics_counts_each_conversion_of_same_contact(spark):
    contacts = get_assigned_contacts(
        spark,
        {
            "contact_id": 1,
            "isr_review": "Contacted, Tour Booked",
            "time_to_first_engagement": 0.5,
            "num_tasks": 4,
        },
        {
            "contact_id": 1,
            "isr_review": "Contacted, Closed Won",
            "time_to_first_engagement": 0.0,
            "completed_tasks": 1,
        },
    )
    assert collect_tuples(sales_reps.summary_metrics(contacts)) == [(1, 2, 2.0, 0.2, 3)]


def test_task_time_box_plot_statistics(spark):
    group_a_rows = [
        {"isr_review": "A", "time_to_first_completed_task": float(hours)}
        for hours in (1, 2, 3, 4, 100)
    ]
    group_b_row = {"isr_review": "B", "time_to_first_completed_task": -0.5}
    stats = sales_reps.task_time_distribution(
        get_assigned_contacts(spark, *group_a_rows, group_b_row)
    )
    assert_same_rows(
        stats, [("A", 5, 2, 3, 4, 1, 4, 1), ("B", 1, -0.5, -0.5, -0.5, -0.5, -0.5, 0)]
    )
