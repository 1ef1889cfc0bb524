"""Tests for the fact table, covering a hand-computed example and invariants that hold for any input."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from leadflume import Extracts, Rules
from leadflume.facts import sessions
from leadflume.facts.meetings import build_meeting_extract
from leadflume.facts.queries import (
    fact_session_traffic,
    lead_scope_totals,
    session_market_allocation,
)
from leadflume.facts.table import build_facts, build_facts_for_totals
from leadflume.rules import LEADS, PRODUCTS, SPEND, TRAFFIC
from leadflume.sources.extracts import override_tables
from leadflume.sources.schemas import FACT_SCHEMA
from tests.datasets import EDGE_CASE_GEO
from tests.support import assert_same_rows, make_df, collect_tuples


def test_worked_example_has_three_rows_per_event(spark, worked):
    facts = build_facts(Extracts(spark, worked))
    assert facts.dtypes == [
        (field.name, field.dataType.simpleString()) for field in FACT_SCHEMA
    ]
    assert dict(collect_tuples(facts.groupBy("measure").count())) == {
        "marketing spend": 6,
        "web_traffic": 15,
        "leads": 9,
        "opptys": 6,
        "tour_created": 3,
        "tour_scheduled": 3,
        "won": 6,
        "deal_revenue": 6,
    }


def test_visit_to_unknown_city_still_sets_cohort(spark, worked):
    second_visit = build_facts(Extracts(spark, worked), [TRAFFIC]).where(
        "funnel_date = '2024-02-07'"
    )
    assert {str(row.cohort_date) for row in second_visit.collect()} == {"2024-01-20"}


def test_rescheduled_tour_uses_latest_start_time(spark, worked):
    extract = build_meeting_extract(Extracts(spark, worked)).selectExpr(
        "contact_id", "meeting_type", "day(tour_time)"
    )
    assert_same_rows(extract, [(1, "Tour", 5), (3, "Call", 14), (4, "Tour", 16)])


def test_null_ids_count_as_one_visitor_and_null_units_group_separately(spark):
    visit = {"dau_date": "2024-01-01", "city": "Londonmere", "product_orig": "Team"}
    visits = make_df(
        spark, "visits", [visit, visit, {**visit, "unit": "Not Specified"}]
    )
    facts = build_facts(
        {"visits": visits, "geo": make_df(spark, "geo", EDGE_CASE_GEO)}, [TRAFFIC]
    )
    assert_same_rows(
        facts.where("product = 'Team'").select("unit", "value"),
        [("Not Specified", 1)] * 2,
    )


def test_city_in_two_countries_of_one_region_doubles_spend_but_not_visitors(spark):
    tables = {
        "geo": make_df(spark, "geo", EDGE_CASE_GEO),
        "spend": make_df(spark, "spend", [{"market": "dallas", "team": 5}]),
        "visits": make_df(spark, "visits", [{"anonymous_id": "a", "city": "Dallas"}]),
    }
    totals = (
        build_facts(tables, [SPEND, TRAFFIC]).groupBy("measure").agg(F.sum("value"))
    )
    assert_same_rows(totals, [(SPEND, 10), (TRAFFIC, 1)])


def test_dimensions_are_non_null_and_products_have_equal_row_counts(spark, awkward):
    facts = build_facts(Extracts(spark, awkward))
    all_non_null = F.every(
        F.concat("unit", "city", "region", "product_orig", "product").isNotNull()
    )
    count_exprs = [F.count_if(F.col("product") == product) for product in PRODUCTS]
    for _, is_complete, *row_counts in collect_tuples(
        facts.groupBy("measure").agg(all_non_null, *count_exprs)
    ):
        assert is_complete and len(set(row_counts)) == 1


def test_facts_are_invariant_to_row_order_time_zone_and_duplicate_visits_or_meetings(
    spark, awkward, settings
):
    tables = Extracts(spark, awkward)
    expected = collect_tuples(build_facts(tables))
    settings(
        {
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
            "spark.sql.ansi.enabled": "false",
        }
    )
    duplicated = {
        name: tables[name].union(tables[name])
        for name in ("visits", "meetings", "meeting_contacts")
    }
    shuffled = {
        name: tables[name].repartition(5) for name in ("spend", "contacts", "deals")
    }
    assert_same_rows(
        build_facts(override_tables(tables, **duplicated, **shuffled)), expected
    )


@pytest.mark.parametrize(
    "columns",
    [[], ["unit", "region", "cohort_week"], ["true_paid", "funnel_qtd"]],
    ids=str,
)
def test_facts_for_totals_match_full_table_sums(spark, awkward, columns):
    tables = Extracts(spark, awkward)
    group_cols = ["measure", "city", "product_orig", "product", *columns]
    coarse_facts = build_facts_for_totals(tables, columns)
    assert set(coarse_facts.columns) == {*group_cols, "value"}
    assert_same_rows(
        coarse_facts.groupBy(*group_cols).sum("value"),
        build_facts(tables).groupBy(*group_cols).sum("value"),
    )


def test_custom_rules_are_applied(spark, worked):
    rules = Rules(
        brand_prefix="Other ",
        split={"Team": Decimal("0.5"), "Share": Decimal("0.5"), "Meet": Decimal(0)},
    )
    totals = (
        build_facts(Extracts(spark, worked), [LEADS], rules)
        .groupBy("product")
        .agg(F.sum("value"))
    )
    assert_same_rows(
        totals, [("Team", Decimal("1.5")), ("Share", Decimal("1.5")), ("Meet", 0)]
    )


def test_rejects_invalid_split_and_unknown_measure(spark, worked):
    with pytest.raises(ValueError, match="sum to 1"):
        Rules(split=dict.fromkeys(PRODUCTS, Decimal("0.3")))
    with pytest.raises(ValueError, match="unknown measure"):
        build_facts(Extracts(spark, worked), ["clicks"])


def test_session_in_two_markets_leaves_negative_remainder(spark):
    sessions_df = make_df(
        spark,
        "sessions",
        [(1, "2024-01-01 10:00", "organic", "search", "brand", "Europe")],
    )
    hits_df = make_df(
        spark, "hits", [(1, "/dallas", 1), (1, "/st-mary", 2), (2, "/irvine", 1)]
    )
    allocation = sessions.allocate_sessions_to_markets(
        sessions.count_sessions_by_market(sessions_df, hits_df)
    ).select("city", "visits")
    assert_same_rows(
        allocation, [("Dallas", 1), ("Irvine", 0), ("London", 1), ("Not Specified", -1)]
    )


def test_session_traffic_applies_audience_filters(spark, awkward):
    def sum_traffic(**filters):
        return (
            fact_session_traffic(spark, awkward, **filters)
            .agg(F.sum("value"))
            .first()[0]
        )

    asia_rows = (
        session_market_allocation(spark, awkward).where("continent = 'Asia'").collect()
    )
    geo_rows_per_city = {"Dallas": 2, "London": 2}
    expected = sum(row.visits * geo_rows_per_city.get(row.city, 1) for row in asia_rows)
    assert sum_traffic(continents=["Asia"], excluded_campaign=None) == expected
    assert sum_traffic(continents=["Asia"], excluded_campaign="BRAND") < expected


def test_empty_scope_returns_zero_totals(spark, awkward):
    assert {
        row.scoped_total
        for row in lead_scope_totals(spark, awkward, locations=[]).collect()
    } == {0}
