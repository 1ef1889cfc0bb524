"""Edge-case tests for column expressions."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from leadflume.facts.meetings import meeting_type
from leadflume.facts.spend import parse_market_city
from leadflume.functions import allocation, calendar, labels, numbers, text
from leadflume.rules import DEFAULT_RULES

TEAM = (10, 0, 0)
MEET = (0, 0, 10)
LOST = (None, None, None)
SPLIT = (4, 4, 2)


@pytest.fixture
def values(spark):
    return lambda *columns: tuple(spark.range(1).select(*columns).first())


def string(value):
    return F.lit(value).cast("string")


def amount_literal(value):
    return string(value).cast(numbers.AMOUNT_TYPE)


def test_period_start_and_day_for_quarter_end_sunday(values):
    day = F.lit(date(2024, 3, 31))
    starts = values(*(calendar.period_start(day, grain) for grain in calendar.GRAINS))
    assert starts == (date(2024, 3, 25), date(2024, 3, 1), date(2024, 1, 1))
    assert values(
        *(calendar.day_in_period(day, grain) for grain in calendar.GRAINS)
    ) == (7, 31, 91)


def test_week_can_start_in_previous_year(values):
    assert values(calendar.period_start(F.lit(date(2025, 1, 1)), F.lit("week"))) == (
        date(2024, 12, 30),
    )


def test_timestamp_ntz_literal_ignores_session_time_zone(values, settings):
    settings({"spark.sql.session.timeZone": "America/Los_Angeles"})
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30)
    assert values(calendar.timestamp_ntz_literal(dst_gap_timestamp)) == (
        dst_gap_timestamp,
    )


@pytest.mark.parametrize(
    ("stated", "counts", "visits", "revenue"),
    [
        ("Team", TEAM, TEAM, TEAM),
        ("Not Specified", SPLIT, SPLIT, SPLIT),
        (None, SPLIT, SPLIT, LOST),
        ("team", SPLIT, LOST, TEAM),
        ("Share;Team", SPLIT, LOST, TEAM),
        ("Share;Meet", SPLIT, LOST, MEET),
        ("Mailbox", SPLIT, LOST, LOST),
    ],
)
def test_count_visit_and_revenue_credit_rules(values, stated, counts, visits, revenue):
    product = string(stated)
    credits = (
        allocation.count_credit(product),
        allocation.visit_credit(product),
        allocation.revenue_credit(product, DEFAULT_RULES),
    )
    shares = [
        values(
            *allocation.product_values(
                amount_literal(10), credit, DEFAULT_RULES
            ).values()
        )
        for credit in credits
    ]
    assert shares == [counts, visits, revenue]


@pytest.mark.parametrize(
    ("monthly", "term", "product", "expected"),
    [
        (100, None, "Acme Team", 1200),
        (100, None, "acme share", 300),
        (100, None, "Share;Team", 1200),
        (100, None, "Meet", 0),
        (100, 0, "Team", 0),
        (-5, 2, None, -10),
        (None, 6, "Team", 0),
    ],
)
def test_contract_value(values, monthly, term, product, expected):
    value = allocation.contract_value(
        amount_literal(monthly), F.lit(term).cast("int"), string(product), DEFAULT_RULES
    )
    assert values(value) == (Decimal(expected),)


def test_paid_flag_is_null_for_null_channel(values):
    assert values(
        *(allocation.paid_flag(string(channel)) for channel in ("Paid", "paid", None))
    ) == (1, 0, None)


def test_parse_market_city_returns_highest_priority_match(values):
    markets = ("london-dallas", "us-IRVINE", "", None)
    cities = values(*(parse_market_city(string(market)) for market in markets))
    assert cities == ("Dallas", "Irvine", "Not Specified", "Not Specified")


def test_classify_meeting_type(values):
    titles = (
        "Learn more about ACME\nexcited for your tour",
        "learn more about acme",
        "excited  for your tour",
        None,
    )
    assert values(*(meeting_type(string(title)) for title in titles)) == (
        "Tour",
        "Call",
        None,
        None,
    )


def test_text_helpers(values):
    assert values(text.strip_brand(string("Acme Team;Acme Meet"), "Acme ")) == (
        "Team;Meet",
    )
    assert values(text.contains_any(string("Dallas"), ["D.llas", "%"])) == (False,)
    assert values(text.contains_any_ignore_case(string(None), "a")) == (False,)
    assert values(
        text.strip_query_string(string("/a?b?c")), text.strip_query_string(string("?b"))
    ) == ("/a", "")


@pytest.mark.parametrize(
    ("part", "whole", "figure", "label"),
    [
        (1, 16, 6.2, "6.3%"),
        (17, 2000, 0.8, "0.9%"),
        (3, 16, 18.8, "18.8%"),
        (25, 2, 1250, "1250.0%"),
        (1, 0, None, None),
    ],
)
def test_percent_values_round_half_even_and_labels_round_half_up(
    values, part, whole, figure, label
):
    operands = F.lit(part), F.lit(whole)
    assert values(numbers.percent(*operands), labels.format_percent(*operands)) == (
        figure,
        label,
    )


def test_truncation_rounds_toward_zero(values):
    assert values(
        numbers.truncated(amount_literal("-2.9")),
        numbers.truncated(amount_literal("2.9")),
    ) == (-2, 2)
    assert values(
        *(
            numbers.log_width(amount_literal(total))
            for total in ("0.4", "0.2", 8, 0, -1)
        )
    ) == (0, -1, 2, None, None)


def test_is_finite(values):
    flags = values(
        *(
            numbers.is_finite(F.lit(value))
            for value in (-1e308, math.nan, math.inf, -math.inf)
        )
    )
    assert flags == (True, False, False, False)


def test_format_dollars(values):
    formatted = values(
        *(
            labels.format_dollars(F.lit(value).cast("long"))
            for value in (1234567, 0, -56, None)
        )
    )
    assert formatted == ("$1,234,567", "$0", "-$56", None)
