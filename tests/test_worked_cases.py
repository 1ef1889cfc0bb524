"""Edge-case tests that compare each query's output with hand-calculated results on small synthetic datasets."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date, timedelta

import pytest

from leadflume.catalog import QUERIES
from leadflume.rules import SHARED_COOKIE
from tests.datasets import WORKED_EXAMPLE
from tests.support import arrow_table, assert_same_rows, collect_tuples, write_extracts

JAN = "2024-01-01"
FEB = "2024-02-01"
MAR = "2024-03-01"
WON = "Closed Won"
LOST = "Closed Lost"
TOUR = "Excited for your tour"


@dataclass
class QueryCase:
    """A query's input tables and its expected rows after the `where` filter. Omitted columns default to null."""

    tables: dict
    expected: list
    where: str = "true"
    arguments: dict = field(default_factory=dict)
    ordered: bool = False


def make_lead(contact_id, create_date, **overrides):
    defaults = {"acquisition_channel": "Marketing", "product": "Team", "location": "L1"}
    return defaults | {"contact_id": contact_id, "create_date": create_date} | overrides


def make_deal(create_date=JAN, closed=None, stage=WON, amount=100, **overrides):
    defaults = {
        "deal_id": 1,
        "acquisition_channel": "Marketing",
        "product": "Team",
        "city": "Dallas",
        "lease_term": 1,
    }
    dates = {
        "contact_create_date": JAN,
        "create_date": create_date,
        "close_date": closed,
    }
    return (
        defaults
        | dates
        | {"pipeline_stage": stage, "monthly_amount": amount}
        | overrides
    )


def cost(day, amount, **overrides):
    return {
        "campaign_date": day,
        "market": "dallas",
        "product": "Team",
        "team": amount,
        "share": 0,
        "meet": 0,
    } | overrides


def make_visit(anonymous_id, day, paid=0, **overrides):
    return {
        "anonymous_id": anonymous_id,
        "dau_date": day,
        "city": "Dallas",
        "true_paid": paid,
    } | overrides


def make_tours(contact_id, *start_times):
    engagement_ids = range(len(start_times))
    return {
        "engagements": [
            (engagement_id, f"2024-01-01 0{engagement_id}:00")
            for engagement_id in engagement_ids
        ],
        "meetings": [
            (engagement_id, TOUR, start_time)
            for engagement_id, start_time in zip(engagement_ids, start_times)
        ],
        "meeting_contacts": [
            (engagement_id, contact_id) for engagement_id in engagement_ids
        ],
    }


def assignment(outcome, hours=None, day=MAR, city=""):
    dimensions = {"first_task_create_date": day, "product": "", "city": city}
    return dimensions | {"isr_review": outcome, "time_to_first_engagement": hours}


ACTIVITY = {
    "isr_detail": [
        ("2025-02-12", "CALL", "", "", 1),
        ("2024-02-13", None, "Team", "Dallas", 2),
        *[("2024-02-29", "EMAIL", "Team", "Dallas", 4)] * 2,
        ("2024-02-14", "CALL", "Team", "Dallas", None),
        *(
            (day, "CALL", "Team", "Dallas", 100)
            for day in ("2024-02-12", "2025-02-13", None)
        ),
        (MAR, "CALL", "Team", None, 100),
    ]
}
MONDAYS = [date(2024, 1, 1) + timedelta(weeks=week) for week in range(11)]

CASES = {
    # A win dated before its cohort month counts at age 0. February has no wins but still gets a row.
    "cohort_maturation": QueryCase(
        {
            "contacts": [make_lead(1, JAN), make_lead(2, "2024-01-31")],
            "deals": [make_deal(closed=day) for day in ("2023-12-31", MAR, None)],
        },
        [
            (JAN, "won", 0, 2, 1, 0.5),
            (JAN, "won", 1, 2, 1, 0.5),
            (JAN, "won", 2, 2, 2, 1.0),
        ],
        "measure = 'won'",
        {"today": date(2024, 3, 5)},
    ),
    # The January cohort's wins tripled in its second month, so February's two wins project to six.
    # March is excluded because it is incomplete.
    "cohort_outcome_projection": QueryCase(
        {
            "contacts": [make_lead(1, JAN), make_lead(2, FEB)],
            "deals": [make_deal(closed=day) for day in (JAN, FEB, FEB, MAR)]
            + [make_deal(closed=FEB, contact_create_date=FEB)] * 2,
            "spend": [cost(FEB, 12)],
        },
        [(JAN, "won", 1, 3, 3.0, 0, None), (FEB, "won", 0, 2, 6.0, 12, 0.5)],
        "measure = 'won'",
        {"today": date(2024, 3, 5)},
    ),
    # Same-day credits are netted before checking for payback; a later credit does not reset the payback date.
    "cohort_payback": QueryCase(
        {
            "spend": [cost("2024-01-20", 100)],
            "deals": [
                make_deal(closed=day, amount=amount)
                for day, amount in ((JAN, 150), (JAN, -90), (FEB, 40), (MAR, -70))
            ],
        },
        [(JAN, "Dallas", "Team", 100, 30, FEB, 31)],
    ),
    "stage_velocity": QueryCase(
        {
            "deals": [
                make_deal(day, stage=LOST)
                for day in ("2023-12-31", JAN, *["2024-01-11"] * 2, "2024-01-21", None)
            ]
        },
        [(JAN, "opptys", 4, 10.0, 10.0, 17.0)],
    ),
    # February 6 is a Tuesday and day 37 of the quarter.
    "period_to_date_change": QueryCase(
        {
            "spend": [
                cost("2024-02-06", 3),
                cost("2024-02-07", 50),
                cost("2024-01-30", 2),
                cost("2024-01-06", 6),
            ]
        },
        [
            ("week", "marketing spend", "Dallas", 3, 2, 0.5),
            ("month", "marketing spend", "Dallas", 3, 6, -0.5),
            ("quarter", "marketing spend", "Dallas", 11, 0, None),
        ],
        arguments={"today": date(2024, 2, 6)},
    ),
    # With a constant baseline of 25, a day with 45 leads scores exactly 4 and does not alert. Days with 46 or 0 do.
    "funnel_anomaly_alerts": QueryCase(
        {
            "contacts": [
                make_lead(0, day)
                for day, count in zip(MONDAYS, [25] * 8 + [45, 46])
                for _ in range(count)
            ]
        },
        [
            ("leads", "Dallas", MONDAYS[9], 46, 25.0, 0.0, 4.2),
            ("leads", "Dallas", MONDAYS[10], 0, 25.0, 0.0, -5.0),
        ],
        arguments={"through": MONDAYS[10]},
    ),
    "rolling_cost_per_lead": QueryCase(
        {
            "spend": [cost(JAN, 60)],
            "contacts": [make_lead(1, "2024-01-28"), make_lead(2, "2024-01-29")],
        },
        [
            ("2024-01-27", "Dallas", "Team", 60, 0, None),
            ("2024-01-28", "Dallas", "Team", 60, 1, 60.0),
            ("2024-01-29", "Dallas", "Team", 0, 2, 0.0),
        ],
        "product = 'Team' AND report_date >= '2024-01-27'",
    ),
    # A deal leaves the backlog on its close date, unless it is still in an open stage.
    # A closed deal with a null close date is never counted as open.
    "open_deal_backlog": QueryCase(
        {
            "deals": [
                make_deal(closed="2024-01-03"),
                make_deal("2024-01-02", JAN, None, None),
                make_deal(stage=LOST),
            ]
        },
        [
            (JAN, "Dallas", 1, 100, 0.0),
            ("2024-01-02", "Dallas", 2, 100, 0.5),
            ("2024-01-03", "Dallas", 1, 0, 1.0),
        ],
        arguments={"through": date(2024, 1, 3)},
    ),
    # Three deals were open at age 2 and have a fully observed forecast horizon.
    # One was won on the last day of the horizon, and another the day after it ended.
    "open_pipeline_forecast": QueryCase(
        {
            "deals": [
                make_deal("2024-01-29", stage="Open"),
                make_deal("2024-01-29", stage="Open", product="Share;Meet"),
                *(make_deal(closed=f"2024-01-{day}") for day in ("03", "13", "14")),
                *(
                    make_deal(create_date, "2024-01-25", LOST)
                    for create_date in ("2024-01-19", "2024-01-20")
                ),
            ]
        },
        [
            (1, "Team", 2, 3, 1, 1 / 3, 100, 100 / 3),
            (1, "Meet", 2, 0, 0, None, 100, None),
        ],
        arguments={"through": date(2024, 1, 31), "horizon_days": 10},
    ),
    "revenue_schedule": QueryCase(
        {
            "deals": [
                make_deal(closed="2024-01-31", product="SHARE", lease_term=None),
                make_deal(closed=FEB, amount=-30),
                make_deal(closed=FEB, lease_term=0),
                make_deal(closed=FEB, product="Meet", lease_term=None),
            ]
        },
        [
            (JAN, "Dallas", 1, 100, 100, 0),
            (FEB, "Dallas", 2, 70, -30, -30),
            (MAR, "Dallas", 1, 100, 0, 100),
        ],
    ),
    "geo_rollup_costs": QueryCase(
        WORKED_EXAMPLE,
        [
            ("unit", "Americas", "Dallas", "Unit A", None, 1, 1, 1200, None, None),
            ("unit", "Americas", "Dallas", "Not Specified", 300),
            ("city", "Americas", "Dallas", None, 300, 1, 1, 1200, 300.0, 4.0),
            ("region", "Americas", None, None, 300, 1, 1, 1200, 300.0, 4.0),
            ("all", None, None, None, 600, 3, 2, 1500, 200.0, 2.5),
        ],
        "region = 'Americas' OR geo_level = 'all'",
    ),
    "attribution_comparison": QueryCase(
        {
            "contacts": [
                make_lead(1, JAN, product="Team;Share"),
                make_lead(2, JAN, product="meet"),
                make_lead(3, None),
            ]
        },
        [
            (JAN, "leads", *row)
            for row in (
                ("Team", 0.8, 1, 0.2),
                ("Share", 0.8, 1, 0.2),
                ("Meet", 0.4, 0, -0.4),
            )
        ],
    ),
    # The session counts toward both cities in its campaign name, leaving a residual of -1 for "Not Specified".
    "traffic_definition_comparison": QueryCase(
        {
            "visits": [make_visit("a", JAN), make_visit("b", JAN)],
            "sessions": [(1, JAN, "cpc", "x", "dallas london", "Europe")],
        },
        [
            (JAN, "Dallas", 2, 1, 0.5),
            (JAN, "London", 0, 1),
            (JAN, "Irvine", 0, 0),
            (JAN, "Not Specified", 0, -1),
        ],
    ),
    # A Sunday and the following Monday fall in consecutive weeks.
    "visitor_retention": QueryCase(
        {
            "visits": [
                make_visit("a", "2024-01-07"),
                *[make_visit("a", "2024-01-08")] * 2,
                make_visit("b", JAN),
                make_visit(None, JAN),
            ]
        },
        [(JAN, 0, 2, 2, 1.0), (JAN, 1, 1, 2, 0.5)],
    ),
    "active_visitors": QueryCase(
        {
            "visits": [
                make_visit("a", JAN),
                make_visit("a", JAN),
                make_visit("b", "2024-01-07"),
                make_visit("b", "2024-01-29"),
            ]
        },
        [
            ("2024-01-07", 1, 2, 2, 0.5),
            ("2024-01-08", 0, 1, 2, 0.0),
            ("2024-01-28", 0, 0, 2, 0.0),
            ("2024-01-29", 1, 1, 1, 1.0),
        ],
        "day(report_date) IN (7, 8, 28, 29)",
    ),
    "contact_journeys": QueryCase(
        {
            "contacts": [
                make_lead(1, FEB, anonymous_id="a"),
                make_lead(2, FEB, anonymous_id=SHARED_COOKIE),
                make_lead(3, None),
            ],
            "visits": [
                make_visit("a", MAR),
                make_visit("a", JAN),
                make_visit(SHARED_COOKIE, JAN),
            ],
            "deals": [
                make_deal(MAR, MAR, LOST, contact_id=1),
                *[make_deal(contact_id=2, acquisition_channel="Sales")] * 2,
            ],
            **make_tours(1, "2024-02-09 10:00", "2024-02-05 10:00"),
        },
        [
            (1, JAN, FEB, MAR, "2024-02-05", None, 1, 2, "tour_scheduled"),
            (2, None, FEB, JAN, None, None, 1, 0, "won"),
            (3, None, None, None, None, None, 0, 0, "leads"),
        ],
    ),
    # Both tours at 23:59 on the close date are counted; the tour at 00:00 the next day is excluded.
    "deal_last_tour": QueryCase(
        {
            "contacts": [make_lead(1, JAN)],
            "deals": [make_deal(closed=day, contact_id=1) for day in (FEB, FEB, None)],
            **make_tours(1, "2024-02-01 23:59", "2024-02-01 23:59", "2024-02-02 00:00"),
        },
        [(1, 1, FEB, 2, "2024-02-01 23:59", 0), (1, 1, None, 0)],
    ),
    # The fourth lead is right-censored at five days: at risk on day 2, but not on day 10.
    "lead_time_to_win_curve": QueryCase(
        {
            "contacts": [
                make_lead(1, JAN),
                make_lead(2, JAN),
                make_lead(3, JAN),
                make_lead(4, "2024-01-26"),
            ],
            "deals": [
                make_deal(closed=day, contact_id=contact_id)
                for contact_id, day in ((1, "2024-01-03"), (2, "2024-01-11"), (3, FEB))
            ],
        },
        [("unpaid", 2, 4, 1, 0.25), ("unpaid", 10, 2, 1, 0.625)],
        arguments={"through": date(2024, 1, 31)},
    ),
    "lead_touch_attribution": QueryCase(
        {
            "contacts": [
                make_lead(1, "2024-01-03", anonymous_id="a"),
                make_lead(2, JAN, anonymous_id=SHARED_COOKIE),
            ],
            "visits": [
                make_visit("a", JAN, 1),
                *(make_visit("a", f"2024-01-0{day}") for day in (1, 2, 3)),
                make_visit("a", FEB, 1),
            ],
        },
        [
            (JAN, "paid", 1, 0, 1 / 3),
            (JAN, "unpaid", 0, 1, 2 / 3),
            (JAN, "untracked", 1, 1, 1.0),
        ],
    ),
    # Each campaign has one booking, so ties are broken by lowest spend, then name. Zero-spend campaigns are excluded.
    "campaign_ranking": QueryCase(
        {
            "spend": [
                cost(FEB, amount, campaign=name)
                for name, amount in (("B ", 9), ("a", 9), ("c", 5), ("d", 0))
            ],
            "sessions": [
                (session_id, MAR, None, None, name)
                for session_id, name in enumerate("Abcd")
            ],
            "hits": [(session_id, "/thank-you?x", 1) for session_id in range(4)],
        },
        [(JAN, 1, "c", 5, 1, 1, 5.0), (JAN, 2, "a", 9, 1, 1, 9.0)],
        arguments={"places": 2},
    ),
    # With no tours, opportunities are the previous stage for wins.
    # Zero-count stages are kept, and the conversion rate is null when the denominator is zero.
    "funnel_by_segment": QueryCase(
        {"deals": [make_deal(), make_deal(stage=LOST)]},
        [
            ("Dallas", "Team", None, 3, "opptys", 2),
            ("Dallas", "Team", None, 5, "won", 1, 0.5),
            ("Dallas", "Meet", None, 3, "opptys", 0),
            ("Dallas", "Meet", None, 5, "won", 0),
        ],
        "product != 'Share'",
    ),
    "dashboard_filter_values": QueryCase(
        {
            "deals": [
                make_deal(city="dallas ", product="Mailbox"),
                make_deal(city=None),
            ],
            "visits": [make_visit("a", JAN, city="Berlin")],
        },
        [
            *(("product", name) for name in ("Team", "Share", "Meet")),
            ("city", "dallas "),
            ("city", "Not Specified"),
        ],
    ),
    "dashboard_tiles": QueryCase(
        {
            "spend": [cost(MAR, 2469)],
            "contacts": [make_lead(1, MAR), make_lead(2, MAR)],
            "deals": [make_deal(closed=MAR)],
            **ACTIVITY,
        },
        [
            ("cost_per_lead", "$1,234.50"),
            ("lead_to_won", "50.0%"),
            ("cost_per_customer", "no won"),
            ("conversion", "n/a"),
            ("engagements", "11"),
        ],
        "tile IN ('cost_per_lead', 'lead_to_won', 'cost_per_customer', 'conversion', 'engagements')",
    ),
    "late_arrival_profile": QueryCase(
        {
            "visits": [
                make_visit("a", day, received_at="2024-02-01 23:00")
                for day in (JAN, FEB, FEB, MAR, None)
            ]
        },
        [("visits", 0, 3, 0.75), ("visits", 31, 1, 1.0)],
    ),
    "isr_speed_to_lead": QueryCase(
        {
            "isr_summary": [
                assignment("Contacted, Tour Booked", 0.0),
                *(assignment("x", hours) for hours in (1.0, 24.0, -1.0)),
            ]
        },
        [
            (JAN, "under_1h", 1, 1, 1.0, 4.0),
            *(
                (JAN, bucket, 1, 0, 0.0, 0.0)
                for bucket in ("under_4h", "slower", "unknown")
            ),
        ],
    ),
    "isr_engagement_total": QueryCase(ACTIVITY, [(11,)]),
    "isr_engagement_trend": QueryCase(
        ACTIVITY,
        [
            (FEB, "CALL", 0),
            (FEB, "EMAIL", 8),
            (FEB, None, 2),
            ("2025-02-01", "CALL", 1),
        ],
        ordered=True,
    ),
    "isr_resolution_counts": QueryCase(
        {
            "isr_summary": [
                *map(assignment, ["No", "No", "no", None]),
                assignment("No", day=JAN),
                assignment("No", city=None),
            ]
        },
        [("No", 2), ("no", 1)],
    ),
}


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Yield a mapping of query name to a future of its (actual, expected) rows.

    The cases run concurrently because query planning dominates their runtime.
    """
    root = tmp_path_factory.mktemp("cases")

    def run_case(name, case):
        input_dir = write_extracts(
            root / name, **{"geo": WORKED_EXAMPLE["geo"], **case.tables}
        )
        result_df = QUERIES[name](spark, input_dir, **case.arguments).where(case.where)
        return collect_tuples(result_df), [
            tuple(row.values())
            for row in arrow_table(result_df.schema, case.expected).to_pylist()
        ]

    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_case, name, case) for name, case in CASES.items()}


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(outcomes, name):
    actual, expected = outcomes[name].result()
    assert_same_rows(actual, expected)
    assert actual == expected or not CASES[name].ordered
