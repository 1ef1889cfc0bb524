"""Synthetic test extracts: a hand-worked example and an edge-case data generator."""

import math
import random
from datetime import date, datetime, timedelta

from leadflume.rules import SHARED_COOKIE
from leadflume.sources.schemas import EXTRACT_SCHEMAS

ARRIVAL_TIME = "2024-12-31 00:00"
DALLAS = ("Unit A", "Dallas", "Americas")
LONDON = ("Unit B", "London", "EMEA")
TEAM_AND_SHARE = "Acme Team;Acme Share"

WORKED_EXAMPLE = {
    "geo": [
        ("L1", "Unit A", "Dallas", "US", "Americas"),
        ("L2", "Unit B", "London", "UK", "EMEA"),
        ("L3", "Unit C", "Dallas", "US", "Americas"),
        ("L4", "Unit D", "Berlin", "DE", None),
    ],
    "spend": [
        ("2024-01-10", "US-DALLAS", "Team", 300, 0, 0, None, ARRIVAL_TIME),
        ("2024-02-20", "brand", "Not Specified", 120, 120, 60, None, ARRIVAL_TIME),
    ],
    "visits": [
        ("a", "2024-01-05", "Unit A", "Dallas", "Team", 1, ARRIVAL_TIME),
        ("a", "2024-01-05", "Unit A", "Dallas", "Team", 1, ARRIVAL_TIME),
        ("a", "2024-02-06", "Unit A", "Dallas", "Team", 1, ARRIVAL_TIME),
        ("b", "2024-01-20", None, "Berlin", "Share", 0, ARRIVAL_TIME),
        ("b", "2024-02-07", None, "London", None, 0, ARRIVAL_TIME),
        ("c", "2024-02-25", "Unit B", "London", "Meet", 0, ARRIVAL_TIME),
        ("d", "2024-02-08", "Unit C", "Dallas", "Share", 0, ARRIVAL_TIME),
    ],
    "contacts": [
        (1, "Marketing", "Paid", "Acme Team", "L1", "2024-01-08"),
        (2, "Marketing", None, "Not Specified", "L9", "2024-01-22"),
        (3, "Marketing", "Organic", TEAM_AND_SHARE, "L2", "2024-02-12"),
        (4, "Sales", "Paid", "Acme Meet", "L1", "2024-02-13"),
    ],
    "deals": [
        (
            1,
            "Marketing",
            "Paid",
            "Closed Won",
            "Acme Team",
            *DALLAS,
            "2024-01-08",
            "2024-02-06",
            "2024-04-03",
            100,
        ),
        (
            2,
            "Marketing",
            "Organic",
            "Closed Won",
            TEAM_AND_SHARE,
            *LONDON,
            "2024-02-12",
            "2024-02-14",
            "2024-02-28",
            50,
            6,
        ),
        (
            3,
            "Sales",
            "Paid",
            "Closed Won",
            "Acme Meet",
            *DALLAS,
            "2024-02-13",
            "2024-02-15",
            "2024-02-29",
            900,
            12,
        ),
    ],
    "engagements": [
        (10, "2024-01-30 09:00"),
        (11, "2024-02-13 09:00"),
        (12, "2024-02-14 09:00"),
    ],
    "meetings": [
        (10, "We are EXCITED for your tour", "2024-02-02 10:00"),
        (10, "We are EXCITED for your tour", "2024-02-05 10:00"),
        (11, "Learn more about Acme", "2024-02-14 10:00"),
        (12, "Excited for your tour", "2024-02-16 10:00"),
    ],
    "meeting_contacts": [(10, 1), (11, 3), (12, 4)],
}

# Dallas maps to two countries in one region, London maps to two regions, and Irvine has no fully populated row.
EDGE_CASE_GEO = [
    ("US_Dallas_01", "Unit A", "Dallas", "US", "Americas"),
    ("MX_Dallas_01", "Unit A", "Dallas", "MX", "Americas"),
    ("UK_London_01", "Unit B", "London", "UK", "EMEA"),
    ("UK_London_02", None, "London", "UK", None),
    ("CA_London_01", "Unit C", "London", "CA", "Americas"),
    ("UK_Londonmere_01", "Unit D", "Londonmere", "UK", "EMEA"),
    ("US_Irvine_01", "Unit E", "Irvine", None, "Americas"),
    ("BR_Sao_01", '霧, "the" tower', "São Verano", "BR", "Americas"),
    ("XX_Online_01", "Virtual", None, None, None),
]
CITIES = [
    "Dallas",
    "Dallas",
    "London",
    "London",
    "Londonmere",
    "Irvine",
    "São Verano",
    "dallas ",
    "Not Specified",
    "",
]
STATED_PRODUCTS = [
    *["Acme Team", "Acme Share", "Acme Meet"] * 2,
    *[
        "Team",
        "team",
        "Acme Acme Meet",
        TEAM_AND_SHARE,
        "Acme Share;Acme Meet",
        "meet+share+TEAM",
    ],
    *["Not Specified", "Acme Not Specified", "Acme Mailbox", ""],
]
TITLES = [
    "We are EXCITED for your tour",
    "Notes\nexcited for your tour ✓",
    "Learn more about Acme",
    "learn more about acme; excited for your tour",
    "excited  for your tour",
    "x" * 3000 + " excited for your tour",
]
PAGES = [
    *[
        "/",
        "/",
        "/pricing",
        "/thank-you",
        "/thank-you?ref=1",
        "/Thank-you",
        "?bare",
        "/blog?city=london",
    ],
    *[
        "/dallas",
        "/Dallas",
        "/orange-county",
        "/orange\ncounty",
        "/orangecounty",
        "/st-mary-and-park-district",
    ],
]
EMAILS = ["", "  ", "p{}@example.com", " P{}@Example.com "]
CAMPAIGNS = [
    "us-dallas-team",
    " US-Dallas-Team ",
    "uk-london-meet",
    "irvine-london-share-meet",
    "brand",
    "",
]
BOUNDARY_DATES = [
    *[
        "2024-02-12",
        "2024-02-13",
        "2024-02-29",
        "2024-03-31",
        "2024-06-30",
        "2024-07-01",
        "2024-12-31",
        "2025-01-01",
    ],
    *[
        "2025-01-13",
        "2025-01-14",
        "2025-02-03",
        "2025-02-10",
        "2025-02-12",
        "2025-02-13",
        "2025-03-01",
        "2023-01-01",
    ],
]
NON_NULL_COLUMNS = {
    "spend": {"received_at"},
    "visits": {"received_at"},
    "contacts": {"contact_id"},
    "deals": {"deal_id"},
    "engagements": {"id"},
    "meetings": {"engagement_id"},
    "meeting_contacts": {"engagement_id", "contact_id"},
    "sessions": {"visit_id"},
    "hits": {"visit_id", "hit_number"},
}
UNIQUE_KEYS = {"contacts": "contact_id", "engagements": "id"}
ROW_COUNTS = {"visits": 1500, "hits": 900, "meeting_contacts": 200}


def generate_edge_case_rows(seed: int) -> dict[str, list]:
    """Generate small extracts with nulls, duplicates, orphaned ids, boundary dates and hot keys (a third of rows)."""
    rng = random.Random(seed)

    def one_of(*choices):
        return lambda: rng.choice(choices)

    def skewed_id(limit):
        return lambda: 1 if rng.random() < 1 / 3 else rng.randrange(limit)

    def random_date():
        if rng.random() < 0.3:
            return date.fromisoformat(rng.choice(BOUNDARY_DATES))
        return date(2025, 2, 12) - timedelta(days=rng.randrange(420))

    def random_timestamp():
        offset = rng.choice(
            [
                timedelta(),
                timedelta(hours=2, minutes=30),
                timedelta(days=1, microseconds=-1),
            ]
        )
        return datetime.fromisoformat(random_date().isoformat()) + offset

    def random_hours():
        edge_values = [0.0, 1.0, 4.0, 24.0, -2.5, math.nan, math.inf, -math.inf]
        return (
            rng.choice(edge_values)
            if rng.random() < 0.3
            else round(rng.lognormvariate(2, 1.5) * 64) / 64
        )

    random_amount = one_of(
        0,
        "0.0001",
        "0.0004",
        "-55.5",
        "12.3457",
        100,
        250,
        "4321.99",
        "-20000",
        "1234567.8912",
    )
    random_count = one_of(0, 1, 2, 3, 600)
    generators = {
        **dict.fromkeys(
            [
                "campaign_date",
                "dau_date",
                "create_date",
                "contact_create_date",
                "close_date",
            ],
            random_date,
        ),
        **dict.fromkeys(["first_task_create_date", "engagement_date"], random_date),
        **dict.fromkeys(
            ["received_at", "created_at", "start_time", "visit_start_time"],
            random_timestamp,
        ),
        **dict.fromkeys(["team", "share", "meet", "monthly_amount"], random_amount),
        **dict.fromkeys(
            ["contact_id", "deal_id", "engagement_id", "id", "visit_id"], skewed_id(320)
        ),
        **dict.fromkeys(
            ["time_to_first_engagement", "time_to_first_completed_task"], random_hours
        ),
        **dict.fromkeys(["num_tasks", "completed_tasks", "engagements"], random_count),
        **dict.fromkeys(["city", "location_interest"], one_of(*CITIES)),
        **dict.fromkeys(["source", "analytics_source"], one_of("search", "social", "")),
        "anonymous_id": lambda: rng.choice(
            ["", SHARED_COOKIE, *[f"cookie-{skewed_id(250)()}"] * 10]
        ),
        "visitor_id": skewed_id(90),
        "hit_number": lambda: rng.choice(
            [1, 1, 2, 3, 4, 1023, 1024, 1025, rng.randrange(9000)]
        ),
        "market": one_of(
            "US-DALLAS", "london-dallas", "us-irvine ", "uk-london", "brand", ""
        ),
        "product": one_of(*STATED_PRODUCTS),
        "product_orig": one_of(
            "Team", "Share", "Meet", "Not Specified", "team", "Team;Share"
        ),
        "campaign": one_of(*CAMPAIGNS),
        "unit": one_of("Unit A", "Unit B", "Not Specified"),
        "region": one_of("Americas", "EMEA", "Not Specified"),
        "true_paid": one_of(0, 0, 1, 1, 2),
        "acquisition_channel": one_of(*["Marketing"] * 8, "marketing", "Sales"),
        "digital_channel": one_of("Paid", "Paid", "paid", "Organic"),
        "location": one_of(
            *(row[0] for row in EDGE_CASE_GEO), "US_Dallas_01", "us_dallas_01"
        ),
        "acquisition_source": one_of("Web form", "Tour request", "Rep OUTREACH"),
        "email": lambda: rng.choice(EMAILS).format(rng.randrange(150)),
        "service_interest": one_of(
            "Private office", "Day desk ", 'Other, "details":\nline two', ""
        ),
        "pipeline_stage": one_of(
            "Closed Won",
            "Closed Won",
            "Closed Won",
            "Closed Lost",
            "closed won",
            "Proposal",
        ),
        "lease_term": one_of(None, -1, 0, 1, 3, 12, 36),
        "title": one_of(*TITLES),
        "isr_review": one_of(
            "Contacted, Tour Booked",
            "Contacted, Closed Won",
            "No Response",
            "no response",
            "",
        ),
        "engagement_type": one_of("EMAIL", "CALL", "call", ""),
        "medium": one_of(
            "cpc",
            " CPC",
            "paid-social",
            "unpaid-listing",
            "organic",
            "(none)",
            "START",
            "",
        ),
        "continent": one_of("Americas", "Europe", "(not set)", "Asia"),
        "page_path": one_of(*PAGES),
    }

    tables = {"geo": EDGE_CASE_GEO}
    for table in sorted(EXTRACT_SCHEMAS.keys() - tables.keys()):
        required, columns = (
            NON_NULL_COLUMNS.get(table, ()),
            EXTRACT_SCHEMAS[table].names,
        )
        rows = [
            {
                column: (
                    generators[column]()
                    if column in required or rng.random() > 0.07
                    else None
                )
                for column in columns
            }
            for _ in range(ROW_COUNTS.get(table, 300))
        ]
        if table in UNIQUE_KEYS:
            tables[table] = [
                {**row, UNIQUE_KEYS[table]: i} for i, row in enumerate(rows)
            ]
        else:
            tables[table] = rows + rng.sample(rows, len(rows) // 10)
    return tables
