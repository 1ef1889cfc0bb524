"""Funnel constants and configurable business rules."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal

UNSPECIFIED = "Not Specified"

# Offices, desks and meeting rooms.
PRODUCTS = ("Team", "Share", "Meet")

# Fact table measures, in funnel order.
SPEND = "marketing spend"
TRAFFIC = "web_traffic"
LEADS = "leads"
OPPORTUNITIES = "opptys"
TOUR_CREATED = "tour_created"
TOUR_SCHEDULED = "tour_scheduled"
WON = "won"
REVENUE = "deal_revenue"
MEASURES = (
    SPEND,
    TRAFFIC,
    LEADS,
    OPPORTUNITIES,
    TOUR_CREATED,
    TOUR_SCHEDULED,
    WON,
    REVENUE,
)

# CRM picklist values.
MARKETING_CHANNEL = "Marketing"
PAID_CHANNEL = "Paid"
CLOSED_WON = "Closed Won"
CLOSED_LOST = "Closed Lost"
CONVERTED_OUTCOMES = ("Contacted, Tour Booked", "Contacted, Closed Won")

# Meeting types tracked in the funnel.
TOUR = "Tour"
CALL = "Call"

# The ID shared by all browsers that reject cookies, and the booking confirmation page.
SHARED_COOKIE = "00000000-00000000"
BOOKING_PAGE = "/thank-you"

# Allocation weights for events that do not specify a single product.
DEFAULT_SPLIT = {
    "Team": Decimal("0.4"),
    "Share": Decimal("0.4"),
    "Meet": Decimal("0.2"),
}

# Default lease term in months when a deal has none; the first matching product applies.
DEFAULT_TERMS = {"Team": 12, "Share": 3}

# Advertised cities, each mapped to a regex that matches its web page paths.
MARKET_PAGES = {
    "Dallas": "dallas|park-district",
    "Irvine": "irvine|park-place|orange.county",
    "London": "london|hammersmith|st-mary|st-martin",
}


@dataclass(frozen=True)
class Rules:
    """Company-specific configuration for transforming extracts into facts.

    Attributes:
        brand_prefix: prefix that the CRM adds to product names.
        tour_phrase, call_phrase: phrases that the booking forms add to meeting titles.
        paid_media: substrings of the medium that identify a paid web session.
        revenue_precedence: product priority for attributing the revenue of a multi-product deal.
        split, default_terms, market_pages: see the defaults above.
    """

    brand_prefix: str = "Acme "
    tour_phrase: str = "excited for your tour"
    call_phrase: str = "learn more about acme"
    paid_media: Sequence[str] = ("cpc", "ppc", "paid")
    revenue_precedence: Sequence[str] = ("Team", "Meet", "Share")
    split: Mapping[str, Decimal] = field(default_factory=DEFAULT_SPLIT.copy)
    default_terms: Mapping[str, int] = field(default_factory=DEFAULT_TERMS.copy)
    market_pages: Mapping[str, str] = field(default_factory=MARKET_PAGES.copy)

    def __post_init__(self) -> None:
        if set(self.split) != set(PRODUCTS) or any(
            isinstance(weight, float) for weight in self.split.values()
        ):
            raise ValueError(
                f"split must give an exact number, such as a Decimal, for each of {', '.join(PRODUCTS)}"
            )
        if sum(self.split.values()) != 1:
            raise ValueError(
                "split must sum to 1, or allocation would make or lose value"
            )

    @classmethod
    def from_toml(cls, text: str) -> "Rules":
        """Parse rules from TOML keyed by field name. Omitted fields keep their defaults."""
        return cls(**tomllib.loads(text, parse_float=Decimal))

    @property
    def markets(self) -> tuple[str, ...]:
        """The advertised cities. Text that matches several is assigned to the first."""
        return tuple(self.market_pages)


DEFAULT_RULES = Rules()


def column_name(label: str) -> str:
    """Return the snake_case column name for a measure, product or city in a wide table."""
    return label.lower().replace(" ", "_")
