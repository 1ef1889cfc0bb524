"""Dashboard report parameters: date range, product and city filters, and counting options."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from leadflume.functions.calendar import GRAINS
from leadflume.rules import (
    LEADS,
    OPPORTUNITIES,
    TOUR_CREATED,
    TOUR_SCHEDULED,
    TRAFFIC,
    WON,
)

DATE_COLUMNS = {"cohort": "cohort_date", "event": "funnel_date"}
PRODUCT_COLUMNS = {"blended": "product", "explicit": "product_orig"}
TOUR_MEASURES = {"scheduled": TOUR_SCHEDULED, "created": TOUR_CREATED}


def validate_choice(name: str, value: str, choices: Collection[str]) -> None:
    """Raise a ValueError listing the valid choices if `value` is not one of them."""
    if value not in choices:
        raise ValueError(f"unknown {name} {value!r}; choose from {', '.join(choices)}")


@dataclass(frozen=True)
class Selection:
    """Report parameters. They select columns when the plan is built, so they add no per-row cost.

    Attributes:
        start, end: the inclusive date range.
        products, cities: keep rows that contain any of these substrings; an empty sequence disables the filter.
        date_basis: "cohort" dates an event by when its visitor or contact was acquired, "event" by when it happened.
        grain: the time grain of trends: "week", "month" or "quarter".
        attribution: "blended" counts the selected products' allocated share of every event; "explicit" gives full
            credit to events that specify a selected product.
        tour_basis: whether the funnel counts a tour when it is "scheduled" to start or when it was "created".
        to_date: if set, trends are period-to-date, cutting off every period at this date's offset in its own period.
    """

    start: date
    end: date
    products: Sequence[str] = ()
    cities: Sequence[str] = ()
    date_basis: str = "cohort"
    grain: str = "month"
    attribution: str = "blended"
    tour_basis: str = "scheduled"
    to_date: date | None = None

    def __post_init__(self) -> None:
        validate_choice("date basis", self.date_basis, DATE_COLUMNS)
        validate_choice("grain", self.grain, GRAINS)
        validate_choice("attribution", self.attribution, PRODUCT_COLUMNS)
        validate_choice("tour basis", self.tour_basis, TOUR_MEASURES)
        if isinstance(self.products, str) or isinstance(self.cities, str):
            raise TypeError(
                "products and cities are sequences of names, not single strings"
            )
        if self.start > self.end:
            raise ValueError(
                f"the range starts on {self.start}, after its end on {self.end}"
            )

    @classmethod
    def past_year(cls, today: date, **choices) -> "Selection":
        """Create a selection from one year before `today` through yesterday."""
        day = 28 if (today.month, today.day) == (2, 29) else today.day
        return cls(
            today.replace(year=today.year - 1, day=day),
            today - timedelta(days=1),
            **choices,
        )

    @property
    def date_column(self) -> str:
        """The fact column used for date filtering and grouping by period."""
        return DATE_COLUMNS[self.date_basis]

    @property
    def product_column(self) -> str:
        """The fact column used for product filtering."""
        return PRODUCT_COLUMNS[self.attribution]

    @property
    def stages(self) -> tuple[str, ...]:
        """The funnel stage measures, in order."""
        return funnel_order(self.tour_basis)


def funnel_order(tour_basis: str = "scheduled") -> tuple[str, ...]:
    """Return the five stages from traffic to wins, using the tour measure for `tour_basis`."""
    return (TRAFFIC, LEADS, OPPORTUNITIES, TOUR_MEASURES[tour_basis], WON)
