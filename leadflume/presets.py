"""Default arguments for the predefined queries.

Only the CLI reads the system clock, so results are reproducible. These defaults pin a single reporting date; pass
explicit dates to report on another.
"""

from datetime import date, datetime

from leadflume.selection import Selection

TODAY = date(2025, 2, 13)
YESTERDAY = date(2025, 2, 12)

# The Monday of the first week that the extracts cover completely.
FIRST_FULL_WEEK = date(2023, 1, 2)

# The late-arriving data jobs treat rows received at or after this timestamp as the new batch.
DELIVERY_START = datetime(2025, 1, 1)

# Models are trained on rows created before this date and score the rest.
TRAINING_END = date(2024, 7, 1)

# The locations that are open for business, and the stated products that a contact can request there.
OPEN_LOCATIONS = (
    "US_Dallas_01",
    "US_Irvine_01",
    "UK_London_01",
    "UK_London_02",
    "UK_London_03",
)
SOLD_PRODUCTS = ("Acme Team", "Acme Share", "Acme Meet", "Not Specified")


def past_year(**choices) -> Selection:
    """Build a selection for the year before the pinned reporting date, with `choices` as additional options."""
    return Selection.past_year(TODAY, **choices)


PAST_YEAR = past_year()
