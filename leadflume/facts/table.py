"""Build the fact table from all sources."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from leadflume.facts import crm
from leadflume.facts.layout import allocate, to_facts
from leadflume.facts.spend import build_spend_events
from leadflume.facts.traffic import DETAIL_TYPES, build_traffic_events, count_visitors
from leadflume.operators.filters import filter_measures
from leadflume.operators.reshape import conform_to_schema, union_all
from leadflume.rules import (
    DEFAULT_RULES,
    LEADS,
    MEASURES,
    SPEND,
    TOUR_CREATED,
    TOUR_SCHEDULED,
    TRAFFIC,
    Rules,
)
from leadflume.selection import Selection, validate_choice
from leadflume.sources.extracts import Tables

TOTAL_COLUMNS = ("measure", "city", "product_orig", "product", "value")


def build_facts(
    tables: Tables, measures: Sequence[str] = MEASURES, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the fact table for the given measures, reading only the source tables they require."""
    return to_facts(build_events(tables, measures, rules))


def build_events(
    tables: Tables, measures: Sequence[str] = MEASURES, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the allocated events for the given measures, one row per event."""
    return _build_allocated_events(
        tables, measures, rules, traffic_added_over=(), within=None
    )


def build_facts_for_totals(
    tables: Tables,
    columns: Sequence[str],
    measures: Sequence[str] = MEASURES,
    rules: Rules = DEFAULT_RULES,
    within: Selection | None = None,
) -> DataFrame:
    """Build facts with just `TOTAL_COLUMNS` and the given `columns`, for reports that only sum values.

    Totals grouped by these columns match the full table. The result is smaller and cheaper to compute because web
    traffic is rolled up over the omitted columns. With `within`, totals match for facts whose funnel or cohort date
    is in range; other facts may be missing.
    """
    date_columns = {"funnel": "dau_date", "cohort": "cohort_date"}
    required_columns = {
        date_columns.get(column.partition("_")[0], column) for column in columns
    }
    events = _build_allocated_events(
        tables,
        measures,
        rules,
        [name for name in DETAIL_TYPES if name not in required_columns],
        within,
    )
    return conform_to_schema(
        to_facts(events), list(dict.fromkeys([*TOTAL_COLUMNS, *columns]))
    )


def _build_allocated_events(
    tables: Tables,
    measures: Sequence[str],
    rules: Rules,
    traffic_added_over: Sequence[str],
    within: Selection | None,
) -> DataFrame:
    for measure in measures:
        validate_choice("measure", measure, MEASURES)
    events = []
    if TRAFFIC in measures:
        counts = count_visitors(
            tables["visits"], tables["geo"], traffic_added_over, within
        )
        events.append(build_traffic_events(counts, tables["geo"]))
    if LEADS in measures:
        events.append(crm.build_lead_events(tables["contacts"], tables["geo"], rules))
    if TOUR_CREATED in measures or TOUR_SCHEDULED in measures:
        events.append(filter_measures(crm.build_tour_events(tables, rules), measures))
    if deal_measures := [
        measure for measure in crm.DEAL_MEASURES if measure in measures
    ]:
        events.append(crm.build_deal_events(tables["deals"], deal_measures, rules))

    allocated = [allocate(union_all(events), rules)] if events else []
    if SPEND in measures:
        allocated.append(build_spend_events(tables["spend"], tables["geo"], rules))
    return union_all(allocated)
