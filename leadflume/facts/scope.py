"""Filters that restrict the funnel to the locations and products being sold and exclude outbound sales leads."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflume.facts import crm
from leadflume.facts.layout import allocate, to_facts
from leadflume.functions.numbers import sum_or_zero
from leadflume.functions.text import contains_any_ignore_case
from leadflume.operators.reshape import union_all
from leadflume.rules import (
    DEFAULT_RULES,
    LEADS,
    OPPORTUNITIES,
    REVENUE,
    TOUR_CREATED,
    TOUR_SCHEDULED,
    WON,
    Rules,
)
from leadflume.sources.extracts import Tables, override_tables

CRM_MEASURES = (LEADS, OPPORTUNITIES, TOUR_CREATED, TOUR_SCHEDULED, WON, REVENUE)


@dataclass(frozen=True)
class Scope:
    """Allowed locations, allowed stated products (contacts only), and an acquisition source substring to exclude."""

    locations: Sequence[str]
    products: Sequence[str]
    excluded_source: str = "outreach"

    def __post_init__(self) -> None:
        for name in ("locations", "products"):
            if isinstance(getattr(self, name), str):
                raise TypeError(f"{name} is a sequence of names, not a single string")
            # Deduplicate and sort so that equivalent scopes compare equal regardless of input order.
            object.__setattr__(self, name, tuple(sorted(set(getattr(self, name)))))

    def has_deal(self) -> Column:
        """Return whether a deal is in scope. A null source is allowed; a null location is not."""
        is_excluded = contains_any_ignore_case(
            F.col("acquisition_source"), self.excluded_source
        )
        return F.col("location").isin(list(self.locations)) & ~is_excluded

    def has_contact(self) -> Column:
        """Return whether a contact is in scope. The result also applies to the contact's tours."""
        return self.has_deal() & F.col("product").isin(list(self.products))


def apply_scope(tables: Tables, scope: Scope) -> Tables:
    """Return `tables` with contacts and deals filtered to the scope. The result is valid input for any job."""
    return override_tables(
        tables,
        contacts=tables["contacts"].where(scope.has_contact()),
        deals=tables["deals"].where(scope.has_deal()),
    )


def compute_scope_totals(
    tables: Tables, scope: Scope, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the overall `total` and the in-scope `scoped_total` per CRM measure and cohort month."""
    contacts = tables["contacts"].withColumn("in_scope", scope.has_contact())
    flag_columns = ["in_scope"]
    events = [
        crm.build_lead_events(contacts, tables["geo"], rules, keep=flag_columns),
        crm.build_tour_events(
            override_tables(tables, contacts=contacts), rules, keep=flag_columns
        ),
        crm.build_deal_events(
            tables["deals"].withColumn("in_scope", scope.has_deal()),
            rules=rules,
            keep=flag_columns,
        ),
    ]
    scoped_value = F.when(F.col("in_scope"), F.col("value"))
    return (
        to_facts(allocate(union_all(events), rules), keep=flag_columns)
        .groupBy("measure", "cohort_month")
        .agg(
            sum_or_zero("value").alias("total"),
            sum_or_zero(scoped_value).alias("scoped_total"),
        )
    )
