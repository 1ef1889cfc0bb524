"""Marketing KPIs: conversion rates, unit costs and return on ad spend."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflume.functions.numbers import percent, ratio, total
from leadflume.operators.filters import (
    in_date_range,
    filter_measures,
    filter_facts,
    filter_segment,
)
from leadflume.operators.reshape import pivot_measures
from leadflume.rules import (
    LEADS,
    REVENUE,
    SPEND,
    TOUR_SCHEDULED,
    TRAFFIC,
    WON,
    column_name,
)
from leadflume.selection import DATE_COLUMNS, Selection, validate_choice

BANDS = ("danger", "warning", "success")


@dataclass(frozen=True)
class Kpi:
    """A KPI defined as the ratio of two measure totals.

    A KPI with `bands` is a conversion rate: a rounded percentage, always by event date. The others are plain ratios on
    the selected date basis.
    """

    numerator: str
    denominator: str
    bands: tuple[tuple[int, int], ...] = ()

    @property
    def measures(self) -> list[str]:
        """The numerator and denominator measures, with spend first if present."""
        return sorted(
            (self.numerator, self.denominator), key=lambda measure: measure != SPEND
        )

    def applied(self, selection: Selection) -> Selection:
        """Return the effective selection for this KPI, forcing the event date basis for conversion rates."""
        return replace(selection, date_basis="event") if self.bands else selection

    def value(self, totals: dict[str, Column]) -> Column:
        """Compute the KPI from the measure totals; null if either is missing or the denominator is 0."""
        return (percent if self.bands else ratio)(
            totals[self.numerator], totals[self.denominator]
        )

    def missing(self, totals: dict[str, Column]) -> Column:
        """Return the first measure with a null total, checking spend first and leads last."""
        ordered_measures = sorted(self.measures, key=lambda measure: measure == LEADS)
        return F.coalesce(
            *(F.when(totals[measure].isNull(), measure) for measure in ordered_measures)
        )

    def band(self, value: Column) -> Column:
        """Return the best band whose inclusive range contains `value`, or null if none does."""
        matches = [
            F.when(value.between(low, high), band)
            for band, (low, high) in zip(BANDS, self.bands)
        ]
        return F.coalesce(*reversed(matches))


# The ranges are the danger, warning and success bands, in percent.
KPIS = {
    "visit_to_lead": Kpi(LEADS, TRAFFIC, ((0, 2), (2, 4), (5, 15))),
    "lead_to_tour": Kpi(TOUR_SCHEDULED, LEADS, ((0, 15), (15, 30), (30, 100))),
    "lead_to_won": Kpi(WON, LEADS, ((0, 5), (5, 15), (15, 25))),
    "cost_per_visitor": Kpi(SPEND, TRAFFIC),
    "cost_per_lead": Kpi(SPEND, LEADS),
    "cost_per_tour": Kpi(SPEND, TOUR_SCHEDULED),
    "cost_per_customer": Kpi(SPEND, WON),
    "roas": Kpi(REVENUE, SPEND),
}
KPI_MEASURES = tuple(
    dict.fromkeys(measure for kpi in KPIS.values() for measure in kpi.measures)
)


def single_kpi(facts: DataFrame, selection: Selection, name: str) -> DataFrame:
    """Return exactly one row with the totals of the KPI's two measures and its value in the column `name`."""
    validate_choice("KPI", name, KPIS)
    kpi = KPIS[name]
    filtered_facts = filter_facts(
        filter_measures(facts, kpi.measures), kpi.applied(selection)
    )
    totals = {measure: F.col(column_name(measure)) for measure in kpi.measures}
    return pivot_measures(filtered_facts, [], kpi.measures).withColumn(
        name, kpi.value(totals)
    )


def scorecard(facts: DataFrame, selection: Selection) -> DataFrame:
    """Return one row per KPI with its `value`, its `band`, and the `missing_measure` if it cannot be computed.

    Both date bases are computed in a single pass by grouping on the measure and an in-range flag for each basis.
    """
    in_range = {
        basis: in_date_range(DATE_COLUMNS[basis], selection)
        for basis in ("event", selection.date_basis)
    }
    subtotals = (
        filter_segment(filter_measures(facts, KPI_MEASURES), selection)
        .where(in_range["event"] | in_range[selection.date_basis])
        .groupBy("measure", *(flag.alias(basis) for basis, flag in in_range.items()))
        .agg(total("value").alias("value"))
    )

    def sum_measure(basis: str, measure: str) -> Column:
        return total(
            F.when(F.col(basis) & (F.col("measure") == measure), F.col("value"))
        )

    kpi_structs = []
    for name, kpi in KPIS.items():
        totals = {
            measure: sum_measure(kpi.applied(selection).date_basis, measure)
            for measure in kpi.measures
        }
        kpi_structs.append(
            F.struct(F.lit(name), kpi.value(totals), kpi.missing(totals))
        )
    kpi_rows = subtotals.agg(F.array(*kpi_structs).alias("figures")).select(
        F.inline("figures")
    )

    bands = [
        F.when(F.col("kpi") == name, kpi.band(F.col("value")))
        for name, kpi in KPIS.items()
        if kpi.bands
    ]
    return kpi_rows.toDF("kpi", "value", "missing_measure").withColumn(
        "band", F.coalesce(*bands)
    )
