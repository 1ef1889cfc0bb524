"""Bootstrap confidence intervals for KPIs, to distinguish real differences from sampling noise.

Each contact is resampled together with all its tours and deals. This preserves the correlation between a rate's
numerator and denominator, and lets one large customer widen the interval. Spend and traffic are held fixed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflume.facts import crm
from leadflume.facts.layout import allocate, to_facts
from leadflume.facts.table import build_facts_for_totals
from leadflume.functions.numbers import ratio, total
from leadflume.operators.bootstrap import bootstrap_totals
from leadflume.operators.filters import in_date_range, filter_segment
from leadflume.operators.reshape import union_all
from leadflume.reports.kpis import KPIS, Kpi
from leadflume.rules import (
    DEFAULT_RULES,
    REVENUE,
    SPEND,
    TRAFFIC,
    WON,
    Rules,
    column_name,
)
from leadflume.selection import DATE_COLUMNS, Selection
from leadflume.sources.extracts import Tables
from leadflume.sources.scratch import materialize

FIXED_MEASURES = (SPEND, TRAFFIC)
# At this resample count, the rank of an estimated 2.5% quantile has a standard error of 0.35 percentage points.
DEFAULT_RESAMPLES = 2000


def build_contact_facts(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build lead, tour, win and revenue facts keyed by `contact_id`, or by `deal_id` for deals with no contact."""
    keys = ["contact_id", "deal_id"]
    deals = tables["deals"].withColumn(
        "deal_id", F.when(F.isnull("contact_id"), F.col("deal_id"))
    )
    events = [
        crm.build_deal_events(deals, [WON, REVENUE], rules, keys),
        crm.build_lead_events(tables["contacts"], tables["geo"], rules, keys[:1]),
        crm.build_tour_events(tables, rules, keys[:1]),
    ]
    return to_facts(allocate(union_all(events, pad=True), rules), keys)


def bootstrap_kpi_intervals(
    tables: Tables,
    selection: Selection,
    level: float = 0.95,
    n_resamples: int = DEFAULT_RESAMPLES,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per scorecard KPI: its unrounded `value`, and `lower_bound`/`upper_bound` at confidence `level`.

    Resamples with a zero denominator are excluded from that KPI's interval. A KPI with a null value has null bounds.
    """
    if not 0 < level < 1 or n_resamples < 1:
        raise ValueError(
            "the level must lie between 0 and 1, and there must be a resample"
        )
    operands = {
        _operand_column_name(kpi, measure, selection): (
            measure,
            kpi.applied(selection).date_column,
        )
        for kpi in KPIS.values()
        for measure in kpi.measures
    }

    def aggregate_totals(
        facts: DataFrame, group_keys: list[str], fixed: bool
    ) -> DataFrame:
        sum_exprs = [
            total(
                F.when(
                    (F.col("measure") == measure)
                    & in_date_range(date_column, selection),
                    F.col("value"),
                )
            ).alias(name)
            for name, (measure, date_column) in operands.items()
            if (measure in FIXED_MEASURES) == fixed
        ]
        has_date_in_range = in_date_range("funnel_date", selection) | in_date_range(
            selection.date_column, selection
        )
        return (
            filter_segment(facts, selection)
            .where(has_date_in_range)
            .groupBy(*group_keys)
            .agg(*sum_exprs)
            .drop(*group_keys)
        )

    fixed_facts = build_facts_for_totals(
        tables, list(DATE_COLUMNS.values()), FIXED_MEASURES, rules, selection
    )
    fixed_totals = {
        name: F.lit(value)
        for name, value in aggregate_totals(fixed_facts, [], fixed=True)
        .first()
        .asDict()
        .items()
    }
    contact_totals = materialize(
        aggregate_totals(
            build_contact_facts(tables, rules), ["contact_id", "deal_id"], fixed=False
        )
    )
    observed_totals = contact_totals.agg(
        *(F.sum(name).alias(name) for name in contact_totals.columns)
    )
    samples = union_all(
        [bootstrap_totals(contact_totals, n_resamples), observed_totals], pad=True
    ).withColumns(fixed_totals)

    intervals = [
        _confidence_interval(name, _kpi_value(kpi, selection), level)
        for name, kpi in KPIS.items()
    ]
    return samples.agg(F.array(*intervals).alias("intervals")).select(
        F.inline("intervals")
    )


def _operand_column_name(kpi: Kpi, measure: str, selection: Selection) -> str:
    return f"{column_name(measure)}_by_{kpi.applied(selection).date_basis}"


def _kpi_value(kpi: Kpi, selection: Selection) -> Column:
    numerator, denominator = (
        F.col(_operand_column_name(kpi, measure, selection))
        for measure in (kpi.numerator, kpi.denominator)
    )
    return ratio(numerator.cast("double") * (100 if kpi.bands else 1), denominator)


def _confidence_interval(name: str, kpi_expr: Column, level: float) -> Column:
    """Compute a KPI's value and percentile interval. The row with a null `resample` holds the observed totals."""
    is_observed = F.isnull("resample")
    value = F.max(F.when(is_observed, kpi_expr))
    bounds = F.when(
        value.isNotNull(),
        F.percentile(
            F.when(~is_observed, kpi_expr), [(1 - level) / 2, (1 + level) / 2]
        ),
    )
    columns = {
        "kpi": F.lit(name),
        "value": value,
        "lower_bound": bounds[0],
        "upper_bound": bounds[1],
    }
    return F.struct(
        *(column.alias(field_name) for field_name, column in columns.items())
    )
