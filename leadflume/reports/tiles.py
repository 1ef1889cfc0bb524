"""Dashboard summary tiles as (tile, value, text) rows, formatted for display or posting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflume.functions.labels import format_count, format_dollars, format_share
from leadflume.operators.reshape import union_all
from leadflume.reports.kpis import KPIS

NOT_AVAILABLE = "n/a"
TILE_COLUMNS = ("tile", "value", "text")


def kpi_tiles(scorecard: DataFrame) -> DataFrame:
    """Format rates as percentages and other KPIs as dollars. Null KPIs show the missing measure, or "n/a"."""
    value = F.col("value")
    rate_kpis = [name for name, kpi in KPIS.items() if kpi.bands]
    label = F.when(F.col("kpi").isin(rate_kpis), format_share(value / 100)).otherwise(
        format_dollars(value, decimals=2)
    )
    missing_label = F.concat(
        F.lit("no "), F.replace("missing_measure", F.lit("_"), F.lit(" "))
    )
    return scorecard.select(
        "kpi", value, F.coalesce(label, missing_label, F.lit(NOT_AVAILABLE))
    ).toDF(*TILE_COLUMNS)


def sales_rep_tiles(
    summary_metrics: DataFrame, engagement_total: DataFrame
) -> DataFrame:
    """Build tiles for the reps' contacts, open tasks, conversion rate, hours to first contact and engagements."""
    labels = {
        "customers": format_count(F.col("customers")),
        "open_tasks": format_count(F.col("open_tasks")),
        "conversion": format_share(F.col("conversion")),
        "time_to_contact": F.format_number("time_to_contact", 1),
    }
    engagement_tile = _build_tiles(
        engagement_total, {"engagements": format_count(F.col("engagements"))}
    )
    return union_all([_build_tiles(summary_metrics, labels), engagement_tile]).fillna(
        NOT_AVAILABLE
    )


def _build_tiles(metrics: DataFrame, labels: dict[str, Column]) -> DataFrame:
    structs = (
        F.struct(F.lit(name), F.col(name).cast("double").alias("value"), label)
        for name, label in labels.items()
    )
    return metrics.select(F.inline(F.array(*structs))).toDF(*TILE_COLUMNS)
