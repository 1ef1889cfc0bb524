"""Funnel reports: totals for each stage from traffic to wins, and stage-to-stage conversion rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflume.functions.labels import format_count, format_share
from leadflume.functions.numbers import log_width, ratio, total
from leadflume.operators.filters import filter_measures, filter_facts
from leadflume.operators.reshape import conform_to_schema, position_in, unpivot
from leadflume.selection import Selection


def stage_totals(
    facts: DataFrame, stages: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the `total` and `stage_order` of each `stage` per group, omitting stages with no facts."""
    totals = (
        filter_measures(facts, stages)
        .groupBy(*by, "measure")
        .agg(total("value").alias("total"))
    )
    stage = F.col("measure")
    return conform_to_schema(
        totals,
        [*by, "stage_order", "stage", "total"],
        stage=stage,
        stage_order=position_in(stage, stages),
    )


def with_conversion_rates(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the conversion rate from the previous stage present. Expects at most one row per group and stage."""
    previous_total = F.lag("total").over(Window.partitionBy(*by).orderBy("stage_order"))
    return totals.withColumn("conversion", ratio(F.col("total"), previous_total))


def stage_funnel(facts: DataFrame, selection: Selection) -> DataFrame:
    """Build the selected funnel in stage order, with each stage's total, chart width and conversion rate."""
    totals = stage_totals(filter_facts(facts, selection), selection.stages)
    return with_conversion_rates(
        totals.withColumn("log_width", log_width(F.col("total")))
    ).orderBy("stage_order")


def with_labels(funnel: DataFrame) -> DataFrame:
    """Add a display label for each stage, such as "1,234 (6.3%)"."""
    conversion_label = F.concat(
        F.lit("("), format_share(F.col("conversion")), F.lit(")")
    )
    return funnel.withColumn(
        "label", F.concat_ws(" ", format_count(F.col("total")), conversion_label)
    )


def segmented_funnel(
    facts: DataFrame, stages: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Build a funnel for each combination of the `by` columns in a single pass over the facts."""
    return with_conversion_rates(stage_totals(facts, stages, by), by)


def get_filter_options(facts: DataFrame) -> DataFrame:
    """Return the distinct products and cities available as filters, as (dimension, value) rows."""
    dimensions = {"product": "product", "city": "city"}
    return unpivot(
        facts.select(*dimensions), dimensions, "dimension", "value"
    ).distinct()
