"""Enrich sales-rep activity with geo data by location, since rep-entered cities are often inconsistent or wrong."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflume.facts.geography import with_location
from leadflume.operators.reshape import conform_to_schema, union_all
from leadflume.sources.extracts import Tables

ACTIVITY_DATES = {
    "isr_summary": "first_task_create_date",
    "isr_detail": "engagement_date",
}
ACTIVITY_COLUMNS = (
    "table_name",
    "activity_date",
    "contact_id",
    "engagement_type",
    "engagements",
    "product",
    "location",
    "stated_city",
    "geo_city",
    "geo_unit",
)


def enrich_activity_with_geo(tables: Tables) -> dict[str, DataFrame]:
    """Add `geo_city` and `geo_unit` to both sales-rep tables by location, preserving all rows and columns."""
    return {
        table: with_location(
            tables[table], tables["geo"], geo_city="city", geo_unit="unit"
        )
        for table in ACTIVITY_DATES
    }


def activity_log(enriched_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the `enrich_activity_with_geo` tables into one schema, with both the stated and the looked-up city."""
    labelled_dfs = (
        df.withColumns(
            {"table_name": F.lit(table), "activity_date": F.col(ACTIVITY_DATES[table])}
        )
        for table, df in enriched_tables.items()
    )
    return conform_to_schema(
        union_all(labelled_dfs, pad=True), ACTIVITY_COLUMNS, stated_city=F.col("city")
    )
