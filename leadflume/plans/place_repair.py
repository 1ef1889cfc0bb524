"""Repair misspelt place names, which would otherwise make a rebuild drop visits and leave leads without a city."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflume.operators.filters import filter_not_null
from leadflume.operators.joins import lookup_dimension
from leadflume.operators.reshape import conform_to_schema, union_all
from leadflume.operators.similarity import nearest_targets
from leadflume.sources.extracts import Tables, override_tables
from leadflume.sources.scratch import materialize
from leadflume.sources.store import Store, Version

MAX_DISTANCE = 2

# Table name -> (its place column, the geo column with the canonical spellings).
PLACE_COLUMNS = {"visits": ("city", "city"), "contacts": ("location", "location_id")}
REPAIR_COLUMNS = (
    "table_name",
    "stated",
    "row_count",
    "distance",
    "candidates",
    "repaired",
)


def place_repairs(tables: Tables, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Return each `stated` place missing from geo, with its row count and closest matches within `max_distance`.

    The edit `distance` is case-insensitive, and `repaired` is set only when `candidates` is exactly 1. Rows are first
    aggregated by spelling, so the cost of fuzzy matching does not depend on how many rows share a spelling.
    """

    def find_repairs(table: str, column: str, geo_column: str) -> DataFrame:
        known_places = tables["geo"].select(F.col(geo_column).alias("stated"))
        counts = (
            filter_not_null(tables[table], column)
            .groupBy(column)
            .count()
            .toDF("stated", "row_count")
        )
        unmatched = materialize(
            lookup_dimension(counts, known_places, "stated", "left_anti")
        )
        matches = nearest_targets(
            unmatched.select("stated"), known_places, max_distance
        )
        joined = unmatched.join(
            matches.withColumnsRenamed({"text": "stated", "target": "repaired"}),
            "stated",
            "left",
        )
        return conform_to_schema(
            joined.fillna(0, "candidates"), REPAIR_COLUMNS, table_name=F.lit(table)
        )

    return union_all(
        find_repairs(table, *columns) for table, columns in PLACE_COLUMNS.items()
    )


def apply_repairs(tables: Tables, repairs: DataFrame) -> dict[str, DataFrame]:
    """Apply the output of `place_repairs` to visits and contacts, preserving all rows and all other values."""

    def repair_table(table: str, column: str) -> DataFrame:
        table_repairs = filter_not_null(repairs, "repaired").where(
            F.col("table_name") == table
        )
        joined = lookup_dimension(
            tables[table],
            table_repairs.select(F.col("stated").alias(column), "repaired"),
            column,
        )
        return conform_to_schema(
            joined, tables[table].columns, **{column: F.coalesce("repaired", column)}
        )

    return {
        table: repair_table(table, column)
        for table, (column, _) in PLACE_COLUMNS.items()
    }


def with_repaired_places(tables: Tables, max_distance: int = MAX_DISTANCE) -> Tables:
    """Return all `tables` with place names repaired in visits and contacts, for use by any job that takes extracts."""
    return override_tables(
        tables,
        **apply_repairs(tables, materialize(place_repairs(tables, max_distance)))
    )


def publish_repairs(
    tables: Tables, output_dir: str, max_distance: int = MAX_DISTANCE
) -> Version:
    """Publish the `repairs` table together with the repaired `visits` and `contacts`."""
    repairs = place_repairs(tables, max_distance)
    draft = Store(repairs.sparkSession, output_dir).draft().write({"repairs": repairs})
    return draft.write(apply_repairs(tables, draft.read("repairs"))).publish(
        max_distance=max_distance
    )
