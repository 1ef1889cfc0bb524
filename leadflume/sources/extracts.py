"""Read raw extracts: one Parquet file or directory per table, named `<table>.parquet`."""

from collections import ChainMap
from collections.abc import Iterator, Mapping
from datetime import date
from functools import lru_cache
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from leadflume.sources.files import Location
from leadflume.sources.footers import validate_file_schemas
from leadflume.sources.schemas import EXTRACT_SCHEMAS, SchemaError

Tables = Mapping[str, DataFrame]

# The arrival time column of each table that records one.
ARRIVAL_COLUMNS = {
    "spend": "received_at",
    "visits": "received_at",
    "contacts": "create_date",
    "deals": "create_date",
    "engagements": "created_at",
}


def read_extract(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one extract with its declared schema.

    Every file is validated against the schema first. A missing column or type mismatch raises a SchemaError.
    """
    path = f"{folder}/{table}.parquet"
    df = spark.read.schema(EXTRACT_SCHEMAS[table]).parquet(path)
    files = df.inputFiles()
    if not files:
        raise SchemaError(f"{table}: there is no file in {path}")
    if len(files) == 1:
        _validate_single_file(
            spark, table, files[0], Location(spark, unquote(files[0])).modified()
        )
    else:
        validate_file_schemas(spark, table, files)
    return df


@lru_cache(maxsize=256)
def _validate_single_file(
    spark: SparkSession, table: str, file: str, modified: int | None
) -> None:
    """Validate one file's schema. This runs a Spark job, so the result is cached until `modified` changes."""
    validate_file_schemas(spark, table, [file])


class Extracts(Tables):
    """A lazily loaded mapping of table names to the extracts in a directory.

    Jobs that need several tables accept any such mapping, so a plain dict of DataFrames also works.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in EXTRACT_SCHEMAS:
            raise KeyError(table)
        if table not in self._opened:
            self._opened[table] = read_extract(self._spark, self._folder, table)
        return self._opened[table]

    def __iter__(self) -> Iterator[str]:
        return iter(EXTRACT_SCHEMAS)

    def __len__(self) -> int:
        return len(EXTRACT_SCHEMAS)


def override_tables(tables: Tables, **overrides: DataFrame) -> Tables:
    """Return `tables` with `overrides` applied, without loading the other tables."""
    return ChainMap(overrides, tables)


def filter_arrived_before(tables: Tables, cutoff_date: date) -> Tables:
    """Filter out rows received or created on or after `cutoff_date`. Rows with no arrival date are kept."""
    filtered_tables = {
        table: tables[table].where(
            f"{column} < DATE '{cutoff_date:%Y-%m-%d}' OR {column} IS NULL"
        )
        for table, column in ARRIVAL_COLUMNS.items()
    }
    return override_tables(tables, **filtered_tables)
