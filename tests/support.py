"""Helpers for building small inputs and comparing results."""

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadflume.sources.schemas import DATE, DECIMAL, EXTRACT_SCHEMAS, TIME
from leadflume.sources.store import Version

PARSERS = {DATE: date.fromisoformat, TIME: datetime.fromisoformat, DECIMAL: Decimal}
SQL_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}


def sample_dir(scale: str) -> str:
    """Return the directory of sample extracts for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def arrow_table(schema: StructType, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from rows given as mappings or sequences.

    Omitted columns are null. Dates, timestamps and decimals are parsed from their string form.
    """

    def parse_row(row: Mapping | Sequence) -> dict:
        values = row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        parsers = {name: PARSERS.get(schema[name].dataType) for name in values}
        return {
            name: parsers[name](str(v)) if parsers[name] and v is not None else v
            for name, v in values.items()
        }

    return pa.Table.from_pylist(
        [parse_row(row) for row in rows], to_arrow_schema(schema)
    )


def make_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame from rows. `schema` may be an extract name, a DDL string or a StructType."""
    if isinstance(schema, str):
        schema = EXTRACT_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def write_extracts(folder: Path, **rows: Iterable[Mapping | Sequence]) -> str:
    """Write every extract to `folder` as Parquet and return the path. Omitted extracts are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table, schema in EXTRACT_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, rows.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def read_rows(folder: str, table: str) -> list[dict]:
    """Read an extract as a list of dicts."""
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def run_sql(folder: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over the extracts in `folder` and return its rows."""
    with duckdb.connect() as connection:
        for table in EXTRACT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        return connection.sql(sql).fetchall()


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, preserving row order."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs have the same rows, including duplicates, ignoring order and float rounding error."""
    inputs = (
        collect_tuples(data) if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    actual_counts, expected_counts = (Counter(map(_hashable, rows)) for rows in inputs)
    unexpected, missing = (
        sorted(diff.elements(), key=_row_sort_key)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert len(unexpected) == len(
        missing
    ), f"surplus rows {unexpected[:3]}, missing rows {missing[:3]}"
    for left, right in zip(unexpected, missing):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that `df` has the same column names, types and rows as a DuckDB query."""
    actual_schema = [
        (name, SQL_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ]
    expected_schema = [column[:2] for column in run_sql(folder, f"DESCRIBE {sql}")]
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_same_rows(df, run_sql(folder, sql))


def initial_plan(df: DataFrame) -> str:
    """Return the physical plan before execution."""
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df: DataFrame) -> str:
    """Execute `df` and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def file_mtimes(folder: Path) -> dict[Path, int]:
    """Map every file under `folder` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at_publish(number: int, *, after: bool = False) -> Iterator[None]:
    """Simulate a crash just before publish call `number` (1-based), or just after it if `after` is set."""
    original_publish = Version.publish
    call_counter = count(1)

    def publish_with_crash(version: Version, **metadata) -> Version:
        if next(call_counter) != number:
            return original_publish(version, **metadata)
        if after:
            original_publish(version, **metadata)
        raise SimulatedCrash

    with patch.object(Version, "publish", publish_with_crash), pytest.raises(
        (SimulatedCrash, StreamingQueryException)
    ):
        yield


def _hashable(row: tuple) -> tuple:
    return tuple(tuple(value) if isinstance(value, list) else value for value in row)


def _row_sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return (
        [isinstance(value, float) for value in row],
        non_float_keys,
        [f"{v:.6e}" for v in row if isinstance(v, float)],
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
