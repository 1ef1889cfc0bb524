"""Validate every Parquet file of a table against its declared schema.

Spark infers the schema from one file and fills columns missing from other files with nulls, which silently understates
totals. Schema merging does not detect this either, because the merged schema still contains the column.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from leadflume.sources.schemas import (
    DATE,
    EXTRACT_SCHEMAS,
    TEXT,
    TIME,
    SchemaError,
    check_schema,
)

# Sentinels for columns missing from a file. They are outside the range of real data, so min/max stats rule them out.
MISSING_NUMBER_SENTINEL = "-2147483629"
MISSING_COLUMN_SENTINELS = {
    TEXT: "\U0010ffff absent from the file",
    DATE: "9876-05-04",
    TIME: "9876-05-04 03:02:01",
}


def validate_file_schemas(
    spark: SparkSession, table: str, files: Sequence[str]
) -> None:
    """Raise a SchemaError identifying the file if any URI in `files` has a missing column or type mismatch.

    Executors read the Parquet footers and group the files by schema. Spark then infers the schema of one file per
    group. Partition columns encoded in the path, as in `dau_date=2024-01-01`, need not be stored in the file.
    """
    for file in _candidate_files(spark, table, files) if len(files) > 1 else files:
        try:
            check_schema(
                table,
                spark.read.parquet(unquote(file)).schema,
                _stored_columns(table, file),
            )
        except SchemaError as error:
            raise SchemaError(f"{error} in {file}") from None


def with_sentinel_defaults(schema: StructType) -> StructType:
    """Return a schema that makes Spark fill columns missing from a file with sentinels instead of nulls."""
    return StructType(
        [
            StructField(
                f.name, f.dataType, metadata={"EXISTS_DEFAULT": _sentinel_sql(f)}
            )
            for f in schema
        ]
    )


def has_all_columns(table: str) -> Column:
    """Build a predicate asserting that a row read using `with_sentinel_defaults` has no missing columns.

    It evaluates to true, or raises an error identifying the file and the missing column.
    """
    missing_columns = [
        F.when(_is_sentinel(field), field.name) for field in EXTRACT_SCHEMAS[table]
    ]
    # `input_file_name` also stops Spark from pushing later filters below this one, where they could hide a bad file.
    message = F.format_string(
        f"{table}: %s is missing in %s",
        F.coalesce(*missing_columns),
        F.input_file_name(),
    )
    return F.assert_true(F.coalesce(*missing_columns).isNull(), message).isNull()


def _sentinel_sql(field: StructField) -> str:
    return f"CAST('{MISSING_COLUMN_SENTINELS.get(field.dataType, MISSING_NUMBER_SENTINEL)}' AS {field.dataType.simpleString()})"


def _is_sentinel(field: StructField) -> Column:
    return F.col(field.name) == F.expr(_sentinel_sql(field))


def _stored_columns(table: str, file: str) -> StructType:
    return StructType(
        [
            field
            for field in EXTRACT_SCHEMAS[table]
            if f"/{field.name}=" not in file.lower()
        ]
    )


def _candidate_files(
    spark: SparkSession, table: str, files: Sequence[str]
) -> Iterator[str]:
    """Yield a small subset of `files` that includes an invalid file if one exists."""

    def read_schema(file: str) -> str | None:
        try:
            return pq.read_schema(file.replace("s3a:", "s3:", 1)).to_string(
                False, False, False
            )
        except (OSError, pa.ArrowException):
            return None

    def add_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "layout",
                pa.array(map(read_schema, batch["file"].to_pylist()), pa.string()),
            )

    files_df = spark.createDataFrame(pa.table({"file": files})).repartition(
        spark.sparkContext.defaultParallelism
    )
    schemas_df = (
        files_df.mapInArrow(add_schemas, "file string, layout string")
        .groupBy("layout")
        .agg(F.min("file"))
    )
    samples = dict(schemas_df.collect())
    yield from (
        _bisect_invalid_files(spark, table, sorted(files))
        if None in samples
        else sorted(samples.values())
    )


def _bisect_invalid_files(
    spark: SparkSession, table: str, files: Sequence[str]
) -> Iterator[str]:
    """Validate files in groups and bisect any group that fails. Used for storage that only Spark can read."""
    if len(files) == 1:
        yield files[0]
    elif not _all_match_schema(spark, table, files):
        yield from _bisect_invalid_files(spark, table, files[: len(files) // 2])
        yield from _bisect_invalid_files(spark, table, files[len(files) // 2 :])


def _all_match_schema(spark: SparkSession, table: str, files: Sequence[str]) -> bool:
    """Check for type mismatches by merging schemas, and for missing columns by filtering on sentinels.

    Parquet statistics let the filter skip files that have the columns. Spark does not use statistics for timestamps,
    so those columns are checked separately and are the only ones scanned.
    """
    paths = [unquote(file) for file in files]
    expected_schema = _stored_columns(table, files[0])
    try:
        check_schema(
            table, spark.read.parquet(*paths, mergeSchema=True).schema, expected_schema
        )
    except (SchemaError, PySparkException, Py4JJavaError):
        return False
    df = spark.read.schema(with_sentinel_defaults(expected_schema)).parquet(*paths)
    timestamp_fields = [field for field in expected_schema if field.dataType == TIME]
    groups = filter(
        None,
        (
            timestamp_fields,
            [field for field in expected_schema if field not in timestamp_fields],
        ),
    )
    return not any(
        df.where(reduce(or_, map(_is_sentinel, fields))).count() for fields in groups
    )
