"""Versioned Parquet storage with atomic commits, so readers never see a partial result.

Each run writes to its own directory, then adds a numbered commit marker that points to it:

    <root>/_published/0000000007.json
    <root>/0000000007-3fa9c2d1/<table>/part-*.parquet

An interrupted run leaves no marker and is never read. Nothing is overwritten or deleted, so a long-running report can
keep reading one version while the next is published.
"""

import json
import re
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass, field
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leadflume.operators.reshape import conform_to_schema
from leadflume.sources.files import Location
from leadflume.sources.schemas import check_schema

COMMIT_MARKERS_DIR = "_published"
VERSION_NAME = re.compile(r"(\d{10})-[0-9a-f]{8}")
MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_CONCURRENT_WRITERS = 16

# Each session's original writer limit, with one entry per active `_hold_writer_limit` context.
_active_writer_limits: dict[SparkSession, list[str]] = {}
_writer_limits_lock = Lock()


@dataclass
class Version:
    """The tables written by one run and their commit metadata (`notes`)."""

    store: "Store"
    number: int
    name: str
    schemas: dict[str, Any] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def folder(self) -> str:
        """The version directory, containing one Parquet subdirectory per table."""
        return f"{self.store.root}/{self.name}"

    def read(self, table: str, expected_schema: StructType | None = None) -> DataFrame:
        """Read a table with its stored schema, or validate and read it with `expected_schema` if given."""
        stored_schema = StructType.fromJson(self.schemas[table])
        if expected_schema is not None:
            check_schema(table, stored_schema, expected_schema)
        schema = expected_schema or stored_schema
        return conform_to_schema(
            self.store.spark.read.schema(schema).parquet(f"{self.folder}/{table}"),
            schema.names,
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return all tables in this version, keyed by name."""
        return {table: self.read(table) for table in self.schemas}

    def partitions(self, table: str) -> list[str]:
        """List a table's partition values as they appear in its directory names."""
        names = Location(self.store.spark, f"{self.folder}/{table}").names()
        return sorted(name.partition("=")[2] for name in names if "=" in name)

    def write(
        self,
        tables: Mapping[str, DataFrame],
        partition_by: Mapping[str, str | list[str]] | None = None,
        options: Mapping[str, Mapping[str, Any]] | None = None,
    ) -> "Version":
        """Write tables concurrently to this unpublished version, with per-table partition columns and options."""

        def write_table(table: str) -> None:
            writer = tables[table].write.options(**(options or {}).get(table, {}))
            writer.parquet(
                f"{self.folder}/{table}", partitionBy=(partition_by or {}).get(table)
            )

        first, *rest = tables
        limit_context = (
            _hold_writer_limit(self.store.spark) if partition_by else nullcontext()
        )
        with limit_context, ThreadPoolExecutor(len(tables)) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self.store.spark)(write_table), table
                )
                for table in rest
            ]
            write_table(first)
        for future in futures:
            future.result()
        self.schemas.update(
            {table: df.schema.jsonValue() for table, df in tables.items()}
        )
        return self

    def publish(self, **notes: Any) -> "Version":
        """Commit this version, storing `notes` as JSON metadata with dates serialized as strings.

        Raises FileExistsError if another run has already published this version number.
        """
        marker_json = json.dumps(
            {"name": self.name, "schemas": self.schemas, "notes": notes}, default=str
        )
        self.store.marker(self.number).create_text(marker_json)
        self.notes = json.loads(marker_json)["notes"]
        return self


class Store:
    """A directory of published versions. Supports one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def marker(self, number: int) -> Location:
        """Return the location of a version's commit marker."""
        return Location(
            self.spark, f"{self.root}/{COMMIT_MARKERS_DIR}/{number:010d}.json"
        )

    def latest(self) -> Version | None:
        """Return the latest published version, or None if there is none."""
        number = max(self._numbers(), default=None)
        return None if number is None else self._version(number)

    def current(self) -> Version:
        """Return the latest published version. Raises FileNotFoundError if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"nothing has been published in {self.root}")
        return version

    def previous(self) -> Version:
        """Return the version before the latest. Raises FileNotFoundError if there is none."""
        numbers = self._numbers()
        if len(numbers) < 2:
            raise FileNotFoundError(f"there is no earlier version in {self.root}")
        return self._version(numbers[-2])

    def draft(self, number: int | None = None) -> Version:
        """Create an empty, unpublished version, using the next version number by default."""
        if number is None:
            number = next_version_number(self.latest())
        return Version(self, number, f"{number:010d}-{uuid4().hex[:8]}")

    def replace(
        self,
        tables: Mapping[str, DataFrame],
        partition_by: Mapping[str, str] | None = None,
    ) -> Version:
        """Write and publish `tables` as a new version that supersedes the current one."""
        return self.draft().write(tables, partition_by).publish()

    def superseded(self) -> list[str]:
        """List paths a retention job may delete: old markers and directories the current marker does not reference."""
        current = self.current()
        marker_json = self.marker(current.number).read_text()
        paths = [
            self.marker(number).path
            for number in self._numbers()
            if number < current.number
        ]
        for name in sorted(Location(self.spark, self.root).names()):
            version_match = VERSION_NAME.fullmatch(name)
            if (
                version_match
                and int(version_match[1]) <= current.number
                and name not in marker_json
            ):
                paths.append(f"{self.root}/{name}")
        return paths

    def read_parts(self, parts: list[str], schema: StructType) -> DataFrame:
        """Read Parquet directories, given relative to the store root, as one DataFrame."""
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{part}" for part in parts)
        )

    def _version(self, number: int) -> Version:
        return Version(self, number, **json.loads(self.marker(number).read_text()))

    def _numbers(self) -> list[int]:
        names = Location(self.spark, f"{self.root}/{COMMIT_MARKERS_DIR}").names()
        return sorted(
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        )


def next_version_number(version: Version | None) -> int:
    """Return the version number after `version`, or 0 if it is None."""
    return 0 if version is None else version.number + 1


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which tasks keep one writer open per partition instead of sorting rows before writing.

    Use it for already clustered data. A task that sees more than `MAX_CONCURRENT_WRITERS` partitions sorts the rest.
    Contexts may overlap across threads: the last to exit restores the session's setting. Other concurrent partitioned
    writes should go through `Version.write` or use a separate session.
    """
    return _hold_writer_limit(spark, at_least=MAX_CONCURRENT_WRITERS)


@contextmanager
def _hold_writer_limit(spark: SparkSession, at_least: int = 0) -> Iterator[None]:
    """Prevent the session's concurrent writer limit from decreasing until all active contexts have exited.

    Spark reads the limit when planning a write and again when executing it. A write planned without a sort fails if
    the limit has been reset to zero in between.
    """
    with _writer_limits_lock:
        current_limit = spark.conf.get(MAX_WRITERS_SETTING)
        original_limit = (
            _active_writer_limits[spark][0]
            if spark in _active_writer_limits
            else current_limit
        )
        spark.conf.set(MAX_WRITERS_SETTING, max(int(current_limit), at_least))
        _active_writer_limits.setdefault(spark, []).append(original_limit)
    try:
        yield
    finally:
        with _writer_limits_lock:
            _active_writer_limits[spark].pop()
            if not _active_writer_limits[spark]:
                del _active_writer_limits[spark]
                spark.conf.set(MAX_WRITERS_SETTING, original_limit)
