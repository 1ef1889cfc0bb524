"""Incrementally updated tables whose write cost scales with the size of the change rather than the table."""

from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import nullcontext
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from leadflume.operators.joins import semi_join_keys
from leadflume.operators.reshape import conform_to_schema
from leadflume.sources.schemas import LONG
from leadflume.sources.store import Store, Version, next_version_number, unsorted_writes

UNDATED = "undated"


class KeyedTable:
    """A merge-on-read table with one row per key, updated by upserts.

    An upsert writes only the changed rows, which are merged by key on read. The latest row wins by default;
    `aggregations` maps columns to an aggregate such as `F.sum` or `F.max` instead. Once `max_parts` upserts have
    accumulated, they are compacted into one to keep reads fast.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        aggregations: Mapping[str, Callable[[str], Column]] | None = None,
        max_parts: int = 32,
    ):
        self.store = Store(spark, folder)
        self._columns = schema.names
        self._stored_schema = StructType([*schema, StructField("_batch", LONG)])
        self._keys = list(keys)
        self._combine = aggregations or {}
        self._max_parts = max_parts

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the keys in `only`. Key matching is null-safe."""
        df = self.store.read_parts(_parts(self.store.latest()), self._stored_schema)
        return self._merged(
            df if only is None else semi_join_keys(df, only.select(*self._keys))
        )

    def read_unmerged(self) -> DataFrame:
        """Read all upserted rows without merging, for callers that aggregate them or know the keys are unique."""
        return self.store.read_parts(
            _parts(self.store.latest()), self._stored_schema
        ).drop("_batch")

    def upsert(
        self, changes_df: DataFrame, batch_id: int | None = None, **notes: Any
    ) -> bool:
        """Upsert `changes_df`, which must have unique keys. Returns False if `batch_id` was already applied."""
        latest = self.store.latest()
        if batch_id is None:
            batch_id = next_version_number(latest)
        elif batch_id < next_version_number(latest):
            return False
        parts = _parts(latest)
        tables = {"changes": self._stamped(changes_df, batch_id)}
        if len(parts) >= self._max_parts:
            compacted_df = self._merged(
                self.store.read_parts(parts, self._stored_schema)
            )
            tables["earlier"], parts = self._stamped(compacted_df, batch_id - 1), []
        version = self.store.draft(batch_id).write(tables)
        version.publish(
            parts=[*parts, *(f"{version.name}/{table}" for table in tables)], **notes
        )
        return True

    def _stamped(self, df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn("_batch", F.lit(batch_id)).to(self._stored_schema)

    def _merged(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in self._columns if name not in self._keys]
        merged_df = df.groupBy(*self._keys).agg(
            *(
                self._combine.get(name, _latest_value)(name).alias(name)
                for name in value_columns
            )
        )
        return conform_to_schema(merged_df, self._columns)


class MonthlyTable:
    """A table partitioned by month that can atomically overwrite some partitions without rewriting the others.

    Rows with a null month are stored in a separate partition, identified by None.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, month_column: str
    ):
        self.store = Store(spark, folder)
        self._schema = schema
        self._month_column = month_column

    def read(self, months: Collection[date | None] | None = None) -> DataFrame:
        """Read a snapshot of the table, optionally limited to `months`. Later overwrites do not affect the result."""
        month_dirs = _month_folders(self.store.latest())
        selected = (
            month_dirs.keys()
            if months is None
            else month_dirs.keys() & {_month_name(month) for month in months}
        )
        return self.store.read_parts(
            [month_dirs[month] for month in sorted(selected)], self._schema
        )

    def replace_months(
        self,
        df: DataFrame,
        months: Collection[date | None] = (),
        *,
        gathered: bool = False,
        **notes: Any,
    ) -> None:
        """Overwrite the month partitions present in `df` and clear any others listed in `months`.

        Set `gathered` if `df` derives from `rebalance_by_month`, to avoid another shuffle and sort.
        """
        latest = self.store.latest()
        month = F.coalesce(F.col(self._month_column).cast("string"), F.lit(UNDATED))
        output_df = conform_to_schema(df, [*self._schema.names, "month"], month=month)
        if not gathered:
            output_df = output_df.hint("rebalance", "month")
        with unsorted_writes(self.store.spark) if gathered else nullcontext():
            version = self.store.draft(next_version_number(latest)).write(
                {"rows": output_df}, {"rows": "month"}
            )

        cleared_months = {_month_name(month) for month in months}
        month_dirs = {
            month: folder
            for month, folder in _month_folders(latest).items()
            if month not in cleared_months
        }
        month_dirs.update(
            {
                month: f"{version.name}/rows/month={month}"
                for month in version.partitions("rows")
            }
        )
        version.publish(months=month_dirs, **notes)


def rebalance_by_month(df: DataFrame, date_column: str) -> DataFrame:
    """Repartition by calendar month, coalescing small months and splitting large ones across tasks."""
    return (
        df.withColumn("_month", F.trunc(date_column, "month"))
        .hint("rebalance", "_month")
        .drop("_month")
    )


def distinct_months(df: DataFrame, date_column: str) -> list[date | None]:
    """Return the distinct calendar months in `df`, with None for null dates."""
    return [
        month
        for (month,) in df.select(F.trunc(date_column, "month")).distinct().collect()
    ]


def in_months(date_column: str, months: Collection[date | None]) -> Column:
    """Build a never-null predicate for dates in `months`. Its lower bound lets scans skip older row groups."""
    day = F.col(date_column)
    starts = [month for month in months if month is not None]
    matches = (
        day.isNotNull() & (day >= min(starts)) & F.trunc(day, "month").isin(starts)
        if starts
        else F.lit(False)
    )
    return matches | day.isNull() if None in months else matches


def _latest_value(column: str) -> Column:
    return F.max_by(column, "_batch")


def _parts(version: Version | None) -> list[str]:
    return version.notes["parts"] if version else []


def _month_folders(version: Version | None) -> dict[str, str]:
    return version.notes["months"] if version else {}


def _month_name(month: date | None) -> str:
    return UNDATED if month is None else month.isoformat()
