"""Shared streaming utilities: the file source, query startup and an idempotent upsert sink."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from leadflume.rules import DEFAULT_RULES, Rules
from leadflume.sources.footers import (
    validate_file_schemas,
    has_all_columns,
    with_sentinel_defaults,
)
from leadflume.sources.schemas import EXTRACT_SCHEMAS
from leadflume.sources.tables import KeyedTable

BYTES_PER_BATCH = 16 * 1024**3
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
STATE_SETTINGS = {
    STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Checkpoint only each batch's changes, skip the read before each write, and use one store per join instead of four.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def read_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files in `folder` as a stream, using the extract's declared schema.

    Micro-batches are capped by file count if `files_per_batch` is set and by bytes otherwise, so a backlog is processed
    in bounded steps. An existing file with a missing or mistyped column raises a SchemaError immediately. An invalid
    file that arrives later fails the query, and its batch is not written.
    """
    schema = EXTRACT_SCHEMAS[table]
    with suppress(AnalysisException):
        validate_file_schemas(
            spark, table, spark.read.schema(schema).parquet(folder).inputFiles()
        )
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    df = (
        spark.readStream.schema(with_sentinel_defaults(schema))
        .options(**rate_limit)
        .parquet(folder)
    )
    return df.where(has_all_columns(table))


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the micro-batch where it first appears.

    Streaming `dropDuplicates` has no partial aggregation, so every copy of a hot row would be shuffled to the single
    task that holds its state. To limit this skew, each Arrow batch is first deduplicated map-side.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates()


class StreamJob(ABC):
    """Base class for streaming jobs that store their output and checkpoints under `folder`.

    With an `interval` such as "5 minutes", the job keeps running on a processing-time trigger. Without one, it
    processes all available files and stops, which suits scheduled runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: str | None = None,
        rules: Rules = DEFAULT_RULES,
    ):
        self.spark = spark
        self.folder = folder
        self.interval = interval
        self.rules = rules

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with _use_rocksdb_state_store(self.spark):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", f"{self.folder}/progress")
                .start()
            )


def upsert_into(table: KeyedTable) -> Callable[[DataFrame, int], None]:
    """Return a `foreachBatch` function that upserts each micro-batch into `table` exactly once."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(batch_df, batch_id):
            # The batch was already applied, but it must still be evaluated for the query to commit its own state.
            batch_df.write.format("noop").mode("append").save()

    return upsert_batch


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the RocksDB defaults, unless the user has configured a state store provider.

    A query copies the session config when it starts, so the defaults can be unset afterwards.
    """
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    if STATE_PROVIDER not in unset_keys:
        unset_keys = []
    for key in unset_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
