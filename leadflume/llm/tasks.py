"""Arrow helpers for processing whole texts in Python workers, in size-bounded batches."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from leadflume.operators.joins import estimate_size_bytes
from leadflume.sources.shipping import ship_library

Columns = Mapping[str, Sequence | np.ndarray | pa.Array]

# Intermediate arrays use tens of bytes per character; at this slice size they fit in the CPU cache.
MAX_SLICE_BYTES = 256 * 1024
ROW_OVERHEAD_BYTES = 16


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and sanitized `text` to avoid name collisions with intermediate columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray | pa.Array) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(np.asarray(lengths), dtype=np.int64)])


def iter_text_slices(
    texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of `texts` of at most `max_bytes`. An oversized text gets its own slice."""
    return iter_slices_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def iter_slices_by_size(sizes: np.ndarray, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive row slices whose `sizes` total at most `max_bytes`. An oversized row gets its own slice."""
    offsets = lengths_to_offsets(sizes + ROW_OVERHEAD_BYTES)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def coalesce_small_partitions(df: DataFrame, min_bytes: int) -> DataFrame:
    """Coalesce to about `min_bytes` per partition without a shuffle, keeping enough partitions to use all cores."""
    n_partitions = max(
        estimate_size_bytes(df) // min_bytes,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return df.coalesce(min(n_partitions, 2**31 - 1))


def rebatch_by_size(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with up to `max_bytes` of `text`. An oversized text gets its own batch."""
    buffer, buffered_bytes = [], 0

    def flush() -> pa.RecordBatch:
        combined = pa.concat_batches(buffer)
        buffer.clear()
        return combined

    for batch in batches:
        for row_slice in iter_text_slices(
            batch["text"], min(MAX_SLICE_BYTES, max_bytes)
        ):
            slice_bytes = batch["text"][row_slice].nbytes
            if buffer and buffered_bytes + slice_bytes > max_bytes:
                yield flush()
                buffered_bytes = 0
            buffer.append(batch[row_slice])
            buffered_bytes += slice_bytes
    if buffer:
        yield flush()


def build_text_udf_columns(
    spark: SparkSession, func: Callable[[pa.Array], Columns], schema: str
) -> dict[str, Column]:
    """Build the columns of `schema` for `withColumns`. `func` takes slices of `text` and returns a value per text."""
    ship_library(spark)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def text_udf(texts: pa.Array) -> pa.Array:
        chunks = [
            _to_record_batch(func(texts[row_slice]), arrow_schema).to_struct_array()
            for row_slice in iter_text_slices(texts)
        ]
        return pa.chunked_array(chunks, pa.struct(arrow_schema)).combine_chunks()

    result = text_udf(sanitize_text())
    return {name: result[name] for name in spark_schema.names}


def make_arrow_udf(
    spark: SparkSession, func: Callable, return_type: str
) -> Callable[..., Column]:
    """Wrap `func`, a scalar function of small Python values, as an Arrow UDF with the SQL type `return_type`."""
    ship_library(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @F.arrow_udf(return_type)
    def batch_udf(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(column.to_pylist() for column in columns))), arrow_type
        )

    return batch_udf


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields columns keyed by name."""
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        spark_schema,
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Run `applyInArrow` with a function that returns columns keyed by name. The caller must limit group size."""
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.groupBy(key).applyInArrow(
        lambda group: pa.table(_to_record_batch(func(group), arrow_schema)),
        spark_schema,
    )


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    def to_array(
        values: Sequence | np.ndarray | pa.Array, arrow_type: pa.DataType
    ) -> pa.Array:
        return (
            values.cast(arrow_type)
            if isinstance(values, pa.Array)
            else pa.array(values, arrow_type)
        )

    return pa.record_batch(
        [to_array(columns[field.name], field.type) for field in arrow_schema],
        schema=arrow_schema,
    )
