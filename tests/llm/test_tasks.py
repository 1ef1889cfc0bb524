"""Tests for rebatching Arrow records by size and coalescing small partitions."""

import pyarrow as pa

from leadflume.llm.tasks import rebatch_by_size, coalesce_small_partitions


def test_rebatching_merges_input_batches_and_preserves_row_order():
    texts = [*["x" * 96] * 25, "y" * 5000, "", "z"]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    batches = list(
        rebatch_by_size(iter(table.to_batches(max_chunksize=2)), max_bytes=1050)
    )
    assert pa.Table.from_batches(batches).equals(table)
    assert [len(batch) for batch in batches] == [10, 10, 5, 1, 2]
    assert list(rebatch_by_size(iter([]), max_bytes=1050)) == []


def test_coalesces_only_small_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.range(1000 * parallelism, numPartitions=5 * parallelism)
    assert (
        coalesce_small_partitions(df, min_bytes=2**30).rdd.getNumPartitions()
        == parallelism
    )
    assert (
        coalesce_small_partitions(df, min_bytes=100).rdd.getNumPartitions()
        == 5 * parallelism
    )
