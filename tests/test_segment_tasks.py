"""Tests for the partitioning of the visitor behaviour aggregation."""

from datetime import date

from pyspark.sql import functions as F

from leadflume.models import segments
from leadflume.operators.joins import estimate_size_bytes
from leadflume.sources.scratch import materialize
from tests.support import assert_same_rows


def test_partition_size_stays_bounded_as_input_grows(spark, monkeypatch):
    def materialize_visits(num_visitors):
        columns = (
            "md5(string(id)) AS anonymous_id",
            "DATE '2024-01-01' AS dau_date",
            "1 AS true_paid",
        )
        return materialize(spark.range(0, num_visitors, 1, 1).selectExpr(*columns))

    def get_max_partition_rows(visits):
        partition_counts = (
            segments.compute_visitor_behaviour(visits)
            .groupBy(F.spark_partition_id())
            .count()
        )
        return max(num_visitors for _, num_visitors in partition_counts.collect())

    small_df = materialize_visits(10_000)
    large_df = materialize_visits(40_000)
    task_bytes = estimate_size_bytes(small_df) // spark.sparkContext.defaultParallelism
    monkeypatch.setattr(segments, "TASK_BYTES", task_bytes, raising=False)
    assert get_max_partition_rows(large_df) < 1.5 * get_max_partition_rows(small_df)


def test_hot_and_ordinary_keys_aggregate_identically_when_input_size_is_unknown(spark):
    activity = [
        (date(2024, 1, 1), 1),
        (date(2024, 1, 1), 0),
        (date(2024, 1, 9), None),
        (None, 1),
    ]
    rows = [
        (visitor, *visit)
        for visitor in ["hot"] * 300 + ["ordinary", None]
        for visit in activity
    ]
    visits = spark.createDataFrame(
        rows, "anonymous_id string, dau_date date, true_paid int"
    )
    assert_same_rows(
        segments.compute_visitor_behaviour(visits),
        [("hot", 2, 8, 0.5), ("ordinary", 2, 8, 0.5)],
    )
