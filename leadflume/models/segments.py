"""Behavioural segmentation of web visitors using k-means.

Clusters are initialised from four groups that marketers already use: one-day unpaid, one-day paid, short-term and
long-term visitors. K-means only refines these, so unlike with random initialisation, results are reproducible and
segment IDs keep roughly the same meaning across runs.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflume.analytics.visitors import aggregate_visitor_days
from leadflume.operators.hot_keys import split_hot_keys
from leadflume.operators.joins import estimate_size_bytes
from leadflume.sources.scratch import materialize

BEHAVIOUR_FEATURES = ("active_days", "span_days", "paid_share")
SHORT_SPAN_DAYS = 14
# Target on-disk input size per aggregation task. The task's hash tables need roughly 20 times as much memory.
TASK_BYTES = 8 * 1024 * 1024
MAX_PARTITIONS = 2**15


def compute_visitor_behaviour(visits: DataFrame) -> DataFrame:
    """Compute each visitor's active days, days from first to last visit, and share of days attributed to paid traffic.

    The partition count scales with the input to bound task size. Hot keys are pre-aggregated to days before shuffling.
    """
    regular, hot = split_hot_keys(visits, "anonymous_id")
    return _aggregate_behaviour(
        regular.repartition(_estimate_num_partitions(visits), "anonymous_id")
    ).unionByName(_aggregate_behaviour(hot))


def with_segments(behaviour: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Add `segment` (0 to 3) to the output of `compute_visitor_behaviour`.

    Many visitors have identical features, so k-means iterates over distinct feature vectors weighted by their counts.
    It stops when the relative decrease in the within-cluster sum of squared errors (SSE) is at most `tolerance`.
    """
    behaviour = materialize(behaviour)
    points = materialize(
        behaviour.groupBy(*BEHAVIOUR_FEATURES).agg(F.count("*").alias("visitors"))
    )
    features = [F.log("active_days"), F.log1p("span_days"), F.col("paid_share")]
    weight = F.col("visitors")
    centroid = F.array(*(F.sum(x * weight) / F.sum(weight) for x in features))
    cluster_sse = sum(
        F.sum(x * x * weight) - F.pow(F.sum(x * weight), 2) / F.sum(weight)
        for x in features
    )

    segment = _initial_segment()
    previous_sse = math.inf
    while True:
        grouped = points.groupBy(segment.alias("segment"))
        clusters = grouped.agg(
            centroid.alias("centre"), cluster_sse.alias("spread")
        ).collect()
        sse = max(sum(cluster.spread for cluster in clusters), 0)
        if not clusters or sse >= previous_sse * (1 - tolerance):
            break
        segment = _nearest_centroid(
            features, {cluster.segment: cluster.centre for cluster in clusters}
        )
        previous_sse = sse
    return behaviour.withColumn("segment", segment)


def _aggregate_behaviour(visits: DataFrame) -> DataFrame:
    return (
        aggregate_visitor_days(visits)
        .groupBy("anonymous_id")
        .agg(
            F.count("*").alias("active_days"),
            F.datediff(F.max("dau_date"), F.min("dau_date")).alias("span_days"),
            F.avg(F.col("paid").cast("int")).alias("paid_share"),
        )
    )


def _estimate_num_partitions(visits: DataFrame) -> int:
    """Derive a partition count from input size. Above `MAX_PARTITIONS` the size may be unknown, so use the session setting."""
    spark = visits.sparkSession
    num_partitions = estimate_size_bytes(visits) // TASK_BYTES + 1
    if num_partitions > MAX_PARTITIONS:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def _initial_segment() -> Column:
    span = F.col("span_days")
    return (
        F.when(span > SHORT_SPAN_DAYS, 3)
        .when(span > 0, 2)
        .when(F.col("paid_share") > 0, 1)
        .otherwise(0)
    )


def _nearest_centroid(
    features: list[Column], centroids: dict[int, list[float]]
) -> Column:
    def build_candidate(segment_id: int, centroid: list[float]) -> Column:
        squared_distance = sum(
            (x - coordinate) ** 2 for x, coordinate in zip(features, centroid)
        )
        return F.struct(
            squared_distance.alias("distance"), F.lit(segment_id).alias("number")
        )

    return F.array_min(
        F.array(
            *(
                build_candidate(segment_id, centroid)
                for segment_id, centroid in centroids.items()
            )
        )
    )["number"]
