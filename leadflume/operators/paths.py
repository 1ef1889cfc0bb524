"""Build an ordered path per entity, such as a session's pages or a visitor's sessions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflume.sources.scratch import materialize


def build_paths(
    steps: DataFrame,
    entity_key: str,
    order_by: Sequence[str],
    chunk_id: Column | None = None,
) -> DataFrame:
    """Order each entity's steps and truncate its path at the first goal.

    `steps` must have non-null `entity_key`, `order_by`, `state` (also the tiebreaker) and `is_goal` columns.
    The result has one row per path step: `state`, `is_goal`, `is_first` and `next_state`, which is null at the end.

    A crawler can account for a large fraction of all steps, so paths are split into chunks, sorted independently and
    linked through a one-row summary per chunk. By default, chunks come from range partitioning all steps: no chunk is
    larger than a partition, and no entity has more chunks than there are partitions. To avoid that shuffle, pass a
    `chunk_id` that is non-decreasing along `order_by`.
    """
    chunk_keys = [entity_key, "stretch"]
    sort_keys = [*order_by, "state"]
    if chunk_id is None:
        # Range boundaries are sampled, so materialize to give both consumers below the same partitioning.
        partitioned = steps.repartitionByRange(entity_key, *sort_keys).withColumn(
            "stretch", F.spark_partition_id()
        )
        steps = materialize(partitioned)
        chunk_id = F.col("stretch")
    chunks = steps.withColumn("stretch", chunk_id).repartition(*chunk_keys)

    summaries = chunks.groupBy(*chunk_keys).agg(
        F.min(F.struct(*sort_keys))["state"].alias("entry"),
        F.bool_or("is_goal").alias("has_goal"),
    )
    path_window = Window.partitionBy(entity_key).orderBy("stretch")
    chunk_links = summaries.select(
        *chunk_keys,
        F.lead("entry").over(path_window).alias("next_entry"),
        F.bool_or("has_goal")
        .over(path_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("ended_earlier"),
    ).where("next_entry IS NOT NULL OR ended_earlier IS NOT NULL")

    chunk_window = Window.partitionBy(*chunk_keys).orderBy(*sort_keys)
    ordered_steps = chunks.withColumns(
        {
            "following": F.lead("state").over(chunk_window),
            "ended_here": F.bool_or("is_goal").over(
                chunk_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    # `ended_earlier` is null in a path's first chunk, and `ended_here` is null on a chunk's first step.
    return (
        ordered_steps.join(chunk_links, chunk_keys, "left")
        .where("ended_earlier IS NOT TRUE AND ended_here IS NOT TRUE")
        .selectExpr(
            "state",
            "is_goal",
            "ended_earlier IS NULL AND ended_here IS NULL AS is_first",
            "CASE WHEN NOT is_goal THEN coalesce(following, next_entry) END AS next_state",
        )
    )
