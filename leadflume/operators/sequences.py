"""Match an ordered sequence of events, with a time limit on each step."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflume.operators.filters import filter_not_null
from leadflume.operators.reshape import union_all


def match_in_order(
    steps: Sequence[DataFrame], key: str, max_days: int | Sequence[int]
) -> DataFrame:
    """Return the distinct (`key`, `step`, `day`) of events that complete a sequence from step 0 to their own step.

    Each DataFrame in `steps` holds the `key` and `day` of its events; rows where either is null are ignored. A sequence
    has one event per step, all with the same key, each on the same day as the previous one or at most `max_days` later.
    `max_days` is either a single limit or one limit for each step after the first.

    All event combinations are covered without being enumerated: an event matches if and only if the latest preceding
    match for the previous step is within the limit. This takes one sort, over at most one row per key, step and day,
    regardless of event volume.
    """
    limits = (
        [max_days] * (len(steps) - 1) if isinstance(max_days, int) else list(max_days)
    )
    if len(limits) != len(steps) - 1 or min(limits, default=0) < 0:
        raise ValueError("each step after the first needs a limit of 0 days or more")
    all_events = union_all(
        events.select(key, F.lit(step_index).alias("step"), "day")
        for step_index, events in enumerate(steps)
    )
    step = F.col("step")
    day = F.col("day")
    matched = F.col("matched")
    running_window = (
        Window.partitionBy(key)
        .orderBy(day, step)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    candidates = (
        filter_not_null(all_events, key, "day")
        .distinct()
        .withColumn("matched", step == 0)
    )
    for prev_step, limit in enumerate(limits):
        last_match_day = F.max(F.when(matched & (step == prev_step), day)).over(
            running_window
        )
        candidates = candidates.withColumn(
            "matched",
            matched
            | ((step == prev_step + 1) & (F.datediff(day, last_match_day) <= limit)),
        )
    return candidates.where(matched).drop("matched")
