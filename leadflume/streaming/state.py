"""Per-key change tracking for streaming aggregates where late data requires retracting earlier results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflume.streaming.job import deduplicate_stream


def span_changes(df: DataFrame, key_col: str, date_col: str) -> DataFrame:
    """Return a changelog of each key's date span (`first_day` to `last_day`). Write it in update mode.

    When a micro-batch extends a span, the old span is retracted with `weight` -1 and the new one is emitted with
    `weight` 1, so weighted sums always reflect the current spans. Null is a valid key, but dates must not be null.

    The state store holds each key's distinct dates, tagged with the timestamp of the batch they arrived in, so a batch
    reads and writes only its own keys and can reconstruct their previous spans. Rows are deduplicated map-side and then
    by key and date, so even a hot key has at most one row per date.
    """
    # In a streaming query this is the batch timestamp, which Spark logs and reuses if the batch is replayed.
    batch_ts = F.current_timestamp()
    key_dates = deduplicate_stream(
        df.select(key_col, F.col(date_col).alias("day"))
    ).withColumn("batch", batch_ts)
    states = key_dates.groupBy(key_col).agg(
        F.collect_list(F.struct("day", "batch")).alias("sightings")
    )

    def date_span(events: Column) -> Column:
        return F.struct(
            F.array_min(events["day"]).alias("first_day"),
            F.array_max(events["day"]).alias("last_day"),
        )

    prior_events = F.filter("sightings", lambda event: event["batch"] != batch_ts)
    spans = states.select(
        key_col,
        date_span(prior_events).alias("old"),
        date_span(F.col("sightings")).alias("new"),
    ).where("old != new")
    changes = spans.selectExpr(
        f"`{key_col}`", "stack(2, old, -1, new, 1) AS (span, weight)"
    )
    return changes.where("span.first_day IS NOT NULL").select(
        key_col, "span.*", "weight"
    )
