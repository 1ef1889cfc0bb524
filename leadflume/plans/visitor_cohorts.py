"""A persisted table of each visitor's first visit, updated incrementally as visits arrive out of order."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflume.facts.traffic import get_first_visits
from leadflume.functions.calendar import period_start, period_starts
from leadflume.operators.filters import filter_not_null
from leadflume.operators.joins import lookup
from leadflume.operators.reshape import conform_to_schema
from leadflume.sources.schemas import DATE, TEXT, make_schema
from leadflume.sources.scratch import create_temp_dir
from leadflume.sources.store import Store
from leadflume.sources.tables import KeyedTable

SCHEMA = make_schema(
    anonymous_id=TEXT, cohort_date=DATE, inserted_batch=DATE, updated_batch=DATE
)


class VisitorCohorts:
    """One row per visitor: the cohort date, the batch that inserted it, and the last batch that updated it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, folder, SCHEMA, ["anonymous_id"])

    def read(self) -> DataFrame:
        """Read the current table, adding the period start columns for each cohort date."""
        periods = period_starts("cohort")
        columns = [
            "anonymous_id",
            "cohort_date",
            *periods,
            "inserted_batch",
            "updated_batch",
        ]
        return conform_to_schema(self.table.read(), columns, **periods)

    def merge(self, visits: DataFrame, batch: date, *, finished: bool = True) -> None:
        """Upsert new visitors and those with an earlier first visit in this batch. Only changed rows are written.

        Merging is idempotent. A batch that is not `finished` may still receive rows, so `catch_up` reprocesses it.
        """
        first_visits = get_first_visits(filter_not_null(visits, "dau_date"))
        stored = self.table.read(only=first_visits).withColumnRenamed(
            "cohort_date", "stored_date"
        )
        is_new = F.col("stored_date").isNull()
        is_earlier = F.col("cohort_date") < F.col("stored_date")
        changes = conform_to_schema(
            lookup(first_visits, stored, "anonymous_id", match_nulls=True).where(
                is_new | is_earlier
            ),
            SCHEMA.names,
            inserted_batch=F.coalesce("inserted_batch", F.lit(batch)),
            updated_batch=F.when(F.col("inserted_batch") != batch, F.lit(batch)),
        )
        self.table.upsert(changes, merged=batch, finished=finished)

    def catch_up(self, visits: DataFrame, grain: str = "quarter") -> list[date]:
        """Merge one batch per `received_at` period, resuming at the first unfinished one, and return the batch dates.

        `visits` is scanned once to stage each batch's first visits. The latest period stays open for further rows.
        """
        batch = F.col("batch")
        pending = filter_not_null(visits, "dau_date").withColumn(
            "batch", period_start(F.to_date("received_at"), grain)
        )
        if latest := self.table.store.latest():
            last_merged = date.fromisoformat(latest.notes["merged"])
            pending = pending.where(
                batch > last_merged
                if latest.notes["finished"]
                else batch >= last_merged
            )

        spark = visits.sparkSession
        first_visits = pending.groupBy("batch", "anonymous_id").agg(
            F.min("dau_date").alias("dau_date")
        )
        staged = Store(spark, create_temp_dir(spark, "batches")).replace(
            {"visits": first_visits}, {"visits": "batch"}
        )
        batch_dates = [
            date.fromisoformat(batch_date) for batch_date in staged.partitions("visits")
        ]
        staged_visits = staged.read("visits")
        for batch_date in batch_dates:
            self.merge(
                staged_visits.where(batch == batch_date),
                batch_date,
                finished=batch_date != batch_dates[-1],
            )
        return batch_dates
