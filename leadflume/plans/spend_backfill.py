"""Backfill stored spend facts with late-arriving invoices and credits by rebuilding only the affected months."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflume.facts.layout import to_facts
from leadflume.facts.spend import build_spend_events
from leadflume.functions.calendar import timestamp_ntz_literal
from leadflume.functions.numbers import sum_or_zero
from leadflume.operators.reshape import union_all
from leadflume.rules import DEFAULT_RULES, Rules
from leadflume.sources.schemas import FACT_SCHEMA
from leadflume.sources.tables import MonthlyTable, in_months, distinct_months


class SpendStore:
    """Spend facts partitioned by month."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        geo: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ):
        self.table = MonthlyTable(spark, folder, FACT_SCHEMA, "funnel_month")
        self._geo = geo
        self._rules = rules

    def read(self) -> DataFrame:
        """Read the current spend facts."""
        return self.table.read()

    def write(self, spend: DataFrame) -> None:
        """Build facts from `spend` and overwrite the monthly partitions they fall in."""
        self.table.replace_months(
            to_facts(build_spend_events(spend, self._geo, self._rules))
        )

    def backfill(self, spend: DataFrame, received_since: datetime) -> list[date | None]:
        """Rebuild the months with rows received at or after `received_since` from all of `spend`, and return them.

        Duplicate spend rows are valid, so new rows cannot be deduplicated against stored ones. Overwriting whole months
        makes the backfill idempotent.
        """
        months = distinct_months(
            spend.where(F.col("received_at") >= timestamp_ntz_literal(received_since)),
            "campaign_date",
        )
        if months:
            self.write(spend.where(in_months("campaign_date", months)))
        return months


def month_changes(
    before: DataFrame, after: DataFrame, replaced_months: Collection[date | None]
) -> DataFrame:
    """Return each month's row count and total value before and after, and whether the month was replaced."""
    is_after = F.col("is_after")
    value = F.col("value")
    return (
        union_all(
            [
                before.withColumn("is_after", F.lit(False)),
                after.withColumn("is_after", F.lit(True)),
            ]
        )
        .groupBy("funnel_month")
        .agg(
            in_months("funnel_month", replaced_months).alias("replaced"),
            F.count_if(~is_after).alias("rows_before"),
            F.count_if(is_after).alias("rows_after"),
            sum_or_zero(F.when(~is_after, value)).alias("total_before"),
            sum_or_zero(F.when(is_after, value)).alias("total_after"),
        )
    )
