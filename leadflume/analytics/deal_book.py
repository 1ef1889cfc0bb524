"""Deal time series: the backlog of open deals and the revenue from won deals."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflume.functions.allocation import lease_months
from leadflume.functions.calendar import period_start
from leadflume.functions.numbers import AMOUNT_TYPE, ratio, total
from leadflume.operators.filters import (
    filter_closed_won,
    filter_marketing_sourced,
    filter_not_null,
)
from leadflume.operators.reshape import fill_unspecified
from leadflume.operators.spans import Span, sum_active_spans
from leadflume.rules import CLOSED_LOST, CLOSED_WON, DEFAULT_RULES, Rules


def compute_daily_backlog(deals: DataFrame, as_of: date) -> DataFrame:
    """Compute the count, monthly value and mean age of open marketing deals, per city and day up to `as_of`.

    The close date of an open deal is only an estimate, so it is ignored. Closed deals with no close date are excluded.
    """
    create_date = F.col("create_date")
    close_date = F.col("close_date")
    end_date = F.lit(as_of + timedelta(days=1))
    is_closed = F.col("pipeline_stage").isin(CLOSED_WON, CLOSED_LOST)
    open_span = Span(
        create_date,
        F.when(
            is_closed & (close_date.isNull() | (close_date < end_date)), close_date
        ).otherwise(end_date),
        {
            "open_deals": F.lit(1),
            "amount": F.col("monthly_amount"),
            "created_on": F.unix_date(create_date),
        },
    )
    backlog = sum_active_spans(
        fill_unspecified(filter_marketing_sourced(deals), "city"), ["city"], [open_span]
    )
    open_count = F.col("open_deals")
    return backlog.where(open_count > 0).select(
        F.col("day").alias("report_date"),
        "city",
        open_count,
        F.col("amount").cast(AMOUNT_TYPE).alias("open_monthly_amount"),
        ratio(F.unix_date("day") * open_count - F.col("created_on"), open_count).alias(
            "mean_age_days"
        ),
    )


def compute_monthly_revenue(
    deals: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute active, starting and expiring revenue per month and city over the lease terms of won marketing deals."""
    contracts = (
        fill_unspecified(
            filter_not_null(
                filter_closed_won(filter_marketing_sourced(deals)),
                "close_date",
                "monthly_amount",
            ),
            "city",
        )
        .groupBy(
            "city",
            period_start(F.col("close_date"), "month").alias("first_month"),
            lease_months(F.col("lease_term"), F.col("product"), rules).alias("term"),
        )
        .agg(F.count("*").alias("deals"), total("monthly_amount").alias("amount"))
        .where(F.col("term") >= 1)
    )
    start = F.col("first_month")
    end = F.add_months("first_month", F.col("term"))
    amount = F.col("amount")
    spans = [
        Span(start, end, {"running_deals": F.col("deals"), "revenue": amount}),
        Span(start, F.add_months(start, 1), {"starting_revenue": amount}),
        Span(F.add_months(end, -1), end, {"expiring_revenue": amount}),
    ]
    return (
        sum_active_spans(contracts, ["city"], spans, "1 month")
        .where(F.col("running_deals") > 0)
        .select(
            F.col("day").alias("revenue_month"),
            "city",
            "running_deals",
            *(
                F.col(name).cast(AMOUNT_TYPE)
                for name in ("revenue", "starting_revenue", "expiring_revenue")
            ),
        )
    )
