"""Profiling queries that show how business rules map source values and how much data each mapping affects."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflume.facts.meetings import meeting_type
from leadflume.facts.spend import parse_market_city
from leadflume.facts.table import build_events
from leadflume.functions.allocation import contract_value, lease_months, paid_flag
from leadflume.functions.calendar import GRAINS, day_in_period, period_starts
from leadflume.functions.numbers import total
from leadflume.functions.text import strip_brand
from leadflume.rules import (
    DEFAULT_RULES,
    LEADS,
    PRODUCTS,
    REVENUE,
    TRAFFIC,
    column_name,
)
from leadflume.sources.extracts import Extracts, read_extract


def market_readings(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each market value in the spend extract with its parsed city."""
    return _profile_value_mappings(
        read_extract(spark, input_dir, "spend"),
        "market",
        city=parse_market_city(F.col("market")),
    )


def title_readings(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each meeting title with its classification as a tour, a call or neither."""
    return _profile_value_mappings(
        read_extract(spark, input_dir, "meetings"),
        "title",
        meeting_type=meeting_type(F.col("title")),
    )


def product_readings(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each product value in the contacts extract before and after stripping the brand prefix."""
    unbranded_product = strip_brand(F.col("product"), DEFAULT_RULES.brand_prefix)
    return _profile_value_mappings(
        read_extract(spark, input_dir, "contacts"),
        "product",
        product_orig=unbranded_product,
    )


def channel_readings(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each digital channel in the contacts extract with its paid flag."""
    is_paid = paid_flag(F.col("digital_channel"))
    return _profile_value_mappings(
        read_extract(spark, input_dir, "contacts"), "digital_channel", true_paid=is_paid
    )


def visit_periods(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each visit date with its reporting week, month and quarter."""
    return _profile_value_mappings(
        read_extract(spark, input_dir, "visits"), "dau_date", **period_starts("dau")
    )


def close_day_numbers(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each deal close date with its day of the week, month and quarter, as used by period-to-date filters."""
    day_columns = {
        f"day_of_{grain}": day_in_period(F.col("close_date"), grain) for grain in GRAINS
    }
    return _profile_value_mappings(
        read_extract(spark, input_dir, "deals"), "close_date", **day_columns
    )


def contract_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each deal with its effective lease term and resulting contract value."""
    monthly_amount = F.col("monthly_amount")
    term = F.col("lease_term")
    product = F.col("product")
    return read_extract(spark, input_dir, "deals").select(
        "deal_id",
        monthly_amount,
        lease_months(term, product, DEFAULT_RULES).alias("term_used"),
        contract_value(monthly_amount, term, product, DEFAULT_RULES).alias(
            "contract_value"
        ),
    )


def lead_allocation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize leads per source product and their allocation across products."""
    return _summarize_allocation(spark, input_dir, LEADS)


def visit_allocation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize visitors per viewed product and their allocation across products (null if unallocated)."""
    return _summarize_allocation(spark, input_dir, TRAFFIC)


def revenue_allocation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize revenue per source product and its allocation across products (null if unallocated)."""
    return _summarize_allocation(spark, input_dir, REVENUE)


def _profile_value_mappings(
    rows: DataFrame, source_column: str, **derived_columns: Column
) -> DataFrame:
    return (
        rows.groupBy(source_column)
        .agg(F.count("*").alias("row_count"))
        .withColumns(derived_columns)
    )


def _summarize_allocation(
    spark: SparkSession, input_dir: str, measure: str
) -> DataFrame:
    aggregations = [
        total(name).alias(column_name(name)) for name in ("amount", *PRODUCTS)
    ]
    return (
        build_events(Extracts(spark, input_dir), [measure])
        .groupBy("product_orig")
        .agg(*aggregations)
    )
