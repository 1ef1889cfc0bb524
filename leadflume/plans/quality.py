"""Data quality checks for a rebuild: source validation, late-arrival profiling and reconciliation of totals."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflume.facts.geography import get_distinct_places
from leadflume.facts.layout import to_facts
from leadflume.facts.spend import total_daily_cost
from leadflume.facts.table import build_events
from leadflume.functions.allocation import visit_credit
from leadflume.functions.numbers import AMOUNT_TYPE, zero_if_null, total, sum_or_zero
from leadflume.operators.filters import filter_not_null
from leadflume.operators.joins import broadcast_if_small, lookup
from leadflume.operators.reshape import union_all
from leadflume.rules import CLOSED_WON, DEFAULT_RULES, MEASURES, PRODUCTS, SPEND, Rules
from leadflume.sources.extracts import Tables
from leadflume.sources.store import Store

EVENT_DATE_COLUMNS = {"spend": "campaign_date", "visits": "dau_date"}
RECORD_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def validate_extracts(tables: Tables, review_dir: str) -> DataFrame:
    """Count, per table and rule, the rows that the fact build would silently drop, duplicate or leave undated.

    The failing rows are published to `review_dir` as the `failures` table: (table_name, rule, record as JSON).
    """
    failures, checked_counts = [], []
    for table, (df, conditions) in _failure_conditions(tables).items():
        table_name_col = F.lit(table).alias("table_name")
        failed_rules = F.array(
            *(F.when(condition, rule) for rule, condition in conditions.items())
        )
        failed_rows = filter_not_null(
            df.where(reduce(or_, conditions.values())).withColumn(
                "rule", F.explode(failed_rules)
            ),
            "rule",
        )
        record_json = F.to_json(F.struct(*tables[table].columns), RECORD_JSON_OPTIONS)
        failures.append(
            failed_rows.select(table_name_col, "rule", record_json.alias("record"))
        )
        row_count_df = tables[table].agg(
            table_name_col, F.count("*").alias("checked_rows")
        )
        checked_counts.append(
            row_count_df.withColumn("rule", F.explode(F.lit(list(conditions))))
        )

    store = Store(tables["geo"].sparkSession, review_dir)
    stored_failures = store.replace(
        {"failures": union_all(failures)}, partition_by={"failures": "table_name"}
    ).read("failures")
    join_keys = ["table_name", "rule"]
    counts = union_all(checked_counts).join(
        stored_failures.groupBy(*join_keys).count(), join_keys, "left"
    )
    return counts.select(
        *join_keys, "checked_rows", zero_if_null("count").alias("failed_rows")
    )


def reconcile(
    facts: DataFrame, tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare `facts`, stored or not, with the pre-allocation amounts in `tables`, returning one row per measure.

    `unallocated` is the value not allocated to any product. `undated_total` is the value with a null event or cohort
    date, which a range filter on that date excludes.
    """
    events = build_events(
        tables, [measure for measure in MEASURES if measure != SPEND], rules
    )
    return _compare_totals(
        facts.withColumn("amount", F.lit(None).cast(AMOUNT_TYPE)),
        union_all([events, _costs(tables)], pad=True),
    )


def reconcile_rebuild(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build facts from `tables` and reconcile them in one pass, keeping the source amount on one fact per event."""
    facts = to_facts(build_events(tables, rules=rules), keep=["amount"])
    keep_amount = (F.col("product") == PRODUCTS[0]) & (F.col("measure") != SPEND)
    return _compare_totals(
        facts.withColumn("amount", F.when(keep_amount, F.col("amount"))), _costs(tables)
    )


def _costs(tables: Tables) -> DataFrame:
    """Return raw spend, so that events duplicated by two places sharing a city name show up as a discrepancy."""
    return tables["spend"].select(
        F.lit(SPEND).alias("measure"), total_daily_cost().alias("amount")
    )


def _compare_totals(facts: DataFrame, sources: DataFrame) -> DataFrame:
    """Compare, per measure, the total `value` in `facts` with the total `amount` across both inputs."""
    is_undated = F.col("funnel_date").isNull() | F.col("cohort_date").isNull()
    total_amount = total("amount").alias("amount")
    fact_totals = facts.groupBy("measure", is_undated.alias("undated")).agg(
        F.count("*").alias("rows"),
        F.count("value").alias("valued_rows"),
        total("value").alias("value"),
        total_amount,
    )
    source_totals = sources.groupBy("measure").agg(total_amount)
    all_measures = facts.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(MEASURES))).alias("measure")
    )
    return (
        union_all([fact_totals, source_totals, all_measures], pad=True)
        .groupBy("measure")
        .agg(
            zero_if_null(F.sum("rows")).alias("fact_rows"),
            zero_if_null(F.sum("rows") - F.sum("valued_rows")).alias("null_value_rows"),
            sum_or_zero("amount").alias("source_total"),
            sum_or_zero("value").alias("fact_total"),
            sum_or_zero(F.when(F.col("undated"), F.col("value"))).alias(
                "undated_total"
            ),
        )
        .withColumn(
            "unallocated",
            (F.col("source_total") - F.col("fact_total")).cast(AMOUNT_TYPE),
        )
    )


def arrival_delays(tables: Tables) -> DataFrame:
    """Count rows with an event date per table and `days_late`, along with the cumulative share received."""
    delays = union_all(
        filter_not_null(tables[table], date_col).select(
            F.lit(table).alias("table_name"),
            F.greatest(F.datediff("received_at", date_col), F.lit(0)).alias(
                "days_late"
            ),
        )
        for table, date_col in EVENT_DATE_COLUMNS.items()
    )
    window = Window.partitionBy("table_name")
    total_rows = F.sum("row_count")
    counts = delays.groupBy("table_name", "days_late").agg(
        F.count("*").alias("row_count")
    )
    return counts.withColumn(
        "arrived_share",
        total_rows.over(window.orderBy("days_late")) / total_rows.over(window),
    )


def _failure_conditions(
    tables: Tables,
) -> dict[str, tuple[DataFrame, dict[str, Column]]]:
    """Map each table name to the DataFrame to validate and the failure condition of each rule."""
    place_counts = get_distinct_places(tables["geo"]).groupBy("city").count()
    known_cities = broadcast_if_small(place_counts.select("city"))
    ambiguous_cities = broadcast_if_small(
        place_counts.where(F.col("count") > 1).select("city")
    )
    locations = broadcast_if_small(tables["geo"].select("location_id"))
    is_unmatched = F.col("matched").isNull()
    close_date = F.col("close_date")
    has_invalid_close_date = (F.col("pipeline_stage") == CLOSED_WON) & (
        close_date.isNull() | (close_date < F.col("create_date"))
    )
    return {
        "geo": (
            _with_match_flag(tables["geo"], "city", ambiguous_cities),
            {"ambiguous_city": ~is_unmatched},
        ),
        "spend": (
            tables["spend"],
            {
                "no_date": F.expr("campaign_date IS NULL"),
                "no_amount": F.expr("team IS NULL OR share IS NULL OR meet IS NULL"),
            },
        ),
        "visits": (
            _with_match_flag(tables["visits"], "city", known_cities),
            {
                "no_id_or_date": F.expr("anonymous_id IS NULL OR dau_date IS NULL"),
                "unknown_city": is_unmatched,
                "unknown_product": visit_credit(F.col("product_orig")).isNull(),
            },
        ),
        "contacts": (
            _with_match_flag(tables["contacts"], "location", locations),
            {"unknown_location": is_unmatched},
        ),
        "deals": (tables["deals"], {"bad_close_date": has_invalid_close_date}),
        "meetings": (
            _with_match_flag(
                tables["meetings"], "engagement_id", tables["engagements"].select("id")
            ),
            {"no_engagement": is_unmatched},
        ),
        "meeting_contacts": (
            _with_match_flag(
                tables["meeting_contacts"],
                "contact_id",
                tables["contacts"].select("contact_id"),
            ),
            {"no_contact": is_unmatched},
        ),
    }


def _with_match_flag(df: DataFrame, join_key: str, unique_keys: DataFrame) -> DataFrame:
    return lookup(
        df, unique_keys.toDF(join_key).withColumn("matched", F.lit(True)), join_key
    )
