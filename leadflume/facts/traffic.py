"""Web traffic as daily distinct visitors, by visit date and first-visit (cohort) date.

Visits are by far the largest input and can be heavily skewed toward one id (browsers that block cookies, or a bot).
No step sends all of a hot key's rows to one task: deduplication shuffles on the whole row, first visits use partial
aggregation, and the join between the two can be split. For non-skewed keys, one shuffle and a sort cover all three
steps. Null ids count as one visitor.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflume.facts.geography import filter_known_cities, get_distinct_places
from leadflume.facts.layout import to_events
from leadflume.functions.allocation import visit_credit
from leadflume.operators.hot_keys import split_hot_keys
from leadflume.operators.joins import lookup, lookup_dimension
from leadflume.operators.reshape import conform_to_schema, union_all
from leadflume.rules import TRAFFIC
from leadflume.selection import Selection

# Columns that identify a view. A visitor is counted once per combination.
VIEW_COLUMNS = ("dau_date", "unit", "city", "product_orig", "true_paid")
COUNT_KEY = (*VIEW_COLUMNS, "cohort_date")

# Types of the `COUNT_KEY` columns that affect neither the region lookup nor the allocation.
DETAIL_TYPES = {
    "dau_date": "date",
    "cohort_date": "date",
    "unit": "string",
    "true_paid": "int",
}


def deduplicate_views(visits: DataFrame) -> DataFrame:
    """Return one row per visitor and view."""
    return visits.select("anonymous_id", *VIEW_COLUMNS).distinct()


def get_first_visits(visits: DataFrame) -> DataFrame:
    """Return each visitor's earliest visit date as `cohort_date`."""
    return visits.groupBy("anonymous_id").agg(F.min("dau_date").alias("cohort_date"))


def with_cohort(views: DataFrame, visits: DataFrame) -> DataFrame:
    """Add `cohort_date` to each view. `visits` must include the earliest visits, or cohorts silently shift later."""
    return lookup(
        views, get_first_visits(visits), "anonymous_id", "inner", match_nulls=True
    )


def build_cohort_views(visits: DataFrame) -> DataFrame:
    """Deduplicate the views in `visits` and add `cohort_date`. Rows with non-skewed keys are shuffled only once."""
    regular_visits, hot_visits = split_hot_keys(
        visits.select("anonymous_id", *VIEW_COLUMNS), "anonymous_id"
    )
    visitor_window = Window.partitionBy("anonymous_id").orderBy(
        *map(F.asc_nulls_last, VIEW_COLUMNS)
    )
    cohort_date = F.first("dau_date").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_duplicate = F.row_number().over(visitor_window) > F.rank().over(visitor_window)
    views = regular_visits.withColumns(
        {"cohort_date": cohort_date, "is_repeat": is_duplicate}
    ).where("NOT is_repeat")
    return union_all(
        [
            views.drop("is_repeat"),
            with_cohort(deduplicate_views(hot_visits), hot_visits),
        ]
    )


def count_views(
    views: DataFrame, visits: DataFrame, rollup_columns: Collection[str] = ()
) -> DataFrame:
    """Count `visitors` per view and cohort in `deduplicate_views` output, deriving cohorts from all `visits`.

    Counts are summed over `rollup_columns`, which are null in the result. This leaves few enough groups for partial
    aggregation before the final shuffle. Rolling up the cohort date also skips the first-visit lookup.
    """
    if "cohort_date" not in rollup_columns:
        views = with_cohort(views, visits)
    return count_cohort_views(views, rollup_columns)


def count_cohort_views(
    views: DataFrame, rollup_columns: Collection[str] = ()
) -> DataFrame:
    """Count visitors as in `count_views`, for views that already have a cohort date."""
    group_columns = [name for name in COUNT_KEY if name not in rollup_columns]
    counts = views.groupBy(*group_columns).agg(F.count("*").alias("visitors"))
    null_columns = {
        name: F.lit(None).cast(DETAIL_TYPES[name]) for name in rollup_columns
    }
    return conform_to_schema(counts, [*COUNT_KEY, "visitors"], **null_columns)


def count_visitors(
    visits: DataFrame,
    geo: DataFrame,
    rollup_columns: Collection[str] = (),
    within: Selection | None = None,
) -> DataFrame:
    """Count visitors as in `count_views`, from raw visits. Visits to unknown cities only affect cohort dates.

    With `within`, counts that have neither date in range may be missing, which allows both scans to be pruned. A view
    never precedes its cohort date, so views before the start and first visits after the end can be skipped. First
    visits before the start are still needed to exclude those visitors from the cohorts in range.
    """
    if within is None and "cohort_date" not in rollup_columns:
        return count_cohort_views(
            filter_known_cities(build_cohort_views(visits), geo), rollup_columns
        )
    visits_to_count = visits
    visit_date = F.col("dau_date")
    if within is not None:
        visits_to_count = visits.where(
            (visit_date >= within.start) | visit_date.isNull()
        )
        visits = visits.where(visit_date <= within.end)
    return count_views(
        deduplicate_views(filter_known_cities(visits_to_count, geo)),
        visits,
        rollup_columns,
    )


def with_visit_region(df: DataFrame, geo: DataFrame) -> DataFrame:
    """Add the region and drop unknown cities. Visitors count once per region, even if two of its countries match."""
    return lookup_dimension(
        df,
        get_distinct_places(geo).select("city", "region").distinct(),
        "city",
        "inner",
    )


def build_traffic_events(counts: DataFrame, geo: DataFrame) -> DataFrame:
    """Build one event per `count_visitors` row and region. Sums across days are visitor-days, not unique visitors."""
    return to_events(
        with_visit_region(counts, geo),
        TRAFFIC,
        F.col("visitors"),
        funnel_date=F.col("dau_date"),
        credit=visit_credit(F.col("product_orig")),
    )
