"""Sequential pattern mining of the page views that precede a booking."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflume.functions.numbers import ratio
from leadflume.functions.text import strip_query_string
from leadflume.operators.filters import filter_not_null
from leadflume.operators.joins import lookup
from leadflume.operators.patterns import frequent_patterns
from leadflume.rules import BOOKING_PAGE
from leadflume.sources.scratch import materialize


def mine_booking_patterns(
    hits: DataFrame, min_share: float, min_bookings: int
) -> DataFrame:
    """Find each page `pattern` whose support among booking sessions meets both `min_share` and `min_bookings`.

    A session's path is its ordered page views, truncated before the first booking if there is one. A path matches a
    pattern if it contains it as a subsequence, with gaps allowed. `booking_rate` is the pattern's `bookings` divided by
    all matching `paths`, and `lift` is that rate divided by the booking rate of all sessions.
    """
    pages = filter_not_null(hits, "page_path").select(
        "visit_id", "hit_number", strip_query_string(F.col("page_path"))
    )
    views = pages.toDF("path", "position", "item")
    position = F.col("position")
    page = F.col("item")
    booked_at = F.col("booked_at")
    paths = materialize(
        views.groupBy("path").agg(
            F.min(F.when(page == BOOKING_PAGE, position)).alias("booked_at")
        )
    )
    n_paths, n_bookings = paths.agg(F.count("*"), F.count(booked_at)).first()

    is_before_booking = (
        booked_at.isNull()
        | (position < booked_at)
        | ((position == booked_at) & (page < BOOKING_PAGE))
    )
    pre_booking_views = lookup(
        views, filter_not_null(paths, "booked_at"), "path"
    ).where(is_before_booking)
    steps = pre_booking_views.select(
        *views.columns, booked_at.isNotNull().alias("marked")
    )
    patterns = frequent_patterns(
        steps, max(math.ceil(Fraction(str(min_share)) * n_bookings), min_bookings, 1)
    )

    rate = ratio(F.col("support"), F.col("paths"))
    lift = ratio(rate, ratio(F.lit(n_bookings), F.lit(n_paths)))
    return patterns.withColumns({"booking_rate": rate, "lift": lift}).withColumnRenamed(
        "support", "bookings"
    )
