"""Lookups against the unit, city and region hierarchy. Names must match exactly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflume.operators.filters import filter_not_null
from leadflume.operators.joins import lookup_dimension

PLACE_COLUMNS = ("city", "country", "region")


def get_distinct_places(geo: DataFrame) -> DataFrame:
    """Return the distinct (city, country, region) rows without nulls. Two places can share a city name."""
    return filter_not_null(geo, *PLACE_COLUMNS).select(*PLACE_COLUMNS).distinct()


def with_region(df: DataFrame, geo: DataFrame) -> DataFrame:
    """Add `region` by joining on city, producing one row per matching place. Unmatched rows get a null region."""
    return lookup_dimension(df, get_distinct_places(geo).drop("country"), "city")


def filter_known_cities(df: DataFrame, geo: DataFrame) -> DataFrame:
    """Keep rows whose city has a country and region in `geo`, without duplicating them."""
    return lookup_dimension(
        df, filter_not_null(geo, *PLACE_COLUMNS).select("city"), "city", "left_semi"
    )


def with_location(df: DataFrame, geo: DataFrame, **columns: str) -> DataFrame:
    """Add geo columns by joining on `location`. Unmatched rows get nulls.

    `columns` maps output names to `geo` column names. It defaults to unit, city and region, without renaming.
    """
    columns = columns or {"unit": "unit", "city": "city", "region": "region"}
    geo_columns = [
        F.col(source).alias(name)
        for name, source in {"location": "location_id", **columns}.items()
    ]
    return lookup_dimension(df, geo.select(*geo_columns), "location")
