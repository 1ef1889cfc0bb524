"""Free-text matching and normalization. Search terms are literal substrings, never patterns."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_any(text: Column, terms: Sequence[str]) -> Column:
    """Return whether `text` contains any of `terms` (case-sensitive)."""
    return (
        reduce(or_, (text.contains(term) for term in terms)) if terms else F.lit(False)
    )


def contains_any_ignore_case(text: Column, *terms: str) -> Column:
    """Return whether `text` contains any of `terms` (case-insensitive). Returns false for null text."""
    return F.coalesce(
        contains_any(F.lower(text), [term.lower() for term in terms]), F.lit(False)
    )


def map_first_match(text: Column, mapping: Mapping[str, object]) -> Column:
    """Return the value for the first key that `text` contains (case-insensitive), or null if none match."""
    lower_text = F.lower(text)
    return F.coalesce(
        *(
            F.when(lower_text.contains(term.lower()), value)
            for term, value in mapping.items()
        )
    )


def find_first_match(text: Column, terms: Sequence[str]) -> Column:
    """Return the first of `terms` that `text` contains (case-insensitive), or null if none match."""
    return map_first_match(text, {term: term for term in terms})


def strip_brand(product: Column, prefix: str) -> Column:
    """Remove every occurrence of the brand prefix from a product name."""
    return F.replace(product, F.lit(prefix))


def normalize_text(text: Column) -> Column:
    """Trim and lowercase text to normalize manually entered names."""
    return F.lower(F.trim(text))


def strip_query_string(path: Column) -> Column:
    """Remove the query string from a page path."""
    return F.substring_index(path, "?", 1)
