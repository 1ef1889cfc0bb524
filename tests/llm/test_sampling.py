"""Tests that bounded sampling returns the requested number of distinct rows, regardless of duplicates."""

from collections import Counter

import pytest

from leadflume.llm.sampling import bounded_sample
from tests.support import assert_same_rows, collect_tuples


@pytest.fixture
def rows(spark):
    """Return a DataFrame with five values repeated 10,000 times each, plus 5,000 unique values."""
    return spark.range(55_000).selectExpr(
        "IF(id < 50000, id % 5, id) AS value", "id < 50000 AS copied"
    )


@pytest.mark.parametrize("size", [1, 300, 9000])
def test_sample_selects_distinct_rows_with_lowest_hashes(rows, size):
    hashed_df = rows.distinct().selectExpr("shiftrightunsigned(xxhash64(*), 11)", "*")
    assert_same_rows(
        bounded_sample(rows, size),
        [row[1:] for row in sorted(collect_tuples(hashed_df))[:size]],
    )


def test_duplicates_do_not_reduce_stratum_sample_size(rows):
    assert Counter(
        copied for _, copied in set(collect_tuples(bounded_sample(rows, 20, "copied")))
    ) == {True: 5, False: 20}
