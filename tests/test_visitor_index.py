"""Check dense IDs against sorted order, and stored bitmaps against Python set operations."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from leadflume.operators.bitmaps import Segment
from leadflume.operators.ranking import with_position
from leadflume.plans.visitor_index import VisitorIndex
from tests.support import (
    assert_same_rows,
    make_df,
    read_rows,
    collect_tuples,
    sample_dir,
    stopped_at_publish,
)


@pytest.fixture(scope="module")
def visits():
    return read_rows(sample_dir("sf0.001"), "visits")


@pytest.fixture(scope="module")
def index(spark, visits, tmp_path_factory):
    """Build an index from overlapping batches, retrying one that crashes between its two table writes."""
    visitor_index = VisitorIndex(spark, str(tmp_path_factory.mktemp("index")))
    visitor_index.add(make_df(spark, "visits", visits[1500:]))
    with stopped_at_publish(2):
        visitor_index.add(make_df(spark, "visits", visits[:2000]))
    visitor_index.add(make_df(spark, "visits", visits[:2000]))
    return visitor_index


def get_matching_visitor_ids(visits, **filters):
    valid_visits = (
        row for row in visits if row["anonymous_id"] is not None and row["dau_date"]
    )
    return {
        row["anonymous_id"] for row in valid_visits if filters.items() <= row.items()
    }


def test_positions_accumulate_within_group_across_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    groups = {"hot": [None, *range(3000)], "small": [5], None: [1, 2, 3]}
    expected = []
    for key, sort_values in groups.items():
        weights = [(value or 0) % 4 for value in sort_values]
        expected += [
            (key, *row)
            for row in zip(sort_values, weights, accumulate(weights, initial=0))
        ]
    df = make_df(
        spark,
        "key string, n int, size int",
        random.Random(1).sample(expected, len(expected)),
    )
    assert_same_rows(with_position(df, ["n"], ["key"], F.col("size")), expected)


def test_each_visitor_has_one_unique_dense_id(index, visits):
    visitor_ids, dense_ids = zip(*collect_tuples(index.numbers.read_unmerged()))
    assert sorted(visitor_ids) == sorted(get_matching_visitor_ids(visits)) and sorted(
        dense_ids
    ) == list(range(len(visitor_ids)))


def test_segment_expressions_match_set_operations_and_read_only_the_index(
    index, visits
):
    segments = list(
        map(
            Segment.where,
            ("city = 'Dallas'", "city = 'London'", F.col("true_paid") == 1),
        )
    )
    visitor_sets = [
        get_matching_visitor_ids(visits, city="Dallas"),
        get_matching_visitor_ids(visits, city="London"),
        get_matching_visitor_ids(visits, true_paid=1),
    ]
    expressions = {
        "either": lambda dallas, london, paid: dallas | london,
        "both": lambda dallas, london, paid: dallas & london,
        "unpaid": lambda dallas, london, paid: (dallas | london) - paid,
        "nobody": lambda dallas, london, paid: paid - paid,
    }
    sizes = index.sizes(
        {name: expression(*segments) for name, expression in expressions.items()}
    )
    assert sizes.first().asDict() == {
        name: len(expression(*visitor_sets)) for name, expression in expressions.items()
    }
    assert all("/bitmaps/" in file for file in sizes.inputFiles())
    assert_same_rows(
        index.members(expressions["unpaid"](*segments)),
        zip(expressions["unpaid"](*visitor_sets)),
    )


def test_segment_sizes_count_distinct_visitors_per_group(index, visits):
    sizes_by_unit = index.sizes({"paid": Segment.where("true_paid = 1")}, by=["unit"])
    expected = {
        unit: len(get_matching_visitor_ids(visits, unit=unit, true_paid=1))
        for unit in {row["unit"] for row in visits}
    }
    assert_same_rows(sizes_by_unit, [row for row in expected.items() if row[1]])
    assert collect_tuples(
        index.sizes({"none": Segment.where("city = 'Atlantis'")})
    ) == [(0,)]
