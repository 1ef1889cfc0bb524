"""Check that catalog queries match their SQL definitions and handle empty input."""

from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from leadflume.catalog import QUERIES
from leadflume.definitions import STATEMENTS, load_statement
from leadflume.reports.kpis import KPIS
from tests.support import assert_matches_sql, initial_plan, collect_tuples, sample_dir

CASES = [
    (data, name)
    for data in ("awkward", "sample", "empty")
    for name in QUERIES
    if name in STATEMENTS
]
DISPLAY_QUERY = "snapshot_dashboard_display"
QUERIES_WITHOUT_SQL = [
    name for name in QUERIES if name not in STATEMENTS and name != DISPLAY_QUERY
]


@pytest.fixture(scope="module", autouse=True)
def no_cross_join_behind_stored_tables():
    """Check every Parquet write for cross joins, since a result's plan only goes back to the last materialized table."""
    original_write = DataFrameWriter.parquet

    def checked_write(writer, *args, **kwargs):
        plan = initial_plan(writer._df)
        assert "Cartesian" not in plan and "NestedLoop" not in plan
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", checked_write):
        yield


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward, empty):
    """Run the selected cases concurrently, since single-threaded query planning dominates on inputs this small."""

    def compare(data, name):
        data_dir = {"awkward": awkward, "empty": empty}.get(data) or sample_dir(
            "sf0.001"
        )
        assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, load_statement(name)
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["data"], case["name"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "name"), CASES)
def test_query_matches_sql_definition(comparisons, data, name):
    comparisons[data, name].result()


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_estimates_and_models_handle_empty_input(spark, empty, name):
    expected = {
        "isr_response_model": [(0, 0, None, None, None)],
        "kpi_confidence_intervals": [(kpi, None, None, None) for kpi in KPIS],
    }
    assert collect_tuples(QUERIES[name](spark, empty)) == expected.get(name, [])


def test_display_returns_only_tiles_for_empty_input(spark, empty):
    rows = collect_tuples(QUERIES[DISPLAY_QUERY](spark, empty))
    assert len(rows) == 13 and all(
        section == "tile" and not value and label for section, _, value, label in rows
    )
