"""Data skipping in reports and snapshot comparisons. Data that should not be read is deliberately corrupted."""

import shutil
from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from leadflume import Extracts, Selection
from leadflume.operators import clustering
from leadflume.operators.clustering import with_z_order
from leadflume.operators.differences import (
    find_changed_partitions,
    multiset_difference,
    compute_partition_digests,
)
from leadflume.plans.restatement import (
    publish_restatement,
    restated_facts,
    restated_totals,
)
from leadflume.plans.snapshot import read_snapshot, write_snapshot
from leadflume.reports.kpis import scorecard
from leadflume.reports.trend import trend
from tests.support import assert_same_rows, file_mtimes, make_df, collect_tuples

MARCH_SELECTION = Selection(date(2024, 3, 1), date(2024, 3, 31))


@pytest.fixture(scope="module")
def stored(spark, sample, tmp_path_factory):
    snapshot_dir = tmp_path_factory.mktemp("sorted")
    write_snapshot(
        Extracts(spark, sample), snapshot_dir, datetime(2025, 2, 13), digests=True
    )
    return snapshot_dir


@pytest.fixture(scope="module")
def gathered(spark, sample, tmp_path_factory):
    """Write the same data as `stored`, using the file layout for large snapshots."""
    snapshot_dir = tmp_path_factory.mktemp("gathered")
    with patch.object(clustering, "MIN_GATHERED_BYTES", 0):
        write_snapshot(Extracts(spark, sample), snapshot_dir, datetime(2025, 2, 13))
    return snapshot_dir


def corrupt_non_march_row_groups(snapshot_dir, *columns):
    """Zero out row groups whose min/max statistics exclude March in all `columns`; return the fraction left intact."""
    intact = []
    for file in snapshot_dir.glob("*/facts/*/*.parquet"):
        footer = pq.read_metadata(file)
        content = bytearray(file.read_bytes())
        for row_group in map(footer.row_group, range(footer.num_row_groups)):
            chunks = {
                chunk.path_in_schema: chunk
                for chunk in map(row_group.column, range(row_group.num_columns))
            }
            column_stats = [
                chunks[name].statistics
                for name in columns
                if chunks[name].statistics.has_min_max
            ]
            intact.append(
                any(
                    stats.min <= MARCH_SELECTION.end
                    and stats.max >= MARCH_SELECTION.start
                    for stats in column_stats
                )
            )
            for chunk in () if intact[-1] else chunks.values():
                start = chunk.dictionary_page_offset or chunk.data_page_offset
                size = chunk.total_compressed_size
                content[start : start + size] = bytes(size)
        file.write_bytes(content)
    return sum(intact) / len(intact)


def copy_snapshot(snapshot_dir, tmp_path):
    return shutil.copytree(
        snapshot_dir, tmp_path / "copy", ignore=shutil.ignore_patterns("*.crc")
    )


def test_z_order_interleaves_bits_of_encoded_dates(spark):
    dates = [None, "1901-01-01", "1970-01-01", "2024-03-31", "2024-04-01", "9999-12-31"]
    coordinates = [0, 0, 1, 650 * 32 + 31, 651 * 32 + 1, 2**16 - 1]
    df = make_df(spark, "x date, y date", [(x, y) for x in dates for y in dates])
    expected = [
        (int(f"{x:b}", 4) + 2 * int(f"{y:b}", 4),)
        for x in coordinates
        for y in coordinates
    ]
    assert collect_tuples(with_z_order(df, ["x", "y"]).select("curve")) == expected


@pytest.mark.parametrize(
    ("report", "basis"), [(trend, "cohort"), (trend, "event"), (scorecard, "cohort")]
)
@pytest.mark.parametrize("layout", ["stored", "gathered"])
def test_month_filter_skips_most_row_groups_on_either_date_basis(
    spark, stored, request, tmp_path, layout, report, basis
):
    selection = replace(MARCH_SELECTION, date_basis=basis)
    copy_dir = copy_snapshot(request.getfixturevalue(layout), tmp_path)
    columns = (
        [selection.date_column, "funnel_date"]
        if report is scorecard
        else [selection.date_column]
    )
    assert corrupt_non_march_row_groups(copy_dir, *columns) < 0.4
    actual = collect_tuples(report(read_snapshot(spark, copy_dir).facts, selection))
    assert actual and actual == collect_tuples(
        report(read_snapshot(spark, stored).facts, selection)
    )


def test_snapshot_keeps_facts_with_null_funnel_or_cohort_date(spark, stored):
    facts = read_snapshot(spark, stored).facts
    assert all(
        facts.select(
            F.count_if(F.isnull("funnel_date")), F.count_if(F.isnull("cohort_date"))
        ).first()
    )


def test_digests_detect_duplicates_changed_values_and_moved_nulls_but_ignore_row_order(
    spark,
):
    schema = "part string, a string, b string"
    values = ("x", None)
    before = [
        (partition, *values)
        for partition in (
            "same",
            "copied",
            "changed",
            "moved",
            "emptied",
            "gone",
            None,
            None,
        )
    ]
    after = [
        ("same", *values),
        *[("copied", *values)] * 3,
        ("changed", "X", None),
        ("moved", None, "x"),
    ]
    after += [("emptied", "x", ""), (None, *values), ("new", None, None)]
    before, after = (
        [*rows, ("same", "y", "z")][::step] for rows, step in ((before, 1), (after, -1))
    )
    before_df = make_df(spark, schema, before)
    after_df = make_df(spark, schema, after).repartition(3)

    expected = [
        (*row, before.count(row), after.count(row))
        for row in {*before, *after}
        if row[0] != "same"
    ]
    assert_same_rows(multiset_difference(before_df, after_df), expected)
    changed_partitions = find_changed_partitions(
        compute_partition_digests(before_df, ["part"]),
        compute_partition_digests(after_df, ["part"]),
    )
    assert_same_rows(changed_partitions, {row[:1] for row in expected})


def test_restatement_reads_only_changed_partitions(spark, stored, tmp_path):
    snapshot = read_snapshot(spark, stored)
    copy_dir = copy_snapshot(stored, tmp_path)
    is_restated = F.expr(
        "measure = 'web_traffic' AND funnel_month = DATE '2024-03-01' AND city = 'London'"
    )
    facts = snapshot.facts.withColumn(
        "value", F.when(is_restated, -F.col("value")).otherwise(F.col("value"))
    )
    corrupt_non_march_row_groups(copy_dir, "funnel_month")
    for file in copy_dir.glob("*/facts/*/*.parquet"):
        if "web_traffic" not in file.parent.name:
            file.write_bytes(b"not Parquet")

    differences = restated_facts(
        read_snapshot(spark, copy_dir),
        replace(snapshot, facts=facts, stored_digests=None),
    )
    before, after = (
        Counter(collect_tuples(df.where(is_restated))) for df in (snapshot.facts, facts)
    )
    expected = [
        (*fact, before[fact], after[fact])
        for fact in before | after
        if before[fact] != after[fact]
    ]
    assert_same_rows(differences, expected)
    num_changed = (after - before).total()
    total = facts.where(is_restated).agg(F.sum("value")).first()[0]
    assert collect_tuples(restated_totals(differences)) == [
        ("web_traffic", MARCH_SELECTION.start, num_changed, num_changed, 2 * total)
    ]


def test_restatement_ignores_file_layout_and_does_not_modify_snapshots(
    spark, stored, gathered, tmp_path
):
    mtimes_before = file_mtimes(stored) | file_mtimes(gathered)
    assert (
        publish_restatement(spark, stored, gathered, tmp_path)
        .read("differences")
        .isEmpty()
    )
    assert file_mtimes(stored) | file_mtimes(gathered) == mtimes_before
