"""Sources and storage: schema validation, versioned publishing, table updates, CSV and the warehouse."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from leadflume.facts.queries import fact_tours
from leadflume.sources.csv import read_csv_file, write_csv_file
from leadflume.sources.extracts import read_extract
from leadflume.sources.files import Location
from leadflume.sources.schemas import (
    DATE,
    LONG,
    TEXT,
    SchemaError,
    check_schema,
    make_schema,
)
from leadflume.sources.scratch import WorkingTable, materialize, get_shared_dir
from leadflume.sources.store import Store
from leadflume.sources.tables import KeyedTable, MonthlyTable
from tests.support import assert_same_rows, file_mtimes, make_df, collect_tuples

COUNTS_SCHEMA = make_schema(key=TEXT, latest=LONG, total=LONG)
MONTHLY_SCHEMA = make_schema(start=DATE, value=LONG)
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def test_schema_error_lists_all_missing_and_mistyped_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"visit_id": ["1"], "page_path": ["/"]}), tmp_path / "hits.parquet"
    )
    with pytest.raises(
        SchemaError, match="hits: visit_id is string, not bigint; hit_number is missing"
    ):
        read_extract(spark, str(tmp_path), "hits")


def test_read_extract_allows_extra_columns_and_revalidates_overwritten_file(
    spark, tmp_path
):
    path = tmp_path / "meeting_contacts.parquet"
    pq.write_table(
        pa.table({"note": ["x"], "contact_id": [2], "engagement_id": [1]}), path
    )
    assert collect_tuples(read_extract(spark, str(tmp_path), "meeting_contacts")) == [
        (1, 2)
    ]
    pq.write_table(pa.table({"engagement_id": [1]}), path)
    with pytest.raises(SchemaError):
        read_extract(spark, str(tmp_path), "meeting_contacts")


def test_read_extract_discovers_partition_columns(spark, tmp_path):
    meeting_contacts = pa.table({"engagement_id": [1, 2], "contact_id": [3, 4]})
    pq.write_to_dataset(
        meeting_contacts,
        tmp_path / "meeting_contacts.parquet",
        partition_cols=["contact_id"],
    )
    assert_same_rows(
        read_extract(spark, str(tmp_path), "meeting_contacts"), [(1, 3), (2, 4)]
    )


def write_remote_engagements(spark, folder, **overrides):
    """Write 16 part files, applying column `overrides` to part-11, and return a ViewFS URI only Spark can open."""
    (folder / "engagements.parquet").mkdir()
    for part_id in range(16):
        columns = {
            "id": [part_id],
            "created_at": [datetime(2024, 1, 1)],
            **(overrides if part_id == 11 else {}),
        }
        table = pa.table(
            {name: values for name, values in columns.items() if values is not None}
        )
        pq.write_table(
            table, folder / "engagements.parquet" / f"part-{part_id:02}.parquet"
        )
    mount = f"extracts{uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount}.link./data", folder.as_uri()
    )
    return f"viewfs://{mount}/data"


@pytest.mark.parametrize(
    ("changed", "problem"),
    [
        ({"id": None}, "id is missing"),
        ({"created_at": None}, "created_at is missing"),
        ({"id": ["1"]}, "id is string"),
    ],
)
def test_schema_error_identifies_invalid_remote_file(spark, tmp_path, changed, problem):
    with pytest.raises(SchemaError, match=f"{problem}.*part-11"):
        read_extract(
            spark, write_remote_engagements(spark, tmp_path, **changed), "engagements"
        )


def test_valid_remote_files_need_only_one_schema_check(spark, tmp_path):
    with patch(
        "leadflume.sources.footers.check_schema", wraps=check_schema
    ) as check_schema_spy:
        df = read_extract(
            spark,
            write_remote_engagements(spark, tmp_path, note=["more"]),
            "engagements",
        )
    assert (df.count(), check_schema_spy.call_count) == (16, 1)


def test_remote_files_can_mix_timezone_aware_and_naive_timestamps(spark, tmp_path):
    uri = write_remote_engagements(
        spark, tmp_path, created_at=pa.array([0], pa.timestamp("us", "UTC"))
    )
    assert read_extract(spark, uri, "engagements").count() == 16


def test_timezone_aware_timestamp_is_read_as_naive_utc(spark, tmp_path, settings):
    settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    utc_timestamps = pa.array([3_600_000_000], pa.timestamp("us", "UTC"))
    pq.write_table(
        pa.table({"id": [1], "created_at": utc_timestamps}),
        tmp_path / "engagements.parquet",
    )
    assert (
        str(read_extract(spark, str(tmp_path), "engagements").first().created_at)
        == "1970-01-01 01:00:00"
    )


def test_materialize_writes_to_shared_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_dir(spark).removeprefix("file:") in file for file in files
    )


def test_working_table_deletes_previous_version_and_cleanup_rejects_other_dirs(
    spark, tmp_path
):
    table = WorkingTable()
    first_df = table.replace(spark.range(3))
    assert table.replace(first_df.where("id > 0")).count() == 2
    assert all(
        Location(spark, file).modified() is None for file in first_df.inputFiles()
    )
    with pytest.raises(PermissionError):
        Location(spark, str(tmp_path)).remove_temporary_folder()


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_only_published_versions_are_visible(spark, tmp_path):
    store = Store(spark, tmp_path / "results")
    with pytest.raises(FileNotFoundError):
        store.current()
    first_version = store.replace({"numbers": spark.range(1)})
    unpublished_draft = store.draft().write({"numbers": spark.range(2)})
    assert store.current().read("numbers").count() == 1
    assert store.superseded() == []

    store.replace({"numbers": spark.range(3)})
    assert (
        first_version.read("numbers").count(),
        store.current().read("numbers").count(),
    ) == (1, 3)
    assert store.superseded() == [
        store.marker(0).path,
        first_version.folder,
        unpublished_draft.folder,
    ]
    with pytest.raises(FileExistsError):
        unpublished_draft.publish()
    assert store.current().read("numbers").count() == 3


def test_upserts_merge_by_key_survive_compaction_and_are_idempotent(spark, tmp_path):
    table = KeyedTable(
        spark, tmp_path, COUNTS_SCHEMA, ["key"], {"total": F.sum}, max_parts=2
    )
    assert collect_tuples(table.read()) == []
    batches = [
        [("a", 9, 1), (None, 1, 1)],
        [("b", 1, 1)],
        [("a", 2, 10)],
        [(None, None, 10)],
        [("a", 1, 100)],
    ]
    for batch_id, rows in enumerate(batches):
        assert table.upsert(make_df(spark, COUNTS_SCHEMA, rows), batch_id)
        assert not table.upsert(make_df(spark, COUNTS_SCHEMA, rows), batch_id)
    assert_same_rows(table.read(), [("a", 1, 111), ("b", 1, 1), (None, None, 11)])
    assert_same_rows(
        table.read(only=make_df(spark, "key string", [(None,), ("c",)])),
        [(None, None, 11)],
    )
    superseded = table.store.superseded()
    assert len(superseded) == 8 and not any(
        path in file for path in superseded for file in table.read().inputFiles()
    )


def test_replace_months_overwrites_adds_and_clears_partitions_without_modifying_existing_files(
    spark, tmp_path
):
    table = MonthlyTable(spark, tmp_path, MONTHLY_SCHEMA, "start")
    table.replace_months(
        make_df(spark, MONTHLY_SCHEMA, [(JANUARY, 1), (FEBRUARY, 2), (None, 3)])
    )
    previous_df = table.read()
    mtimes_before = file_mtimes(tmp_path)

    table.replace_months(
        make_df(spark, MONTHLY_SCHEMA, [(None, 30), ("2024-03-01", 4)]),
        months=[FEBRUARY],
    )
    assert_same_rows(table.read(), [(JANUARY, 1), (None, 30), (date(2024, 3, 1), 4)])
    assert_same_rows(table.read([None, FEBRUARY]), [(None, 30)])
    assert (
        previous_df.count() == 3
        and mtimes_before.items() <= file_mtimes(tmp_path).items()
    )


def test_csv_round_trips_and_overwrites_existing_file(spark, tmp_path):
    path = str(tmp_path / "report.csv")
    schema = make_schema(day=DATE, note=TEXT)
    write_csv_file(
        make_df(spark, schema, [(JANUARY, "an earlier, longer export " * 9)]),
        path,
        "day",
    )
    rows = [(FEBRUARY, '$1,234 "net"\nof tax'), (JANUARY, None)]
    write_csv_file(make_df(spark, schema, rows).repartition(2), path, "day")
    assert Path(path).read_text().splitlines()[:2] == ["day,note", "2024-01-01,"]
    assert collect_tuples(read_csv_file(spark, path, schema)) == rows[::-1]


def test_csv_export_does_not_overwrite_directory(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("kept")
    with pytest.raises(Py4JJavaError):
        write_csv_file(spark.range(1), str(tmp_path), "id")
    assert (tmp_path / "keep.txt").read_text() == "kept"
