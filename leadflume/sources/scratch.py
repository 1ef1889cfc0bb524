"""Scratch space on shared storage, so intermediate results survive executor loss."""

import re
import tempfile
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from leadflume.sources.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        temp_dir = Location(
            spark, Path(tempfile.gettempdir(), f"leadflume-{uuid4().hex}").as_uri()
        )
        temp_dir.make_temporary_folder()
        sc.setCheckpointDir(temp_dir.path)
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid4().hex}"


def create_temp_dir(spark: SparkSession, prefix: str) -> str:
    """Create a subdirectory of the shared directory that is deleted when the application exits."""
    temp_dir = new_scratch_path(spark, prefix)
    Location(spark, temp_dir).make_temporary_folder()
    return temp_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a temporary Parquet table in the shared directory, truncating its lineage.

    A checkpoint would inherit its plan's size estimate, which compounds across iterative joins. A Parquet table gives
    Spark an actual size for choosing the next join strategy.
    """
    return WorkingTable().replace(rows)


class WorkingTable:
    """A temporary table for the state of an iterative job. Only the latest version is retained."""

    def __init__(self) -> None:
        self._folder: Location | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write and read back `rows`, which may derive from the previous version. That version is then deleted."""
        spark = rows.sparkSession
        temp_dir = Location(spark, new_scratch_path(spark, "table"))
        temp_dir.make_temporary_folder()
        rows.write.parquet(f"{temp_dir.path}/rows")
        if self._folder is not None:
            self._folder.remove_temporary_folder()
        self._folder = temp_dir
        return spark.read.schema(rows.schema).parquet(f"{temp_dir.path}/rows")
