"""Distribute this package to executors for the few jobs that run Python in their tasks."""

import io
from pathlib import Path
from threading import Lock
from weakref import WeakSet
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark.sql import SparkSession

from leadflume.sources.files import Location
from leadflume.sources.scratch import create_temp_dir

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_to = WeakSet()
_shipping_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in the application's Python tasks, even if it is not installed on the executors."""
    with _shipping_lock:
        if spark.sparkContext in _shipped_to or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
            for source in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    source.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        target = Location(
            spark, f"{create_temp_dir(spark, 'library')}/{_PACKAGE_DIR.name}-tasks.zip"
        )
        target.create(buffer.getvalue())
        spark.sparkContext.addPyFile(target.path)
        _shipped_to.add(spark.sparkContext)
