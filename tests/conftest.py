"""Shared fixtures for the Spark session and extract directories."""

import pytest

from leadflume import build_session
from tests import datasets
from tests.support import sample_dir, write_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), **datasets.generate_edge_case_rows(seed=7)
    )


@pytest.fixture(scope="session")
def worked(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("worked"), **datasets.WORKED_EXAMPLE)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("empty"))
