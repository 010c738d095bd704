"""Shared Spark session and data source fixtures."""

import os

import pytest

from cohortlens.session import build_session
from tests.support.compare import DuckDbSource
from tests.support.plans import recorded_plans
from tests.support.sources import generate_dirty_tables, write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def stored_plans():
    """Query plans of all DataFrames checkpointed or written during the test."""
    with recorded_plans() as plans:
        yield plans


@pytest.fixture(scope="session")
def tiny():
    """Synthetic claims data for 500 people."""
    return DuckDbSource(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def small():
    """Synthetic claims data for 5,000 people."""
    return DuckDbSource(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large():
    """Synthetic claims data for 50,000 people, for tests of statistical accuracy."""
    return DuckDbSource(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def tangled(tmp_path_factory):
    """A small, dirty dataset with nulls, duplicates, overlapping intervals and boundary dates."""
    return DuckDbSource(
        write_source(
            tmp_path_factory.mktemp("tangled"), **generate_dirty_tables(seed=1)
        )
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """A source with a name but no data."""
    return DuckDbSource(write_source(tmp_path_factory.mktemp("empty")))
