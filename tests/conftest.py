from __future__ import annotations

import os

import pytest

from fleetledger.plans.warehouse import Warehouse
from fleetledger.session import start_session
from fleetledger.sources.inputs import Inputs
from fleetledger.sources.scratch import Scratch
from tests import awkward


@pytest.fixture(scope="session")
def spark():
    """Start a session in a daylight saving time zone; results must not depend on the zone."""
    session = start_session(
        "fleetledger tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables():
    return awkward.tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(awkward_tables, tmp_path_factory):
    return awkward.write(awkward_tables, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def awkward_inputs(spark, awkward_dir):
    return Inputs(spark, awkward_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward.write({}, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_space:
        yield scratch_space


@pytest.fixture
def written(spark, monkeypatch):
    """Capture the DataFrames written during a test, since most jobs do their work in writes."""
    written_dfs = []
    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def record_write(df):
        written_dfs.append(df)
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(record_write))
    return written_dfs


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
