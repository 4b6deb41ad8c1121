"""Shared fixtures. The session time zone is deliberately not UTC, since results must not depend on it."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.hostile import write_adversarial_inputs
from wattledger.session import get_session
from wattledger.sinks.tables import Lake
from wattledger.storage import SharedPath


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": 4,
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow one retry per task to mimic a cluster.
    session = get_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory) -> str:
    return write_adversarial_inputs(tmp_path_factory.mktemp("hostile"))


@pytest.fixture
def folder(spark, tmp_path) -> SharedPath:
    return SharedPath(spark, tmp_path)


@pytest.fixture
def lake(spark) -> Lake:
    return Lake.scratch(spark)
