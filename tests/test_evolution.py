"""Tests for schema evolution of existing tables. All input data is synthetic."""

from __future__ import annotations

import os

import pytest

from tests.builders import read_data_file_bytes, reopen_lake, rows, write_files
from wattledger.plans.ingest.refresh import load_new_files
from wattledger.schemas import RAW_USAGE
from wattledger.sinks.tables import Lake
from wattledger.sources.catalog import describe_table
from wattledger.storage import SharedPath


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes usage files, keyed by `day/name`, to a raw directory whose name needs escaping."""
    return lambda files: write_files(
        tmp_path / "raw %+",
        {f"dt=2019-12-{name}": text for name, text in files.items()},
    )


@pytest.fixture
def raw(folder) -> SharedPath:
    return folder / "raw %+"


def refresh_and_read(
    lake: Lake, raw_dir: SharedPath, *column_names: str
) -> list[tuple]:
    """Load new files using a fresh catalog, then look up the usage table by name and return the given columns."""
    lake = reopen_lake(lake)
    load_new_files(lake, {"usage": raw_dir})
    return rows(lake.spark.table(f"{lake.database}.usage_parquet"), *column_names)


def test_stream_adds_column_first_seen_after_restart(lake, raw, deliver):
    deliver({"20/a": '{"ts":1}'})
    assert refresh_and_read(lake, raw, "ts") == [(1,)]
    initial_files = read_data_file_bytes(lake.root / "usage_parquet")
    deliver({"20/a": "a loaded file is not read again", "20/b": '{"ts":2,"fw":"2"}'})
    assert (
        refresh_and_read(lake, raw, "ts", "fw")
        == refresh_and_read(lake, raw, "ts", "fw")
        == [(1, None), (2, "2")]
    )
    assert (
        initial_files.items()
        <= read_data_file_bytes(lake.root / "usage_parquet").items()
    )


def test_refresh_preserves_schema_when_evolution_is_disabled(spark, lake, raw, deliver):
    deliver({"20/a": '{"ts":1,"fw":"1"}'})
    assert rows(load_new_files(lake, {"usage": raw}, new_columns=False)) == [
        ("usage_parquet", 1, 0)
    ]
    assert spark.table(f"{lake.database}.usage_parquet").schema == RAW_USAGE.schema
