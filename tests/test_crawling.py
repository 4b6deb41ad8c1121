"""Tests for incremental crawling and partition discovery."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.java_gateway import JavaMember

from tests.builders import rows, write_files
from wattledger.schemas import INT, RAW_USAGE, TEXT, TableSpec, columns
from wattledger.sources.catalog import list_partitions, sync_partitions


def write(path, **values) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table({name: pa.array([value]) for name, value in values.items()}), path
    )


def test_sync_partitions_avoids_per_partition_py4j_calls(
    spark, lake, folder, tmp_path, monkeypatch
):
    partitions = [
        f"dt={date(2010, 1, 1) + timedelta(days=offset)}" for offset in range(4_000)
    ]
    write_files(
        tmp_path, {f"{partition}/a.json": "{}" for partition in partitions[:2_500]}
    )
    table_name = lake.declare(RAW_USAGE, folder)
    write_files(
        tmp_path, {f"{partition}/a.json": "{}" for partition in partitions[2_500:]}
    )
    (tmp_path / partitions[7] / "a.json").unlink()
    py4j_calls = []
    original_call = JavaMember.__call__
    with monkeypatch.context() as patch:
        patch.setattr(
            JavaMember,
            "__call__",
            lambda *args: py4j_calls.append(1) or original_call(*args),
        )
        changes = sync_partitions(spark, table_name)
    assert len(py4j_calls) < 1_000
    assert Counter(status for _, status in changes.collect()) == {
        "kept": 2_499,
        "new": 1_500,
        "vanished": 1,
    }
    assert list_partitions(spark, table_name) == partitions


def test_sync_partitions_matches_by_value_regardless_of_path_format(
    spark, lake, folder, tmp_path, caplog
):
    spec = TableSpec(
        "notes", columns(note=TEXT, site=TEXT, hour=INT), ("site", "hour"), "json"
    )
    table_name = lake.declare(spec, folder)
    valid_paths = [
        "site=a:b/hour=07",
        "site=c%3Ad/hour=8",
        "site=__HIVE_DEFAULT_PARTITION__/hour=9",
    ]
    invalid_paths = ["site=a/hour=noon", "hour=1/site=a", "site=a", "other"]
    write_files(
        tmp_path,
        {f"{path}/a.json": '{"note":"x"}' for path in valid_paths + invalid_paths},
    )
    for status in ("new", "kept"):
        assert rows(sync_partitions(spark, table_name)) == sorted(
            (path, status) for path in valid_paths
        )
    assert rows(spark.table(table_name)) == [
        ("x", "a:b", 7),
        ("x", "c:d", 8),
        ("x", None, 9),
    ]
    assert "hour=1/site=a fit no partition" in caplog.text
