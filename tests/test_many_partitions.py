"""Tests that hub-partitioned tables have low per-partition overhead and match Spark's writer. Input is synthetic."""

from __future__ import annotations

import math
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.java_gateway import JavaMember
from pyspark import TaskContext
from pyspark.sql.functions import assert_true, col, floor, lpad

from tests.builders import list_data_files, rows, tariffs
from tests.compare import assert_same_rows
from wattledger.plans.adhoc import open_lake
from wattledger.plans.pricing.staging import stage_costs
from wattledger.plans.quality import reconciliation
from wattledger.schemas import DOUBLE, FINAL_COSTS, LONG, TEXT, TableSpec, columns
from wattledger.session import session_settings, create_local_df
from wattledger.sinks import compaction, tables
from wattledger.sinks.compaction import scan_partition_groups
from wattledger.sinks.tables import ParquetTable

SPEC = TableSpec("things", columns(n=LONG, x=DOUBLE, key=TEXT), ("key",))


def make_range_df(spark, count: int, num_keys: int, tasks: int = 1):
    """Return `count` sequentially numbered rows, split evenly across `num_keys` partition keys."""
    key = lpad(floor(col("id") * num_keys / count).cast("string"), 4, "0")
    return (
        spark.range(count, numPartitions=tasks)
        .select("id", col("id") / 2, key)
        .toDF(*SPEC.schema.names)
    )


def append_in_order(table: ParquetTable, df) -> None:
    with table.appending(df, rebalance=False, in_order=True):
        pass


def get_parquet_writers(table: ParquetTable) -> set[str]:
    return {
        pq.read_metadata(path).created_by.split()[0]
        for path in list_data_files(table.folder)
    }


def test_ordered_append_matches_spark_partition_directories(spark, lake):
    keys = [
        None,
        "",
        "0012",
        "é😀",
        "..",
        *(f"a{chr(code)}b" for code in range(1, 128)),
    ]
    df = (
        create_local_df(
            spark, [(n, None, key) for n, key in enumerate(keys)], SPEC.schema
        )
        .coalesce(1)
        .sort("key")
    )
    ordered = lake.table(SPEC)
    baseline = lake.table(replace(SPEC, name="plain"))
    append_in_order(ordered, df)
    baseline.append(df)
    assert (
        ordered.folder.entries() == baseline.folder.entries()
        and get_parquet_writers(ordered) != get_parquet_writers(baseline)
    )
    assert rows(ordered.read()) == rows(baseline.read())


def test_filters_match_nan_after_ordered_append(spark, lake):
    table = lake.table(SPEC)
    values = [1.0, math.nan, None, -0.0]
    append_in_order(
        table,
        create_local_df(
            spark, [(n, x, "a") for n, x in enumerate(values)], SPEC.schema
        ).coalesce(1),
    )
    assert rows(table.read().filter(col("x") > 5.0), "n") == [(1,)]
    assert repr(rows(table.read(), "n", "x")) == repr(list(enumerate(values)))


def test_ordered_append_writes_one_file_per_contiguous_key_run_without_data_loss(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(tables, "_ROW_GROUP_BYTES", 500)
    table = lake.table(SPEC)
    df = make_range_df(spark, 1_000, 3)
    duplicated_df = df.union(df).coalesce(1)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 70}):
        append_in_order(table, duplicated_df)
    assert_same_rows(table.read(), duplicated_df)
    row_group_counts = [
        pq.read_metadata(path).num_row_groups for path in list_data_files(table.folder)
    ]
    assert len(row_group_counts) == 2 * 3 and min(row_group_counts) > 1


def test_ordered_append_commits_retried_tasks_once_and_discards_failed_job_output(
    spark, lake
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost after its rows were passed on")

    table = lake.table(SPEC)
    df = make_range_df(spark, 90_000, 9, tasks=2)
    append_in_order(table, df.mapInArrow(fail_first_attempt, SPEC.schema))
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        append_in_order(table, df.filter(assert_true(col("n") < 89_999).isNull()))
    append_in_order(table, df.filter("n < 0"))
    assert_same_rows(table.read(), df)
    assert len(list_data_files(table.folder)) == 9 + 1


def test_scan_avoids_per_partition_py4j_calls(spark, lake, monkeypatch):
    table = lake.table(SPEC)
    py4j_calls = []
    original_call = JavaMember.__call__
    table.append(make_range_df(spark, 200, 200))
    paths = [f"{table.folder}/{name}" for name in table.folder.entries()]
    monkeypatch.setattr(
        JavaMember,
        "__call__",
        lambda member, *args: py4j_calls.append(1) or original_call(member, *args),
    )
    df = table.scan(paths)
    assert len(py4j_calls) < len(paths) / 2 and df.count() == 200


def test_all_partitions_are_listed_before_first_group_is_compacted(
    spark, lake, monkeypatch
):
    table = lake.table(SPEC)
    listed_paths = []
    original_sizes = compaction._sizes
    table.append(make_range_df(spark, 6, 6))
    monkeypatch.setattr(tables, "FOLDERS_PER_SCAN", 2)
    monkeypatch.setattr(
        compaction,
        "_sizes",
        lambda table, paths: listed_paths.extend(paths) or original_sizes(table, paths),
    )
    next(scan_partition_groups(table))
    assert len(listed_paths) == 6


def test_reconciliation_scales_shuffle_partitions_with_lake_size(
    spark, lake, monkeypatch
):
    costs = spark.range(8).select(
        *(
            col("id").cast(field.dataType).alias(field.name)
            for field in FINAL_COSTS.schema
        )
    )
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    partition_counts = []
    original_materialize = reconciliation.materialize

    def spy_materialize(report, folder):
        partition_counts.append(int(report.sparkSession.conf.get(conf_key, None) or 0))
        return original_materialize(report, folder)

    monkeypatch.setattr(reconciliation, "materialize", spy_materialize)
    monkeypatch.setattr("wattledger.session._INPUT_PER_TASK", 1_000)
    for copies in (1, 2):
        lake.table(FINAL_COSTS).append(costs)
        assert (
            rows(reconciliation.reconcile_lake(spark, lake.root), "extra_rows")
            == [(copies,)] * 8
        )
    assert (
        partition_counts[1] >= 2 * partition_counts[0] - 1 > 8
        and spark.conf.get(conf_key, None) is None
    )


def test_reconciliation_packs_more_small_files_per_task_than_default_scan(
    spark, lake, monkeypatch
):
    costs = spark.range(64).select(
        *(
            col("id").cast(field.dataType).alias(field.name)
            for field in FINAL_COSTS.schema
        )
    )
    lake.table(FINAL_COSTS).create(costs)
    task_counts = []
    original_materialize = reconciliation.materialize

    def record_task_count(session) -> None:
        task_counts.append(session.table(FINAL_COSTS.name).rdd.getNumPartitions())

    def spy_materialize(report, folder):
        record_task_count(report.sparkSession)
        return original_materialize(report, folder)

    monkeypatch.setattr(reconciliation, "materialize", spy_materialize)
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "8m",
            "spark.sql.files.minPartitionNum": 1,
        },
    ):
        record_task_count(open_lake(spark, lake.root).spark)
        assert (
            rows(reconciliation.reconcile_lake(spark, lake.root), "extra_rows")
            == [(1,)] * 64
        )
    assert task_counts == [32, 8]
