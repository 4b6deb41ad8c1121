"""Test that table sinks create tables atomically, preserve existing data and recover from interruptions."""

from __future__ import annotations

import threading
from collections import Counter
from dataclasses import replace
from itertools import count
from pathlib import Path

import pytest
from py4j.java_gateway import JavaMember
from pyspark import TaskContext
from pyspark.sql.functions import assert_true, col, lit, lpad, when, xxhash64

from tests.builders import list_data_files, get_physical_plan, rows, write_files
from tests.compare import assert_same_rows
from wattledger.schemas import LONG, TEXT, TableSpec, columns
from wattledger.session import (
    CHECKPOINT_DIR_KEY,
    materialize,
    create_scratch_folder,
    session_settings,
    create_local_df,
)
from wattledger.sinks import compaction, tables
from wattledger.sinks.compaction import compact, merge_files, scan_partition_groups
from wattledger.sinks.tables import Lake, ParquetTable, create_split_tables
from wattledger.sinks.versioned import VersionedTable
from wattledger.sources import catalog
from wattledger.storage import StagedCommit, SharedPath

SPEC = TableSpec("things", columns(n=LONG, key=TEXT), ("key",), comment="It's a test")


def make_df(spark, *records):
    return create_local_df(spark, records, SPEC.schema)


def make_failing_df(spark):
    """Return a DataFrame whose last task fails after the other tasks have written their rows."""
    failing_df = spark.range(0, 8, numPartitions=4).filter(
        assert_true(col("id") < 7).isNull()
    )
    return failing_df.select(col("id").alias("n"), lit("a").alias("key"))


def test_create_is_idempotent_and_registers_partitions(spark, lake):
    table = lake.table(SPEC)
    initial_rows = [(1, "0012"), (2, "a b/c=%"), (3, None)]
    assert table.create(make_df(spark, *initial_rows))
    assert not table.create(make_df(spark, (9, "other")))
    assert rows(table.read()) == rows(spark.table(table.name)) == initial_rows
    assert (
        spark.sql(f"SHOW TBLPROPERTIES {table.name} ('classification')").first().value
        == "parquet"
    )
    assert all(
        path.name.endswith(".snappy.parquet") for path in list_data_files(table.folder)
    )


def test_create_registers_existing_table_in_new_database(spark, lake):
    lake.table(SPEC).create(make_df(spark, (1, "a")))
    reopened_table = Lake.open(spark, f"{lake.database}_again", lake.root).table(SPEC)
    assert not reopened_table.create(make_df(spark, (2, "b")))
    assert rows(spark.table(reopened_table.name)) == [(1, "a")]


def test_create_does_not_overwrite_unknown_files(spark, folder, tmp_path):
    write_files(tmp_path, {"things/key=a/precious.parquet": "someone else's"})
    with pytest.raises(FileExistsError):
        ParquetTable(SPEC, folder / "things").create(make_df(spark, (1, "a")))
    assert (tmp_path / "things/key=a/precious.parquet").read_text() == "someone else's"


def test_create_succeeds_in_empty_folder(spark, folder, tmp_path):
    (tmp_path / "things").mkdir()
    table = ParquetTable(SPEC, folder / "things")
    assert table.create(make_df(spark, (1, "a"))) and table.attach()
    assert rows(table.read()) == [(1, "a")]


def test_failed_create_leaves_no_data_files(spark, folder, tmp_path):
    table = ParquetTable(SPEC, folder / "things")
    with pytest.raises(Exception, match="is not true"):
        table.create(make_failing_df(spark), rebalance=False)
    assert not table.attach() and not list_data_files(tmp_path)
    assert table.create(make_df(spark, (1, "a")))


@pytest.mark.parametrize("key", [None, "run"])
def test_failed_append_adds_no_rows(spark, lake, key):
    table = lake.table(SPEC)
    table.append(make_df(spark, (-1, "a")))
    with pytest.raises(Exception, match="is not true"):
        table.append(make_failing_df(spark), key, rebalance=False)
    table.append(make_df(spark, (-2, "a")), key)
    assert rows(spark.table(table.name)) == [(-1, "a"), (-2, "a")]


def test_retried_write_task_does_not_duplicate_rows(spark, lake, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        context = TaskContext.get()
        if context.attemptNumber() == 0:
            (tmp_path / str(context.partitionId())).touch()
            raise RuntimeError("lost after its rows were passed on")

    table = lake.table(replace(SPEC, partition_by=()))
    df = spark.range(0, 30_000, numPartitions=2).select(
        col("id").alias("n"), lit("a").alias("key")
    )
    table.append(df.mapInArrow(fail_first_attempt, SPEC.schema), "run")
    assert sorted(path.name for path in tmp_path.iterdir()) == ["0", "1"]
    assert_same_rows(table.read(), df)


def test_append_ignores_temporary_files_from_crashed_job(spark, folder, tmp_path):
    write_files(
        tmp_path,
        {"things/_temporary/0/task_1_m_000000/key=a/part-0.parquet": "left by a crash"},
    )
    table = ParquetTable(SPEC, folder / "things")
    table.append(make_df(spark, (1, "a")))
    assert rows(table.read()) == [(1, "a")]


def test_append_resolves_columns_by_name_and_is_idempotent_only_with_key(spark, lake):
    table = lake.table(SPEC)
    batch_df = make_df(spark, (1, "a")).select("key", "n")
    assert [table.append(batch_df, key) for key in (None, None, "once", "once")] == [
        True,
        True,
        True,
        False,
    ]
    assert rows(table.read()) == [(1, "a")] * 3
    with pytest.raises(Exception, match="UNRESOLVED_COLUMN"):
        table.append(batch_df.drop("n"))


def test_commit_merges_into_existing_partitions_at_any_depth_and_is_idempotent(
    folder, tmp_path
):
    existing = {
        "a=1/b=1/old": "stored",
        "a=2/old": "stored",
        "a=9/old": "stored",
        "_temporary/0/other": "stored",
    }
    staged = {
        "a=1/b=1/new": "staged",
        "a=1/b=2/new": "staged",
        "a=2/new": "staged",
        "a=3/new": "staged",
    }
    write_files(tmp_path / "table", existing)
    write_files(tmp_path / "staged", staged)
    for _ in range(2):
        StagedCommit(folder / "staged", folder / "table", "key").finish()
    files = (path for path in (tmp_path / "table").rglob("*") if path.is_file())
    assert {
        str(path.relative_to(tmp_path / "table")): path.read_text() for path in files
    } == existing | staged


def make_failing_committer(error: BaseException):
    """Return a committer that moves every partition except `key=c`, then raises `error`."""
    original_run = StagedCommit._run_committer

    def run_and_fail(commit: StagedCommit) -> None:
        pending_partition = commit._waiting / "key=c"
        temp_path = commit.table / "_aside"
        pending_partition.move_to(temp_path)
        original_run(commit)
        temp_path.move_to(pending_partition)
        raise error

    return run_and_fail


def test_retry_completes_partially_committed_keyed_append(spark, lake, monkeypatch):
    table = lake.table(SPEC)
    batch_df = make_df(spark, (1, "a"), (2, "b"), (3, "c"))
    table.append(make_df(spark, (0, "a")))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(
            StagedCommit, "_run_committer", make_failing_committer(KeyboardInterrupt())
        )
        table.append(batch_df, "run")
    assert rows(table.read()) == [(0, "a"), (1, "a"), (2, "b")]
    table.append(make_df(spark, (4, "c")))
    table.append(batch_df, "run")
    assert (
        rows(table.read())
        == rows(spark.table(table.name))
        == [(0, "a"), (1, "a"), (2, "b"), (3, "c"), (4, "c")]
    )


@pytest.mark.parametrize(
    ("step", "partition_by"),
    [("commit", ("key",)), ("catalog", ("key",)), ("catalog", ())],
)
def test_append_rolls_back_on_failure_after_write(
    spark, lake, monkeypatch, step, partition_by
):
    table = lake.table(replace(SPEC, partition_by=partition_by))
    batch_df = make_df(spark, (1, "a"), (2, "b"), (3, "c"))
    table.append(make_df(spark, (0, "a")))
    entries_before = table.folder.entries()
    error = OSError("made to fail")

    def fail(*args, **kwargs):
        raise error

    faults = {
        "commit": (StagedCommit, "_run_committer", make_failing_committer(error)),
        "catalog": (catalog, "declare_table", fail),
    }
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to fail"):
        patch.setattr(*faults[step])
        table.append(batch_df, "run")
    assert (
        rows(table.read()) == rows(spark.table(table.name)) == [(0, "a")]
        and table.folder.entries() == entries_before
    )
    table.append(batch_df, "run")
    assert rows(spark.table(table.name)) == [(0, "a"), (1, "a"), (2, "b"), (3, "c")]


def test_append_jvm_calls_do_not_grow_with_partition_count(spark, lake, monkeypatch):
    table = lake.table(SPEC)
    call_counts = Counter()
    original_call = JavaMember.__call__

    def append_partitions(num_partitions: int) -> None:
        table.append(
            spark.range(num_partitions).select(
                col("id").alias("n"), col("id").cast("string").alias("key")
            )
        )

    def count_call(member, *args):
        call_counts[partition_count] += 1
        return original_call(member, *args)

    append_partitions(100)
    monkeypatch.setattr(JavaMember, "__call__", count_call)
    for partition_count in (2, 200):
        append_partitions(partition_count)
    assert call_counts[200] <= call_counts[2] and spark.table(table.name).count() == 302


def test_partition_append_and_read_do_not_list_other_partitions(spark, lake):
    table = lake.table(SPEC)
    table.append(make_df(spark, (0, "a")))
    # A full table listing would either fail on this folder or register it as a partition.
    write_files(
        Path(table.folder.uri.removeprefix("file:")),
        {"key=stray/other=1/junk.parquet": "not Parquet"},
    )
    table.append(make_df(spark, (1, "0'1/%"), (2, None)))
    assert catalog.list_partitions(spark, table.name) == [
        "key=0%271%2F%25",
        "key=__HIVE_DEFAULT_PARTITION__",
        "key=a",
    ]
    assert rows(spark.table(table.name)) == [(0, "a"), (1, "0'1/%"), (2, None)]
    assert (rows(table.read("0'1/%")), rows(table.read("absent"))) == (
        [(1, "0'1/%")],
        [],
    )


def test_create_split_tables_scans_input_once(spark, lake):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = make_df(spark, (1, "a"), (2, "a"), (3, "b")).mapInArrow(
        count_rows, SPEC.schema
    )
    odd = lake.table(SPEC)
    even = lake.table(replace(SPEC, name="even"))
    for _ in range(2):
        create_split_tables(df, col("n") % 2 == 1, odd, even)
    assert (rows(spark.table(odd.name)), rows(spark.table(even.name))) == (
        [(1, "a"), (3, "b")],
        [(2, "a")],
    )
    assert rows_read.value == 3


@pytest.mark.parametrize("partition_by", [("key",), ()])
def test_versioned_table_is_readable_by_name_and_deletes_only_its_own_superseded_files(
    spark, lake, partition_by
):
    def open_table() -> VersionedTable:
        return VersionedTable(
            replace(SPEC, partition_by=partition_by),
            lake.root / "things",
            lake.database,
        )

    open_table().replace(make_df(spark, (1, "a"), (2, "b:c"), (3, None)))
    table = open_table()
    assert rows(spark.table(table.name)) == [(1, "a"), (2, "b:c"), (3, None)]
    for value in (4, 5):
        table.replace(make_df(spark, (value, "a")), ["b:c", None])
        assert rows(spark.table(table.name)) == rows(table.read()) == [(value, "a")]
    assert {
        Path(remaining_path).parent.name for remaining_path in table.clear_superseded()
    } == {"version=0"}
    assert {path.parent.parent.name for path in list_data_files(table.folder)} == {
        "version=0",
        "version=2",
    }


def test_replace_overwrites_or_empties_only_specified_partitions(spark, folder):
    table = VersionedTable(SPEC, folder)
    table.replace(make_df(spark, (1, "a"), (2, "b"), (3, "c:d"), (4, None)))
    snapshot_df = table.read()
    files_before = list_data_files(folder)
    table.replace(make_df(spark, (5, "a")), partitions=["a", "c:d"])
    assert rows(table.read()) == [(2, "b"), (4, None), (5, "a")]
    assert rows(table.read(["b", None, "absent"])) == [(2, "b"), (4, None)]
    assert snapshot_df.count() == 4 and set(files_before) < set(list_data_files(folder))
    assert [Path(path).name for path in table.superseded()] == ["key=a", "key=c%3Ad"]


def test_failed_or_replayed_version_leaves_table_unchanged(spark, folder):
    table = VersionedTable(SPEC, folder)
    for _ in range(2):
        table.update(
            make_df(spark, (1, "a")),
            lambda existing_df, new_df: existing_df.union(new_df),
            version=7,
        )
    with pytest.raises(Exception, match="is not true"):
        table.replace(make_failing_df(spark), ["a"], rebalance=False)
    assert (table.version, rows(table.read())) == (7, [(1, "a")])


@pytest.fixture(scope="module")
def fragmented(spark) -> ParquetTable:
    """Return a table with three partitions: one large file, many tiny files, and identical rows."""
    table = Lake.scratch(spark).table(SPEC)
    single_partition_df = spark.range(0, 100_000, numPartitions=1)
    table.append(
        single_partition_df.select(xxhash64("id").alias("n"), lit("large").alias("key"))
    )
    tiny_df = spark.range(0, 150, numPartitions=1).select(
        col("id").alias("n"), lit("tiny").alias("key")
    )
    tiny_df.write.mode("append").option("maxRecordsPerFile", 1).partitionBy(
        "key"
    ).parquet(str(table.folder))
    table.append(
        spark.range(5_000).select(
            lit(7).alias("n"), lit(None).cast("string").alias("key")
        )
    )
    return table


def test_compaction_merges_small_files_and_splits_large_ones(fragmented, lake):
    target, target_bytes = lake.table(SPEC), 32_768
    assert compact(fragmented, target, target_bytes) and not compact(
        fragmented, target, target_bytes
    )
    assert_same_rows(target.read(), fragmented.read())
    files = list_data_files(target.folder)
    file_counts = Counter(path.parent.name for path in files)
    assert file_counts["key=tiny"] == 1 and 20 <= file_counts["key=large"] <= 30
    assert max(path.stat().st_size for path in files) <= 2 * target_bytes


def test_compaction_publishes_nothing_when_target_size_is_too_small(spark, lake):
    source = lake.table(SPEC)
    target = lake.table(replace(SPEC, name="tiny"))
    source.append(make_df(spark, (1, "a")))
    with pytest.raises(ValueError, match="do not fit"):
        compact(source, target, 100)
    assert not target.attach() and not target.folder.exists()


def test_merge_files_never_increases_file_count(fragmented, lake):
    target = lake.table(replace(SPEC, name="merged"))
    assert merge_files(fragmented, target, 32_768) and not merge_files(
        fragmented, target, 32_768
    )
    before, after = (
        Counter(path.parent.name for path in list_data_files(table.folder))
        for table in (fragmented, target)
    )
    assert_same_rows(target.read(), fragmented.read())
    assert after <= before and after["key=tiny"] < 5


def test_merge_files_avoids_shuffle_and_splits_large_partition(
    spark, lake, monkeypatch
):
    source = lake.table(SPEC)
    target = lake.table(replace(SPEC, name="merged"))
    key = when(col("id") < 40, lpad(col("id").cast("string"), 3, "0")).when(
        col("id") > 40, "020 large"
    )
    for i in range(4):
        source.append(
            spark.range(5_000, numPartitions=1)
            .select(xxhash64("id", lit(i)), key)
            .toDF("n", "key")
        )
    monkeypatch.setattr(compaction, "_PACKS_PER_JOB", 2)
    plans = [
        get_physical_plan(group_df)
        for group_df in scan_partition_groups(source, 100_000)
    ]
    assert len(plans) > 1 and not any("Exchange" in plan for plan in plans)
    merge_files(source, target, 100_000)
    assert_same_rows(spark.table(target.name), source.read())
    file_counts = Counter(path.parent.name for path in list_data_files(target.folder))
    assert (
        file_counts.pop("key=020 large") == 2 and list(file_counts.values()) == [1] * 41
    )
    task_file_names = {path.name for path in list_data_files(target.folder)}
    assert len(task_file_names) == sum(plan.count("FileScan") for plan in plans) + 1


def test_slow_merge_job_does_not_block_other_jobs(spark, lake, monkeypatch):
    source = lake.table(SPEC)
    target = lake.table(replace(SPEC, name="merged"))
    records = [(i, str(i)) for i in range(9)]
    source.append(make_df(spark, *records))
    call_counter = count(1)
    last_write_started = threading.Event()
    original_write = ParquetTable.write

    def block_first_write_until_last_starts(table, *args, **kwargs):
        if (call_number := next(call_counter)) == len(records):
            last_write_started.set()
        assert call_number > 1 or last_write_started.wait(120)
        original_write(table, *args, **kwargs)

    monkeypatch.setattr(compaction, "_PACK_BYTES", 1)
    monkeypatch.setattr(compaction, "_PACKS_PER_JOB", 1)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    monkeypatch.setattr(ParquetTable, "write", block_first_write_until_last_starts)
    assert merge_files(source, target) and rows(target.read()) == records


def test_read_and_merge_limit_partitions_per_scan(spark, lake, monkeypatch):
    source, merged, compacted = (
        lake.table(replace(SPEC, name=name))
        for name in ("source", "merged", "compacted")
    )
    records = list(enumerate(["0012", "a b/c=%", "a}", "{a,b}*", "a", "é", None]))
    for _ in range(2):
        source.append(make_df(spark, *records))
    expected_df = source.read()
    monkeypatch.setattr(tables, "FOLDERS_PER_SCAN", 3)
    assert get_physical_plan(source.read()).count(
        "FileScan"
    ) == 3 and source.files().count() == 2 * len(records)
    assert_same_rows(source.read(), expected_df)
    assert (
        max(len(group_df.inputFiles()) for group_df in scan_partition_groups(source))
        == 2 * 3
    )
    assert merge_files(source, merged) and compact(source, compacted)
    for target in (merged, compacted):
        assert_same_rows(spark.table(target.name), expected_df)
        assert len(list_data_files(target.folder)) == len(records)


def test_scratch_folder_uses_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR_KEY, str(tmp_path))
    assert (
        create_scratch_folder(session, "probe").parent.uri
        == SharedPath(spark, tmp_path).uri
    )
    assert all(
        str(tmp_path) in path for path in materialize(session.range(3)).inputFiles()
    )


def test_scratch_folder_falls_back_to_warehouse_without_checkpoint_dir(
    spark, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.unset(CHECKPOINT_DIR_KEY)
    monkeypatch.setattr(
        type(spark.sparkContext), "getCheckpointDir", lambda context: None
    )
    assert create_scratch_folder(session, "probe").parent.parent.uri == spark.conf.get(
        "spark.sql.warehouse.dir"
    )


def test_scratch_folder_rejects_local_filesystem_on_cluster(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.unset(CHECKPOINT_DIR_KEY)
    monkeypatch.setattr(
        type(spark.sparkContext), "getCheckpointDir", lambda context: None
    )
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        create_scratch_folder(session, "probe")


def test_settings_are_restored_after_an_error(spark):
    overrides = {"spark.sql.caseSensitive": "true", "spark.sql.shuffle.partitions": 99}
    original_values = [spark.conf.get(key, None) for key in overrides]
    with pytest.raises(ZeroDivisionError), session_settings(spark, overrides):
        raise ZeroDivisionError
    assert [spark.conf.get(key, None) for key in overrides] == original_values
