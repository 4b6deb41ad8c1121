"""File compaction: rewrite a partitioned table to a target file size without changing its rows."""

from __future__ import annotations

import math
import threading
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, lit, pmod, struct

from wattledger.operators.keyed import lookup_join
from wattledger.session import (
    materialize,
    run_concurrently,
    create_scratch_folder,
    session_settings,
)
from wattledger.sinks.tables import ParquetTable
from wattledger.storage import StagedCommit, SharedPath

MIB = 1 << 20
DEFAULT_FILE_BYTES = 128 * MIB

_ROWS_PER_CHUNK = 128
_MAX_PASSES = 8

# Approximate input size of a task that merges small partitions, and the per-file open cost counted toward it.
_PACK_BYTES, _OPENING_BYTES = 1024 * MIB, MIB
_PACKS_PER_JOB = 64
# Spark would otherwise run a union of single-partition scans as a single task.
_DISABLE_UNION_PARTITIONING = {"spark.sql.unionOutputPartitioning": "false"}


def _partition_join_key(table: ParquetTable) -> Column:
    """Return a struct of the partition columns for use as a null-safe join key."""
    return struct(*table.spec.partition_by)


def _sizes(table: ParquetTable, paths: list[str] | None = None) -> DataFrame:
    files = table.files() if paths is None else table.files_in(paths)
    by_partition = files.groupBy(_partition_join_key(table).alias("_folder"))
    return by_partition.agg(
        count("*").alias("files"),
        F.sum("bytes").alias("bytes"),
        F.max("bytes").alias("largest"),
    )


def _repartition_by_plan(table: ParquetTable, plan: DataFrame) -> DataFrame:
    """Repartition the rows of the table partitions in `plan` so that each is written as `pieces` files.

    Rows are distributed by their position in the source files, which is deterministic after executor
    loss, even for duplicate rows. Each output file of a partition is written by a different task.
    """
    max_files, total_bytes = plan.agg(F.max("pieces"), F.sum("bytes")).first()
    parallelism = table.spark.sparkContext.defaultParallelism
    num_tasks = max(
        max_files or 1, math.ceil((total_bytes or 0) / DEFAULT_FILE_BYTES), parallelism
    )
    chunk_id = F.hash("_metadata.file_name") + floor(
        col("_metadata.row_index") / _ROWS_PER_CHUNK
    )
    routing_cols = {"_folder": _partition_join_key(table), "_place": chunk_id}
    df = table.in_groups(lambda paths: table.scan(paths).withColumns(routing_cols))
    task_id = pmod(F.hash("_folder") + pmod("_place", "pieces"), lit(num_tasks)).cast(
        "int"
    )
    assigned_df = lookup_join(
        df, plan.select("_folder", "pieces"), ["_folder"]
    ).withColumn("_task", task_id)
    return (
        assigned_df.select(*table.spec.schema.names, "_task")
        .repartitionById(num_tasks, col("_task"))
        .drop("_task")
    )


@dataclass
class _PartitionGroup:
    """A contiguous range of partitions, `first` to `last` inclusive, scanned together. `tasks` is the task count."""

    first: Row
    last: Row
    tasks: int = 1


def _group_partitions(
    table: ParquetTable, paths: list[str], target_bytes: int
) -> Iterator[_PartitionGroup]:
    """Bin-pack small partitions into tasks. Large ones get a task per output file, capped at their input file count."""
    scratch = create_scratch_folder(table.spark, "sizes")
    scan_cost = col("bytes") + col("files") * _OPENING_BYTES
    sizes = materialize(_sizes(table, paths).withColumn("work", scan_cost), scratch)
    cost_per_core = (
        sizes.agg(F.sum("work")).first()[0] or 0
    ) / table.spark.sparkContext.defaultParallelism
    group, group_cost = None, 0
    for partition in sizes.orderBy("_folder").toLocalIterator():
        num_files = min(math.ceil(partition.bytes / target_bytes), partition.files)
        if group and (
            num_files > 1
            or group.tasks > 1
            or group_cost >= min(cost_per_core, _PACK_BYTES)
        ):
            yield group
            group, group_cost = None, 0
        group = group or _PartitionGroup(
            partition["_folder"], partition["_folder"], num_files
        )
        group.last, group_cost = partition["_folder"], group_cost + partition.work
    scratch.remove()
    if group:
        yield group


def scan_partition_groups(
    table: ParquetTable,
    target_bytes: int = DEFAULT_FILE_BYTES,
    names: Sequence[str] | None = None,
) -> Iterator[DataFrame]:
    """Yield a table, or its partition folders `names`, in batches where each small partition is read by one task.

    Spark assigns files to tasks by size, which would scatter a partition. Instead, each partition group gets
    its own pruned scan, so no shuffle is needed. Folders are listed in chunks, which bounds the pruning
    cost per group regardless of table size. All chunks are listed concurrently up front, because a later
    listing would queue behind a batch's tasks and then leave the cores idle.
    """
    if not table.folder.entries():
        return
    partition_key = _partition_join_key(table)

    def to_literal(values: Row) -> Column:
        return struct(*map(lit, values)).cast(table.spec.folder_schema)

    def scan_group(df: DataFrame, group: _PartitionGroup) -> DataFrame:
        return df.filter(
            partition_key.between(to_literal(group.first), to_literal(group.last))
        ).coalesce(group.tasks)

    def plan_scan(paths: list[str]) -> list:
        groups = _group_partitions(table, paths, target_bytes)
        return run_concurrently(
            table.spark, [partial(table.scan, paths), lambda: iter(list(groups))]
        )

    for df, groups in run_concurrently(
        table.spark, [partial(plan_scan, paths) for paths in table.path_groups(names)]
    ):
        while batch := list(islice(groups, _PACKS_PER_JOB)):
            yield reduce(DataFrame.union, (scan_group(df, group) for group in batch))


def merge_files(
    source: ParquetTable,
    target: ParquetTable,
    target_bytes: int = DEFAULT_FILE_BYTES,
    copy_lone_files: bool = False,
) -> bool:
    """Merge `source` into `target` files of about `target_bytes`, without shuffling or increasing the file count.

    With `copy_lone_files`, single-file partitions are copied where possible instead of being re-encoded.
    The source is not modified and the target is published atomically. Returns whether it was written.
    """
    if target.attach():
        return False

    def write_batch(df: DataFrame, attempt_dir: SharedPath) -> None:
        staging_dir = attempt_dir.new_subfolder("_part")
        sort_cols = (*target.spec.partition_by, *target.spec.sorted_by)
        target.write(
            df.sortWithinPartitions(*sort_cols) if sort_cols else df,
            staging_dir,
            rebalance=False,
            in_order=True,
        )
        StagedCommit(staging_dir, attempt_dir, staging_dir.name).finish()

    def write(attempt_dir: SharedPath) -> None:
        remaining_partitions = (
            source.copy_lone_files(target.spec, attempt_dir)
            if copy_lone_files
            else None
        )
        batches = scan_partition_groups(source, target_bytes, remaining_partitions)
        lock = threading.Lock()

        def get_next_batch() -> DataFrame | None:
            with lock:
                return next(batches, None)

        def write_batches() -> None:
            try:
                while (df := get_next_batch()) is not None:
                    write_batch(df, attempt_dir)
            finally:
                with lock:
                    batches.close()

        # While one job lists its folders or commits its files, the others keep the executors busy.
        num_jobs = 1 + 2 * math.ceil(
            source.spark.sparkContext.defaultParallelism / _PACKS_PER_JOB
        )
        run_concurrently(source.spark, [write_batches] * num_jobs)

    with session_settings(source.spark, _DISABLE_UNION_PARTITIONING):
        target.folder.publish(write)
    target.register()
    return True


def compact(
    source: ParquetTable, target: ParquetTable, target_bytes: int = DEFAULT_FILE_BYTES
) -> bool:
    """Create `target` from `source`, merging small files and splitting large ones.

    Many small files compress worse than a few large ones, so source sizes are only an initial estimate.
    Partitions that miss the target file size by more than a factor of two are rewritten. The source
    is not modified and the target is published atomically. Returns whether it was written.
    Raises `ValueError` if `target_bytes` cannot be met, for example when it is smaller than a single row.
    """
    if target.attach():
        return False
    num_files = ceil(col("bytes") / target_bytes)
    needs_rewrite = (col("files") > 1 + 2 * col("bytes") / target_bytes) | (
        col("largest") > 2 * target_bytes
    )

    def write(attempt_dir: SharedPath) -> None:
        plan = materialize(_sizes(source).withColumn("pieces", num_files))
        for _ in range(_MAX_PASSES):
            writer = (
                _repartition_by_plan(source, plan)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
            )
            writer.partitionBy(*source.spec.partition_by).parquet(
                str(attempt_dir), compression="snappy"
            )
            plan = materialize(
                _sizes(ParquetTable(source.spec, attempt_dir))
                .filter(needs_rewrite)
                .withColumn("pieces", num_files)
            )
            if plan.isEmpty():
                return
        raise ValueError(
            f"{plan.count()} folders of {source.folder} do not fit files of about {target_bytes} bytes"
        )

    target.folder.publish(write if source.folder.entries() else SharedPath.make_folder)
    target.register()
    return True
