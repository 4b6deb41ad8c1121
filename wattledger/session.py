"""Spark session configuration and scratch storage for intermediate tables."""

from __future__ import annotations

import math
import re
import sys
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager, nullcontext
from urllib.parse import unquote
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattledger.storage import OwnedFolder, SharedPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
CASE_SENSITIVE_KEY = "spark.sql.caseSensitive"

# Adaptive query execution (AQE) must stay enabled to handle skewed hubs. No setting affects results.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Keep generated code cached across jobs, and share it with the sessions that streaming queries create.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# In local mode the driver runs the tasks, so use the throughput GC. Without its native library, Hadoop also
# spawns `chmod` for every local file and folder; `vfork` avoids launching a helper process each time.
_LOCAL_LINUX_SETTINGS = {
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -Djdk.lang.Process.launchMechanism=vfork",
}

# Input splits are sized to sort in memory, and joins reuse partitioning on a subset of their keys. Concurrent
# writers (one per output partition) let tasks skip the sort, and shuffle files are cleaned up after the write.
_BULK_WRITE_SETTINGS = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.maxConcurrentOutputFileWriters": 32,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_SORT_SPLIT_BYTES = 16 << 20
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SMALL_TASK_BYTES = 8 << 20
# This much Parquet input holds a few hundred thousand readings, which take under 100 MB to sort.
_INPUT_PER_TASK = 4 << 20
_FILE_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"
_SMALL_FILE_BYTES = 1 << 20
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

_MAX_CONCURRENT_JOBS = 128

# Per session and config key: the original value, followed by the value of each active `session_settings` block.
_OVERRIDES: WeakKeyDictionary[SparkSession, dict[str, list[str | None]]] = (
    WeakKeyDictionary()
)
_OVERRIDES_LOCK = threading.Lock()


def build_startup_settings(
    master: str | None, overrides: Mapping[str, object]
) -> dict[str, object]:
    """Merge `overrides` into the defaults. In local mode on Linux, tune the JVM unless `overrides` sets its options."""
    is_local_linux = (master or "").partition("[")[
        0
    ] == "local" and sys.platform == "linux"
    jvm_settings = (
        _LOCAL_LINUX_SETTINGS
        if is_local_linux and "spark.driver.extraJavaOptions" not in overrides
        else {}
    )
    return {**DEFAULT_SETTINGS, **jvm_settings, **overrides}


def get_session(
    master: str | None = None, settings: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings; `master` defaults to the one set by `spark-submit`."""
    builder = SparkSession.builder.appName("wattledger").config(
        map=build_startup_settings(master, settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, object]
) -> SparkSession:
    """Create a session with an independent copy of the current SQL settings, overridden by `settings`."""
    session = spark.newSession()
    changed_settings = spark.conf.getAll.items() - session.conf.getAll.items()
    for key, value in [*changed_settings, *settings.items()]:
        if not key.startswith("spark.") or session.conf.isModifiable(key):
            session.conf.set(key, str(value))
    return session


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override SQL settings for the duration of a `with` block.

    Blocks on different threads may overlap. A setting's original value is restored when the last one exits.
    """
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(_override_setting(spark, key, str(value)))
        yield


@contextmanager
def _override_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    with _OVERRIDES_LOCK:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        active_overrides = _OVERRIDES.setdefault(spark, {})
        values = active_overrides.setdefault(key, [previous_value])
        values.append(value)
    try:
        yield
    finally:
        with _OVERRIDES_LOCK:
            del values[
                max(
                    index
                    for index, candidate in enumerate(values)
                    if candidate == value
                )
            ]
            if len(values) == 1:
                del active_overrides[key]
            if values[-1] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, values[-1])


def case_sensitive(spark: SparkSession) -> AbstractContextManager:
    """Temporarily make column names case-sensitive, like JSON keys."""
    return session_settings(spark, {CASE_SENSITIVE_KEY: "true"})


def needs_exact_names(schema: StructType) -> bool:
    """Return whether two column names, or two field names in a nested struct, differ only in case."""
    structs = (
        field.dataType for field in schema if isinstance(field.dataType, StructType)
    )
    return len({name.lower() for name in schema.names}) < len(schema) or any(
        map(needs_exact_names, structs)
    )


def case_sensitive_if_needed(
    spark: SparkSession, schema: StructType
) -> AbstractContextManager:
    """Return a `case_sensitive` context if `schema` requires it, or a no-op context otherwise."""
    return case_sensitive(spark) if needs_exact_names(schema) else nullcontext()


def tune_for_many_file_writes(spark: SparkSession) -> AbstractContextManager:
    """Temporarily spread even small writes across all cores, since data size understates the cost of opening files."""
    return session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}
    )


def tune_for_small_file_reads(spark: SparkSession) -> AbstractContextManager:
    """Temporarily read more small files per task, producing fewer and larger shuffle blocks."""
    return session_settings(
        spark, cap_size_setting(spark, _FILE_OPEN_COST_KEY, _SMALL_FILE_BYTES)
    )


def cap_size_setting(spark: SparkSession, key: str, size: int) -> dict[str, int]:
    """Return a setting that caps `key` at `size` bytes, keeping the session's value if it is already lower."""
    current = spark.conf.get(key, None) or str(size)
    digits, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", current.strip().lower()).groups()
    return {key: min(size, int(digits) << 10 * " kmgtp".index(unit or " "))}


def tune_for_bulk_writes(spark: SparkSession) -> AbstractContextManager:
    """Temporarily tune for low disk usage when writing a large table with few partitions, such as dates or states."""
    return session_settings(
        spark,
        _BULK_WRITE_SETTINGS
        | cap_size_setting(spark, _MAX_PARTITION_BYTES_KEY, _SORT_SPLIT_BYTES),
    )


def _get_small_task_settings(spark: SparkSession) -> dict[str, int]:
    return cap_size_setting(
        spark, _MAX_PARTITION_BYTES_KEY, _SMALL_TASK_BYTES
    ) | cap_size_setting(spark, _ADVISORY_PARTITION_SIZE_KEY, _SMALL_TASK_BYTES)


def tune_for_small_tasks(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit the input per task, for rows that take many times their compressed size in memory."""
    return session_settings(spark, _get_small_task_settings(spark))


def get_shuffle_partition_settings(spark: SparkSession, size: int) -> dict[str, int]:
    """Return a setting that scales the initial shuffle partition count to `size` bytes of Parquet input.

    AQE only coalesces partitions, so with a fixed initial count each partition would grow with the input.
    """
    configured = spark.conf.get(_INITIAL_PARTITIONS_KEY, None) or spark.conf.get(
        _SHUFFLE_PARTITIONS_KEY
    )
    return {
        _INITIAL_PARTITIONS_KEY: max(int(configured), math.ceil(size / _INPUT_PER_TASK))
    }


def get_task_size_settings(rows: DataFrame) -> dict[str, int]:
    """Return the `tune_for_small_tasks` settings, with shuffle partitions scaled to the input size of `rows`."""
    spark = rows.sparkSession
    input_bytes = sum(
        SharedPath(spark, unquote(path)).size() for path in rows.inputFiles()
    )
    return _get_small_task_settings(spark) | get_shuffle_partition_settings(
        spark, input_bytes
    )


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], object]]
) -> list:
    """Run independent steps as concurrent Spark jobs. Wait for all to finish, then raise the first error, if any."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a small, possibly empty metadata DataFrame as a local relation, so the planner knows its size."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a hidden warehouse folder that executors also share."""
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if warehouse.startswith("file:") and not spark.sparkContext.master.startswith(
        "local"
    ):
        raise ValueError(
            f"executors cannot be assumed to share {warehouse}; set {CHECKPOINT_DIR_KEY} to a folder they do"
        )
    return f"{warehouse}/_scratch"


def create_scratch_folder(spark: SparkSession, label: str) -> OwnedFolder:
    """Create a folder in the cluster's checkpoint directory that is deleted when the application exits."""
    folder = SharedPath(spark, _shared_root(spark)).new_subfolder(label)
    folder.remove_on_exit()
    return folder


@contextmanager
def scratch_space(spark: SparkSession, label: str) -> Iterator[OwnedFolder]:
    """Yield a new scratch folder and delete it when the `with` block exits."""
    folder = create_scratch_folder(spark, label)
    try:
        yield folder
    finally:
        folder.remove()


def materialize(rows: DataFrame, folder: SharedPath | None = None) -> DataFrame:
    """Compute `rows` once by writing them to Parquet on shared storage and reading them back.

    This truncates the lineage and survives executor loss. Unlike an RDD checkpoint, it also
    gives downstream steps column pruning and size statistics for join planning.
    """
    path = (folder or create_scratch_folder(rows.sparkSession, "table")) / "rows"
    rows.write.parquet(str(path))
    return path.spark.read.schema(rows.schema).parquet(str(path))


def make_iteration_materializer(
    spark: SparkSession, label: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a `materialize` function that deletes the previous iteration's table after writing the next one."""
    folders: list[OwnedFolder] = []

    def materialize_iteration(rows: DataFrame) -> DataFrame:
        folders.append(create_scratch_folder(spark, label))
        materialized_df = materialize(rows, folders[-1])
        while len(folders) > 1:
            folders.pop(0).remove()
        return materialized_df

    return materialize_iteration


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across writes in a `with` block. Partitions lost with an executor are recomputed."""
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()
