"""Base classes for streaming jobs, with checkpointing and idempotent writes for replayed batches.

Readings can be weeks late and none may be dropped, so no job sets a watermark. State therefore
grows with the data and is stored on disk, either in RocksDB or in the job's own tables.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from wattledger.operators.keyed import latest
from wattledger.schemas import LONG, TableSpec, columns
from wattledger.session import create_scratch_folder, session_settings
from wattledger.sinks.changelog import ChangeLog
from wattledger.sinks.tables import Lake, ParquetTable
from wattledger.sinks.versioned import VersionedTable
from wattledger.storage import SharedPath

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming query whose checkpoint and tables are stored together in one folder.

    To resume a stopped job, recreate it with the same folder and start it.
    """

    output_mode = "append"

    def __init__(self, folder: SharedPath):
        self.folder = folder
        self.spark = folder.spark

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which may be stateful."""
        return stream

    @abstractmethod
    def commit(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, as a batch may be replayed after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result for all input processed so far."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or with `availableNow` by default."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.commit)
        )
        writer = writer.option(
            "checkpointLocation", str(self.folder / "checkpoint")
        ).trigger(**trigger)
        with session_settings(self.spark, _ROCKSDB_STATE_SETTINGS):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input, wait for the query to terminate, and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def table(self, spec: TableSpec) -> ParquetTable:
        return ParquetTable(spec, self.folder / spec.name)

    def versioned(self, spec: TableSpec) -> VersionedTable:
        return VersionedTable(spec, self.folder / spec.name)

    def change_log(
        self, spec: TableSpec, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> ChangeLog:
        return ChangeLog(spec, self.folder / spec.name, merge_fn)

    @staticmethod
    def key(batch_id: int) -> str:
        """Return the idempotency key for appending a batch."""
        return f"batch-{batch_id}"


class RunningAggregate(StreamJob):
    """A streaming aggregation. Each batch appends its updated groups; the result is the latest row per group."""

    output_mode = "update"

    def __init__(self, folder: SharedPath, spec: TableSpec, keys: Sequence[str]):
        super().__init__(folder)
        self.keys = keys
        self.values = [name for name in spec.schema.names if name not in keys]
        self.changes = self.table(
            TableSpec(spec.name, columns(*spec.schema, batch=LONG))
        )

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        append_stateful(
            self.changes, batch.withColumn("batch", lit(batch_id)), self.key(batch_id)
        )

    def result(self) -> DataFrame:
        return latest(self.changes.read(), self.keys, ["batch", *self.values]).drop(
            "batch"
        )


def get_job_folder(spark: SparkSession, lake: Lake | None, name: str) -> SharedPath:
    """Return the folder for a job's checkpoint and tables: in the lake if given (resumable), else in scratch space."""
    return create_scratch_folder(spark, name) if lake is None else lake.root / name


def append_stateful(table: ParquetTable, batch: DataFrame, key: str) -> None:
    """Append a stateful batch idempotently.

    Spark only commits state when the batch is evaluated, so a replay with nothing to write must still
    force evaluation.
    """
    if not table.append(batch, key):
        batch.write.format("noop").mode("append").save()
