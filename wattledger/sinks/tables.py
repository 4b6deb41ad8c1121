"""Append-only Parquet tables."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattledger.functions.parsing import quoted
from wattledger.operators import kernels
from wattledger.schemas import DOUBLE, INT, LONG, TEXT, TableSpec, columns
from wattledger.session import (
    case_sensitive_if_needed,
    needs_exact_names,
    run_concurrently,
    create_scratch_folder,
    create_local_df,
    tune_for_many_file_writes,
)
from wattledger.sources import catalog
from wattledger.sources.listing import tune_for_bulk_listing
from wattledger.storage import (
    DATA_FILES_ONLY,
    StagedCommit,
    VersionedDocument,
    SharedPath,
    move_partitions,
)

_DEFINITIONS_DIR = "_definitions"

# Spark's partition value inference takes quadratic time in the number of folders per scan.
FOLDERS_PER_SCAN = 16_384
_WILDCARD = re.compile(r"[\\*?\[\]{}]")
_ESCAPED = r"\\\g<0>"

# Arrow and Spark store these types identically, regardless of the session's calendar and time zone.
_PRIMITIVE_TYPES = (TEXT, INT, LONG, DOUBLE)
_ROW_GROUP_BYTES = 64 << 20

# A single DataFrame, or several that are computed sequentially and committed together.
DataFrames = DataFrame | Iterable[DataFrame]


def as_dataframes(rows: DataFrames) -> Iterable[DataFrame]:
    return [rows] if isinstance(rows, DataFrame) else rows


def conform_to_schema(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the table's columns and cast them to its types. Raises if a column is missing."""
    return rows.select(*map(quoted, spec.schema.names)).to(spec.schema)


def write_parquet(
    rows: DataFrame,
    folder: SharedPath,
    partition_by: tuple[str, ...] = (),
    rebalance: bool = True,
    sorted_by: tuple[str, ...] = (),
    prefix: str = "part",
) -> None:
    """Append rows to a folder as Snappy Parquet files whose names start with `prefix`.

    Rebalancing writes a small partition as one file and splits a large one across tasks. Disable it
    when the rows are already grouped by partition.
    """
    if rebalance and partition_by:
        rows = rows.hint("rebalance", *partition_by)
    if sorted_by:
        rows = rows.sortWithinPartitions(*partition_by, *sorted_by)
    writer = (
        rows.write.mode("append")
        .option("mapreduce.output.basename", prefix)
        .options(**DATA_FILES_ONLY)
    )
    with (
        tune_for_many_file_writes(rows.sparkSession) if partition_by else nullcontext()
    ):
        writer.partitionBy(*partition_by).parquet(str(folder), compression="snappy")


def _can_write_with_arrow(spec: TableSpec, folder: SharedPath) -> bool:
    has_single_string_key = [field.dataType for field in spec.folder_schema] == [TEXT]
    has_primitive_schema = len(spec.schema) > 1 and all(
        field.dataType in _PRIMITIVE_TYPES for field in spec.schema
    )
    return (
        has_single_string_key and has_primitive_schema and folder.mounted_at is not None
    )


def _write_sorted_partitions(
    rows: DataFrame, folder: SharedPath, key: str, prefix: str
) -> None:
    """Append rows, already sorted by `key` within each task, to a mounted folder in the `write_parquet` layout.

    On a mounted file system, Hadoop spawns `chmod` for every file and folder, which costs more than writing
    a small partition. Tasks write with Arrow instead, and only task attempts accepted by Spark are committed.
    """
    staging_dir = folder.new_subfolder("_tasks")
    try:
        root = staging_dir.mounted_at
        target = folder.mounted_at
        write_options = {
            "root": root,
            "key": key,
            "null_name": catalog.NULL_PARTITION,
            "prefix": prefix,
        }
        write_batches = partial(
            kernels.write_runs, **write_options, row_group_bytes=_ROW_GROUP_BYTES
        )
        with tune_for_many_file_writes(rows.sparkSession):
            task_results = rows.mapInArrow(write_batches, "folder string").collect()
        for (task_dir,) in task_results:
            move_partitions(f"{root}/{task_dir}", target)
    finally:
        staging_dir.remove()


@dataclass(frozen=True)
class ParquetTable:
    """A single-writer Parquet table with an explicit schema, registered in the catalog if `database` is set."""

    spec: TableSpec
    folder: SharedPath
    database: str | None = None

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    @property
    def name(self) -> str:
        if self.database is None:
            raise ValueError(f"{self.folder} is not a catalog table")
        return catalog.table_name(self.database, self.spec.name)

    def read(self, partition: str | None = None) -> DataFrame:
        """Read the current rows. Given a value of the first partition column, list and read only that partition.

        The explicit schema prevents an all-digit hub ID in a folder name from being inferred as a number.
        """
        folder = (
            self.folder
            if partition is None
            else self.folder / self.folder_name(partition)
        )
        if not folder.exists():
            return create_local_df(self.spark, [], self.spec.schema)
        return (
            self.in_groups(self.scan) if partition is None else self.scan([str(folder)])
        )

    def files(self) -> DataFrame:
        """Return the partition columns and size in `bytes` of each data file, without opening it."""
        return self.in_groups(self.files_in)

    def path_groups(self, names: Sequence[str] | None = None) -> list[list[str]]:
        """Return the paths for each scan: the table root, or batches of partitions if there are too many for one.

        If `names` is given, the batches contain only those partition folders.
        """
        if names is None:
            names = self.folder.entries() if self.spec.partition_by else []
            if len(names) <= FOLDERS_PER_SCAN:
                return [[str(self.folder)]]
        paths = [f"{self.folder}/{_WILDCARD.sub(_ESCAPED, name)}" for name in names]
        return [
            paths[start : start + FOLDERS_PER_SCAN]
            for start in range(0, len(paths), FOLDERS_PER_SCAN)
        ]

    def in_groups(self, read: Callable[[list[str]], DataFrame]) -> DataFrame:
        """Apply `read` to each of the `path_groups`, listing them concurrently, and union the results."""
        readers = [partial(read, paths) for paths in self.path_groups()]
        return (
            readers[0]()
            if len(readers) == 1
            else reduce(DataFrame.union, run_concurrently(self.spark, readers))
        )

    def scan(self, paths: list[str]) -> DataFrame:
        """Read the table's rows under the given paths."""
        return self._load("parquet", self.spec.schema, paths).select(
            *map(quoted, self.spec.schema.names)
        )

    def files_in(self, paths: list[str]) -> DataFrame:
        """Return the same metadata as `files`, restricted to the given paths."""
        binary_ddl = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        files = self._load(
            "binaryFile",
            ", ".join(filter(None, [binary_ddl, self.spec.folder_schema.toDDL()])),
            paths,
        )
        sizes = files.select(*self.spec.partition_by, col("length").alias("bytes"))
        return sizes.coalesce(self.spark.sparkContext.defaultParallelism)

    def register(self, partitions: Sequence[str] | None = None) -> None:
        """Register the table if it has a database. Add the given `key=value` partitions, or discover all if None."""
        if self.database is not None:
            catalog.declare_table(
                self.spark,
                self.database,
                self.spec,
                self.folder,
                discover=partitions is None,
            )
            if partitions:
                catalog.add_partitions(self.spark, self.name, partitions)

    def attach(self) -> bool:
        """Return whether the table exists, re-registering it if an earlier session published it."""
        if self._is_registered():
            return True
        if not self.folder.is_published():
            return False
        self.register()
        return True

    def create(self, rows: DataFrame, rebalance: bool = True) -> bool:
        """Write and register the table if it does not exist. Return whether it was created.

        Creation is atomic. Unrecognized files in the table folder raise `FileExistsError`;
        Spark's own `CREATE TABLE IF NOT EXISTS ... AS` would silently overwrite them.
        """
        if self.attach():
            return False
        self.folder.publish(
            lambda staging_dir: self.write(rows, staging_dir, rebalance)
        )
        self.register()
        return True

    def append(
        self, rows: DataFrames, key: str | None = None, rebalance: bool = True
    ) -> bool:
        """Append rows, matching columns by name. An error at any step rolls back the append.

        An idempotency `key` gives exactly-once semantics, even if the process is killed: a retry
        recomputes nothing, completes any pending commit, and returns False.
        """
        with self.appending(rows, key, rebalance) as is_new:
            return is_new

    @contextmanager
    def appending(
        self,
        rows: DataFrames,
        key: str | None = None,
        rebalance: bool = True,
        in_order: bool = False,
    ) -> Iterator[bool]:
        """Like `append`, but roll back if the `with` block fails, so several tables can be updated together.

        The rows are staged next to the table data, then moved in by Hadoop's committer. Only the
        affected partitions are touched, and only a rollback needs one call per partition.
        """
        prefix = f"part-{uuid.uuid4().hex[:12]}"
        commit_dir = self.folder / "_appends" / (key or prefix)
        owned_dir = commit_dir.publish(
            lambda path: self.write(rows, path / "rows", rebalance, prefix, in_order)
        )
        commit = StagedCommit(
            (owned_dir or commit_dir) / "rows", self.folder, commit_dir.name
        )
        affected_partitions = commit.staged.entries()
        try:
            # Register only the new partitions, unless the catalog may be missing earlier ones.
            is_catalog_synced = (
                owned_dir
                and self.database
                and (self._is_registered() or not self.folder.entries())
            )
            commit.move()
            self.register(
                affected_partitions
                if is_catalog_synced and len(self.spec.partition_by) == 1
                else None
            )
            yield owned_dir is not None
        except Exception:
            if owned_dir:
                commit.take_back(affected_partitions, prefix)
                owned_dir.withdraw()
            if self._is_registered():
                self.spark.catalog.refreshTable(self.name)
            raise
        commit.clean_up()
        if key is None:
            owned_dir.remove()

    def write(
        self,
        rows: DataFrames,
        folder: SharedPath,
        rebalance: bool = True,
        prefix: str = "part",
        in_order: bool = False,
    ) -> None:
        """Stage rows in `folder` using this table's layout.

        Set `in_order` if each task's rows are already sorted by partition, then by the table's `sorted_by`.
        With rebalancing also disabled, this makes writing many small partitions much faster.
        """
        spec = self.spec
        for df in as_dataframes(rows):
            if in_order and not rebalance and _can_write_with_arrow(spec, folder):
                _write_sorted_partitions(
                    conform_to_schema(df, spec), folder, spec.partition_by[0], prefix
                )
            else:
                write_parquet(
                    conform_to_schema(df, spec),
                    folder,
                    spec.partition_by,
                    rebalance,
                    spec.sorted_by,
                    prefix,
                )

    def copy_lone_files(self, spec: TableSpec, folder: SharedPath) -> list[str] | None:
        """Copy single-file partitions that already match `spec` into the staging `folder`.

        Tasks validate each file's schema and codec before copying it. Return the names of the remaining
        partitions, or None if the table layouts or the file system do not support direct copying.
        """
        same_layout = (self.spec.schema, self.spec.partition_by) == (
            spec.schema,
            spec.partition_by,
        )
        if spec.sorted_by or not (
            same_layout
            and _can_write_with_arrow(spec, folder)
            and self.folder.mounted_at
        ):
            return None
        names_df = create_local_df(
            self.spark,
            [(name,) for name in self.folder.entries()],
            columns(partition=TEXT),
        )
        staging_dir = folder.new_subfolder("_tasks")
        try:
            root = staging_dir.mounted_at
            target = folder.mounted_at
            copy_options = {
                "root": root,
                "key": spec.partition_by[0],
                "schema": to_arrow_schema(spec.file_schema),
            }
            copy_files = partial(
                kernels.copy_lone_files, table=self.folder.mounted_at, **copy_options
            )
            task_results = names_df.mapInArrow(
                copy_files, "folder string, left array<string>"
            ).collect()
            for result in task_results:
                move_partitions(f"{root}/{result.folder}", target)
        finally:
            staging_dir.remove()
        return sorted(name for result in task_results for name in result.left)

    def folder_name(self, partition: str) -> str:
        """Return the `key=value` folder name for a value of the first partition column."""
        catalog_utils = getattr(
            self.spark._jvm,
            "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils",
        )
        return catalog_utils.getPartitionPathString(
            self.spec.partition_by[0], partition
        )

    def _is_registered(self) -> bool:
        return self.database is not None and self.spark.catalog.tableExists(self.name)

    def _load(
        self, source: str, schema: StructType | str, paths: list[str]
    ) -> DataFrame:
        reader = (
            self.spark.read.format(source)
            .schema(schema)
            .option("basePath", str(self.folder))
        )
        # Send the paths to the JVM as one string to avoid a Py4J call per path.
        java_paths = (
            getattr(self.spark._jvm, "java.util.regex.Pattern")
            .compile("\0")
            .split("\0".join(paths))
        )
        with tune_for_bulk_listing(self.spark):
            df = DataFrame(reader._jreader.load(java_paths), self.spark)
        return (
            df.fillna("", list(self.spec.partition_by))
            if self.spec.keys_never_null
            else df
        )


def create_split_tables(
    rows: DataFrame, is_accepted: Column, accepted: ParquetTable, rejected: ParquetTable
) -> None:
    """Split `rows` into two identically partitioned tables in one pass, skipping tables that already exist.

    The rows are written once, partitioned by `is_accepted`, and the two folders become the tables. This
    avoids caching, but each table's files contain an empty column for every column unique to the other.
    `rejected` is published first, so it always exists once `accepted` is published.
    """
    if accepted.attach():
        return
    column_names = dict.fromkeys(
        [*accepted.spec.schema.names, *rejected.spec.schema.names]
    )
    staging_dir = accepted.folder.parent.new_subfolder("_split")
    try:
        flagged_df = rows.select(
            *map(quoted, column_names), is_accepted.alias("accepted_row")
        )
        write_parquet(
            flagged_df, staging_dir, ("accepted_row", *accepted.spec.partition_by)
        )
        for table, flag in ((rejected, "false"), (accepted, "true")):
            staged = staging_dir / f"accepted_row={flag}"
            table.folder.publish(
                lambda target, staged=staged: StagedCommit(
                    staged, target, "split"
                ).finish()
            )
            table.register()
    finally:
        staging_dir.remove()


@dataclass(frozen=True)
class Lake:
    """A catalog database whose tables are stored in subfolders of a common root."""

    database: str
    root: SharedPath

    @classmethod
    def open(cls, spark: SparkSession, database: str, root: object) -> Lake:
        """Open the lake at `root`, creating its database if needed."""
        lake = cls(database.lower(), SharedPath(spark, root))
        catalog.create_database(spark, lake.database, lake.root)
        return lake

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty temporary lake that lasts until the application ends."""
        return cls.open(
            spark,
            f"wattledger_{uuid.uuid4().hex}",
            create_scratch_folder(spark, "lake"),
        )

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    def table(self, spec: TableSpec) -> ParquetTable:
        return ParquetTable(spec, self.root / spec.name, self.database)

    def current(self, spec: TableSpec) -> TableSpec:
        """Return the table's spec, including any schema evolution recorded in this lake."""
        definition = self._recall(spec.name)
        return definition[0] if definition else spec

    def recorded(self) -> list[tuple[TableSpec, SharedPath]]:
        """Return the spec and location of every table persisted with `remember`."""
        return list(
            filter(None, map(self._recall, (self.root / _DEFINITIONS_DIR).entries()))
        )

    def needs_exact_names(self) -> bool:
        """Return whether any table has column names that only a case-sensitive session can distinguish."""
        return any(needs_exact_names(spec.schema) for spec, _ in self.recorded())

    def remember(self, spec: TableSpec, folder: SharedPath) -> None:
        """Persist a table's definition in the lake, since the catalog may not outlive the session."""
        location = folder.uri.removeprefix(f"{self.root.uri}/")
        self._definition(spec.name).write({"spec": spec.to_json(), "folder": location})

    def declare(
        self, spec: TableSpec, folder: SharedPath, discover: bool = True
    ) -> str:
        """Persist and register a table's `current` definition at any location. Return its qualified name."""
        spec = self.current(spec)
        self.remember(spec, folder)
        with case_sensitive_if_needed(self.spark, spec.schema):
            return catalog.declare_table(
                self.spark, self.database, spec, folder, discover
            )

    def widen(self, table: str, file_schema: StructType) -> None:
        """Add columns or widen types in a registered table, updating the catalog and the persisted definition."""
        with case_sensitive_if_needed(self.spark, file_schema):
            catalog_spec, location = catalog.describe_table(
                self.spark, catalog.table_name(self.database, table)
            )
            spec, folder = self._recall(table) or (
                replace(catalog_spec, name=table),
                location,
            )
            self.remember(spec.with_file_schema(file_schema), folder)
            if file_schema != catalog_spec.file_schema:
                catalog.widen_table(self.spark, self.database, table, file_schema)

    def _definition(self, table: str) -> VersionedDocument:
        return VersionedDocument(self.root / _DEFINITIONS_DIR / table)

    def _recall(self, table: str) -> tuple[TableSpec, SharedPath] | None:
        if (definition := self._definition(table).read()) is None:
            return None
        spec = TableSpec.from_json(definition["spec"])
        location = definition["folder"]
        return spec, (
            SharedPath(self.spark, location)
            if ":/" in location
            else self.root / location
        )
