"""Lineage of a converted table: its raw source files and the schemas each partition was written with.

This is enough to identify the partitions that become stale when the schema evolves, and to backfill
only those partitions from their original source files.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from wattledger.operators.fields import FieldPath, leaf_types
from wattledger.schemas import TEXT, TableSpec, columns
from wattledger.session import create_local_df
from wattledger.sinks.tables import ParquetTable
from wattledger.sources import catalog
from wattledger.sources.formats import Finding
from wattledger.sources.listing import relative_path
from wattledger.storage import OwnedFolder, VersionedDocument, SharedPath

log = logging.getLogger(__name__)

_FILES_TABLE = TableSpec("files", columns(file=TEXT))

# A conversion that quarantines bad records leaves these quarantine columns in the table's data files.
_QUARANTINE_COLUMNS = {"file_path", "line"}


def partition_label(spec: TableSpec) -> Column:
    """Return a row's partition value as a non-null string. Unpartitioned tables use the null partition label."""
    value = col(spec.partition_by[0]).cast("string") if spec.partition_by else lit(None)
    return coalesce(value, lit(catalog.NULL_PARTITION))


@dataclass(frozen=True)
class SourceFiles:
    """Manifest of the raw files loaded into a table. Each `file` is a path relative to the raw folder."""

    table: SharedPath

    @property
    def _folder(self) -> SharedPath:
        return self.table.parent / "_sources" / self.table.name

    @property
    def _later(self) -> ParquetTable:
        return ParquetTable(_FILES_TABLE, self._folder / "loaded")

    def note_conversion(self, source_df: DataFrame) -> None:
        """Record the files a bulk conversion is about to read. The last manifest written before it finishes is used."""
        manifest_dir = self._folder / "converted"
        (manifest_dir / f"{len(manifest_dir.entries()):010d}.txt").write_text(
            "\n".join(source_df.inputFiles())
        )

    def note_batch(self, files: DataFrame, batch_key: str) -> None:
        self._later.append(files.distinct(), batch_key)

    def converted(self, raw_folder: SharedPath) -> DataFrame:
        """Return the files read by the bulk conversion, or no rows if the table was created by a stream."""
        spark = self.table.spark
        manifest_dir = self._folder / "converted"
        if not self.table.is_published():
            return create_local_df(spark, [], _FILES_TABLE.schema)
        if not manifest_dir.entries():
            raise FileExistsError(
                f"{self.table} has no list of its raw files; loading into it would repeat rows"
            )
        manifest_df = spark.read.text(str(manifest_dir / manifest_dir.entries()[-1]))
        return manifest_df.select(relative_path(col("value"), raw_folder).alias("file"))

    def all(self, raw_folder: SharedPath) -> DataFrame:
        return self.converted(raw_folder).union(self._later.read())


@dataclass
class SchemaHistory:
    """A table's `schemas`, oldest first, and the schema versions each partition's files were written with.

    `batch` is the last completed batch. `recovered` counts the rows whose dropped values were backfilled.
    """

    schemas: list[StructType]
    partitions: dict[str, list[int]]
    recovered: dict[str, int] = field(default_factory=dict)
    batch: int = -1

    @classmethod
    def open(cls, document: VersionedDocument, table: ParquetTable) -> SchemaHistory:
        """Load the saved history, or create one that assumes all existing data was written with the current schema."""
        if (stored := document.read()) is not None:
            return cls(
                **stored
                | {
                    "schemas": [
                        StructType.fromJson(schema) for schema in stored["schemas"]
                    ]
                }
            )
        history = cls(
            [table.spec.file_schema],
            {catalog.partition_value(name): [0] for name in table.folder.entries()},
        )
        history.save(document)
        return history

    def save(self, document: VersionedDocument) -> None:
        document.write(
            vars(self) | {"schemas": [schema.jsonValue() for schema in self.schemas]}
        )

    def adopt(self, schema: StructType) -> None:
        if schema != self.schemas[-1]:
            self.schemas.append(schema)

    def note_appended(self, partitions: Iterable[str]) -> None:
        for name in partitions:
            self.partitions[name] = sorted(
                {*self.partitions.get(name, ()), len(self.schemas) - 1}
            )

    def note_converted_again(self, partitions: Iterable[str]) -> None:
        self.partitions |= {name: [len(self.schemas) - 1] for name in partitions}

    def added_columns(self) -> list[FieldPath]:
        return list(leaf_types(self.schemas[-1]).keys() - leaf_types(self.schemas[0]))

    def lossy(self, discovered_fields: Mapping[Finding, Collection[str]]) -> set[str]:
        """Return the partitions that were written without a field present in their raw records."""
        paths_by_version = [
            {path[:depth] for path in leaf_types(schema) for depth in (1, 2)}
            for schema in self.schemas
        ]
        field_partitions = (
            (path, name)
            for (path, _), names in discovered_fields.items()
            for name in self.partitions.keys() & names
        )
        return {
            name
            for path, name in field_partitions
            if path not in paths_by_version[self.partitions[name][0]]
        }

    def misread(self) -> set[str]:
        """Return the partitions with files that the latest schema would read incorrectly or fail to read."""
        latest_types = leaf_types(self.schemas[-1])
        incompatible_versions = {
            version
            for version, schema in enumerate(self.schemas)
            if not leaf_types(schema).items() <= latest_types.items()
        }
        if _QUARANTINE_COLUMNS & {
            name.lower()
            for name in set(self.schemas[-1].names) - set(self.schemas[0].names)
        }:
            incompatible_versions.add(0)
        return {
            name
            for name, versions in self.partitions.items()
            if incompatible_versions.intersection(versions)
        }


def count_rows_by_partition(df: DataFrame, spec: TableSpec) -> dict[str, int]:
    """Collect row counts by `partition_label`. Intended for tables with few partitions, such as days or states."""
    return dict(df.groupBy(partition_label(spec)).count().collect())


def backfill_partitions(
    table: ParquetTable,
    df: DataFrame,
    lossy_partitions: set[str],
    incompatible_partitions: set[str],
    batch_key: str,
) -> set[str]:
    """Overwrite stale partitions with `df`, once per `batch_key`, and return the partitions replaced.

    A partition is replaced only if its row count is unchanged. If its raw files are missing or have
    changed, it is skipped with a warning, or `ValueError` is raised if its stored rows are incompatible
    with the new schema. Replaced folders move to `_superseded` inside the table and are never deleted.
    """
    stale_partitions = lossy_partitions | incompatible_partitions
    staging_dir = table.folder / "_again" / batch_key
    superseded_dir = table.folder / "_superseded" / batch_key

    def stage_partitions(attempt_dir: OwnedFolder) -> None:
        table.write(df, attempt_dir / "rows")
        staged_counts = count_rows_by_partition(
            ParquetTable(table.spec, attempt_dir / "rows").read(), table.spec
        )
        existing_counts = count_rows_by_partition(
            table.read().filter(partition_label(table.spec).isin(stale_partitions)),
            table.spec,
        )
        for name in (
            name
            for name in stale_partitions
            if staged_counts.get(name) != existing_counts.get(name)
        ):
            message = f"the raw files of {table.folder / table.folder_name(name)} have changed since its conversion"
            if name in incompatible_partitions and name in existing_counts:
                raise ValueError(
                    f"{message}, and a column's new type cannot read what is stored; restore them"
                )
            log.warning("%s; its rows stay without the new columns", message)
            (attempt_dir / "rows" / table.folder_name(name)).remove()

    staging_dir.publish(stage_partitions)
    superseded_dir.make_folder()
    for name in (staging_dir / "rows").entries():
        if not (superseded_dir / name).exists():
            (table.folder / name).move_to(superseded_dir / name)
        (staging_dir / "rows" / name).move_to(table.folder / name)
    return set(map(catalog.partition_value, superseded_dir.entries()))
