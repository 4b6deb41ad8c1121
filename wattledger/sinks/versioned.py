"""Versioned Parquet tables with atomic partition overwrites.

An in-place overwrite deletes the old files before all new ones are committed, and cannot truncate a
partition. Instead, each change writes its partitions to a new `version=N` folder, with a manifest of all
partition locations. An interrupted write leaves the previous version current, and readers are never
affected. Query these tables with `read` or by catalog name; the root folder contains every version.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from wattledger.schemas import LONG, TableSpec, columns
from wattledger.session import materialize, create_scratch_folder, create_local_df
from wattledger.sinks.tables import (
    DataFrames,
    conform_to_schema,
    as_dataframes,
    write_parquet,
)
from wattledger.sources import catalog
from wattledger.sources.listing import tune_for_bulk_listing
from wattledger.storage import OwnedFolder, SharedPath

_PARTITION_LIST = "_partitions.json"
# Name of the single data folder of an unpartitioned table.
_UNPARTITIONED_LABEL = "all"


def _format_partition_value(value: object) -> str:
    return catalog.NULL_PARTITION if value is None or value == "" else str(value)


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer table with at most one partition column, of low cardinality (e.g. day or state)."""

    spec: TableSpec
    folder: SharedPath
    database: str | None = None
    _written: dict[str, OwnedFolder] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @property
    def name(self) -> str:
        return catalog.table_name(self.database, self.spec.name)

    @property
    def version(self) -> int:
        """The current version number, or -1 if none has been published."""
        return max(
            (int(name.partition("=")[2]) for name in self.folder.entries()), default=-1
        )

    def partitions_of(self, rows: DataFrame) -> list:
        """Return the distinct partition values in `rows`."""
        partition_cols = self.spec.partition_by or [lit(_UNPARTITIONED_LABEL)]
        return [row[0] for row in rows.select(*partition_cols).distinct().collect()]

    def written_in(self, version: int) -> list[str]:
        """Return the values, as strings, of the partitions written by `version`."""
        return [
            value
            for value, path in self._places(version).items()
            if path.startswith(f"version={version}/")
        ]

    def lacked(self, partition: object, version: int) -> bool:
        """Return whether `version` was published and had no rows in `partition`."""
        return (
            self.folder / f"version={version}"
        ).exists() and _format_partition_value(partition) not in self._places(version)

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read a snapshot of the current version, optionally limited to `partitions`. Later writes are not visible."""
        spark = self.folder.spark
        manifest = self._places(self.version)
        partition_values = (
            manifest
            if partitions is None
            else set(map(_format_partition_value, partitions))
        )
        paths = [
            f"{self.folder}/{manifest[value]}"
            for value in partition_values
            if value in manifest
        ]
        if not paths:
            return create_local_df(spark, [], self.spec.schema)
        reader = spark.read.schema(columns(*self.spec.schema, version=LONG)).option(
            "basePath", str(self.folder)
        )
        with tune_for_bulk_listing(spark):
            return reader.parquet(*paths).select(*self.spec.schema.names)

    def replace(
        self,
        rows: DataFrames,
        partitions: Iterable = (),
        version: int | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the partitions present in `rows`, and truncate any listed `partitions` that receive no rows.

        A `version` at or below the current one is skipped as already applied, so passing a streaming
        batch ID makes replays idempotent.
        """
        current_version = self.version
        version = current_version + 1 if version is None else version
        if version <= current_version:
            self.register()
            return
        to_truncate = set(map(_format_partition_value, partitions))
        previous_manifest = self._places(current_version)
        manifest = {
            value: path
            for value, path in previous_manifest.items()
            if value not in to_truncate
        }

        def write_version(staging_dir: SharedPath) -> None:
            target = (
                staging_dir
                if self.spec.partition_by
                else staging_dir / _UNPARTITIONED_LABEL
            )
            for df in as_dataframes(rows):
                write_parquet(
                    conform_to_schema(df, self.spec),
                    target,
                    self.spec.partition_by,
                    rebalance,
                    self.spec.sorted_by,
                )
            for entry in staging_dir.entries():
                manifest[unquote(entry.rpartition("=")[2])] = (
                    f"version={version}/{entry}"
                )
            (staging_dir / _PARTITION_LIST).write_text(
                json.dumps(manifest, sort_keys=True)
            )

        self._written[f"version={version}"] = (
            self.folder / f"version={version}"
        ).publish(write_version)
        self.register()

    def register(self) -> None:
        """Point the catalog entry at the current version, if the table has a database.

        A table property tracks the last registered version, so only changes since then are applied.
        """
        spark, version = self.folder.spark, self.version
        if self.database is None:
            return
        catalog.declare_table(
            spark, self.database, self.spec, self.folder / "_empty", discover=False
        )
        properties = dict(spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        old_paths, new_paths = (
            set(self._places(v).values())
            for v in (int(properties.get("version", -1)), version)
        )
        folders = {path.partition("/")[2]: None for path in old_paths - new_paths}
        folders |= {
            path.partition("/")[2]: self.folder / path for path in new_paths - old_paths
        }
        if self.spec.partition_by:
            catalog.relocate_partitions(spark, self.name, folders)
        elif folders:
            catalog.relocate_table(spark, self.name, folders[_UNPARTITIONED_LABEL])
        spark.sql(
            f"ALTER TABLE {self.name} SET TBLPROPERTIES ('version' = '{version}')"
        )

    def update(
        self,
        changes: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        version: int | None = None,
    ) -> None:
        """Overwrite the partitions affected by `changes` with `merge(existing_rows, changes)`."""
        if version is not None and version <= self.version:
            return
        scratch_dir = create_scratch_folder(self.folder.spark, "changes")
        try:
            changes = materialize(changes, scratch_dir)
            affected_partitions = self.partitions_of(changes)
            self.replace(
                merge(self.read(affected_partitions), changes),
                affected_partitions,
                version,
            )
        finally:
            scratch_dir.remove()

    def superseded(self, keep_versions: int = 1) -> list[str]:
        """Return the partition folders not referenced by any of the latest `keep_versions` versions."""
        versions = sorted(int(name.partition("=")[2]) for name in self.folder.entries())
        referenced_paths = {
            path
            for version in versions[-keep_versions:]
            for path in self._places(version).values()
        }
        all_paths = (
            f"{name}/{entry}"
            for name in self.folder.entries()
            for entry in (self.folder / name).entries()
        )
        return [
            f"{self.folder}/{path}"
            for path in all_paths
            if path not in referenced_paths
        ]

    def clear_superseded(self, keep_versions: int = 1) -> list[str]:
        """Delete the `superseded` folders written by this instance, and return the remaining ones.

        The library never deletes data from an earlier run; the table's owner must clean that up.
        """
        remaining_paths = []
        for path in self.superseded(keep_versions):
            version, entry = path.split("/")[-2:]
            if owned_dir := self._written.get(version):
                (owned_dir / entry).remove()
            else:
                remaining_paths.append(path)
        return remaining_paths

    def _places(self, version: int) -> dict[str, str]:
        if version < 0:
            return {}
        return json.loads(
            (self.folder / f"version={version}" / _PARTITION_LIST).read_text()
        )


def hash_bucket(key: str, num_buckets: int) -> Column:
    """Return the hash bucket of `key`. Sorting a table by it enables data skipping for key lookups."""
    return pmod(F.hash(key), lit(num_buckets))
