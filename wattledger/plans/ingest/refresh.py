"""Incrementally load new raw files into a lake's converted tables, with schema evolution.

A bulk conversion runs once, using the columns known at the time. A refresh continues from that
conversion, or from an empty table, as one checkpointed stream per raw table. Each batch adds newly
discovered fields to the raw and converted tables, and backfills any partitions this makes stale. The
first refresh after a conversion rescans the converted files to detect dropped fields; later
refreshes scan only new files.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from wattledger.operators.fields import has_any_value
from wattledger.operators.keyed import lookup_join
from wattledger.plans.ingest.conversion import CONVERTED, quarantine_of
from wattledger.plans.ingest.lineage import (
    SchemaHistory,
    SourceFiles,
    backfill_partitions,
    partition_label,
    count_rows_by_partition,
)
from wattledger.plans.ingest.registration import RAW_TABLES
from wattledger.plans.ingest.tariffs import MALFORMED_FILES, renamed_tariffs
from wattledger.schemas import RATES_TABLE, TableSpec
from wattledger.session import computed_once, case_sensitive, run_concurrently
from wattledger.sinks.tables import Lake
from wattledger.sources.formats import Finding, format_of
from wattledger.storage import VersionedDocument, SharedPath
from wattledger.streaming.job import StreamJob


class RawFileLoader(StreamJob):
    """Appends each file of a raw table to its converted table exactly once, quarantining malformed records."""

    def __init__(
        self,
        lake: Lake,
        raw: TableSpec,
        source: SharedPath,
        new_columns: bool,
        target: TableSpec,
        quarantine: TableSpec,
    ):
        super().__init__(lake.root / "_loads" / raw.name)
        self.lake = lake
        self.raw = raw
        self.source = source
        self.new_columns = new_columns
        self.target = lake.table(target)
        self.set_aside = lake.table(quarantine)
        if (
            self.set_aside.folder.is_published()
            and not self.target.folder.is_published()
        ):
            raise FileExistsError(
                f"the conversion into {self.target.folder} has stopped halfway; finish it first"
            )
        self.format, self.files = format_of(raw), SourceFiles(self.target.folder)
        self.converted = self.files.converted(source).withColumn(
            "was_converted", lit(True)
        )
        lake.declare(raw, source)
        lake.declare(target, self.target.folder)

    def run(self) -> DataFrame:
        return self.catch_up(self.format.files(self.source, stream=True))

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        flagged_records = lookup_join(
            self._records(batch_df), self.converted, ["file"], "left"
        ).fillna({"was_converted": False})
        with computed_once(flagged_records) as records:
            converted_partition = when(col("was_converted"), partition_label(self.raw))
            discovered_fields = (
                self.format.survey(records, converted_partition)
                if self.new_columns
                else {}
            )
            self.lake.widen(
                self.raw.name,
                self.format.widened(
                    self.lake.current(self.raw).file_schema, discovered_fields
                ),
            )
            self.set_aside.append(
                records.filter("NOT was_converted AND NOT readable"), self.key(batch_id)
            )
            self.load(
                records.filter("NOT was_converted"),
                records.filter("was_converted"),
                discovered_fields,
                batch_id,
            )

    @abstractmethod
    def load(
        self,
        new_records: DataFrame,
        converted_records: DataFrame,
        discovered_fields: Mapping[Finding, set[str]],
        batch_id: int,
    ) -> None:
        """Write a batch's new records.

        `discovered_fields` maps each undeclared field to the partitions whose already converted records contain it.
        """

    def result(self) -> DataFrame:
        """Return one row with `table_name`, `row_count` and the number of quarantined lines or files (`set_aside`)."""
        loaded_df = self.target.read()
        quarantined_df = self.set_aside.read()
        load_flags = loaded_df.select(lit(True).alias("is_loaded")).union(
            quarantined_df.select(lit(False))
        )
        return load_flags.agg(
            lit(self.target.spec.name).alias("table_name"),
            count_if("is_loaded").alias("row_count"),
            count_if(~col("is_loaded")).alias("set_aside"),
        )

    def _records(self, files: DataFrame) -> DataFrame:
        return self.format.records(files).withColumn(
            "file", self.format.file_name(self.source)
        )


class TariffFileLoader(RawFileLoader):
    """Loads XML tariffs using an explicit field mapping, so new columns appear only in the raw table."""

    def __init__(
        self, lake: Lake, raw: TableSpec, source: SharedPath, new_columns: bool
    ):
        super().__init__(lake, raw, source, new_columns, RATES_TABLE, MALFORMED_FILES)

    def load(
        self,
        new_records: DataFrame,
        converted_records: DataFrame,
        discovered_fields: Mapping[Finding, set[str]],
        batch_id: int,
    ) -> None:
        self.target.append(
            renamed_tariffs(self.format.rows(new_records, self.raw.schema)),
            self.key(batch_id),
        )


class LineFileLoader(RawFileLoader):
    """Loads JSON or CSV lines with all their fields. Schema history is saved last so batch replays are deterministic."""

    def __init__(
        self, lake: Lake, raw: TableSpec, source: SharedPath, new_columns: bool
    ):
        super().__init__(
            lake,
            raw,
            source,
            new_columns,
            CONVERTED[raw.name],
            quarantine_of(CONVERTED[raw.name]),
        )
        self.record = VersionedDocument(self.folder / "schemas")
        self.history()

    def history(self) -> SchemaHistory:
        return SchemaHistory.open(
            self.record, self.lake.table(self.lake.current(self.target.spec))
        )

    def load(
        self,
        new_records: DataFrame,
        converted_records: DataFrame,
        discovered_fields: Mapping[Finding, set[str]],
        batch_id: int,
    ) -> None:
        history = self.history()
        batch_key = self.key(batch_id)
        if history.batch >= batch_id:
            return
        history.adopt(self.format.widened(history.schemas[-1], discovered_fields))
        table = self.lake.table(self.target.spec.with_file_schema(history.schemas[-1]))
        lossy_partitions = history.lossy(discovered_fields)
        incompatible_partitions = history.misread()
        if lossy_partitions or incompatible_partitions:
            backfill_df = self.format.rows(
                self._loaded_records(lossy_partitions | incompatible_partitions),
                table.spec.schema,
            )
            history.note_converted_again(
                backfill_partitions(
                    table,
                    backfill_df,
                    lossy_partitions,
                    incompatible_partitions,
                    batch_key,
                )
            )
        if recovered_partitions := set().union(
            *discovered_fields.values()
        ) - history.lossy(discovered_fields):
            populated_df = self.format.rows(
                converted_records, table.spec.schema
            ).filter(has_any_value(history.added_columns()))
            for name, count in count_rows_by_partition(populated_df, self.raw).items():
                history.recovered[name] = history.recovered.get(name, 0) + count * (
                    name in recovered_partitions
                )
        self.lake.widen(table.spec.name, table.spec.file_schema)

        table.append(self.format.rows(new_records, table.spec.schema), batch_key)
        self.files.note_batch(new_records.select("file"), batch_key)
        history.note_appended(
            count_rows_by_partition(new_records.filter("readable"), self.raw)
        )
        replace(history, batch=batch_id).save(self.record)

    def _loaded_records(self, partitions: set[str]) -> DataFrame:
        """Return the raw records already loaded into `partitions`, excluding pending files in the same folders."""
        records = self._records(
            self.format.files(self.source).filter(
                partition_label(self.raw).isin(partitions)
            )
        )
        return lookup_join(records, self.files.all(self.source), ["file"], "semi")


def create_loaders(
    lake: Lake, raw_folders: Mapping[str, SharedPath], new_columns: bool = True
) -> list[RawFileLoader]:
    """Create a loader for each raw table in `raw_folders`. Run the loaders with case sensitivity enabled."""
    raw_specs = (raw for raw in RAW_TABLES if raw.name in raw_folders)
    loader_classes = {
        "json": LineFileLoader,
        "csv": LineFileLoader,
        "xml": TariffFileLoader,
    }
    return [
        loader_classes[raw.format](lake, raw, raw_folders[raw.name], new_columns)
        for raw in raw_specs
    ]


def load_new_files(
    lake: Lake, raw_folders: Mapping[str, SharedPath], new_columns: bool = True
) -> DataFrame:
    """Load new files from the raw folders and return each converted table's resulting row count.

    Files are tracked by path, so every delivery needs a new name. Rerun to resume after an interruption.
    If `new_columns` is false, schemas stay fixed and any extra fields in these files are permanently dropped.
    """
    with case_sensitive(lake.spark):
        table_counts = run_concurrently(
            lake.spark,
            [loader.run for loader in create_loaders(lake, raw_folders, new_columns)],
        )
    return reduce(DataFrame.union, table_counts)
