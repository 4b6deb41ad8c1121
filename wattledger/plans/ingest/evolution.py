"""Schema evolution: add new source fields to the raw tables and convert them along with the existing columns."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, col, concat, count, lit, struct

from wattledger.operators.fields import FieldPath, field_column, leaf_types
from wattledger.plans.ingest.conversion import CONVERTED, convert_table
from wattledger.plans.ingest.discovery import profile_columns
from wattledger.plans.ingest.lineage import partition_label, count_rows_by_partition
from wattledger.plans.ingest.refresh import LineFileLoader, create_loaders
from wattledger.plans.ingest.registration import (
    RAW_TABLES,
    declare_raw_tables,
    land_raw_deliveries,
)
from wattledger.plans.ingest.tariffs import convert_tariffs
from wattledger.schemas import DOUBLE, LONG, RATES_TABLE, TEXT, TableSpec, columns
from wattledger.session import (
    case_sensitive,
    materialize,
    run_concurrently,
    create_local_df,
)
from wattledger.sinks.tables import Lake
from wattledger.sources import catalog
from wattledger.sources.formats import format_of
from wattledger.storage import SharedPath

_REPORT_SCHEMA = columns(
    **dict.fromkeys(["table_name", "partition_name", "column_name", "data_type"], TEXT),
    **dict.fromkeys(["row_count", "non_null", "distinct_values"], LONG),
    total=DOUBLE,
)


def _find_added_columns(original: TableSpec, current: TableSpec) -> list[FieldPath]:
    return [
        path
        for path in leaf_types(current.schema)
        if path not in leaf_types(original.schema)
    ]


def widen_raw_table(lake: Lake, original: TableSpec) -> None:
    """Extend a registered raw table with new fields that are non-null in any row accepted by conversion.

    Field names are case-sensitive. The operation is idempotent and rewrites no files.
    """
    with case_sensitive(lake.spark):
        spec, folder = catalog.describe_table(
            lake.spark, catalog.table_name(lake.database, original.name)
        )
        reader = format_of(original)
        discovered_fields = reader.survey(reader.records(reader.files(folder)))
        lake.widen(original.name, reader.widened(spec.file_schema, discovered_fields))


def _update_and_report(loader: LineFileLoader) -> DataFrame:
    spark, table, (partition_key,) = (
        loader.spark,
        loader.target,
        loader.raw.partition_by,
    )
    label = partition_label(table.spec).alias("label")
    counts_before = count_rows_by_partition(spark.table(table.name), table.spec)
    recovered_before = loader.history().recovered
    loader.run()
    recovered_after = loader.history().recovered
    baseline_stats = [
        (name, row_count, recovered_after.get(name, 0) - recovered_before.get(name, 0))
        for name, row_count in counts_before.items()
    ]
    baseline_stats = create_local_df(
        spark,
        baseline_stats,
        columns(label=TEXT, rows_before=LONG, recovered_rows=LONG),
    )

    added_columns = sorted(
        _find_added_columns(table.spec, loader.lake.current(table.spec)), key=".".join
    )
    non_null_counts = (
        struct(lit(".".join(path)), count(field_column(path))) for path in added_columns
    )
    non_null_counts = (
        array(*non_null_counts)
        .cast("array<struct<name:string,filled:bigint>>")
        .alias("added")
    )
    current_stats = (
        spark.table(table.name)
        .groupBy(label)
        .agg(count("*").alias("row_count"), non_null_counts)
    )
    return (
        current_stats.join(baseline_stats, "label", "left")
        .fillna(0)
        .select(
            lit(loader.raw.name).alias("table_name"),
            concat(lit(f"{partition_key}="), "label").alias("partition_name"),
            "rows_before",
            "row_count",
            "recovered_rows",
            aggregate(
                "added.filled", lit(0).cast("long"), lambda acc, x: acc + x
            ).alias("added_values"),
            F.filter("added", lambda column: column.filled > 0)["name"].alias(
                "filled_columns"
            ),
        )
    )


def update_converted_tables(
    lake: Lake, raw_folders: Mapping[str, SharedPath]
) -> DataFrame:
    """Refresh the converted JSON and CSV tables, and report row counts and new-column statistics per partition.

    `recovered_rows` counts the existing rows (`rows_before`) backfilled with values dropped during conversion.
    """
    with case_sensitive(lake.spark):
        loaders = create_loaders(
            lake,
            {name: folder for name, folder in raw_folders.items() if name in CONVERTED},
        )
        reports = run_concurrently(
            lake.spark, [partial(_update_and_report, loader) for loader in loaders]
        )
        return materialize(reduce(DataFrame.union, reports))


def _convert_and_report(lake: Lake, original: TableSpec) -> DataFrame:
    widen_raw_table(lake, original)
    spec, folder = catalog.describe_table(
        lake.spark, catalog.table_name(lake.database, original.name)
    )
    if spec.format == "xml":
        # Tariffs use an explicit field mapping, so new columns appear only in the raw table.
        convert_tariffs(
            lake.spark, lake.database, spec.name, lake.root / RATES_TABLE.name
        )
        df = format_of(original).read(folder, spec.schema)
        partition_name = lit("")
    else:
        (partition_key,) = spec.partition_by
        df = convert_table(lake, spec.name).read()
        partition_name = concat(
            lit(f"{partition_key}="), col(partition_key).cast("string")
        )
    if not (added_columns := _find_added_columns(original, spec)):
        return create_local_df(lake.spark, [], _REPORT_SCHEMA)
    group_keys = lit(spec.name).alias("table_name"), partition_name.alias(
        "partition_name"
    )
    report = materialize(profile_columns(df, added_columns, *group_keys))
    return report.join(report.filter("non_null > 0"), "column_name", "semi").select(
        *_REPORT_SCHEMA.names
    )


def convert_with_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve the schemas of the four raw tables, convert them with all columns, and profile the new columns."""
    lake = Lake.scratch(spark)
    declare_raw_tables(lake, land_raw_deliveries(spark, data_dir))
    with case_sensitive(spark):
        reports = run_concurrently(
            spark,
            [partial(_convert_and_report, lake, original) for original in RAW_TABLES],
        )
    return reduce(DataFrame.union, reports)
