"""Register the raw folders as catalog tables and count their records."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, concat, count, lit

from wattledger.functions.parsing import is_blank, unescape_path
from wattledger.schemas import RAW_LOCATIONS, RAW_MAPPINGS, RAW_RATES, RAW_USAGE
from wattledger.session import run_concurrently, create_scratch_folder
from wattledger.sinks.tables import Lake
from wattledger.sources.catalog import describe_table
from wattledger.sources.formats import format_of
from wattledger.sources.inputs import Inputs
from wattledger.sources.landing import land
from wattledger.sources.raw import read_lines, read_xml, drop_headers
from wattledger.storage import SharedPath

RAW_TABLES = (RAW_USAGE, RAW_MAPPINGS, RAW_LOCATIONS, RAW_RATES)


def land_raw_deliveries(
    spark: SparkSession, data_dir: str, by_arrival: bool = False
) -> dict[str, SharedPath]:
    """Land all raw deliveries from `data_dir` in scratch space and return the folders keyed by table name."""
    table_names = [spec.name for spec in RAW_TABLES]
    inputs = Inputs(spark, data_dir)
    root = create_scratch_folder(spark, "raw")
    folders = run_concurrently(
        spark,
        [
            partial(land, inputs, name, root, by_arrival=by_arrival)
            for name in table_names
        ],
    )
    return dict(zip(table_names, folders, strict=True))


def declare_raw_tables(lake: Lake, raw_folders: Mapping[str, SharedPath]) -> list[str]:
    """Register the raw tables in `raw_folders` and all their partitions. Idempotent."""
    return [
        lake.declare(spec, raw_folders[spec.name])
        for spec in RAW_TABLES
        if spec.name in raw_folders
    ]


def create_lake_with_raw_table(spark: SparkSession, data_dir: str, table: str) -> Lake:
    """Create a scratch lake, then land and register one raw table from `data_dir`."""
    lake = Lake.scratch(spark)
    declare_raw_tables(
        lake,
        {
            table: land(
                Inputs(spark, data_dir), table, create_scratch_folder(spark, "raw")
            )
        },
    )
    return lake


def read_raw_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a raw table by catalog name with its current schema, returning the rows its conversion would produce."""
    spec, folder = describe_table(spark, table)
    (original,) = (raw for raw in RAW_TABLES if raw.name == spec.name)
    return format_of(original).read(folder, spec.schema)


def count_records(spark: SparkSession, table: str) -> DataFrame:
    """Return `(partition_name, records)` for every registered partition of a raw table.

    Every line except headers and blank lines counts as one record, even if malformed. For XML, only
    rows in well-formed files are counted.
    """
    spec, folder = describe_table(spark, table)
    if spec.format == "xml":
        records = coalesce(F.sum(array_size("rows")), lit(0))
        return read_xml(folder, spec).agg(
            lit("").alias("partition_name"), records.alias("records")
        )

    (partition_key,) = spec.partition_by
    partition_name = concat(
        lit(f"{partition_key}="), col(partition_key).cast("string")
    ).alias("partition_name")
    lines = read_lines(folder, spec.folder_schema)
    records = (drop_headers(lines) if spec.format == "csv" else lines).filter(
        ~is_blank(col("line"))
    )
    counts = (
        records.groupBy(partition_key)
        .agg(count("*").alias("records"))
        .select(partition_name, "records")
    )
    registered_partitions = spark.sql(f"SHOW PARTITIONS {table}").select(
        unescape_path(col("partition")).alias("partition_name")
    )
    return registered_partitions.join(counts, "partition_name", "left").fillna(
        {"records": 0}
    )


def register_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the four raw tables and list their partitions with record counts."""
    table_names = declare_raw_tables(
        Lake.scratch(spark), land_raw_deliveries(spark, data_dir)
    )
    reports = (
        count_records(spark, name).select(
            lit(spec.name).alias("table_name"),
            "partition_name",
            lit(spec.format).alias("format"),
            "records",
        )
        for spec, name in zip(RAW_TABLES, table_names, strict=True)
    )
    return reduce(DataFrame.unionByName, reports)
