"""Dry-run scans that parse the raw files as a conversion would, without writing output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.plans.ingest.registration import (
    create_lake_with_raw_table,
    read_raw_table,
)
from wattledger.plans.ingest.tariffs import tariff_rows
from wattledger.schemas import (
    RAW_LOCATIONS,
    RAW_MAPPINGS,
    RAW_RATES,
    RAW_USAGE,
    TableSpec,
)
from wattledger.sources.catalog import describe_table, table_name
from wattledger.sources.raw import read_xml


def _register_scratch_table(
    spark: SparkSession, data_dir: str, raw_spec: TableSpec
) -> str:
    return table_name(
        create_lake_with_raw_table(spark, data_dir, raw_spec.name).database,
        raw_spec.name,
    )


def scan_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the parseable JSON readings, including the sensor struct and the date partition column."""
    return read_raw_table(spark, _register_scratch_table(spark, data_dir, RAW_USAGE))


def scan_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the parseable JSON sensor mappings, including the state partition column."""
    return read_raw_table(spark, _register_scratch_table(spark, data_dir, RAW_MAPPINGS))


def scan_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV hub locations, including the state partition column."""
    return read_raw_table(
        spark, _register_scratch_table(spark, data_dir, RAW_LOCATIONS)
    )


def scan_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read tariffs from the well-formed XML files, including each row's source file."""
    spec, folder = describe_table(
        spark, _register_scratch_table(spark, data_dir, RAW_RATES)
    )
    return tariff_rows(read_xml(folder, spec))
