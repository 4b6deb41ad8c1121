"""Retention jobs: expire old readings into daily totals, and erase the data of departed households.

Both jobs publish a table version without the rows and then purge the superseded files. The library
only deletes files written by the current run. If a file from an earlier run still contains a removed row,
the job raises `IncompleteErasureError`, which lists the folders the table's owner must delete.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    every,
    lit,
    lower,
    nullif,
    struct,
    substring_index,
    trim,
    when,
)

from wattledger.functions.sensors import valid_sensor_values
from wattledger.operators.keyed import latest, lookup_join
from wattledger.operators.timeseries import explode_sensors
from wattledger.plans.curated import READING_KEY, get_valid_readings
from wattledger.plans.pricing.monthly import PRICED_VALUES, price_by_month
from wattledger.schemas import DATE, DOUBLE, LONG, SENSORS, TEXT, TableSpec, columns
from wattledger.session import materialize, run_concurrently, tune_for_bulk_writes
from wattledger.sinks.tables import Lake
from wattledger.sinks.versioned import VersionedTable
from wattledger.sources.inputs import INPUT_SCHEMAS, Inputs, MeterData
from wattledger.sources.listing import relative_path

READINGS = TableSpec(
    "readings", INPUT_SCHEMAS["hub_readings"], ("dt",), comment="Hub readings"
)
ARCHIVE = TableSpec(
    "daily_totals",
    columns(
        loc_id=TEXT,
        sensor_id=TEXT,
        value_count=LONG,
        kwh=DOUBLE,
        max_kwh=DOUBLE,
        removed_in=LONG,
        dt=DATE,
    ),
    ("dt",),
    comment="What is left of the readings that a version of their table removed",
)
LOCATIONS = TableSpec(
    "locations", INPUT_SCHEMAS["hub_locations"], ("state",), comment="Hub addresses"
)
MAPPINGS = TableSpec(
    "mappings", INPUT_SCHEMAS["sensor_mappings"], ("state",), comment="Sensor mappings"
)
REQUESTS = TableSpec(
    "requests", INPUT_SCHEMAS["pricing_requests"], comment="Pricing requests"
)
COSTS = replace(PRICED_VALUES, name="costs", partition_by=("state",))
DEPARTED_HUBS = TableSpec(
    "departed_hubs",
    columns(loc_id=TEXT),
    comment="The hubs to erase, kept for runs that resume",
)

# Entry point defaults: retain readings from this date on, and treat hubs inactive since its start as departed.
RETENTION_START_DATE = date(2019, 12, 1)
INACTIVE_SINCE = 1_575_158_400


class IncompleteErasureError(OSError):
    """Raised when rows were removed from their tables but remain on disk in `folders` written by earlier runs."""

    def __init__(self, folders: list[str]):
        super().__init__(
            f"removed rows are still on disk; delete these folders and run again: {', '.join(folders)}"
        )
        self.folders = folders


def _stored(
    lake: Lake, spec: TableSpec, rows: DataFrame, rebalance: bool = True
) -> VersionedTable:
    table = VersionedTable(spec, lake.root / spec.name, lake.database)
    table.replace(rows, version=0, rebalance=rebalance)
    return table


def compute_daily_totals(readings: DataFrame) -> DataFrame:
    """Deduplicate readings and return the count, sum and max of valid values per date partition, hub and sensor."""
    latest_readings = latest(
        get_valid_readings(readings), [*READING_KEY, "dt"], ["landed_at", *SENSORS]
    )

    def aggregate_kwh(kwh: Column) -> Column:
        return struct(
            count(kwh).alias("value_count"),
            F.sum(kwh).alias("kwh"),
            F.max(kwh).alias("max_kwh"),
        )

    totals = [
        aggregate_kwh(valid_sensor_values()[index]) for index in range(len(SENSORS))
    ]
    daily_df = explode_sensors(
        latest_readings.groupBy("loc_id", "dt").agg(array(*totals).alias("totals")),
        col("totals"),
    )
    return daily_df.select("loc_id", "sensor_id", "kwh.*", "dt").filter(
        "value_count > 0"
    )


def _filter_committed_totals(
    totals: DataFrame, readings: VersionedTable, live_days: list[date]
) -> DataFrame:
    """Filter out archived `totals` from runs that were interrupted before removing the source readings."""
    unverified = (
        totals.filter(col("dt").isin(live_days))
        .select("dt", "removed_in")
        .distinct()
        .collect()
    )
    uncommitted_keys = [
        f"{day}/{version}"
        for day, version in unverified
        if not readings.lacked(day, version)
    ]
    return totals.filter(~concat_ws("/", "dt", "removed_in").isin(uncommitted_keys))


def expire_readings(
    readings: VersionedTable, archive: VersionedTable, first_day_kept: date
) -> None:
    """Archive daily totals for the date partitions before `first_day_kept`, then drop those partitions.

    Totals record the table version that removes their readings and only count once it has done so, which
    makes an interrupted run safe to retry. Late-arriving readings for an expired day are added to its
    totals; resent readings can no longer be deduplicated at that point.
    """
    if days := readings.partitions_of(
        readings.read().filter(col("dt") < first_day_kept)
    ):
        totals = compute_daily_totals(readings.read(days)).withColumn(
            "removed_in", lit(readings.version + 1)
        )
        archive.replace(
            _filter_committed_totals(archive.read(days), readings, days).unionByName(
                totals
            ),
            days,
        )
        readings.replace(readings.read([]), days)
    archive.register()
    if unpurged := [
        path
        for path in readings.clear_superseded()
        if path.rpartition("=")[2] < first_day_kept.isoformat()
    ]:
        raise IncompleteErasureError(unpurged)


def history(readings: VersionedTable, archive: VersionedTable) -> DataFrame:
    """Return daily totals across live and archived data. A total is `archived` if none of its readings remain."""
    live_df = readings.read()
    archived_df = _filter_committed_totals(
        archive.read(), readings, readings.partitions_of(live_df)
    )
    combined_df = archived_df.unionByName(
        compute_daily_totals(live_df), allowMissingColumns=True
    )
    return combined_df.groupBy("loc_id", "dt", "sensor_id").agg(
        F.sum("value_count").alias("value_count"),
        F.sum("kwh").alias("kwh"),
        F.max("max_kwh").alias("max_kwh"),
        every(col("removed_in").isNotNull()).alias("archived"),
    )


def normalize_hub_id(column: str) -> Column:
    """Trim and lowercase a hub ID, returning null if the result is empty."""
    return nullif(lower(trim(column)), lit(""))


def _erase_from_table(table: VersionedTable, column: str, hubs: DataFrame) -> DataFrame:
    partition_cols = table.spec.partition_by
    partition_name = (
        concat(lit(f"{partition_cols[0]}="), col(partition_cols[0]).cast("string"))
        if partition_cols
        else lit("")
    )

    def flag_for_erasure(df: DataFrame) -> DataFrame:
        return lookup_join(
            df.withColumn("_hub", normalize_hub_id(column)), hubs, ["_hub"], "left"
        )

    def count_by_partition(df: DataFrame, *group_cols: str) -> DataFrame:
        hub_counts = df.groupBy(
            partition_name.alias("partition_name"), *group_cols, "_hub"
        ).count()
        return hub_counts.groupBy("partition_name", *group_cols).agg(
            F.sum("count").alias("rows"), count("_hub").alias("hubs")
        )

    is_erased = col("_erased").isNotNull()
    counts_before = materialize(
        count_by_partition(flag_for_erasure(table.read()), *partition_cols, "_erased")
    )
    if affected := table.partitions_of(counts_before.filter(is_erased)):
        # Each file belongs to a single partition, so the retained rows can be rewritten without rebalancing.
        table.replace(
            flag_for_erasure(table.read(affected)).filter(~is_erased),
            affected,
            rebalance=False,
        )

    counts_after = count_by_partition(
        table.read().withColumn("_hub", normalize_hub_id(column))
    )
    all_counts = counts_before.unionByName(
        counts_after.withColumn("_left", lit(True)), allowMissingColumns=True
    )
    agg_exprs = (
        F.sum(when(condition, col(metric)).otherwise(0)).alias(f"{metric}_{status}")
        for status, condition in (("erased", is_erased), ("left", col("_left")))
        for metric in ("rows", "hubs")
    )
    return all_counts.groupBy(
        lit(table.spec.name).alias("table_name"), "partition_name"
    ).agg(*agg_exprs)


def _purge_old_versions(
    table: VersionedTable, column: str, hubs: DataFrame
) -> list[str]:
    """Purge superseded versions and return the folders that could not be deleted and contain rows for `hubs`."""
    if not (unpurged := table.clear_superseded()):
        return []
    df = hubs.sparkSession.read.schema(table.spec.file_schema).parquet(
        *unpurged, recursiveFileLookup=True
    )
    subfolder = substring_index(
        relative_path(col("_metadata.file_path"), table.folder), "/", 2
    )
    matched_df = (
        df.select(subfolder, normalize_hub_id(column).alias("_hub"))
        .distinct()
        .join(hubs, "_hub", "semi")
    )
    return sorted(
        f"{table.folder}/{subfolder}"
        for (subfolder,) in matched_df.drop("_hub").distinct().collect()
    )


def erase_hubs(
    tables: Mapping[str, list[VersionedTable]], hubs: DataFrame
) -> DataFrame:
    """Delete all rows for the IDs in single-column `hubs`, and return erased and remaining counts per partition.

    `tables` maps each hub ID column name to the tables that use it. Only partitions with matching rows are
    rewritten. After an interruption or `IncompleteErasureError`, rerun with the same hubs.
    """
    hubs = (
        hubs.toDF("hub")
        .select(normalize_hub_id("hub").alias("_hub"))
        .dropna()
        .distinct()
    )
    hubs = materialize(hubs.withColumn("_erased", lit(True)))
    job_args = [
        (table, column, hubs)
        for column, table_group in tables.items()
        for table in table_group
    ]
    with tune_for_bulk_writes(hubs.sparkSession):
        reports = run_concurrently(
            hubs.sparkSession, [partial(_erase_from_table, *args) for args in job_args]
        )
    if unpurged := [
        folder for args in job_args for folder in _purge_old_versions(*args)
    ]:
        raise IncompleteErasureError(unpurged)
    return reduce(DataFrame.union, reports)


def find_departed_hubs(readings: DataFrame, silent_since: int) -> DataFrame:
    """Return the hubs whose most recent reading landed before `silent_since` (epoch seconds)."""
    last_seen_df = readings.groupBy(normalize_hub_id("loc_id").alias("loc_id")).agg(
        F.max("landed_at").alias("last_heard")
    )
    return last_seen_df.filter(
        col("loc_id").isNotNull() & (col("last_heard") < silent_since)
    ).select("loc_id")


def expire_old_readings(
    spark: SparkSession,
    data_dir: str,
    first_day_kept: date = RETENTION_START_DATE,
    lake: Lake | None = None,
) -> DataFrame:
    """Roll up expired date partitions of the stored readings into daily totals, and return the full history."""
    lake = lake or Lake.scratch(spark)
    readings = _stored(lake, READINGS, Inputs(spark, data_dir).readings)
    archive = VersionedTable(ARCHIVE, lake.root / ARCHIVE.name, lake.database)
    expire_readings(readings, archive, first_day_kept)
    return history(readings, archive)


def erase_departed_hubs(
    spark: SparkSession,
    data_dir: str,
    silent_since: int = INACTIVE_SINCE,
    lake: Lake | None = None,
) -> DataFrame:
    """Erase households that have stopped reporting from all stored tables, and return the audit counts."""
    lake, data = lake or Lake.scratch(spark), MeterData.load(spark, data_dir)
    departed_table = lake.table(DEPARTED_HUBS)
    departed_table.append(
        find_departed_hubs(data.readings, silent_since), f"silent-since-{silent_since}"
    )
    sources = [
        (LOCATIONS, data.locations),
        (READINGS, data.readings),
        (MAPPINGS, data.mappings),
        (REQUESTS, Inputs(spark, data_dir).table("pricing_requests")),
    ]
    steps = [partial(_stored, lake, spec, df) for spec, df in sources]
    steps.append(
        partial(
            _stored, lake, COSTS, price_by_month(data, by_day=True), rebalance=False
        )
    )
    with tune_for_bulk_writes(spark):
        locations, *other_tables = run_concurrently(spark, steps)
    return erase_hubs(
        {"hash": [locations], "loc_id": other_tables}, departed_table.read()
    )
