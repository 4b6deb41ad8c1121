"""Pricing run: compute the cost per appliance and reading, and append it to the staging table.

A run does not deduplicate its inputs. It joins tariffs on state and local hour across all months of
the run's years, and devices on description, so duplicate rows and multiple tariff months inflate
the bill. `monthly.price_by_month` prices each value once, and `audit_repeated_billing` measures
the difference.
"""

from __future__ import annotations

import hashlib
import logging
from contextlib import AbstractContextManager, ExitStack
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    concat,
    get,
    inline,
    lit,
    row_number,
    size,
    sort_array,
    struct,
)

from wattledger.functions.clock import format_timestamp, is_valid_timezone
from wattledger.functions.money import compute_cost
from wattledger.functions.sensors import slot_to_sensor_id, sensor_id_to_slot
from wattledger.operators.fanout import after_computing
from wattledger.operators.keyed import lookup_join
from wattledger.plans.curated import (
    join_homes,
    parse_hourly_rates,
    local_tariff_key,
    get_valid_readings,
)
from wattledger.schemas import (
    COSTS,
    DATE,
    LONG,
    SENSORS,
    STAGED_COSTS,
    TEXT,
    TableSpec,
    columns,
)
from wattledger.session import materialize, run_concurrently, session_settings
from wattledger.sinks.tables import Lake, ParquetTable
from wattledger.sources.inputs import Inputs, MeterData

log = logging.getLogger(__name__)

# Default range of date partitions priced by the entry points.
DEFAULT_FROM = date(2019, 12, 21)
DEFAULT_TO = date(2019, 12, 22)

# Use small shuffle partitions, because each reading then explodes into one row per device and tariff.
_FAN_OUT_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m"}

# Maximum number of tariffs per joined row: one for each month of a year, plus a few corrections.
TARIFFS_PER_ROW = 16

SKIPPED_SENSORS = TableSpec(
    "skipped_sensors",
    columns(loc_id=TEXT, sensor_id=TEXT, mappings=LONG, date_from=DATE, date_to=DATE),
    comment="Sensors that a pricing run left out because they are mapped more than once",
)


def summarize_sensor_mappings(mappings: DataFrame) -> DataFrame:
    """Return the mapping row count per hub and sensor, plus the `mapping` (meaningful only if unique)."""
    valid_mappings = mappings.filter(
        col("loc_id").isNotNull() & col("id").isin(*SENSORS)
    )
    return valid_mappings.groupBy("loc_id", col("id").alias("sensor_id")).agg(
        F.count("*").alias("mappings"),
        F.max(struct("description", "location", "state")).alias("mapping"),
    )


def find_skipped_sensors(mappings: DataFrame) -> DataFrame:
    """The sensors that a run leaves out because they are mapped more than once."""
    return (
        summarize_sensor_mappings(mappings)
        .filter("mappings > 1")
        .select("loc_id", "sensor_id", "mappings")
    )


def collect_billed_devices(mappings: DataFrame) -> DataFrame:
    """Return `(loc_id, state, devices)`, with the `(device, slot, location)` entries to bill per reading.

    A uniquely mapped sensor is billed under every mapping of its hub with the same description.
    The sensors' own mappings are collected into one row per hub and state, with at most ten entries
    sorted by device. Other mappings with that description are unbounded, so each gets its own row.
    """
    unique_mappings = (
        summarize_sensor_mappings(mappings)
        .filter("mappings = 1 AND mapping.description IS NOT NULL")
        .select("loc_id", "sensor_id", "mapping.*")
    )
    entry = struct(
        col("description").alias("device"),
        sensor_id_to_slot(col("sensor_id")).alias("slot"),
        "location",
    )
    direct_matches = unique_mappings.groupBy("loc_id", "state").agg(
        sort_array(collect_list(entry)).alias("devices")
    )
    description_matches = (
        lookup_join(
            mappings,
            unique_mappings.select("loc_id", "description", "sensor_id"),
            ["loc_id", "description"],
        )
        .filter(~col("id").eqNullSafe(col("sensor_id")))
        .select("loc_id", "state", array(entry).alias("devices"))
    )
    return direct_matches.unionByName(description_matches)


def bundle_tariffs(rates: DataFrame) -> DataFrame:
    """Return `(state, hour, year, tariffs)`, with the `(type, rate)` entries of all months, including duplicates.

    An hour with more than `TARIFFS_PER_ROW` entries is split across multiple rows.
    """
    keys = ["state", "hour", "year"]
    row_num = row_number().over(Window.partitionBy(*keys).orderBy("type", "rate"))
    bundles = (
        parse_hourly_rates(rates)
        .withColumn("bundle", ceil(row_num / TARIFFS_PER_ROW))
        .groupBy(*keys, "bundle")
    )
    return bundles.agg(collect_list(struct("type", "rate")).alias("tariffs")).drop(
        "bundle"
    )


def match_readings(data: MeterData) -> DataFrame:
    """Return one row per reading and matching location, `devices` array and `tariffs` bundle.

    The readings' `first_year` and `last_year` columns bound the tariff years that apply. Locations
    and devices are pre-joined per hub, so the readings need only one join to get both.
    """
    locations = data.locations.filter(is_valid_timezone("tz")).select(
        col("hash").alias("loc_id"), "state", "tz"
    )
    hubs = lookup_join(
        locations, collect_billed_devices(data.mappings), ["loc_id", "state"]
    )
    tariffs = bundle_tariffs(data.rates)
    local_readings = join_homes(get_valid_readings(data.readings), hubs).withColumn(
        "hour", local_tariff_key()["hour"]
    )
    return lookup_join(local_readings, tariffs, ["state", "hour"]).filter(
        "year BETWEEN first_year AND last_year"
    )


def build_cost_rows(matched: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode matched readings into one cost row per device and tariff, passing through `extra_cols`."""
    per_reading = matched.withColumns(
        {
            "epoch": col("ts"),
            "ts": concat(format_timestamp(col("local")), lit(".000")),
            "_values": array(*SENSORS),
        }
    )
    return (
        per_reading.select(
            "*", inline(after_computing(col("devices"), "ts", "_values"))
        )
        .withColumn("kwh", get("_values", "slot"))
        .select("*", inline("tariffs"))
        .withColumns(
            {
                "cents_per_kwh": col("rate"),
                "cost": compute_cost(col("kwh"), col("rate")),
            }
        )
        .select(*COSTS.names, *extra_cols)
    )


def match_range(data: MeterData, date_from: date, date_to: date) -> DataFrame:
    """Apply `match_readings` to a range of date partitions, using the tariffs of the years it spans."""
    years = {"first_year": lit(date_from.year), "last_year": lit(date_to.year)}
    return match_readings(
        replace(
            data,
            readings=data.filed_between(date_from, date_to).readings.withColumns(years),
        )
    )


def price_range(data: MeterData, date_from: date, date_to: date) -> DataFrame:
    """Return the cost rows for the date partitions from `date_from` to `date_to` inclusive.

    `ts` is local time. Null values are kept, with a null cost. Readings without a location, time zone,
    mapping or tariff are dropped; `audit_unpriced_readings` counts those.
    """
    return build_cost_rows(match_range(data, date_from, date_to))


def build_costs_by_hub(matched: DataFrame) -> DataFrame:
    """Return the output of `build_cost_rows`, clustered by hub and sorted by epoch time for writing.

    The shuffle runs before readings are exploded by device and tariff, and it splits skewed hubs.
    The main sort also runs before the explode, so the final sort only reorders rows of duplicate readings.
    """
    costs = build_cost_rows(
        matched.hint("rebalance", "loc_id").sortWithinPartitions("loc_id", "ts"),
        "epoch",
    )
    return costs.sortWithinPartitions("loc_id", "epoch", "device").drop("epoch")


def price_range_by_hub(data: MeterData, date_from: date, date_to: date) -> DataFrame:
    """Return the rows of `price_range`, clustered and sorted by `build_costs_by_hub`."""
    return build_costs_by_hub(match_range(data, date_from, date_to))


def fan_out_context(spark: SparkSession) -> AbstractContextManager:
    """Return a context for writing `build_costs_by_hub` output, where a task sorts many times the bytes it reads."""
    return session_settings(spark, _FAN_OUT_CONF)


def format_run_name(date_from: date, date_to: date, loc_id: str | None) -> str:
    """Build a path-safe name from a run's arguments."""
    return f"{date_from}_{date_to}_{'all' if loc_id is None else hashlib.sha256(loc_id.encode()).hexdigest()}"


def stage_costs(
    data: MeterData,
    lake: Lake,
    date_from: date,
    date_to: date,
    loc_id: str | None = None,
    idempotency_key: str | None = None,
) -> ParquetTable:
    """Price a date range for one hub or all hubs, and append the rows to the lake's staging table.

    Skipped sensors are logged and appended to the `skipped_sensors` table. An error leaves both
    tables unchanged, and a killed run is completed by the next run with the same arguments.
    Repeating a completed run appends duplicate rows, unless both runs use the same `idempotency_key`.
    """
    data, staging, run_name = (
        data.for_hub(loc_id),
        lake.table(STAGED_COSTS),
        format_run_name(date_from, date_to, loc_id),
    )
    marker_dir = staging.folder / "_runs" / run_name
    run_number = len(marker_dir.entries())
    run_key = idempotency_key or f"{run_name}-{run_number}"

    def report_skipped() -> None:
        date_cols = {"date_from": lit(date_from), "date_to": lit(date_to)}
        skipped = materialize(
            find_skipped_sensors(data.mappings).withColumns(date_cols)
        )
        if appends.enter_context(
            lake.table(SKIPPED_SENSORS).appending(skipped, run_key)
        ) and (count := skipped.count()):
            log.warning(
                "%d sensors are mapped more than once and are not priced; see %s",
                count,
                SKIPPED_SENSORS.name,
            )

    def append_costs() -> None:
        costs = price_range_by_hub(data, date_from, date_to)
        appends.enter_context(
            staging.appending(costs, run_key, rebalance=False, in_order=True)
        )

    with ExitStack() as appends, fan_out_context(lake.spark):
        run_concurrently(lake.spark, [append_costs, report_skipped])
        if idempotency_key is None:
            (marker_dir / str(run_number)).write_text("")
    return staging


def compute_default_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost rows of all hubs for the default date range, without writing them."""
    return price_range(MeterData.load(spark, data_dir), DEFAULT_FROM, DEFAULT_TO)


def price_usage(
    spark: SparkSession,
    data_dir: str,
    date_from: date = DEFAULT_FROM,
    date_to: date = DEFAULT_TO,
    loc_id: str | None = None,
    lake: Lake | None = None,
) -> DataFrame:
    """Price a date range, append it to the lake's staging table, and return that table."""
    return stage_costs(
        MeterData.load(spark, data_dir),
        lake or Lake.scratch(spark),
        date_from,
        date_to,
        loc_id,
    ).read()


def list_billed_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the devices, rooms and states a run would bill each sensor under, one row per time it is billed."""
    entries = collect_billed_devices(Inputs(spark, data_dir).mappings).select(
        "loc_id", "state", inline("devices")
    )
    return entries.select(
        "loc_id",
        slot_to_sensor_id(col("slot")).alias("sensor_id"),
        "device",
        "location",
        "state",
    )


def list_skipped_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sensors that a run would skip, with their mapping counts."""
    return find_skipped_sensors(Inputs(spark, data_dir).mappings)


def list_matched_tariffs(
    spark: SparkSession,
    data_dir: str,
    date_from: date = DEFAULT_FROM,
    date_to: date = DEFAULT_TO,
) -> DataFrame:
    """List the tariffs that a run would apply, with the number of sensor values each would price."""
    matched = match_range(MeterData.load(spark, data_dir), date_from, date_to).select(
        "*", inline("tariffs")
    )
    tariff_cols = ["state", "year", "hour", "type", col("rate").alias("cents_per_kwh")]
    return matched.groupBy(*tariff_cols).agg(F.sum(size("devices")).alias("cost_rows"))
