"""Canonical, deduplicated views of each input, shared across jobs.

Inputs contain duplicates and corrections. For each key, the row with the greatest ordering tuple is
kept, comparing arrival time first, so results are deterministic regardless of row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    get,
    lit,
    month,
    substring,
    year,
)

from wattledger.functions.clock import (
    day_of,
    hour_of_day,
    hour_start,
    is_valid_timestamp,
    is_valid_timezone,
    to_local_seconds,
)
from wattledger.functions.geo import is_valid_position
from wattledger.functions.sensors import (
    sum_valid_kwh,
    valid_sensor_values,
    has_valid_value,
)
from wattledger.operators.keyed import latest, lookup_join
from wattledger.operators.timeseries import explode_sensors
from wattledger.schemas import SENSORS

# The timestamp comes first because the aggregation sorts by this key, and numbers sort faster than strings.
READING_KEY = ("ts", "loc_id")
TARIFF_KEY = ("state", "year", "month", "hour")


def flatten_readings(readings_df: DataFrame) -> DataFrame:
    """Flatten the `data` struct into top-level columns."""
    return readings_df.select("*", "data.*").drop("data")


def get_valid_readings(readings_df: DataFrame) -> DataFrame:
    """Return flattened readings with a non-null hub ID and a valid timestamp, including duplicates."""
    return flatten_readings(readings_df).filter(
        col("loc_id").isNotNull() & is_valid_timestamp(col("ts"))
    )


def drop_future_readings(readings_df: DataFrame) -> DataFrame:
    """Drop readings timestamped after their arrival time."""
    return readings_df.filter(col("ts") <= col("landed_at"))


def get_latest_readings(readings_df: DataFrame, *partition_cols: str) -> DataFrame:
    """Flatten and deduplicate valid readings, keeping the latest arrival per hub and timestamp.

    If the input is already partitioned by `partition_cols` derived from hub and timestamp, those columns
    are retained and no further shuffle is needed. The output is then ordered by them, hub and timestamp.
    """
    key_cols = (*partition_cols, "loc_id", "ts") if partition_cols else READING_KEY
    return latest(
        get_valid_readings(readings_df), key_cols, ["landed_at", *SENSORS]
    ).drop("landed_at")


def compute_reading_energy(flattened_df: DataFrame) -> DataFrame:
    """Return `(loc_id, ts, kwh)` for each flattened reading with a valid sensor value."""
    return flattened_df.filter(has_valid_value()).select(
        "loc_id", "ts", sum_valid_kwh().alias("kwh")
    )


def compute_daily_energy(readings_df: DataFrame) -> DataFrame:
    """Aggregate the latest readings to `(loc_id, utc_day, kwh)` for days with a valid value."""
    energy_df = compute_reading_energy(get_latest_readings(readings_df))
    return energy_df.groupBy("loc_id", day_of(col("ts")).alias("utc_day")).agg(
        F.sum("kwh").alias("kwh")
    )


def compute_hourly_energy(readings_df: DataFrame) -> DataFrame:
    """Aggregate the latest readings to `(loc_id, hour_start, kwh)` for UTC hours with a valid value."""
    energy_df = compute_reading_energy(get_latest_readings(readings_df))
    return energy_df.groupBy("loc_id", hour_start(col("ts")).alias("hour_start")).agg(
        F.sum("kwh").alias("kwh")
    )


def compute_daily_sensor_energy(
    readings_df: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Aggregate valid values from the latest readings to `(loc_id, utc_day, kwh, sensor_id)`.

    The ten sensors are summed in wide format, and only the sums are exploded into rows. `extra_aggs` are
    additional aggregates over each hub's readings for the day.
    """
    sensor_values = valid_sensor_values()
    sensor_sums = array(
        *(F.sum(sensor_values[slot]) for slot in range(len(SENSORS)))
    ).alias("sums")
    daily_df = (
        get_latest_readings(readings_df)
        .groupBy("loc_id", day_of(col("ts")).alias("utc_day"))
        .agg(sensor_sums, *extra_aggs)
    )
    return (
        explode_sensors(daily_df, col("sums"))
        .filter(col("kwh").isNotNull())
        .drop("sums", "slot")
    )


def get_current_homes(locations_df: DataFrame, *detail_cols: str) -> DataFrame:
    """Return each hub's current home: `loc_id`, `state`, `tz` and `detail_cols`, which also break ties."""
    hubs_df = locations_df.withColumnRenamed("hash", "loc_id").filter(
        col("loc_id").isNotNull()
    )
    return latest(hubs_df, ["loc_id"], ["landed_at", "state", "tz", *detail_cols]).drop(
        "landed_at"
    )


def get_homes_with_timezone(locations_df: DataFrame) -> DataFrame:
    """Return current homes with a valid time zone."""
    return get_current_homes(locations_df).filter(is_valid_timezone("tz"))


def get_homes_with_coordinates(locations_df: DataFrame) -> DataFrame:
    """Return `(loc_id, lon, lat)` for current homes with a non-empty ID and valid coordinates."""
    is_valid = (col("loc_id") != "") & is_valid_position(col("lon"), col("lat"))
    return (
        get_current_homes(locations_df, "postcode", "lon", "lat")
        .filter(is_valid)
        .select("loc_id", "lon", "lat")
    )


def join_homes(readings_df: DataFrame, homes_df: DataFrame) -> DataFrame:
    """Join readings to homes that have a time zone, adding the home columns and the wall-clock time `local`."""
    return lookup_join(readings_df, homes_df, ["loc_id"]).withColumn(
        "local", to_local_seconds(col("ts"), col("tz"))
    )


def local_tariff_key() -> dict[str, Column]:
    """Derive the `year`, `month` and `hour` join keys from the `local` column.

    The keys are non-nullable, or Spark would infer a null filter for each and repeat the time zone conversion.
    """
    day = day_of(col("local"))
    parts = {"year": year(day), "month": month(day), "hour": hour_of_day(col("local"))}
    return {name: coalesce(part, lit(-1)) for name, part in parts.items()}


def get_current_mappings(mappings_df: DataFrame) -> DataFrame:
    """Return the latest mapping per sensor: `(loc_id, sensor_id, since, device, location, watts)`."""
    valid_df = mappings_df.filter(col("loc_id").isNotNull() & col("id").isin(*SENSORS))
    latest_df = latest(
        valid_df,
        ["loc_id", "id"],
        ["last_modified", "description", "location", "watts"],
    )
    return latest_df.withColumnsRenamed(
        {"id": "sensor_id", "last_modified": "since", "description": "device"}
    )


def with_device(df: DataFrame, mappings_df: DataFrame) -> DataFrame:
    """Add each sensor's current `device` (null if unmapped) after the `loc_id` and `sensor_id` columns."""
    join_keys = ["loc_id", "sensor_id"]
    devices_df = get_current_mappings(mappings_df).select(*join_keys, "device")
    other_cols = (name for name in df.columns if name not in join_keys)
    return lookup_join(df, devices_df, join_keys, "left").select(
        *join_keys, "device", *other_cols
    )


def collect_hub_sensors(mappings_df: DataFrame, *detail_cols: str) -> DataFrame:
    """Pivot current mappings to one row per hub, with a ten-slot array for each of `detail_cols`.

    Joining this to unexploded readings shuffles a tenth of the rows that a join per sensor value would.
    """

    def collect_by_slot(col_name: str) -> Column:
        slot_exprs = (
            f"max(CASE sensor_id WHEN '{sensor}' THEN `{col_name}` END)"
            for sensor in SENSORS
        )
        return expr(f"array({', '.join(slot_exprs)})").alias(f"{col_name}_by_slot")

    return (
        get_current_mappings(mappings_df)
        .groupBy("loc_id")
        .agg(*map(collect_by_slot, detail_cols))
    )


def get_sensor_detail(col_name: str, slot: Column | str = "slot") -> Column:
    """Return the value at `slot` in a `collect_hub_sensors` array, or null if the sensor is unmapped."""
    return get(f"{col_name}_by_slot", slot)


def parse_hourly_rates(rates_df: DataFrame) -> DataFrame:
    """Parse `hour` from `to_time`, dropping tariff rows where it does not start with a two-digit hour (00-23)."""
    hour_prefix = substring("to_time", 1, 2)
    return rates_df.filter(hour_prefix.rlike(r"\A([01][0-9]|2[0-3])\z")).withColumn(
        "hour", hour_prefix.try_cast("int")
    )


def get_finite_rates(rates_df: DataFrame) -> DataFrame:
    """Return the hourly tariff rows with a finite rate."""
    return parse_hourly_rates(rates_df).filter(F.abs("rate") < float("inf"))


def get_latest_tariffs(rates_df: DataFrame) -> DataFrame:
    """Return the latest `rate` and `type` for each state, year, month and hour."""
    return latest(
        get_finite_rates(rates_df), TARIFF_KEY, ["landed_at", "rate", "type"]
    ).drop("landed_at")
