"""Price each valid value exactly once for billing, using the tariff for its local month and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, pmod, when

from wattledger.functions.clock import (
    DAY,
    format_timestamp,
    day_of,
    is_valid_timestamp,
    is_valid_timezone,
    to_local_seconds,
    period_index,
)
from wattledger.functions.money import compute_cost
from wattledger.operators.keyed import fits_broadcast, lookup_join
from wattledger.operators.timeseries import explode_sensors
from wattledger.plans import curated
from wattledger.schemas import DATE, DOUBLE, LONG, TEXT, TableSpec, columns
from wattledger.sources.inputs import Inputs, MeterData

PRICED_VALUES = TableSpec(
    "priced_values",
    columns(
        loc_id=TEXT,
        epoch=LONG,
        sensor_id=TEXT,
        local_ts=TEXT,
        device=TEXT,
        location=TEXT,
        type=TEXT,
        kwh=DOUBLE,
        cents_per_kwh=DOUBLE,
        cost=DOUBLE,
        state=TEXT,
        local_day=DATE,
    ),
    ("local_day",),
    comment="Sensor values, each priced at the tariff of its local month and hour",
)

# Each day's hubs are hashed into buckets of about this many readings. One task prices and writes each bucket.
READINGS_PER_BUCKET = 250_000


def _join_homes_and_sensors(locations: DataFrame, mappings: DataFrame) -> DataFrame:
    sensors = curated.collect_hub_sensors(mappings, "device", "location")
    return curated.get_homes_with_timezone(locations).join(sensors, "loc_id", "left")


def build_hub_profiles(locations: DataFrame, mappings: DataFrame) -> DataFrame:
    """Return one row per hub whose home has a time zone, with the devices and rooms of its sensors."""
    hub_profiles = _join_homes_and_sensors(locations, mappings)
    return broadcast(hub_profiles) if fits_broadcast(hub_profiles) else hub_profiles


def match_tariffs(
    flat_readings: DataFrame, hub_profiles: DataFrame, tariffs: DataFrame
) -> DataFrame:
    """Join flat readings to their `build_hub_profiles` row and the `get_latest_tariffs` row for their `local` time."""
    return _with_tariffs(curated.join_homes(flat_readings, hub_profiles), tariffs)


def _with_tariffs(localized_readings: DataFrame, tariffs: DataFrame) -> DataFrame:
    keyed_readings = localized_readings.withColumns(curated.local_tariff_key())
    return lookup_join(keyed_readings, tariffs, curated.TARIFF_KEY).withColumn(
        "local_day", day_of(col("local"))
    )


def _join_profiles_by_day(data: MeterData) -> DataFrame:
    """Join the latest readings to hub profiles and add `local` time, reusing the shuffle that partitions by day.

    That shuffle also co-locates duplicate readings for deduplication. Each profile is shuffled once per
    day on which its hub reported, rather than with every reading.
    """
    day = period_index(col("ts"), DAY).alias("_day")
    hub_day_counts = (
        curated.get_valid_readings(data.readings).groupBy("loc_id", day).count()
    )
    # Safe to broadcast: at most one row per day in the valid year range.
    bucket_counts = broadcast(
        hub_day_counts.groupBy("_day").agg(
            ceil(F.sum("count") / READINGS_PER_BUCKET).alias("_lots")
        )
    )

    def repartition_by_bucket(df: DataFrame) -> DataFrame:
        bucket = pmod(F.hash("loc_id"), "_lots")
        return (
            df.join(bucket_counts, "_day")
            .withColumn("_lot", bucket)
            .drop("_lots")
            .repartition("_day", "_lot")
        )

    hub_profiles = repartition_by_bucket(
        hub_day_counts.drop("count").join(
            _join_homes_and_sensors(data.locations, data.mappings), "loc_id"
        )
    )
    readings = curated.get_latest_readings(
        repartition_by_bucket(data.readings.select("*", day)), "_day", "_lot"
    )
    enriched_readings = readings.join(
        hub_profiles.hint("merge"), ["_day", "_lot", "loc_id"]
    ).drop("_day", "_lot")
    return enriched_readings.withColumn("local", to_local_seconds(col("ts"), col("tz")))


def price_values(matched_readings: DataFrame) -> DataFrame:
    """Return one priced row per valid sensor value in the matched readings. Unmapped sensors have a null device."""
    values = explode_sensors(
        matched_readings.withColumn("local_ts", format_timestamp(col("local")))
    ).filter(col("kwh").isNotNull())
    return values.withColumns(
        {
            "epoch": col("ts"),
            "device": curated.get_sensor_detail("device"),
            "location": curated.get_sensor_detail("location"),
            "cents_per_kwh": col("rate"),
            "cost": compute_cost(col("kwh"), col("rate")),
        }
    ).select(*PRICED_VALUES.schema.names)


def price_by_month(data: MeterData, by_day: bool = False) -> DataFrame:
    """Price each valid value in the latest readings once, using the latest locations, mappings and tariffs.

    With `by_day`, each task holds only a few days of rows, provided they are written under `tune_for_bulk_writes`.
    """
    tariffs = curated.get_latest_tariffs(data.rates)
    if by_day:
        return price_values(_with_tariffs(_join_profiles_by_day(data), tariffs))
    hub_profiles = build_hub_profiles(data.locations, data.mappings)
    return price_values(
        match_tariffs(curated.get_latest_readings(data.readings), hub_profiles, tariffs)
    )


def add_local_time(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Join each reading to all of its hub's locations, adding state, time zone and local time.

    No readings are dropped: without a location, a valid time zone or a valid timestamp, the new columns are null.
    """
    hub_locations = locations.select(
        col("hash").alias("loc_id"),
        "state",
        "tz",
        when(is_valid_timezone("tz"), col("tz")).alias("_zone"),
    )
    ts, local_seconds = col("ts"), col("_local")
    return (
        lookup_join(readings, hub_locations, ["loc_id"], "left")
        .withColumn(
            "_local", when(is_valid_timestamp(ts), to_local_seconds(ts, col("_zone")))
        )
        .withColumns(
            {
                "local_ts": format_timestamp(local_seconds),
                "offset_seconds": (local_seconds - ts).cast("int"),
            }
        )
        .drop("_zone", "_local")
    )


def compute_priced_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `price_by_month` on the data in `data_dir`."""
    return price_by_month(MeterData.load(spark, data_dir))


def price_usage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price all history exactly once."""
    return compute_priced_history(spark, data_dir).drop("local_day")


def localize_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each reading's timestamp to its hub's local time."""
    inputs = Inputs(spark, data_dir)
    return add_local_time(
        inputs.readings.select("loc_id", "ts", "dt"), inputs.locations
    )
