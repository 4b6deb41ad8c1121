"""Data quality checks for values that the pricing run drops or bills more than once."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    getbit,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
    year,
)

from wattledger.functions.clock import (
    hour_of_day,
    is_valid_timestamp,
    is_valid_timezone,
    to_local_seconds,
)
from wattledger.functions.money import CENTS_TYPE, coalesce_zero, sum_cents
from wattledger.functions.sensors import sensor_id_to_slot
from wattledger.operators.keyed import lookup_join
from wattledger.operators.timeseries import explode_sensors
from wattledger.plans.curated import flatten_readings, parse_hourly_rates
from wattledger.plans.pricing.monthly import price_by_month
from wattledger.plans.pricing.staging import (
    DEFAULT_FROM,
    DEFAULT_TO,
    collect_billed_devices,
    summarize_sensor_mappings,
    price_range,
)
from wattledger.sources.inputs import MeterData


def _bitset_agg(position: Column) -> Column:
    """Aggregate small integers, such as sensor slots or hours, into an integer bitset."""
    return bit_or(call_function("shiftleft", lit(1), position))


def _has_bit(bitset: Column | str, position: Column | str) -> Column:
    return coalesce(getbit(bitset, position) == 1, lit(False))


def _check_hub_priceability(data: MeterData) -> DataFrame:
    """Return the sensors that meet each pricing prerequisite, as bitsets of slots, per hub with a location.

    `priceable` has one entry per state and time zone where the hub has devices and tariffs exist.
    Each entry holds those sensors and, per year, the hours that have a tariff.
    """
    locations = data.locations.withColumnRenamed("hash", "loc_id")
    known_hubs = locations.groupBy("loc_id").agg(
        count_if(is_valid_timezone("tz")).alias("zoned")
    )
    slot = sensor_id_to_slot(col("sensor_id"))
    mapped = summarize_sensor_mappings(data.mappings).groupBy("loc_id")
    mapped = mapped.agg(
        _bitset_agg(slot).alias("mapped"),
        _bitset_agg(when(col("mappings") > 1, slot)).alias("twice"),
    )

    devices = collect_billed_devices(data.mappings).select(
        "loc_id", "state", explode("devices.slot").alias("slot")
    )
    devices = devices.groupBy("loc_id", "state").agg(
        _bitset_agg(col("slot")).alias("sensors")
    )
    hub_zones = (
        locations.filter(is_valid_timezone("tz"))
        .select("loc_id", "state", "tz")
        .distinct()
    )
    hours = (
        parse_hourly_rates(data.rates)
        .filter(col("year").isNotNull())
        .groupBy("state", "year")
    )
    hours = hours.agg(_bitset_agg(col("hour")).alias("hours")).groupBy("state")
    hours = hours.agg(
        map_from_entries(collect_list(struct("year", "hours"))).alias("hours")
    )
    coverage = lookup_join(
        lookup_join(hub_zones, devices, ["loc_id", "state"]), hours, ["state"], "left"
    ).groupBy("loc_id")
    coverage = coverage.agg(
        bit_or("sensors").alias("equipped"),
        collect_list(
            when(col("hours").isNotNull(), struct("tz", "sensors", "hours"))
        ).alias("priceable"),
    )
    return known_hubs.join(mapped, "loc_id", "left").join(coverage, "loc_id", "left")


def audit_unpriced_values(data: MeterData) -> DataFrame:
    """Return the count and energy of sensor values that a run prices or drops, per date partition and reason.

    Hub-level checks are precomputed, so the readings are joined once and never fan out
    on duplicate locations or tariffs.
    """
    ts = col("ts")

    def add_priced_sensors(acc: Column, entry: Column) -> Column:
        hour = hour_of_day(to_local_seconds(ts, entry["tz"]))
        has_tariff = _has_bit(try_element_at(entry["hours"], year("dt")), hour)
        return acc.bitwiseOR(when(has_tariff, entry["sensors"]).otherwise(0))

    readings = lookup_join(
        flatten_readings(data.readings),
        _check_hub_priceability(data),
        ["loc_id"],
        "left",
    )
    readings = readings.withColumn(
        "priced",
        when(
            is_valid_timestamp(ts), aggregate("priceable", lit(0), add_priced_sensors)
        ),
    )
    reason = (
        when(ts.isNull() | ~is_valid_timestamp(ts), "bad_time")
        .when(col("zoned").isNull(), "no_location")
        .when(col("zoned") == 0, "bad_zone")
        .when(~_has_bit("mapped", "slot"), "no_mapping")
        .when(_has_bit("twice", "slot"), "mapped_twice")
        .when(~_has_bit("equipped", "slot"), "no_device")
        .when(~_has_bit("priced", "slot"), "no_tariff")
        .otherwise("priced")
    )
    return (
        explode_sensors(readings)
        .groupBy("dt", reason.alias("reason"))
        .agg(
            count("*").alias("value_count"),
            coalesce(F.sum("kwh"), lit(0.0)).alias("kwh"),
        )
    )


def compare_billed_with_due(
    data: MeterData, date_from: date, date_to: date
) -> DataFrame:
    """Compare, per hub, a run's bill for a range of date partitions with the result of pricing each value once."""

    def aggregate_by_hub(costs: DataFrame, prefix: str) -> DataFrame:
        row_count = count("*")
        total_cents = sum_cents(col("cost"))
        return costs.groupBy("loc_id").agg(
            row_count.alias(f"{prefix}_rows"), total_cents.alias(f"{prefix}_cents")
        )

    billed = aggregate_by_hub(price_range(data, date_from, date_to), "billed")
    due = aggregate_by_hub(
        price_by_month(data.filed_between(date_from, date_to)), "due"
    )
    billed_cents = coalesce_zero(col("billed_cents"))
    due_cents = coalesce_zero(col("due_cents"))
    return billed.join(due, "loc_id", "full").select(
        "loc_id",
        coalesce("billed_rows", lit(0)).alias("billed_rows"),
        coalesce("due_rows", lit(0)).alias("due_rows"),
        billed_cents.alias("billed_cents"),
        due_cents.alias("due_cents"),
        (billed_cents - due_cents).cast(CENTS_TYPE).alias("excess_cents"),
    )


def audit_unpriced_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per day, which sensor values a pricing run silently drops and why."""
    return audit_unpriced_values(MeterData.load(spark, data_dir))


def audit_repeated_billing(
    spark: SparkSession,
    data_dir: str,
    date_from: date = DEFAULT_FROM,
    date_to: date = DEFAULT_TO,
) -> DataFrame:
    """Measure the billing discrepancy per hub caused by duplicate inputs and multiple tariff months."""
    return compare_billed_with_due(MeterData.load(spark, data_dir), date_from, date_to)
