"""Approximate fleet statistics from mergeable sketches and samples, for when an exact answer is not worth a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    date_add,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    sequence,
    shiftright,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from wattledger.functions.sensors import sum_valid_kwh
from wattledger.operators.keyed import lookup_join
from wattledger.operators.ordered import with_running_totals
from wattledger.operators.timeseries import explode_sensors
from wattledger.plans.curated import (
    flatten_readings,
    get_current_homes,
    collect_hub_sensors,
    get_sensor_detail,
)
from wattledger.sources.inputs import Inputs

# Exact up to 2^14 hubs, with a standard error of 0.8% beyond that.
_THETA_LOG_ENTRIES = 14
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_HEAVY_HUB_SHARDS = 64
_SAMPLE_CHUNK_BITS = 10


def estimate_active_hubs(readings: DataFrame) -> DataFrame:
    """Estimate the distinct hub count for each date partition and its trailing seven-day window.

    Weekly counts come from the union of daily theta sketches, so the readings are scanned once and
    only sketches are shuffled. IDs are hashed first because sketches ignore empty strings.
    """
    daily_sketches = (
        readings.filter(col("loc_id").isNotNull())
        .groupBy("dt")
        .agg(theta_sketch_agg(xxhash64("loc_id"), _THETA_LOG_ENTRIES).alias("hubs"))
    )
    day_offset = col("days_later")
    daily_estimate = F.max(when(day_offset == 0, theta_sketch_estimate("hubs")))
    return (
        daily_sketches.withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("dt", day_offset).alias("dt"))
        .agg(
            daily_estimate.alias("day_hubs"),
            theta_sketch_estimate(theta_union_agg("hubs", _THETA_LOG_ENTRIES)).alias(
                "week_hubs"
            ),
        )
        .filter(col("day_hubs").isNotNull())
    )


def estimate_energy_quantiles(
    readings: DataFrame, mappings: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of energy per reading by device type. Each estimate is an observed value."""
    sensor_readings = explode_sensors(
        lookup_join(
            flatten_readings(readings),
            collect_hub_sensors(mappings, "device"),
            ["loc_id"],
        )
    )
    estimates = percentile_approx(
        "kwh", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        sensor_readings.select(get_sensor_detail("device").alias("device"), "kwh")
        .dropna(subset=["device"])
        .filter(col("kwh").isNotNull())
        .groupBy("device")
        .agg(count("*").alias("value_count"), estimates.alias("estimates"))
        .select(
            "*",
            explode(map_from_arrays(lit(list(percentiles)), "estimates")).alias(
                "percent", "kwh"
            ),
        )
        .select("device", "percent", "value_count", "kwh")
    )


def find_heavy_hitter_hubs(readings: DataFrame, one_in: int = 1_000) -> DataFrame:
    """Return the hubs that send at least 1 / `one_in` of all readings, with estimated counts.

    IDs are hashed into shards, each with a frequent-items sketch whose error is at most
    3.5 * shard rows / sketch size. At the size used here that is under 25% of the threshold, so a
    cutoff at 75% includes every hub above the threshold and none below half of it.
    """
    max_items_tracked = 12 * one_in
    top_k_by_shard = (
        readings.filter(col("loc_id").isNotNull())
        .groupBy(pmod(F.hash("loc_id"), lit(_HEAVY_HUB_SHARDS)))
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k(loc_id, {2 * one_in}, {max_items_tracked})").alias(
                "top"
            ),
        )
    )
    return (
        top_k_by_shard.select(
            "top", F.sum("rows").over(Window.partitionBy()).alias("total_rows")
        )
        .select(inline("top").alias("loc_id", "estimated_rows"), "total_rows")
        .filter(4 * one_in * col("estimated_rows") >= 3 * col("total_rows"))
    )


def sample_hubs_by_state(
    readings: DataFrame, locations: DataFrame, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Return a weighted, stratified sample of 1 / `one_in` of each state's reporting hubs, rounded up.

    Hubs are selected in order of a seeded hash of their IDs, so the sample is uniform, reproducible
    and mostly stable as the fleet grows.
    """
    energy_by_hub = (
        flatten_readings(readings)
        .groupBy("loc_id")
        .agg(F.sum(sum_valid_kwh()).alias("kwh"))
    )
    hubs = (
        get_current_homes(locations)
        .drop("tz")
        .join(energy_by_hub, "loc_id")
        .withColumn("lot", xxhash64(lit(seed), "loc_id"))
    )
    hash_bucket = shiftright("lot", 64 - _SAMPLE_CHUNK_BITS)
    ranked_hubs = with_running_totals(
        hubs, ["state"], hash_bucket, ["lot", "loc_id"], {"turn": lit(1)}
    )
    state_counts = hubs.groupBy("state").agg(count("*").alias("population"))
    sample_size = ceil(col("population") / one_in)
    return (
        lookup_join(ranked_hubs, state_counts, ["state"])
        .filter(col("turn") <= sample_size)
        .select(
            "loc_id",
            "state",
            "population",
            (col("population") / sample_size).alias("weight"),
            "kwh",
        )
    )


def approx_active_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of hubs reporting each day and over the trailing week."""
    return estimate_active_hubs(Inputs(spark, data_dir).readings)


def approx_energy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of energy per reading for each appliance type."""
    inputs = Inputs(spark, data_dir)
    return estimate_energy_quantiles(inputs.readings, inputs.mappings)


def approx_heavy_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hubs that send a disproportionate share of all readings."""
    return find_heavy_hitter_hubs(Inputs(spark, data_dir).readings)


def sample_hub_panel(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible 10% sample of each state's reporting hubs to estimate fleet energy usage."""
    inputs = Inputs(spark, data_dir)
    return sample_hubs_by_state(inputs.readings, inputs.locations, seed=seed)
