"""Household energy demand: load profiles, daily peaks and peer comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit, max_by, struct, try_divide

from wattledger.functions.clock import day_of, hour_of_day, hour_start, is_weekend
from wattledger.operators.keyed import lookup_join
from wattledger.operators.ordered import (
    magnitude_bucket,
    compute_exact_quantiles,
    with_running_totals,
)
from wattledger.plans.curated import (
    join_homes,
    compute_daily_energy,
    get_current_homes,
    get_latest_readings,
    compute_reading_energy,
    get_homes_with_timezone,
)
from wattledger.session import materialize
from wattledger.sources.inputs import Inputs

# Daily averages within this tolerance are ties: they differ only due to floating-point summation order.
_KWH_TOLERANCE = 1e-9


def compute_local_hourly_energy(
    readings_df: DataFrame, locations_df: DataFrame
) -> DataFrame:
    """Return `(loc_id, state, local_day, hour, kwh)`. The repeated hour at the end of DST is merged into one row."""
    start = col("start")
    return (
        join_homes(
            compute_reading_energy(get_latest_readings(readings_df)),
            get_homes_with_timezone(locations_df),
        )
        .groupBy("loc_id", "state", hour_start(col("local")).alias("start"))
        .agg(F.sum("kwh").alias("kwh"))
        .select(
            "loc_id",
            "state",
            day_of(start).alias("local_day"),
            hour_of_day(start).alias("hour"),
            "kwh",
        )
    )


def compute_load_profile(hub_hourly_df: DataFrame) -> DataFrame:
    """Compute the mean and the exact median and 90th percentile of hub usage by state, weekend flag and hour."""
    group_cols = ["state", "weekend", "hour"]
    hourly_df = materialize(
        hub_hourly_df.select(
            "state", is_weekend(col("local_day")).alias("weekend"), "hour", "kwh"
        )
    )
    means_df = hourly_df.groupBy(*group_cols).agg(
        count("*").alias("hub_hours"), avg("kwh").alias("mean_kwh")
    )
    return means_df.join(
        compute_exact_quantiles(
            hourly_df, group_cols, "kwh", {"median_kwh": 0.5, "p90_kwh": 0.9}
        ).drop("n"),
        group_cols,
    )


def compute_peak_demand(hub_hourly_df: DataFrame) -> DataFrame:
    """Compute the peak hour and load factor per state and local day, breaking ties by earliest hour."""
    hourly_df = hub_hourly_df.groupBy("state", "local_day", "hour").agg(
        F.sum("kwh").alias("kwh"), count("*").alias("hubs")
    )
    peak = max_by(
        struct(
            col("hour").alias("peak_hour"),
            col("kwh").alias("peak_kwh"),
            col("hubs").alias("peak_hubs"),
        ),
        struct(F.round("kwh", 6), -col("hour")),
    )
    daily_df = hourly_df.groupBy("state", "local_day").agg(
        peak.alias("peak"), F.sum("kwh").alias("day_kwh")
    )
    load_factor = try_divide("day_kwh", 24 * col("peak.peak_kwh")).alias("load_factor")
    return daily_df.select("state", "local_day", "peak.*", "day_kwh", load_factor)


def rank_among_peers(readings_df: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Rank hubs within each postcode by descending mean daily energy, and add the postcode median."""
    peer_keys = ["state", "postcode"]
    means_df = (
        compute_daily_energy(readings_df)
        .groupBy("loc_id")
        .agg(avg("kwh").alias("daily_kwh"))
    )
    addresses_df = (
        get_current_homes(locations_df, "postcode")
        .filter(col("postcode").isNotNull())
        .drop("tz")
    )
    hubs_df = materialize(means_df.join(addresses_df, "loc_id"))

    # Emit two rows per postcode and distinct value: one with its hub count, and a zero-count probe at value + tolerance.
    # In descending order, the running total at the probe counts the peers that exceed the value by more than the tolerance.
    kwh = col("daily_kwh")
    value_counts_df = hubs_df.groupBy(*peer_keys, kwh).agg(count("*").alias("peers"))
    probes_df = value_counts_df.withColumns(
        {"peers": lit(0), "level": kwh + _KWH_TOLERANCE}
    )
    running_counts_df = with_running_totals(
        value_counts_df.withColumn("level", kwh).union(probes_df),
        keys=peer_keys,
        chunk=-magnitude_bucket(col("level")),
        order=[desc("level"), "peers"],
        amounts={"above": col("peers")},
    )
    medians_df = compute_exact_quantiles(
        hubs_df, peer_keys, "daily_kwh", {"peer_median": 0.5}
    ).withColumnRenamed("n", "peer_count")
    return lookup_join(
        hubs_df,
        lookup_join(running_counts_df.filter("peers = 0"), medians_df, peer_keys),
        [*peer_keys, "daily_kwh"],
    ).select(
        "loc_id",
        *peer_keys,
        "daily_kwh",
        "peer_count",
        "peer_median",
        (col("above") + 1).alias("usage_rank"),
    )


def hourly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a typical home's load profile by state, local hour and day type (weekday or weekend)."""
    inputs = Inputs(spark, data_dir)
    return compute_load_profile(
        compute_local_hourly_energy(inputs.readings, inputs.locations)
    )


def daily_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each state's peak hour and load factor for every local day."""
    inputs = Inputs(spark, data_dir)
    return compute_peak_demand(
        compute_local_hourly_energy(inputs.readings, inputs.locations)
    )


def peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each hub's daily energy use against the hubs in its postcode."""
    inputs = Inputs(spark, data_dir)
    return rank_among_peers(inputs.readings, inputs.locations)
