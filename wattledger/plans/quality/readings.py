"""Data quality checks for readings: validity, timeliness, completeness and ambiguous local times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from wattledger.functions.clock import (
    DAY,
    format_timestamp,
    day_of,
    is_valid_timestamp,
    to_local_seconds,
)
from wattledger.functions.sensors import is_valid_kwh, slot_to_sensor_id
from wattledger.operators.keyed import lookup_join
from wattledger.operators.ordered import nearest_rank, get_values_at_ranks
from wattledger.operators.timeseries import explode_sensors
from wattledger.plans.curated import (
    join_homes,
    flatten_readings,
    get_valid_readings,
    get_homes_with_timezone,
)
from wattledger.schemas import SENSORS, TEXT, TableSpec, columns
from wattledger.sinks.tables import Lake, create_split_tables
from wattledger.sources.inputs import INPUT_SCHEMAS, Inputs

CLEAN_READINGS = TableSpec(
    "clean_readings",
    INPUT_SCHEMAS["hub_readings"],
    ("dt",),
    comment="Readings fit for use",
)
REJECTED_READINGS = TableSpec(
    "rejected_readings",
    columns(*CLEAN_READINGS.schema, verdict=TEXT),
    ("dt",),
    comment="Readings set aside, and why",
)


def with_verdict(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Add a `verdict` column with the first validation rule that each reading fails, or 'ok'."""
    hubs = locations.select(
        col("hash").alias("loc_id"), lit(True).alias("_known")
    ).distinct()
    hub = col("loc_id")
    ts = col("ts")
    values = [col("data")[sensor] for sensor in SENSORS]
    verdict = (
        when(hub.isNull() | (hub == ""), "no_hub")
        .when(col("_known").isNull(), "unknown_hub")
        .when(ts.isNull() | ~is_valid_timestamp(ts), "bad_time")
        .when(ts > col("landed_at"), "future")
        .when(coalesce(*values).isNull(), "no_data")
        .when(
            ~(is_valid_kwh(least(*values)) & is_valid_kwh(greatest(*values))),
            "bad_value",
        )
        .otherwise("ok")
    )
    return (
        lookup_join(readings, hubs, ["loc_id"], "left")
        .withColumn("verdict", verdict)
        .drop("_known")
    )


def split_readings(readings: DataFrame, locations: DataFrame, lake: Lake) -> DataFrame:
    """Write each reading to the clean or quarantine table, and return counts per day and verdict."""
    clean = lake.table(CLEAN_READINGS)
    rejected = lake.table(REJECTED_READINGS)
    create_split_tables(
        with_verdict(readings, locations), col("verdict") == "ok", clean, rejected
    )
    stored = clean.read().withColumn("verdict", lit("ok")).unionByName(rejected.read())
    return stored.groupBy("dt", "verdict").agg(
        count("*").alias("row_count"), count_distinct("loc_id").alias("hub_count")
    )


def sensor_profile(readings: DataFrame) -> DataFrame:
    """Profile each sensor per date partition: null, invalid and zero counts, and statistics of the valid values."""
    values = explode_sensors(flatten_readings(readings), array(*SENSORS))
    histogram = values.groupBy("dt", "slot", "kwh").agg(count("*").alias("n"))
    kwh, n = col("kwh"), col("n")
    valid_kwh = when(is_valid_kwh(kwh), kwh)

    def count_where(condition):
        return F.sum(when(condition, n).otherwise(0))

    return histogram.groupBy(
        "dt", slot_to_sensor_id(col("slot")).alias("sensor_id")
    ).agg(
        F.sum(n).alias("row_count"),
        count_where(kwh.isNull()).alias("null_count"),
        count_where(~is_valid_kwh(kwh)).alias("invalid_count"),
        count_where(kwh == 0).alias("zero_count"),
        count(valid_kwh).alias("distinct_count"),
        F.min(valid_kwh).alias("min_kwh"),
        F.max(valid_kwh).alias("max_kwh"),
        try_divide(F.sum(valid_kwh * n), count_where(is_valid_kwh(kwh))).alias(
            "mean_kwh"
        ),
    )


def compute_delivery_delays(readings: DataFrame) -> DataFrame:
    """Compute arrival delay statistics per date partition, and count readings in the wrong partition."""
    ts, delay = col("ts"), col("delay")
    delays = readings.withColumn(
        "delay", when(is_valid_timestamp(ts), col("landed_at") - ts)
    )
    counts = delays.groupBy("dt").agg(
        count("*").alias("row_count"),
        count(delay).alias("timed_rows"),
        count_if(when(delay.isNotNull(), day_of(ts) != col("dt"))).alias("misfiled"),
        count_if(delay < 0).alias("early"),
        count_if(delay > DAY).alias("late"),
    )
    ranks = {
        "median_delay": nearest_rank(50),
        "p99_delay": nearest_rank(99),
        "max_delay": nearest_rank(100),
    }
    return counts.join(
        get_values_at_ranks(delays, ["dt"], "delay", ranks).drop("n"), "dt", "left"
    )


def find_ambiguous_times(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Find local times at which a hub has two different UTC timestamps because clocks were set back.

    Only readings within a day of a clock change can collide, so only those are shuffled.
    """
    ts, tz = col("ts"), col("tz")
    near_fall_back = (
        to_local_seconds(ts + DAY, tz) - to_local_seconds(ts - DAY, tz) < 2 * DAY
    )
    return (
        join_homes(get_valid_readings(readings), get_homes_with_timezone(locations))
        .filter(near_fall_back)
        .groupBy("loc_id", "local", "tz")
        .agg(F.min(ts).alias("first_ts"), F.max(ts).alias("second_ts"))
        .filter("first_ts < second_ts")
        .select(
            "loc_id",
            format_timestamp(col("local")).alias("local_ts"),
            "tz",
            "first_ts",
            "second_ts",
        )
    )


def validate_readings(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Split the readings into a clean table and a quarantine table with rejection reasons."""
    inputs = Inputs(spark, data_dir)
    return split_readings(
        inputs.readings, inputs.locations, lake or Lake.scratch(spark)
    )


def profile_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sensor column per day."""
    return sensor_profile(Inputs(spark, data_dir).readings)


def audit_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per date partition, how late readings arrive and how many are in the wrong partition."""
    return compute_delivery_delays(Inputs(spark, data_dir).readings)


def audit_clock_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct readings that have the same local timestamp."""
    inputs = Inputs(spark, data_dir)
    return find_ambiguous_times(inputs.readings, inputs.locations)
