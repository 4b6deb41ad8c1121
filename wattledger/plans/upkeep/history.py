"""Track mapping history (SCD Type 2) as sensors are moved between appliances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    get,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from wattledger.functions.clock import DAY, period_index
from wattledger.operators.keyed import latest, lookup_join
from wattledger.operators.timeseries import join_as_of, explode_sensors
from wattledger.plans.curated import get_latest_readings
from wattledger.schemas import SENSORS
from wattledger.sources.inputs import Inputs

_SENSOR = ("loc_id", "id")
_TRACKED_COLUMNS = ("description", "location", "watts")


def _compute_chunk_boundaries(flagged: DataFrame) -> DataFrame:
    """Return one row per sensor and day that links versions across day boundaries.

    `opens` is whether the day's first row starts a version, `before` is the number of versions started
    on earlier days, and `after` is the start time of the first version on a later day.
    """
    ts = col("valid_from")
    changed = col("changed")
    daily_summary = flagged.groupBy(*_SENSOR, "day").agg(
        F.min(struct(ts, "mapping")).alias("first"),
        max_by("mapping", ts).alias("last"),
        count_if(changed).alias("changes"),
        F.min(when(changed, ts)).alias("first_change"),
    )
    sensor_window = Window.partitionBy(*_SENSOR)
    earlier_days = sensor_window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    later_days = sensor_window.orderBy(desc("day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    starts_version = col("opens")
    prev_mapping = lag("last").over(sensor_window.orderBy("day"))
    return daily_summary.withColumn(
        "opens", ~col("first.mapping").eqNullSafe(prev_mapping)
    ).select(
        *_SENSOR,
        "day",
        "opens",
        coalesce(
            F.sum(col("changes") + starts_version.cast("int")).over(earlier_days),
            lit(0),
        ).alias("before"),
        F.min(
            when(starts_version, col("first.valid_from")).otherwise(col("first_change"))
        )
        .over(later_days)
        .alias("after"),
    )


def build_mapping_versions(mappings: DataFrame) -> DataFrame:
    """Build each sensor's mapping versions, valid from their first record until the next version (exclusive).

    Consecutive identical records belong to one version. Records are compared within each day, and days
    are linked through one summary row each, so a frequently updated sensor does not cause skew.
    """
    deduped = latest(
        mappings.dropna(subset=[*_SENSOR, "last_modified"]),
        [*_SENSOR, "last_modified"],
        _TRACKED_COLUMNS,
    ).select(
        *_SENSOR,
        col("last_modified").cast("bigint").alias("valid_from"),
        period_index(col("last_modified"), DAY).alias("day"),
        struct(*_TRACKED_COLUMNS).alias("mapping"),
    )
    day_window = Window.partitionBy(*_SENSOR, "day").orderBy("valid_from")
    flagged = deduped.withColumn(
        "changed", col("mapping") != lag("mapping").over(day_window)
    )
    version_starts = flagged.join(
        _compute_chunk_boundaries(flagged), [*_SENSOR, "day"]
    ).filter(coalesce("changed", "opens"))
    return version_starts.select(
        *_SENSOR,
        (col("before") + row_number().over(day_window)).cast("int").alias("version"),
        "mapping.*",
        "valid_from",
        coalesce(lead("valid_from").over(day_window), col("after")).alias("valid_to"),
    )


def compute_energy_by_device(readings: DataFrame, mappings: DataFrame) -> DataFrame:
    """Sum each sensor's energy by the device it was mapped to at the time of the reading."""
    valid_mappings = mappings.filter(col("id").isin(*SENSORS)).dropna(
        subset=["loc_id", "last_modified"]
    )
    versions = latest(
        valid_mappings, [*_SENSOR, "last_modified"], ["description"]
    ).withColumns(
        {"sensor_id": col("id"), "since": col("last_modified").cast("bigint")}
    )
    # The as-of join adds only each mapping's effective time; descriptions are joined after aggregation.
    since_aggs = [
        F.max(when(col("id") == sensor, col("since"))).alias(f"{sensor}_since")
        for sensor in SENSORS
    ]
    changes = versions.groupBy("loc_id", col("since").alias("ts")).agg(*since_aggs)
    values = explode_sensors(join_as_of(get_latest_readings(readings), changes)).filter(
        col("kwh").isNotNull()
    )
    effective_from = get(
        array(*(f"{sensor}_since" for sensor in SENSORS)), "slot"
    ).alias("since")
    per_version = values.groupBy("loc_id", "sensor_id", effective_from).agg(
        count("*").alias("value_count"),
        F.sum("kwh").alias("kwh"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    devices = versions.select(
        "loc_id", "sensor_id", "since", col("description").alias("device")
    )
    return (
        lookup_join(per_version, devices, ["loc_id", "sensor_id", "since"], "left")
        .groupBy("loc_id", "sensor_id", "device")
        .agg(
            F.sum("value_count").alias("value_count"),
            F.sum("kwh").alias("kwh"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )


def mapping_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the input sensor mappings into versions with validity intervals."""
    return build_mapping_versions(Inputs(spark, data_dir).mappings)


def energy_by_device_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute energy to the appliance that each sensor was mapped to at the time of the reading."""
    inputs = Inputs(spark, data_dir)
    return compute_energy_by_device(inputs.readings, inputs.mappings)
