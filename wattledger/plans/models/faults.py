"""Detect stuck sensors and failing appliances by comparing each against its baseline.

Baselines come from two sources: the sensor's own history, and all appliances of the same type.
Medians and percentiles are used throughout so that faults do not skew the baselines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    percentile_approx,
    struct,
    try_divide,
    unix_date,
    when,
)

from wattledger.functions.clock import DAY, HOUR, day_of, period_index
from wattledger.functions.sensors import (
    MAX_INTERVAL_SECONDS,
    MIN_INTERVAL_SECONDS,
    slot_to_sensor_id,
    kwh_to_watts,
)
from wattledger.operators.keyed import lookup_join
from wattledger.operators.timeseries import explode_sensors, with_intervals
from wattledger.plans.curated import get_current_mappings, get_latest_readings
from wattledger.plans.models.common import normalize_appliance_type, rated_watts
from wattledger.session import materialize
from wattledger.sources.inputs import Inputs

# Below this power an appliance is on standby, where a constant reading is normal.
ACTIVE_WATTS = 25.0
OVERDRAW_FACTOR = 1.3
STOPPED_FACTOR = 0.1
MIN_DAYS = 4
MIN_DAYS_PER_APPLIANCE_TYPE = 30

_BLOCK_SECONDS = 6 * HOUR
_MIN_VALUES_PER_BLOCK = 4
_MIN_FULL_DAY_SECONDS = 18 * HOUR


def _aggregate_sensor_days(readings: DataFrame) -> DataFrame:
    """Compute power statistics and counts of active and frozen six-hour blocks per sensor and UTC day."""
    interval_readings = with_intervals(
        get_latest_readings(readings), MIN_INTERVAL_SECONDS, MAX_INTERVAL_SECONDS
    )
    kwh, seconds = col("kwh"), col("seconds")
    blocks = (
        explode_sensors(interval_readings)
        .filter(kwh.isNotNull())
        .groupBy(
            "loc_id", "slot", period_index(col("ts"), _BLOCK_SECONDS).alias("block")
        )
        .agg(
            F.sum(kwh).alias("kwh"),
            F.sum("interval").alias("seconds"),
            F.max(kwh_to_watts(kwh, col("interval"))).alias("peak_watts"),
            ((F.min(kwh) == F.max(kwh)) & (count("*") >= _MIN_VALUES_PER_BLOCK)).alias(
                "is_flat"
            ),
        )
    )
    is_active = kwh_to_watts(kwh, seconds) >= ACTIVE_WATTS
    sensor_id = slot_to_sensor_id(col("slot")).alias("sensor_id")
    day = day_of(col("block") * _BLOCK_SECONDS).alias("utc_day")
    return blocks.groupBy("loc_id", sensor_id, day).agg(
        F.sum(seconds).alias("seconds"),
        kwh_to_watts(F.sum(kwh), F.sum(seconds)).alias("mean_watts"),
        F.max("peak_watts").alias("peak_watts"),
        count_if(is_active).alias("active_blocks"),
        count_if(is_active & col("is_flat")).alias("frozen_blocks"),
        F.max(when(is_active & col("is_flat"), kwh_to_watts(kwh, seconds))).alias(
            "frozen_watts"
        ),
    )


def _with_baselines(
    sensor_days: DataFrame, min_days: int, min_days_per_type: int
) -> DataFrame:
    """Add baseline columns. Days before a sensor's current mapping are only compared with each other."""
    peak_load = col("peak_watts") / col("rated_watts")
    type_stats = sensor_days.groupBy("kind").agg(
        when(
            count(peak_load) >= min_days_per_type, percentile_approx(peak_load, 0.95)
        ).alias("kind_peak_load"),
        try_divide(F.sum("frozen_blocks"), F.sum("active_blocks")).alias(
            "kind_frozen_share"
        ),
    )
    sensor_window = Window.partitionBy("loc_id", "sensor_id", "is_mapped")
    is_full_day = col("seconds") >= _MIN_FULL_DAY_SECONDS
    is_active = col("peak_watts") >= ACTIVE_WATTS
    type_peak_watts = col("kind_peak_load") * col("rated_watts")

    def sensor_percentile(value: Column, condition: Column, fraction: float) -> Column:
        percentile = F.percentile(when(condition, value), fraction).over(sensor_window)
        return when(count_if(condition).over(sensor_window) >= min_days, percentile)

    return lookup_join(sensor_days, type_stats, ["kind"], "left").withColumns(
        {
            "normal_peak": greatest(
                sensor_percentile(col("peak_watts"), is_active, 0.75), type_peak_watts
            ),
            "normal_mean": sensor_percentile(col("mean_watts"), is_full_day, 0.5),
            "quiet_mean": sensor_percentile(col("mean_watts"), is_full_day, 0.25),
            "frozen_share": least(
                try_divide(
                    F.sum("frozen_blocks").over(sensor_window),
                    F.sum("active_blocks").over(sensor_window),
                ),
                col("kind_frozen_share"),
            ),
        }
    )


def find_faults(
    readings: DataFrame,
    mappings: DataFrame,
    min_days: int = MIN_DAYS,
    min_days_per_type: int = MIN_DAYS_PER_APPLIANCE_TYPE,
) -> DataFrame:
    """Return one row per sensor and UTC day that has a `fault`, with observed and baseline power in watts.

    - 'stuck': a constant value above standby for six hours, unless that is typical for the appliance.
    - 'overdraw': a peak well above both the sensor's baseline and that of its appliance type at its rated power.
    - 'stopped': a full day near zero, for an appliance that otherwise runs steadily every day.
    - 'not_judged': the last day of a sensor with no baseline, reported so it is not mistaken for healthy.
      A baseline requires `min_days` of sensor history, or `min_days_per_type` across its appliance type.
    """
    sensor_days = lookup_join(
        _aggregate_sensor_days(readings),
        get_current_mappings(mappings),
        ["loc_id", "sensor_id"],
        "left",
    )
    is_mapped = coalesce(
        unix_date("utc_day").cast("bigint") * DAY >= col("since"),
        col("device").isNotNull(),
    )
    sensor_days = sensor_days.withColumns(
        {"is_mapped": is_mapped, "device": when(is_mapped, col("device"))}
    ).withColumns(
        {"kind": normalize_appliance_type(col("device")), "rated_watts": rated_watts()}
    )

    mean, peak, normal_mean, normal_peak = map(
        col, ("mean_watts", "peak_watts", "normal_mean", "normal_peak")
    )
    is_stuck = (col("frozen_blocks") > 0) & (col("frozen_share") < 0.5)
    runs_steadily = (normal_mean >= ACTIVE_WATTS) & (
        col("quiet_mean") >= 0.8 * normal_mean
    )
    has_stopped = (
        runs_steadily
        & (col("seconds") >= _MIN_FULL_DAY_SECONDS)
        & (mean < STOPPED_FACTOR * normal_mean)
    )
    is_last_day = col("utc_day") == F.max("utc_day").over(
        Window.partitionBy("loc_id", "sensor_id", "is_mapped")
    )

    def build_fault_struct(fault: str, observed: Column, baseline: Column) -> Column:
        return struct(
            lit(fault).alias("fault"),
            observed.alias("observed_watts"),
            baseline.alias("normal_watts"),
        )

    detected_fault = (
        when(is_stuck, build_fault_struct("stuck", col("frozen_watts"), normal_mean))
        .when(
            (peak >= ACTIVE_WATTS) & (peak > OVERDRAW_FACTOR * normal_peak),
            build_fault_struct("overdraw", peak, normal_peak),
        )
        .when(has_stopped, build_fault_struct("stopped", mean, normal_mean))
        .when(
            is_last_day & normal_mean.isNull() & normal_peak.isNull(),
            build_fault_struct("not_judged", mean, normal_mean),
        )
    )
    evaluated_days = _with_baselines(
        materialize(sensor_days), min_days, min_days_per_type
    ).withColumn("found", detected_fault)
    return evaluated_days.filter(col("found").isNotNull()).select(
        "loc_id", "sensor_id", "utc_day", "device", "found.*"
    )


def detect_appliance_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a sensor was stuck or its appliance malfunctioned."""
    inputs = Inputs(spark, data_dir)
    return find_faults(inputs.readings, inputs.mappings)
