"""Impute missing and out-of-range sensor values.

Each estimate starts from the sensor's mean for that hour of day, and is adjusted by how far the
previous and next readings deviate from it. One fleet-wide regression learns the weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exists,
    exp,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    when,
)

from wattledger.functions.clock import HOUR, hour_of_day, period_index
from wattledger.functions.sensors import MAX_KWH, valid_sensor_values
from wattledger.operators.keyed import lookup_join
from wattledger.operators.timeseries import (
    explode_sensors,
    day_window,
    is_own_day,
    with_day_overlap,
)
from wattledger.plans.curated import get_latest_readings
from wattledger.plans.models.common import fit_least_squares
from wattledger.schemas import SENSORS
from wattledger.session import materialize
from wattledger.sources.inputs import Inputs

# One minute in every N is held out for evaluation. Another supplies the training examples.
HOLDOUT_EVERY_MINUTES = 47
_TRAINING_MINUTE = 23

_MAX_NEIGHBOUR_GAP_SECONDS = 2 * HOUR
_PRIOR_VALUES = 3.0
_FEATURES = (
    "usual",
    "mean",
    "lower_step",
    "upper_step",
    "lower_step_near",
    "upper_step_near",
)


def _minute_has_remainder(remainder: int) -> Column:
    return period_index(col("ts"), 60) % HOLDOUT_EVERY_MINUTES == remainder


def _compute_hourly_stats(readings: DataFrame) -> DataFrame:
    """Sum and count each sensor's non-holdout values per hub and hour of day, and add hub-wide totals."""
    slots = range(len(SENSORS))
    hub_window = Window.partitionBy("loc_id")
    hourly_stats = readings.groupBy("loc_id", "hour").agg(
        array(
            *(coalesce(F.sum(col("visible")[slot]), lit(0.0)) for slot in slots)
        ).alias("hour_sums"),
        array(*(count(col("visible")[slot]) for slot in slots)).alias("hour_counts"),
    )
    hub_totals = {
        name: array(
            *(F.sum(col(f"hour_{name}")[slot]).over(hub_window) for slot in slots)
        )
        for name in ("sums", "counts")
    }
    return hourly_stats.withColumns(hub_totals)


def _with_neighbours(readings: DataFrame) -> DataFrame:
    """Add the non-holdout values of the previous and next readings, and a `nearness` weight from 0 (far) to 1."""
    window, ts = day_window(), col("ts")
    gaps = {"before": ts - lag(ts).over(window), "after": lead(ts).over(window) - ts}
    values = {
        "before": lag("visible").over(window),
        "after": lead("visible").over(window),
    }
    return (
        with_day_overlap(
            readings, _MAX_NEIGHBOUR_GAP_SECONDS, _MAX_NEIGHBOUR_GAP_SECONDS
        )
        .withColumns(
            {
                side: when(gap <= _MAX_NEIGHBOUR_GAP_SECONDS, values[side])
                for side, gap in gaps.items()
            }
        )
        .withColumn(
            "nearness",
            exp(-least(*gaps.values(), lit(_MAX_NEIGHBOUR_GAP_SECONDS)) / HOUR),
        )
        .filter(is_own_day())
    )


def _with_features(values: DataFrame) -> DataFrame:
    """Add regression features, using leave-one-out means for training values to avoid target leakage."""

    def get_slot_value(col_name: str) -> Column:
        return get(col_name, "slot")

    target = when(col("is_practice"), col("kwh"))
    target_kwh = coalesce(target, lit(0.0))
    target_count = target.isNotNull().cast("int")
    hourly_mean = col("usual")
    overall_mean = col("mean")
    prev_kwh = coalesce(get_slot_value("before"), get_slot_value("after"), hourly_mean)
    next_kwh = coalesce(get_slot_value("after"), get_slot_value("before"), hourly_mean)
    hour_kwh = get_slot_value("hour_sums") - target_kwh
    hour_count = get_slot_value("hour_counts") - target_count
    return (
        values.filter(get_slot_value("counts") > target_count)
        .withColumn(
            "mean",
            (get_slot_value("sums") - target_kwh)
            / (get_slot_value("counts") - target_count),
        )
        .withColumn(
            "usual",
            (hour_kwh + _PRIOR_VALUES * overall_mean) / (hour_count + _PRIOR_VALUES),
        )
        .withColumns(
            {
                "lower_step": least(prev_kwh, next_kwh) - hourly_mean,
                "upper_step": greatest(prev_kwh, next_kwh) - hourly_mean,
            }
        )
        .withColumns(
            {
                f"{step}_near": col(step) * col("nearness")
                for step in ("lower_step", "upper_step")
            }
        )
    )


def impute(readings: DataFrame) -> DataFrame:
    """Estimate every holdout, null or out-of-range value of sensors with at least one valid non-holdout value.

    `actual_kwh` is set for holdout values, and `baseline_kwh` is the sensor's mean.
    """
    masked_readings = get_latest_readings(readings).select(
        "loc_id",
        "ts",
        hour_of_day(col("ts")).alias("hour"),
        when(~_minute_has_remainder(0), valid_sensor_values()).alias("visible"),
        when(_minute_has_remainder(0), valid_sensor_values()).alias("hidden"),
    )
    needs_features = (
        col("visible").isNull()
        | exists("visible", lambda kwh: kwh.isNull())
        | _minute_has_remainder(_TRAINING_MINUTE)
    )
    enriched_readings = lookup_join(
        _with_neighbours(masked_readings).filter(needs_features),
        _compute_hourly_stats(masked_readings),
        ["loc_id", "hour"],
    )

    is_missing = get("visible", "slot").isNull()
    values = explode_sensors(enriched_readings, coalesce("visible", "hidden")).filter(
        is_missing | _minute_has_remainder(_TRAINING_MINUTE)
    )
    values = _with_features(values.withColumn("is_practice", ~is_missing))
    values = materialize(
        values.select("loc_id", "ts", "sensor_id", "kwh", "is_practice", *_FEATURES)
    )

    estimate = fit_least_squares(values.filter("is_practice"), _FEATURES, "kwh")
    return values.filter("NOT is_practice").select(
        "loc_id",
        "ts",
        "sensor_id",
        col("kwh").alias("actual_kwh"),
        col("mean").alias("baseline_kwh"),
        least(greatest(estimate, lit(0.0)), lit(MAX_KWH)).alias("estimated_kwh"),
    )


def impute_sensor_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing and out-of-range sensor values, plus a holdout set for evaluation."""
    return impute(Inputs(spark, data_dir).readings)
