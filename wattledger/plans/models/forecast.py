"""Forecast each hub's hourly energy one day ahead.

A single hub has too little history to train its own model. Instead, several simple predictors are
computed from each hub's history, and one fleet-wide regression learns their weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, greatest, lit, when

from wattledger.functions.clock import DAY, HOUR, day_of, hour_of_day, is_weekend
from wattledger.plans.curated import drop_future_readings, compute_hourly_energy
from wattledger.plans.models.common import fit_least_squares
from wattledger.session import materialize, tune_for_small_tasks
from wattledger.sources.inputs import Inputs

MIN_TRAINING_HOURS = 72

# Weight, in days, of the prior that shrinks each hour-of-day mean toward the hub's overall mean.
_PRIOR_DAYS = 2.0
_PREDICTORS = ("same_hour", "level", "same_kind_of_day", "nearby_hours", "yesterday")


def _with_predictors(hourly_energy: DataFrame) -> DataFrame:
    """Flag each hub's last day as `is_test`, and add predictors that use only training hours from earlier days."""
    hour_start = col("hour_start")
    training_kwh = col("known")
    hub_window = Window.partitionBy("loc_id")
    ordered_window = hub_window.orderBy(hour_start)
    hourly_energy = (
        hourly_energy.withColumn(
            "is_test", hour_start > F.max(hour_start).over(hub_window) - DAY
        )
        .withColumn("known", when(~col("is_test"), col("kwh")))
        .withColumns(
            {
                "training_hours": count(training_kwh).over(hub_window),
                "baseline_kwh": avg(training_kwh).over(hub_window),
                "history": count(training_kwh).over(
                    ordered_window.rangeBetween(Window.unboundedPreceding, -DAY)
                ),
                "level": avg(training_kwh).over(
                    ordered_window.rangeBetween(Window.unboundedPreceding, -DAY)
                ),
                "yesterday": avg(training_kwh).over(
                    ordered_window.rangeBetween(HOUR - 2 * DAY, -DAY)
                ),
                "smoothed": avg(training_kwh).over(
                    ordered_window.rangeBetween(-HOUR, HOUR)
                ),
            }
        )
        .withColumns(
            {
                "level": coalesce("level", "baseline_kwh"),
                "hour": hour_of_day(hour_start),
            }
        )
    )

    def mean_on_earlier_days(col_name: str, *partition_keys):
        history_window = (
            Window.partitionBy("loc_id", "hour", *partition_keys)
            .orderBy(hour_start)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        total = coalesce(F.sum(col_name).over(history_window), lit(0.0))
        return (total + _PRIOR_DAYS * col("level")) / (
            count(col_name).over(history_window) + _PRIOR_DAYS
        )

    return hourly_energy.withColumns(
        {
            "same_hour": mean_on_earlier_days("known"),
            "same_kind_of_day": mean_on_earlier_days(
                "known", is_weekend(day_of(hour_start))
            ),
            "nearby_hours": mean_on_earlier_days("smoothed"),
            "yesterday": coalesce("yesterday", "level"),
        }
    )


def forecast_last_day(hourly_energy: DataFrame) -> DataFrame:
    """Forecast each hub's last 24 hours from its earlier hours, alongside actuals and a constant baseline."""
    features = _with_predictors(hourly_energy).filter(
        col("training_hours") >= MIN_TRAINING_HOURS
    )
    features = features.filter(
        col("is_test") | (col("history") >= MIN_TRAINING_HOURS - 24)
    )
    # Keep tasks small: each sorts its rows once per window spec and holds all those sorts at the same time.
    with tune_for_small_tasks(hourly_energy.sparkSession):
        features = materialize(
            features.select(
                "loc_id", "hour_start", "kwh", "baseline_kwh", "is_test", *_PREDICTORS
            )
        )
    forecast = fit_least_squares(features.filter("NOT is_test"), _PREDICTORS, "kwh")
    return features.filter("is_test").select(
        "loc_id",
        "hour_start",
        col("kwh").alias("actual_kwh"),
        "baseline_kwh",
        greatest(forecast, lit(0.0)).alias("forecast_kwh"),
    )


def forecast_hub_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each hub's hourly energy one day ahead, for hours held out from training."""
    return forecast_last_day(
        compute_hourly_energy(drop_future_readings(Inputs(spark, data_dir).readings))
    )
