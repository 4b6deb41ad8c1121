"""Appliance-level analysis: run detection, standby power, overloads and normal usage ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    get,
    lag,
    lead,
    when,
)

from wattledger.functions.sensors import (
    MAX_INTERVAL_SECONDS,
    MAX_KWH,
    MIN_INTERVAL_SECONDS,
    slot_to_sensor_id,
    kwh_to_watts,
)
from wattledger.operators.clipping import clip_outliers
from wattledger.operators.keyed import lookup_join
from wattledger.operators.ordered import nearest_rank, get_values_at_ranks
from wattledger.operators.timeseries import (
    explode_sensors,
    day_window,
    is_own_day,
    with_intervals,
    with_day_overlap,
)
from wattledger.plans.curated import (
    get_current_mappings,
    compute_daily_sensor_energy,
    collect_hub_sensors,
    get_latest_readings,
    get_sensor_detail,
    with_device,
)
from wattledger.schemas import SENSORS
from wattledger.session import create_isolated_session, get_task_size_settings
from wattledger.sources.inputs import Inputs

ON_THRESHOLD_KWH = 0.02
MAX_GAP_IN_RUN = 5_400

OVERLOAD_FACTOR = 1.25
_OVERLOAD_TOLERANCE_WATTS = 1e-6
_KWH_PER_WATT_YEAR = 8.76


def _find_daily_run_segments(flattened_df: DataFrame) -> DataFrame:
    """Return one segment per run and day. `start_ts` is null if the run began on an earlier day."""
    daily_window, ts = day_window(), col("ts")

    def is_run_start(sensor: str):
        is_continuation = (ts - lag(ts).over(daily_window) <= MAX_GAP_IN_RUN) & lag(
            sensor
        ).over(daily_window).between(ON_THRESHOLD_KWH, MAX_KWH)
        return col(sensor).between(
            ON_THRESHOLD_KWH, MAX_KWH
        ) & ~is_continuation.eqNullSafe(True)

    flagged_df = (
        with_day_overlap(flattened_df, before=MAX_GAP_IN_RUN)
        .withColumns(
            {
                "starts": array(*map(is_run_start, SENSORS)),
                "ends_day": lead(ts).over(daily_window).isNull(),
            }
        )
        .filter(is_own_day())
    )
    running_window = daily_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_starts = (
        F.max(when(col("starts")[slot], ts)).over(running_window)
        for slot in range(len(SENSORS))
    )
    return (
        explode_sensors(flagged_df.withColumn("last_starts", array(*last_starts)))
        .filter(col("kwh") >= ON_THRESHOLD_KWH)
        .groupBy("loc_id", "_day", "slot", get("last_starts", "slot").alias("start_ts"))
        .agg(
            F.max(ts).alias("end_ts"),
            count("*").alias("readings"),
            F.sum("kwh").alias("kwh"),
            bool_or("ends_day").alias("ends_day"),
        )
    )


def runs(readings_df: DataFrame) -> DataFrame:
    """Sessionize each sensor's data into runs of consecutive readings where the appliance was on.

    Runs are first detected per day. Only segments at day boundaries, at most two per sensor and day, are
    then merged in a window over the sensor's full history.
    """
    is_boundary = col("start_ts").isNull() | col("ends_day")
    segments_df = _find_daily_run_segments(get_latest_readings(readings_df)).withColumn(
        "lane", when(~is_boundary, col("_day"))
    )
    running_window = Window.partitionBy("loc_id", "slot", "lane").orderBy("end_ts")
    return (
        segments_df.withColumn("start_ts", F.max("start_ts").over(running_window))
        .groupBy("loc_id", "slot", "lane", "start_ts")
        .agg(
            F.max("end_ts").alias("end_ts"),
            F.sum("readings").alias("readings"),
            F.sum("kwh").alias("kwh"),
        )
        .select(
            "loc_id",
            slot_to_sensor_id(col("slot")).alias("sensor_id"),
            "start_ts",
            "end_ts",
            "readings",
            "kwh",
        )
    )


def _get_interval_readings(readings_df: DataFrame) -> DataFrame:
    return with_intervals(
        get_latest_readings(readings_df), MIN_INTERVAL_SECONDS, MAX_INTERVAL_SECONDS
    )


def _compute_sensor_power(intervals_df: DataFrame) -> DataFrame:
    sensor_values_df = explode_sensors(intervals_df).filter(col("kwh").isNotNull())
    return sensor_values_df.withColumn(
        "power", kwh_to_watts(col("kwh"), col("interval"))
    )


def compute_standby_power(readings_df: DataFrame, min_intervals: int = 10) -> DataFrame:
    """Estimate each sensor's standby power (10th percentile) and its annual standby energy."""
    standby_df = get_values_at_ranks(
        _compute_sensor_power(_get_interval_readings(readings_df)),
        ["loc_id", "slot"],
        "power",
        {"standby_watts": nearest_rank(10)},
    )
    return standby_df.filter(col("n") >= min_intervals).select(
        "loc_id",
        slot_to_sensor_id(col("slot")).alias("sensor_id"),
        col("n").alias("intervals"),
        "standby_watts",
        (col("standby_watts") * _KWH_PER_WATT_YEAR).alias("yearly_kwh"),
    )


def find_overloads(readings_df: DataFrame, mappings_df: DataFrame) -> DataFrame:
    """Return sensors that ever exceeded `OVERLOAD_FACTOR` times their appliance's rated power."""
    power_df = _compute_sensor_power(
        lookup_join(
            _get_interval_readings(readings_df),
            collect_hub_sensors(mappings_df, "watts"),
            ["loc_id"],
        )
    )
    power_df = power_df.withColumn("watts", get_sensor_detail("watts")).filter(
        col("watts") > 0
    )
    is_overload = (
        col("power") - OVERLOAD_FACTOR * col("watts") > _OVERLOAD_TOLERANCE_WATTS
    )
    sensor_stats_df = power_df.groupBy("loc_id", "sensor_id", "watts").agg(
        count("*").alias("intervals"),
        count_if(is_overload).alias("excessive"),
        F.max("power").alias("max_watts"),
        F.min(when(is_overload, col("ts"))).alias("first_ts"),
    )
    return with_device(sensor_stats_df.filter("excessive > 0"), mappings_df)


def compute_normal_ranges(readings_df: DataFrame, mappings_df: DataFrame) -> DataFrame:
    """Compute the normal daily energy range per device type, removing outliers iteratively until convergence."""
    devices_df = get_current_mappings(mappings_df).filter(col("device").isNotNull())
    daily_df = lookup_join(
        compute_daily_sensor_energy(readings_df), devices_df, ["loc_id", "sensor_id"]
    )
    return clip_outliers(daily_df, "device", "kwh").withColumnsRenamed(
        {
            "values": "days",
            "kept": "kept_days",
            "mean": "mean_kwh",
            "low": "low_kwh",
            "high": "high_kwh",
        }
    )


def appliance_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each sensor's readings into runs during which its appliance was on.

    The result is bound to an isolated session, so the small task size applies whenever it is evaluated.
    """
    inputs = Inputs(
        create_isolated_session(
            spark, get_task_size_settings(Inputs(spark, data_dir).readings)
        ),
        data_dir,
    )
    runs_df = runs(inputs.readings)
    return with_device(runs_df, inputs.mappings).select(*runs_df.columns, "device")


def standby_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each appliance's standby power."""
    inputs = Inputs(spark, data_dir)
    return with_device(compute_standby_power(inputs.readings), inputs.mappings)


def over_rated_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find appliances that draw well above their rated power."""
    inputs = Inputs(spark, data_dir)
    return find_overloads(inputs.readings, inputs.mappings)


def normal_daily_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the normal daily energy range for each appliance type."""
    inputs = Inputs(spark, data_dir)
    return compute_normal_ranges(inputs.readings, inputs.mappings)
