"""Per-hub energy time series.

Readings are aggregated by hour or day before any window function, so window partition size is bounded
by the date range rather than by a hub's reading volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    unix_date,
    when,
)

from wattledger.functions.clock import HOUR, period_index
from wattledger.plans.curated import (
    compute_daily_energy,
    drop_future_readings,
    compute_hourly_energy,
    get_valid_readings,
)
from wattledger.sources.inputs import Inputs

_PREFIX_SCAN_STEPS = 16
_SPIKE_TOLERANCE_KWH = 1e-6


def with_trailing_week(daily_df: DataFrame) -> DataFrame:
    """Add each hub's rolling seven-day energy total and day count, and its energy from seven days earlier."""
    date_window = Window.partitionBy("loc_id").orderBy(unix_date("utc_day"))
    week_window = date_window.rangeBetween(-6, 0)
    return daily_df.withColumns(
        {
            "week_kwh": F.sum("kwh").over(week_window),
            "week_days": count("*").over(week_window).cast("int"),
            "week_ago_kwh": F.max("kwh").over(date_window.rangeBetween(-7, -7)),
        }
    )


def with_baseline(daily_df: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Add an exponentially smoothed level, the previous level, and a spike flag for usage over twice the latter.

    The level is a weighted sum of all days to date, computed with a prefix scan. Each step adds a lagged
    partial sum and doubles the number of days covered, until it spans over a century.
    """
    hub_window = Window.partitionBy("loc_id").orderBy("utc_day")
    kwh, level = col("kwh"), col("level_kwh")
    daily_df = daily_df.withColumn(
        "level_kwh",
        when(row_number().over(hub_window) == 1, kwh).otherwise(alpha * kwh),
    )
    for offset in (1 << step for step in range(_PREFIX_SCAN_STEPS)):
        daily_df = daily_df.withColumn(
            "level_kwh",
            level + (1 - alpha) ** offset * lag(level, offset, 0.0).over(hub_window),
        )
    is_spike = coalesce(
        kwh - 2 * col("expected_kwh") > _SPIKE_TOLERANCE_KWH, lit(False)
    )
    daily_df = daily_df.withColumn("expected_kwh", lag(level).over(hub_window))
    return daily_df.select(
        "loc_id",
        "utc_day",
        "kwh",
        "expected_kwh",
        "level_kwh",
        is_spike.alias("is_spike"),
    )


def fill_short_gaps(hourly_df: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Fill gaps of up to `max_gap_hours` by linear interpolation, flagging the added rows as `filled`."""
    hub_window = Window.partitionBy("loc_id").orderBy("hour_start")
    kwh = col("kwh")
    step = col("step")
    steps = col("steps")
    hours_to_next = period_index(
        lead("hour_start").over(hub_window) - col("hour_start"), HOUR
    )
    return (
        hourly_df.withColumns(
            {"steps": hours_to_next, "next_kwh": lead(kwh).over(hub_window)}
        )
        .withColumn(
            "step",
            explode(
                sequence(
                    lit(0), when(steps <= max_gap_hours + 1, steps - 1).otherwise(0)
                )
            ),
        )
        .select(
            "loc_id",
            (col("hour_start") + step * HOUR).alias("hour_start"),
            when(step == 0, kwh)
            .otherwise(kwh + (col("next_kwh") - kwh) * step / steps)
            .alias("kwh"),
            (step > 0).alias("filled"),
        )
    )


def find_reporting_gaps(
    readings_df: DataFrame, threshold_seconds: int = 2 * HOUR
) -> DataFrame:
    """Find gaps longer than `threshold_seconds` between a hub's consecutive readings.

    Such a gap cannot fit in a time bucket of that length, so only each bucket's first and last timestamps are needed.
    """
    buckets_df = (
        get_valid_readings(drop_future_readings(readings_df))
        .groupBy("loc_id", period_index(col("ts"), threshold_seconds))
        .agg(F.min("ts").alias("gap_end"), F.max("ts").alias("last_ts"))
    )
    previous_ts = lag("last_ts").over(Window.partitionBy("loc_id").orderBy("gap_end"))
    return (
        buckets_df.select("loc_id", previous_ts.alias("gap_start"), "gap_end")
        .withColumn("gap_seconds", col("gap_end") - col("gap_start"))
        .filter(col("gap_seconds") > threshold_seconds)
    )


def rolling_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hub's daily energy with a rolling seven-day total and the value from a week earlier."""
    return with_trailing_week(compute_daily_energy(Inputs(spark, data_dir).readings))


def smooth_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a smoothed baseline of each hub's daily energy and flag spikes."""
    return with_baseline(compute_daily_energy(Inputs(spark, data_dir).readings))


def resample_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each hub's readings to hourly frequency and fill short gaps."""
    return fill_short_gaps(compute_hourly_energy(Inputs(spark, data_dir).readings))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each hub's reporting gaps longer than two hours."""
    return find_reporting_gaps(Inputs(spark, data_dir).readings)
