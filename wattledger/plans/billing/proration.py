"""Prorated pricing based on consumption time rather than reporting time.

A reading covers the interval ending at its timestamp, but is billed at the tariff in effect at that
timestamp. An hourly hub that reports at 13:00 thus pays the afternoon peak rate for the preceding hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    sequence,
    when,
)

from wattledger.functions.clock import to_local_seconds, format_month, period_index
from wattledger.functions.sensors import (
    MAX_INTERVAL_SECONDS,
    MIN_INTERVAL_SECONDS,
    sum_valid_kwh,
    has_valid_value,
)
from wattledger.operators.keyed import lookup_join
from wattledger.operators.timeseries import with_intervals
from wattledger.plans.billing.bills import local_month
from wattledger.plans.curated import (
    TARIFF_KEY,
    get_latest_readings,
    get_latest_tariffs,
    local_tariff_key,
    get_homes_with_timezone,
)
from wattledger.plans.pricing.monthly import match_tariffs
from wattledger.sources.inputs import MeterData

# UTC offsets are multiples of 15 minutes, so a UTC quarter hour always falls within one local hour.
_QUARTER_HOUR_SECONDS = 900


def _prorate_by_quarter_hour(intervals_df: DataFrame) -> DataFrame:
    """Prorate each reading's `kwh` over its interval, returning one row per quarter hour with its `local` time."""
    start = col("ts") - col("interval")
    end = col("ts")
    quarter_start = col("quarter") * _QUARTER_HOUR_SECONDS
    quarter_index = explode(
        sequence(
            period_index(start, _QUARTER_HOUR_SECONDS),
            period_index(end - 1, _QUARTER_HOUR_SECONDS),
        )
    )
    overlap_seconds = least(quarter_start + _QUARTER_HOUR_SECONDS, end) - greatest(
        quarter_start, start
    )
    return intervals_df.withColumn("quarter", quarter_index).withColumns(
        {
            "kwh": col("kwh") * overlap_seconds / col("interval"),
            "local": to_local_seconds(quarter_start, col("tz")),
        }
    )


def compare_prorated_with_billed(data: MeterData) -> DataFrame:
    """Compare billed cost with cost prorated by consumption time, per hub and billing month.

    Only includes billed readings with a known interval. `moved_kwh` is energy consumed at a rate other than
    its billed rate. Hours without a tariff fall back to the billed rate. Costs are not rounded.
    """
    tariffs_df = get_latest_tariffs(data.rates)
    kwh = col("kwh")
    reading_kwh = when(has_valid_value(), sum_valid_kwh()).alias("kwh")
    intervals_df = with_intervals(
        get_latest_readings(data.readings).select("loc_id", "ts", reading_kwh),
        MIN_INTERVAL_SECONDS,
        MAX_INTERVAL_SECONDS,
    )
    billed_df = match_tariffs(
        intervals_df.filter(kwh.isNotNull()),
        get_homes_with_timezone(data.locations),
        tariffs_df,
    ).select(
        "loc_id",
        "state",
        "tz",
        "ts",
        "interval",
        "kwh",
        "local_day",
        col("rate").alias("billed_rate"),
    )
    prorated_df = lookup_join(
        _prorate_by_quarter_hour(billed_df).withColumns(local_tariff_key()),
        tariffs_df,
        TARIFF_KEY,
        "left",
    )

    billed_rate = col("billed_rate")
    effective_rate = coalesce("rate", "billed_rate")
    monthly_df = prorated_df.groupBy("loc_id", local_month()).agg(
        F.sum(kwh).alias("kwh"),
        F.sum(when(effective_rate != billed_rate, kwh).otherwise(0.0)).alias(
            "moved_kwh"
        ),
        F.sum(kwh * billed_rate).alias("billed_cents"),
        F.sum(kwh * effective_rate).alias("prorated_cents"),
    )
    return monthly_df.withColumn("month", format_month(col("month")))


def prorated_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hub's bill with a bill prorated by consumption time."""
    return compare_prorated_with_billed(MeterData.load(spark, data_dir))
