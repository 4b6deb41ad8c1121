"""Monthly bills and most expensive appliances per hub.

All transformations take the output of `price_by_month`, either computed or read from storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    desc,
    expr,
    row_number,
    trunc,
    try_divide,
    when,
)

from wattledger.functions.clock import format_month
from wattledger.functions.money import cost_to_units, to_dollars, units_to_cents
from wattledger.plans.pricing.monthly import compute_priced_history

# Maps each bill column to its tariff type.
TARIFF_BANDS = {
    "peak_cents": "peak",
    "partial_peak_cents": "partial-peak",
    "off_peak_cents": "off-peak",
}


def local_month() -> Column:
    """Truncate `local_day` to the month. A date is a cheaper grouping key than a formatted string."""
    return trunc("local_day", "month").alias("month")


def sum_cost_units(cost_col: str = "cost") -> Column:
    return F.sum(cost_to_units(col(cost_col)))


def compute_monthly_bills(priced_df: DataFrame) -> DataFrame:
    """Compute one bill per hub and local month, split by tariff band and rounded to cents after aggregation."""
    band, units = col("type"), col("units")
    band_conditions = {name: band == value for name, value in TARIFF_BANDS.items()}
    band_conditions["other_cents"] = band.isNull() | ~band.isin(*TARIFF_BANDS.values())
    daily_df = priced_df.groupBy("loc_id", "local_day", "type").agg(
        F.sum("kwh").alias("kwh"), sum_cost_units().alias("units")
    )
    # Count distinct days with a day-of-month bitmask to avoid another shuffle.
    day_count = bit_count(bit_or(expr("shiftleft(1L, day(local_day))")))
    bills_df = daily_df.groupBy("loc_id", local_month()).agg(
        day_count.alias("days"),
        F.sum("kwh").alias("kwh"),
        *(
            units_to_cents(F.sum(when(condition, units).otherwise(0))).alias(name)
            for name, condition in band_conditions.items()
        ),
        to_dollars(units_to_cents(F.sum(units))).alias("total_dollars"),
    )
    return bills_df.withColumn("month", format_month(col("month")))


def get_top_devices_by_cost(priced_df: DataFrame, count: int = 3) -> DataFrame:
    """Return the top `count` devices by cost per hub and month, with their share of the total bill."""
    bill_window = Window.partitionBy("loc_id", "month")
    rank_window = bill_window.orderBy(col("device").isNull(), desc("units"), "device")
    return (
        priced_df.groupBy("loc_id", local_month(), "device")
        .agg(sum_cost_units().alias("units"))
        .withColumns(
            {
                "position": row_number().over(rank_window),
                "total": F.sum("units").over(bill_window),
            }
        )
        .filter((col("position") <= count) & col("device").isNotNull())
        .select(
            "loc_id",
            format_month(col("month")).alias("month"),
            "position",
            "device",
            units_to_cents(col("units")).alias("cost_cents"),
            try_divide("units", "total").alias("share"),
        )
    )


def monthly_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hub's monthly bill, split by tariff band."""
    return compute_monthly_bills(compute_priced_history(spark, data_dir))


def top_devices_per_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most expensive appliances per hub and month."""
    return get_top_devices_by_cost(compute_priced_history(spark, data_dir))
