"""What-if cost comparisons for load shifting and flat-rate tariffs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, month, try_divide, year

from wattledger.functions.clock import format_month
from wattledger.functions.money import compute_cost, sum_cents
from wattledger.operators.keyed import lookup_join
from wattledger.plans.billing.bills import local_month
from wattledger.plans.curated import get_latest_tariffs
from wattledger.plans.pricing.monthly import compute_priced_history
from wattledger.sources.inputs import Inputs


def compute_load_shift_savings(priced_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Compare the cost of peak-band energy with its cost at the month's lowest rate, per hub and device."""
    min_rates_df = (
        get_latest_tariffs(rates_df)
        .groupBy("state", "year", "month")
        .agg(F.min("rate").alias("cheapest"))
    )
    peak_df = priced_df.filter(col("type") == "peak").withColumns(
        {"year": year("local_day"), "month": month("local_day")}
    )
    return (
        lookup_join(peak_df, min_rates_df, ["state", "year", "month"])
        .groupBy("loc_id", "device")
        .agg(
            F.sum("kwh").alias("peak_kwh"),
            sum_cents(col("cost")).alias("peak_cents"),
            sum_cents(compute_cost(col("kwh"), col("cheapest"))).alias("shifted_cents"),
        )
        .withColumn(
            "saving_cents", expr("CAST(peak_cents - shifted_cents AS decimal(20,4))")
        )
    )


def compare_with_flat_rate(priced_df: DataFrame) -> DataFrame:
    """Compare each hub's monthly bill with its cost at the state's revenue-neutral flat rate."""
    bills_df = priced_df.groupBy("loc_id", local_month(), "state").agg(
        F.sum("kwh").alias("kwh"), sum_cents(col("cost")).alias("hourly_cents")
    )
    flat_rates_df = bills_df.groupBy("state", "month").agg(
        try_divide(F.sum("hourly_cents").cast("double"), F.sum("kwh")).alias(
            "flat_rate"
        )
    )
    return lookup_join(bills_df, flat_rates_df, ["state", "month"]).select(
        "loc_id",
        format_month(col("month")).alias("month"),
        "state",
        "kwh",
        "hourly_cents",
        "flat_rate",
        (col("kwh") * col("flat_rate")).alias("flat_cents"),
    )


def load_shift_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each appliance's savings from shifting peak usage to the cheapest hour."""
    return compute_load_shift_savings(
        compute_priced_history(spark, data_dir), Inputs(spark, data_dir).rates
    )


def flat_rate_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hub's monthly cost under hourly and flat-rate tariffs."""
    return compare_with_flat_rate(compute_priced_history(spark, data_dir))
