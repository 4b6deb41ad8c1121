"""Fleet-wide totals of energy and cost, for analysts and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    count,
    count_distinct,
    grouping,
    grouping_id,
    substring,
    when,
)

from wattledger.functions.money import CENTS_TYPE, units_to_cents
from wattledger.plans.billing.bills import local_month, sum_cost_units
from wattledger.plans.pricing.monthly import compute_priced_history
from wattledger.schemas import DATE, DOUBLE, INT, LONG, TEXT, TableSpec, columns
from wattledger.sinks.tables import Lake
from wattledger.sinks.versioned import VersionedTable

# Grouping dimensions for each extract, in addition to state.
EXTRACTS = {
    "daily_cost_by_band": ("local_day", "type"),
    "monthly_cost_by_device": ("month", "device"),
    "monthly_cost_by_room": ("month", "location"),
    "hourly_profile": ("month", "hour"),
}

DASHBOARD = TableSpec(
    "dashboard_extracts",
    columns(
        extract=TEXT,
        state=TEXT,
        month=DATE,
        local_day=DATE,
        hour=INT,
        type=TEXT,
        device=TEXT,
        location=TEXT,
        hub_count=LONG,
        kwh=DOUBLE,
        cost_cents=CENTS_TYPE,
    ),
    ("extract",),
)


def roll_up_totals(priced_df: DataFrame) -> DataFrame:
    """Roll up totals from state, room and device (`level` 3) to the grand total (`level` 0).

    Rows are pre-aggregated per hub, so only the aggregates are expanded across the four levels.
    """
    dimensions = ("state", "location", "device")
    hub_totals_df = priced_df.groupBy("loc_id", *dimensions).agg(
        F.sum("kwh").alias("kwh"), sum_cost_units().alias("units")
    )
    rollup_df = hub_totals_df.rollup(*dimensions).agg(
        (len(dimensions) - bit_count(grouping_id())).alias("level"),
        count_distinct("loc_id").alias("hub_count"),
        F.sum("kwh").alias("kwh"),
        units_to_cents(F.sum("units")).alias("cost_cents"),
    )
    return rollup_df.select("level", *dimensions, "hub_count", "kwh", "cost_cents")


def build_extracts(priced_df: DataFrame) -> DataFrame:
    """Build all `EXTRACTS` in one pass. Dimensions that an extract does not group by are null.

    Each extract sums to the same totals. Its size depends on the date range and the number of device
    types, not on the number of hubs, so a dashboard can load it in full.
    """
    dimensions = list(
        dict.fromkeys(name for group_cols in EXTRACTS.values() for name in group_cols)
    )
    enriched_df = priced_df.withColumns(
        {"month": local_month(), "hour": substring("local_ts", 12, 2).cast("int")}
    )
    grouping_sets = [
        ["loc_id", "state", *group_cols] for group_cols in EXTRACTS.values()
    ]
    extract_name = coalesce(
        *(
            when(grouping(group_cols[-1]) == 0, name)
            for name, group_cols in EXTRACTS.items()
        )
    )
    hub_totals_df = enriched_df.groupingSets(
        grouping_sets, "loc_id", "state", *dimensions
    ).agg(
        extract_name.alias("extract"),
        F.sum("kwh").alias("kwh"),
        sum_cost_units().alias("units"),
    )
    return hub_totals_df.groupBy("extract", "state", *dimensions).agg(
        count("*").alias("hub_count"),
        F.sum("kwh").alias("kwh"),
        units_to_cents(F.sum("units")).alias("cost_cents"),
    )


def refresh_extracts(priced_df: DataFrame, table: VersionedTable) -> None:
    """Replace all extracts atomically, so a dashboard never mixes data from two refreshes."""
    table.replace(build_extracts(priced_df), partitions=EXTRACTS)


def cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate energy, cost and hub count by state, room and device, with subtotals."""
    return roll_up_totals(compute_priced_history(spark, data_dir))


def dashboard_extracts(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Refresh the dashboard extracts and return the published table."""
    table = VersionedTable(
        DASHBOARD, (lake or Lake.scratch(spark)).root / DASHBOARD.name
    )
    refresh_extracts(compute_priced_history(spark, data_dir), table)
    return table.read()
