"""Per-hub cost ledger with chronologically numbered entries and a running total."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from wattledger.functions.clock import (
    DAY,
    format_timestamp,
    to_local_seconds,
    period_index,
)
from wattledger.functions.money import compute_cost, cost_to_units, units_to_cents
from wattledger.functions.sensors import valid_sensor_values, slot_to_sensor_id
from wattledger.operators.fanout import after_computing
from wattledger.operators.keyed import lookup_join
from wattledger.operators.ordered import with_running_totals
from wattledger.plans.curated import (
    get_latest_readings,
    get_latest_tariffs,
    get_sensor_detail,
)
from wattledger.plans.pricing.monthly import build_hub_profiles, match_tariffs
from wattledger.schemas import SENSORS
from wattledger.session import create_isolated_session, get_task_size_settings
from wattledger.sources.inputs import Inputs, MeterData

_SLOTS = range(len(SENSORS))
_COST_COLUMNS = [f"cost_{i}" for i in _SLOTS]
_UNIT_COLUMNS = [f"units_{i}" for i in _SLOTS]
_HUB_DAY_KEY = ["loc_id", "_day"]
_DAYS_PER_CHUNK = 1_024

# The JVM does not JIT-compile methods above this size, so have Spark fall back from whole-stage codegen for them.
_CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": 8_000}


def _sensors_in_ledger_order() -> Column:
    """Return a hub's ten sensors in ledger order: by device with nulls last, then by sensor."""

    def build_sort_key(slot: Column) -> Column:
        device = get_sensor_detail("device", slot)
        return struct(
            device.isNull().alias("is_unmapped"),
            device.alias("device"),
            slot.alias("slot"),
        )

    return sort_array(transform(lit(list(_SLOTS)), build_sort_key))


def _price_readings(data: MeterData, hubs_df: DataFrame) -> DataFrame:
    """Price the latest readings, returning `loc_id`, `epoch` and the per-sensor `_COST_COLUMNS` in ledger order."""
    homes_df = hubs_df.select(
        "loc_id", "state", "tz", _sensors_in_ledger_order()["slot"].alias("slots")
    )
    matched_df = match_tariffs(
        get_latest_readings(data.readings), homes_df, get_latest_tariffs(data.rates)
    )
    key_cols = ["loc_id", "epoch"]
    kwh_cols = (get("values", get("slots", i)).alias(f"kwh_{i}") for i in _SLOTS)
    cost_cols = (
        compute_cost(col(f"kwh_{i}"), col("rate")).alias(name)
        for i, name in enumerate(_COST_COLUMNS)
    )
    matched_df = matched_df.withColumns(
        {"epoch": col("ts"), "values": valid_sensor_values()}
    )
    return matched_df.select(*key_cols, "rate", *kwh_cols).select(*key_cols, *cost_cols)


def _with_cost_units(priced_df: DataFrame) -> DataFrame:
    """Add `_UNIT_COLUMNS` by converting `_COST_COLUMNS` to integer units, replacing nulls with 0."""
    unit_cols = (coalesce(cost_to_units(col(name)), lit(0)) for name in _COST_COLUMNS)
    return priced_df.withColumns(dict(zip(_UNIT_COLUMNS, unit_cols, strict=True)))


def _subtotals() -> tuple[list[Column], list[Column]]:
    """Return cumulative non-null counts and cumulative cost units across a reading's `_COST_COLUMNS`."""
    cumulative_counts = accumulate(
        col(name).isNotNull().cast("int") for name in _COST_COLUMNS
    )
    return list(cumulative_counts), list(accumulate(map(col, _UNIT_COLUMNS)))


def _compute_opening_balances(priced_df: DataFrame, hubs_df: DataFrame) -> DataFrame:
    """Return the totals of all prior days per hub and `_day`, with the time zone and ordered sensors (`lines`)."""
    daily_df = priced_df.groupBy(*_HUB_DAY_KEY).agg(
        F.sum("rows").alias("opening_rows"), F.sum("units").alias("opening_units")
    )
    amounts = {name: col(name) for name in ("opening_rows", "opening_units")}
    chunk = period_index(col("_day"), _DAYS_PER_CHUNK)
    balances_df = with_running_totals(
        daily_df, ["loc_id"], chunk, ["_day"], amounts, exclusive=True
    )
    return lookup_join(
        balances_df.fillna(0, list(amounts)),
        hubs_df.select("loc_id", "tz", _sensors_in_ledger_order().alias("lines")),
        ["loc_id"],
    )


def build_ledger(data: MeterData) -> DataFrame:
    """Return the rows of `price_by_month`, numbered per hub by epoch, device and sensor, with a running total.

    Ordering by epoch keeps the repeated hour at the end of DST chronological. Totals are computed before
    exploding sensors, which shuffles and sorts a tenth of the rows. Readings are priced once, and one
    shuffle by hub and day is reused for the daily totals, the intraday ordering and the device join.
    """
    hubs_df = build_hub_profiles(data.locations, data.mappings)
    # Make the day non-nullable so the join does not infer an IsNotNull filter, which would prevent shuffle reuse.
    day = coalesce(period_index(col("epoch"), DAY), lit(0))
    cumulative_counts, cumulative_units = _subtotals()
    priced_df = _with_cost_units(
        _price_readings(data, hubs_df).repartition("loc_id", day)
    )
    priced_df = priced_df.withColumns(
        {"_day": day, "rows": cumulative_counts[-1], "units": cumulative_units[-1]}
    ).drop(*_UNIT_COLUMNS)

    preceding_window = (
        Window.partitionBy(*_HUB_DAY_KEY)
        .orderBy("epoch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    intraday_totals = {
        name: coalesce(F.sum(name).over(preceding_window), lit(0))
        for name in ("rows", "units")
    }
    readings_df = priced_df.withColumns(intraday_totals).join(
        _compute_opening_balances(priced_df, hubs_df).hint("merge"), _HUB_DAY_KEY
    )

    sensor = get("lines", "index")
    return (
        _with_cost_units(readings_df)
        .select(
            "loc_id",
            "epoch",
            "lines",
            format_timestamp(to_local_seconds(col("epoch"), col("tz"))).alias(
                "local_ts"
            ),
            (col("opening_rows") + col("rows")).alias("rows_before"),
            (col("opening_units") + col("units")).alias("units_before"),
            array(*cumulative_counts).alias("rows"),
            array(*cumulative_units).alias("units"),
            array(*_COST_COLUMNS).alias("costs"),
        )
        .select(
            "*",
            posexplode(
                after_computing(col("costs"), "local_ts", "rows", "units")
            ).alias("index", "cost"),
        )
        .filter(col("cost").isNotNull())
        .select(
            "loc_id",
            (col("rows_before") + get("rows", "index")).alias("position"),
            "epoch",
            "local_ts",
            slot_to_sensor_id(sensor["slot"]).alias("sensor_id"),
            sensor["device"].alias("device"),
            "cost",
            units_to_cents(col("units_before") + get("units", "index")).alias(
                "running_cents"
            ),
        )
    )


def cost_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each hub's costs in chronological order, with a running total.

    The result is bound to an isolated session, so the small task size applies whenever it is evaluated.
    """
    settings = get_task_size_settings(Inputs(spark, data_dir).readings) | _CODEGEN_CONF
    return build_ledger(
        MeterData.load(create_isolated_session(spark, settings), data_dir)
    )
