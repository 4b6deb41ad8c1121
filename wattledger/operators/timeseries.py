"""Per-hub time series operators.

Readings must be unique on `(loc_id, ts)`. This caps each hub at 86,400 rows per day regardless of
how many it sent, so windows are partitioned by day rather than spanning a hub's full history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lag,
    last,
    lit,
    max_by,
    posexplode,
    sequence,
    when,
)

from wattledger.functions.clock import DAY, period_index
from wattledger.functions.sensors import valid_sensor_values, slot_to_sensor_id


def explode_sensors(readings: DataFrame, values: Column | None = None) -> DataFrame:
    """Explode each reading into ten rows with `slot` (0 to 9), `sensor_id` and `kwh`.

    `values` is a ten-element array that defaults to the valid sensor values, with null for the rest.
    Join and shuffle before this step, since it multiplies the row count by ten.
    """
    exploded = posexplode(valid_sensor_values() if values is None else values).alias(
        "slot", "kwh"
    )
    return readings.select("*", exploded).withColumn(
        "sensor_id", slot_to_sensor_id(col("slot"))
    )


def day_window() -> WindowSpec:
    """Return a time-ordered window per hub and day, for use on the output of `with_day_overlap`."""
    return Window.partitionBy("loc_id", "_day").orderBy("ts")


def with_day_overlap(readings: DataFrame, before: int, after: int = 0) -> DataFrame:
    """Add `_day` to each reading and replicate it into neighbouring days whose lookback or lookahead includes it.

    Each reading's `day_window` partition then contains all readings up to `before` seconds earlier and
    `after` seconds later. Filter on `is_own_day` afterwards to drop the copies.
    """
    ts = col("ts")
    return readings.withColumn(
        "_day",
        explode(
            sequence(period_index(ts - after, DAY), period_index(ts + before, DAY))
        ),
    )


def is_own_day() -> Column:
    return col("_day") == period_index(col("ts"), DAY)


def with_intervals(
    readings: DataFrame, min_seconds: int, max_seconds: int
) -> DataFrame:
    """Keep readings that are `min_seconds` to `max_seconds` after their hub's previous reading.

    The elapsed time in seconds is added as `interval`.
    """
    return (
        with_day_overlap(readings, before=max_seconds)
        .withColumn("interval", col("ts") - lag("ts").over(day_window()))
        .filter(is_own_day() & col("interval").between(min_seconds, max_seconds))
        .drop("_day")
    )


def join_as_of(readings: DataFrame, changes: DataFrame) -> DataFrame:
    """Join each reading to the last non-null value, at or before its `ts`, of each value column in `changes`.

    `changes` has `loc_id`, `ts` and the value columns, with at most one row per hub and timestamp. Each
    day with readings is seeded with one row holding the values carried forward from all earlier days.
    """
    value_cols = [name for name in changes.columns if name not in ("loc_id", "ts")]
    day = period_index(col("ts"), DAY)
    changes = changes.withColumns({"_day": day, "_asks": lit(False)})
    readings = readings.withColumns({"_day": day, "_asks": lit(True)})

    def forward_fill(df: DataFrame, window: WindowSpec) -> DataFrame:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        filled_cols = {
            name: last(name, ignorenulls=True).over(running_window)
            for name in value_cols
        }
        return df.withColumns(filled_cols).filter("_asks")

    last_values = (
        max_by(name, when(col(name).isNotNull(), col("ts"))).alias(name)
        for name in value_cols
    )
    day_end_values = changes.groupBy("loc_id", "_day", "_asks").agg(*last_values)
    days = (
        readings.select("loc_id", "_day", "_asks")
        .distinct()
        .unionByName(day_end_values, allowMissingColumns=True)
    )
    day_start_values = forward_fill(
        days, Window.partitionBy("loc_id").orderBy("_day", desc("_asks"))
    )

    seeded_changes = changes.unionByName(
        day_start_values.withColumn("_asks", lit(False)), allowMissingColumns=True
    )
    timeline = readings.unionByName(seeded_changes, allowMissingColumns=True)
    intraday_window = Window.partitionBy("loc_id", "_day").orderBy(
        asc_nulls_first("ts"), "_asks"
    )
    return forward_fill(timeline, intraday_window).drop("_day", "_asks")


def merge_spans(spans: DataFrame, max_gap: int, sums: Sequence[str] = ()) -> DataFrame:
    """Merge each hub's `(start_ts, end_ts)` spans that overlap or are at most `max_gap` seconds apart.

    The columns in `sums` are summed. Spans that start in the same `max_gap`-second bucket always
    merge, so they are pre-aggregated; the window then processes only a few rows per hub and day.
    """
    aggregates = [F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts")]
    aggregates += [F.sum(name).alias(name) for name in sums]
    hub_window = Window.partitionBy("loc_id").orderBy("start_ts")
    prev_max_end = F.max("end_ts").over(
        hub_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy("loc_id", period_index(col("start_ts"), max_gap))
        .agg(*aggregates)
        .withColumn(
            "_opens", coalesce(col("start_ts") - prev_max_end > max_gap, lit(True))
        )
        .withColumn("_span", count_if("_opens").over(hub_window))
        .groupBy("loc_id", "_span")
        .agg(*aggregates)
        .drop("_span")
    )
