"""Streaming aggregations of energy and cost. Readings may arrive out of order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    rand,
    timestamp_seconds,
    unix_seconds,
    window,
)

from wattledger.functions.clock import HOUR, hour_start
from wattledger.functions.money import CENTS_TYPE, sum_cents
from wattledger.functions.sensors import sum_valid_kwh
from wattledger.operators.keyed import fits_broadcast, salted_lookup_join
from wattledger.operators.timeseries import merge_spans
from wattledger.plans.curated import (
    get_current_homes,
    get_latest_tariffs,
    get_valid_readings,
)
from wattledger.plans.pricing.monthly import (
    PRICED_VALUES,
    build_hub_profiles,
    match_tariffs,
    price_values,
)
from wattledger.schemas import DATE, DOUBLE, LONG, TEXT, TableSpec, columns
from wattledger.session import materialize, scratch_space, tune_for_bulk_writes
from wattledger.sinks.tables import Lake
from wattledger.sources.inputs import Inputs
from wattledger.sources.raw import MAX_BATCH_BYTES
from wattledger.storage import SharedPath
from wattledger.streaming.job import RunningAggregate, StreamJob, get_job_folder

DAILY_COSTS = TableSpec(
    "daily_costs",
    columns(
        loc_id=TEXT, local_day=DATE, value_count=LONG, kwh=DOUBLE, cost_cents=CENTS_TYPE
    ),
    ("local_day",),
)
HOURLY_ENERGY = TableSpec(
    "hourly_energy", columns(state=TEXT, hour_start=LONG, readings=LONG, kwh=DOUBLE)
)
HIGH_LOAD = TableSpec(
    "high_load", columns(loc_id=TEXT, window_start=LONG, readings=LONG, kwh=DOUBLE)
)
SESSIONS = TableSpec(
    "sessions",
    columns(loc_id=TEXT, start_ts=LONG, end_ts=LONG, readings=LONG, kwh=DOUBLE),
)

_SALT_BUCKETS = 16


def _select_energy(readings: DataFrame) -> DataFrame:
    return get_valid_readings(readings).select(
        "loc_id", "ts", sum_valid_kwh().alias("kwh")
    )


def _energy_aggregates() -> tuple[Column, Column]:
    return count("*").alias("readings"), F.sum("kwh").alias("kwh")


class LivePricing(StreamJob):
    """Prices every incoming reading, including duplicates, and incrementally updates each hub's daily cost.

    Locations, mappings and tariffs are read once, when the job is initialized.
    """

    def __init__(
        self,
        folder: SharedPath,
        locations: DataFrame,
        mappings: DataFrame,
        rates: DataFrame,
    ):
        super().__init__(folder)
        self.hubs = materialize(build_hub_profiles(locations, mappings))
        self.tariffs = materialize(get_latest_tariffs(rates))
        self.priced = self.table(PRICED_VALUES)
        self.daily = self.versioned(DAILY_COSTS)

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        with scratch_space(spark, "matched") as scratch_dir, tune_for_bulk_writes(
            spark
        ):
            # Join tariffs and rebalance by day once for both tables. Readings are exploded only when read back.
            matched_df = match_tariffs(
                get_valid_readings(batch_df), self.hubs, self.tariffs
            ).hint("rebalance", "local_day")
            priced_df = price_values(materialize(matched_df, scratch_dir))
            self.priced.append(priced_df, self.key(batch_id), rebalance=False)
            self._add_to_daily(priced_df, batch_id)

    def _add_to_daily(self, priced_df: DataFrame, batch_id: int) -> None:
        batch_totals_df = priced_df.groupBy("loc_id", "local_day").agg(
            count("*").alias("value_count"),
            F.sum("kwh").alias("kwh"),
            sum_cents(col("cost")).alias("cost_cents"),
        )

        def merge_totals(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            sum_exprs = (
                F.sum(name).alias(name) for name in ("value_count", "kwh", "cost_cents")
            )
            return (
                existing_df.unionByName(new_df)
                .groupBy("loc_id", "local_day")
                .agg(*sum_exprs)
            )

        self.daily.update(batch_totals_df, merge_totals, batch_id)

    def result(self) -> DataFrame:
        return self.daily.read()


class HourlyEnergy(RunningAggregate):
    """Aggregates reading counts and energy by home state and UTC hour. Hubs without a home get a null state."""

    def __init__(self, folder: SharedPath, locations: DataFrame):
        super().__init__(folder, HOURLY_ENERGY, ["state", "hour_start"])
        self.states = materialize(get_current_homes(locations).drop("tz"))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        if fits_broadcast(self.states):
            enriched_df = _select_energy(stream_df).join(
                broadcast(self.states), "loc_id", "left"
            )
        else:
            # Resent readings are identical in every column, so only a random salt can spread them across partitions.
            enriched_df = salted_lookup_join(
                _select_energy(stream_df),
                self.states,
                ["loc_id"],
                "left",
                rand(0),
                _SALT_BUCKETS,
            )
        return enriched_df.groupBy(
            "state", hour_start(col("ts")).alias("hour_start")
        ).agg(*_energy_aggregates())


class SlidingLoad(RunningAggregate):
    """Finds three-hour sliding windows, starting on each hour, in which a hub used at least `min_kwh`.

    Totals never decrease, so an emitted window never has to be retracted.
    """

    def __init__(self, folder: SharedPath, min_kwh: float = 15.0):
        super().__init__(folder, HIGH_LOAD, ["loc_id", "window_start"])
        self.min_kwh = min_kwh

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            _select_energy(stream_df)
            .groupBy("loc_id", window(timestamp_seconds("ts"), "3 hours", "1 hour"))
            .agg(*_energy_aggregates())
            .filter(F.round("kwh", 6) >= self.min_kwh)
            .withColumn("window_start", unix_seconds("window.start"))
        )


class HubSessions(StreamJob):
    """Sessionizes each hub's readings into periods of continuous reporting. A late reading can merge two sessions.

    Spark's session windows only emit a session once a watermark has closed it, and would then drop
    late readings. Instead, each batch appends its own sessions, which are merged with existing ones on read.
    """

    def __init__(self, folder: SharedPath, max_gap: int = 2 * HOUR):
        super().__init__(folder)
        self.sessions = self.change_log(
            SESSIONS,
            lambda spans: merge_spans(spans, max_gap, sums=["readings", "kwh"]),
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        spans_df = _select_energy(batch_df).withColumns(
            {"start_ts": col("ts"), "end_ts": col("ts"), "readings": lit(1)}
        )
        self.sessions.add(spans_df, batch_id)

    def result(self) -> DataFrame:
        return self.sessions.read()


def _stream_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).stream("hub_readings", MAX_BATCH_BYTES)


def stream_price_usage(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Price readings as they arrive and return each hub's cost per local day."""
    inputs = Inputs(spark, data_dir)
    job = LivePricing(
        get_job_folder(spark, lake, "price_usage"),
        inputs.locations,
        inputs.mappings,
        inputs.rates,
    )
    return job.catch_up(_stream_readings(spark, data_dir))


def stream_hourly_energy(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Update hourly energy totals per state as readings arrive."""
    job = HourlyEnergy(
        get_job_folder(spark, lake, "hourly_energy"), Inputs(spark, data_dir).locations
    )
    return job.catch_up(_stream_readings(spark, data_dir))


def stream_sliding_load(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Flag hubs with high energy usage in any three-hour sliding window."""
    return SlidingLoad(get_job_folder(spark, lake, "sliding_load")).catch_up(
        _stream_readings(spark, data_dir)
    )


def stream_hub_sessions(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Track each hub's sessions of continuous reporting as readings arrive."""
    return HubSessions(get_job_folder(spark, lake, "hub_sessions")).catch_up(
        _stream_readings(spark, data_dir)
    )
