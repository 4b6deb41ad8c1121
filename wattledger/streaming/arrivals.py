"""Streaming jobs that process readings by arrival time (`landed_at`).

A stateful function keyed by hub would send all rows of a high-volume hub to one task. To avoid that skew,
these jobs reduce each batch to one row per delivery with standard aggregations and store their state in tables.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    struct,
    when,
)

from wattledger.functions.clock import DAY, HOUR, WEEK, day_of, period_index
from wattledger.functions.sensors import sum_valid_kwh
from wattledger.operators.keyed import lookup_join
from wattledger.operators.ordered import with_running_totals
from wattledger.plans.curated import drop_future_readings, get_valid_readings
from wattledger.plans.pricing.requests import with_typed_dates
from wattledger.schemas import DATE, DOUBLE, INT, LONG, TEXT, TableSpec, columns
from wattledger.session import computed_once, materialize, scratch_space
from wattledger.sinks.tables import Lake
from wattledger.sinks.versioned import hash_bucket
from wattledger.sources.inputs import Inputs
from wattledger.sources.raw import MAX_BATCH_BYTES
from wattledger.storage import SharedPath
from wattledger.streaming.backlog import STEP_ROWS, ArrivalOrderedJob
from wattledger.streaming.job import StreamJob, get_job_folder

ALERTS = TableSpec(
    "alerts", columns(loc_id=TEXT, utc_day=DATE, alert_at=LONG, kwh_at_alert=DOUBLE)
)
_DAILY_TOTALS = TableSpec(
    "day_totals", columns(*ALERTS.schema, landed_at=LONG, kwh=DOUBLE), ("utc_day",)
)

_LATENESS_SCHEMA = columns(
    loc_id=TEXT, readings=LONG, late_readings=LONG, max_behind=LONG, newest_ts=LONG
)
_HUB_WATERMARKS = TableSpec(
    "hub_marks",
    columns(*_LATENESS_SCHEMA, landed_at=LONG, mark=LONG, bucket=INT),
    sorted_by=("bucket",),
)
_HUB_BUCKETS = 4_096

_REQUESTS = TableSpec(
    "requests",
    columns(
        request_id=LONG,
        loc_id=TEXT,
        date_from=DATE,
        date_to=DATE,
        requested_at=LONG,
        batch=LONG,
    ),
)
_DELIVERIES = TableSpec(
    "deliveries",
    columns(loc_id=TEXT, dt=DATE, landed_at=LONG, readings=LONG, batch=LONG),
)
_MATCHES = TableSpec(
    "matches",
    columns(
        request_id=LONG,
        loc_id=TEXT,
        late_readings=LONG,
        first_landed_at=LONG,
        last_landed_at=LONG,
    ),
)


class BudgetAlerts(ArrivalOrderedJob):
    """Appends one alert per hub and UTC day, for the first delivery at which the daily energy total reaches the budget.

    An alert stays pending until a later delivery confirms that the triggering one is complete, or `flush` is called.
    Each step reads only the day partitions that have new readings or pending alerts.
    """

    def __init__(
        self, folder: SharedPath, budget_kwh: float = 30.0, step_rows: int = STEP_ROWS
    ):
        super().__init__(folder, step_rows)
        self.budget_kwh = budget_kwh
        self.totals = self.versioned(_DAILY_TOTALS)
        self.alerts = self.table(ALERTS)

    def take_step(self, df: DataFrame, step: int, max_landed_at: int | None) -> dict:
        deliveries = get_valid_readings(df).groupBy(
            "loc_id", day_of(col("ts")).alias("utc_day"), "landed_at"
        )
        self.totals.update(
            deliveries.agg(F.sum(sum_valid_kwh()).alias("kwh")), self._advance, step
        )
        days = [
            *self.totals.written_in(step),
            *self.note_of(step - 1).get("held_days", []),
        ]
        self._release(days, col("alert_at") < max_landed_at, self.key(step))
        pending_days = self.totals.partitions_of(
            self.totals.read(days).filter(col("alert_at") == max_landed_at)
        )
        return {"held_days": list(map(str, pending_days))}

    def flush(self) -> None:
        """Treat the last delivery as complete and append its pending alerts."""
        last_step = self.totals.version
        self._release(
            self.note_of(last_step).get("held_days", []),
            col("alert_at").isNotNull(),
            f"flush-{last_step}",
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _advance(self, stored_totals: DataFrame, deliveries: DataFrame) -> DataFrame:
        """Merge new deliveries into the daily totals and record when each total first reaches the budget.

        A stored total covers all earlier deliveries for its day and is treated as one delivery at their latest `landed_at`.
        """
        keys = ["loc_id", "utc_day"]
        landed_at = col("landed_at")
        finalized_alert = when(
            col("alert_at") < landed_at, struct("alert_at", "kwh_at_alert")
        )
        delivery_totals = (
            stored_totals.unionByName(deliveries, allowMissingColumns=True)
            .groupBy(*keys, "landed_at")
            .agg(F.sum("kwh").alias("kwh"), F.min(finalized_alert).alias("settled"))
        )
        # Window partitions are bounded: each hub and day has at most one row per second of arrival time.
        running_total = F.sum("kwh").over(
            Window.partitionBy(*keys).orderBy("landed_at")
        )
        candidate_alert = when(
            F.round("total", 6) >= self.budget_kwh,
            struct(landed_at.alias("alert_at"), col("total").alias("kwh_at_alert")),
        )
        daily_totals = delivery_totals.withColumn("total", running_total).groupBy(*keys)
        daily_totals = daily_totals.agg(
            F.max(landed_at).alias("landed_at"),
            F.max("total").alias("kwh"),
            coalesce(F.min("settled"), F.min(candidate_alert)).alias("alert"),
        )
        return daily_totals.select("*", "alert.*")

    def _release(self, days: list[str], is_due: Column, commit_key: str) -> None:
        existing_alerts = self.alerts.read().filter(
            col("utc_day").isin([date.fromisoformat(day) for day in days])
        )
        self.alerts.append(
            self.totals.read(days)
            .filter(is_due)
            .join(existing_alerts, ["loc_id", "utc_day"], "left_anti"),
            commit_key,
        )


class LateReadings(ArrivalOrderedJob):
    """Counts, per hub, the readings that lag the hub's watermark by more than `tolerance`.

    The watermark is the latest event time in the hub's earlier deliveries. The state stores the latest
    event time both including and excluding the last delivery, so a delivery can span steps. Each step
    reads only the buckets of the hubs it contains and appends one row per hub.
    """

    def __init__(
        self, folder: SharedPath, tolerance: int = 6 * HOUR, step_rows: int = STEP_ROWS
    ):
        super().__init__(folder, step_rows)
        self.tolerance = tolerance
        self.hubs = self.change_log(_HUB_WATERMARKS, _aggregate_by_hub)

    def take_step(self, df: DataFrame, step: int, max_landed_at: int | None) -> dict:
        readings = get_valid_readings(drop_future_readings(df))
        readings = readings.select(
            "loc_id",
            "ts",
            "landed_at",
            hash_bucket("loc_id", _HUB_BUCKETS).alias("bucket"),
        )
        with scratch_space(self.spark, "step") as scratch:
            readings = materialize(readings, scratch)
            buckets = [
                row.bucket for row in readings.select("bucket").distinct().collect()
            ]
            self.hubs.add(
                self._judge(self.hubs.read(col("bucket").isin(buckets)), readings), step
            )
        return {}

    def result(self) -> DataFrame:
        return self.hubs.read().select(*_LATENESS_SCHEMA.names)

    def _judge(self, hub_state: DataFrame, readings: DataFrame) -> DataFrame:
        landed_at, ts = col("landed_at"), col("ts")
        event_times = readings.select("loc_id", "landed_at", "ts")
        event_times = event_times.union(
            hub_state.select("loc_id", landed_at, "newest_ts")
        )
        event_times = event_times.union(
            hub_state.select("loc_id", landed_at - 1, "mark")
        )
        deliveries = event_times.groupBy("loc_id", "landed_at").agg(
            F.max(ts).alias("ts")
        )
        watermarks = with_running_totals(
            deliveries,
            ["loc_id"],
            period_index(landed_at, DAY),
            ["landed_at"],
            {"mark": ts},
            F.max,
            exclusive=True,
        )

        lateness = when(col("mark") - ts > self.tolerance, col("mark") - ts)
        is_late = lateness.isNotNull().cast("int")
        return lookup_join(
            readings, watermarks.drop("ts"), ["loc_id", "landed_at"]
        ).withColumns(
            {
                "readings": lit(1),
                "late_readings": is_late,
                "max_behind": lateness,
                "newest_ts": ts,
            }
        )


def _aggregate_by_hub(marks: DataFrame) -> DataFrame:
    return marks.groupBy("bucket", "loc_id").agg(
        *(
            F.sum(col_name).alias(col_name)
            for col_name in ("readings", "late_readings")
        ),
        *(
            F.max(col_name).alias(col_name)
            for col_name in ("max_behind", "newest_ts", "landed_at", "mark")
        ),
    )


class StaleRequests(StreamJob):
    """Finds pricing requests whose hub and date range received more readings within a week after the request.

    The input is the union of both streams, built by `interleave`, in any order. A stream-stream join
    would keep every reading in state. This job stores one row per delivery instead, and matches each
    request-delivery pair in the batch where the second of the two arrives.
    """

    def __init__(self, folder: SharedPath):
        super().__init__(folder)
        self.requests, self.deliveries, self.matches = map(
            self.table, (_REQUESTS, _DELIVERIES, _MATCHES)
        )

    @staticmethod
    def interleave(requests: DataFrame, readings: DataFrame) -> DataFrame:
        valid_requests = with_typed_dates(requests).filter("date_from <= date_to")
        combined = valid_requests.unionByName(
            readings.select("loc_id", "dt", "landed_at"), allowMissingColumns=True
        )
        return combined.filter(col("loc_id").isNotNull())

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        commit_key = self.key(batch_id)
        is_request = col("request_id").isNotNull()
        batch_df = batch_df.withColumn("batch", lit(batch_id))
        with computed_once(
            batch_df.groupBy(*batch_df.columns).agg(count("*").alias("readings"))
        ) as aggregated_df:
            self.requests.append(aggregated_df.filter(is_request), commit_key)
            self.deliveries.append(aggregated_df.filter(~is_request), commit_key)

        requests = self.requests.read()
        deliveries = self.deliveries.read()
        is_new = col("batch") == batch_id
        new_requests = requests.filter(is_new)
        new_deliveries = deliveries.filter(is_new)
        candidate_deliveries = deliveries.filter(
            _is_within_week_of_range("landed_at", new_requests, "requested_at")
        )
        prior_requests = requests.filter(
            ~is_new
            & _is_within_week_of_range("requested_at", new_deliveries, "landed_at")
        )
        pairs = _join_requests_to_deliveries(new_requests, candidate_deliveries).union(
            _join_requests_to_deliveries(prior_requests, new_deliveries)
        )
        self.matches.append(_aggregate_by_request(pairs), commit_key)

    def result(self) -> DataFrame:
        return _aggregate_by_request(self.matches.read())


def _is_within_week_of_range(
    time_col: str, other_df: DataFrame, other_time_col: str
) -> Column:
    """Return a predicate that checks whether `time_col` is within a week of the time range of `other_df`.

    Filtering on it lets Spark skip older data files.
    """
    lower_bound, upper_bound = other_df.agg(
        F.min(other_time_col) - WEEK, F.max(other_time_col) + WEEK
    ).first()
    return col(time_col).between(lower_bound, upper_bound)


def _join_requests_to_deliveries(
    requests: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Match requests to the deliveries that make them stale, using an equi-join on hub and arrival day."""
    requested_at = col("requested_at")
    landed_at = col("landed_at")
    days = explode(
        sequence(
            period_index(requested_at + 1, DAY), period_index(requested_at + WEEK, DAY)
        )
    )
    requests = requests.drop("batch").withColumn("day", days)
    return (
        lookup_join(
            deliveries.withColumn("day", period_index(landed_at, DAY)),
            requests,
            ["loc_id", "day"],
        )
        .filter(
            (landed_at - requested_at).between(1, WEEK)
            & expr("dt BETWEEN date_from AND date_to")
        )
        .select("request_id", "loc_id", "readings", landed_at, landed_at)
        .toDF(*_MATCHES.schema.names)
    )


def _aggregate_by_request(matches: DataFrame) -> DataFrame:
    return matches.groupBy("request_id", "loc_id").agg(
        F.sum("late_readings").alias("late_readings"),
        F.min("first_landed_at").alias("first_landed_at"),
        F.max("last_landed_at").alias("last_landed_at"),
    )


def stream_budget_alerts(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    finished: bool = False,
    step_rows: int = STEP_ROWS,
) -> DataFrame:
    """Alert once per hub and day when the energy received for that day reaches a budget.

    A run backed by a lake can be resumed, so its last delivery may be incomplete. That delivery's
    alerts stay pending until the next delivery, unless the caller marks the input as `finished`. A
    backlog is processed in `landed_at` order, about `step_rows` readings at a time.
    """
    job = BudgetAlerts(
        get_job_folder(spark, lake, "budget_alerts"), step_rows=step_rows
    )
    job.catch_up(Inputs(spark, data_dir).stream("hub_readings"))
    if finished or lake is None:
        job.flush()
    return job.result()


def stream_late_readings(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    step_rows: int = STEP_ROWS,
) -> DataFrame:
    """Detect readings that arrive after much newer readings from the same hub.

    A backlog is processed in `landed_at` order, about `step_rows` readings at a time.
    """
    job = LateReadings(
        get_job_folder(spark, lake, "late_readings"), step_rows=step_rows
    )
    return job.catch_up(Inputs(spark, data_dir).stream("hub_readings"))


def stream_stale_requests(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Find the pricing requests that later readings have made stale."""
    inputs = Inputs(spark, data_dir)
    requests, readings = (
        inputs.stream(name, MAX_BATCH_BYTES)
        for name in ("pricing_requests", "hub_readings")
    )
    job = StaleRequests(get_job_folder(spark, lake, "stale_requests"))
    return job.catch_up(job.interleave(requests, readings))
