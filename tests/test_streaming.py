"""Streaming jobs produce the same result regardless of batch boundaries and restarts."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    HUB,
    MORNING_TS,
    make_arrow_table,
    list_data_files,
    frame,
    make_mapping,
    make_reading,
    rows,
    write_files,
)
from tests.compare import assert_same_rows, run_sql
from wattledger.crosscheck import statement
from wattledger.schemas import RAW_USAGE
from wattledger.session import session_settings
from wattledger.sources.inputs import Inputs
from wattledger.sources.raw import read_lines
from wattledger.streaming.arrivals import (
    BudgetAlerts,
    LateReadings,
    StaleRequests,
    stream_budget_alerts,
)
from wattledger.streaming.job import StreamJob
from wattledger.streaming.loading import CurrentMappings, DistinctReadings, UsageIngest
from wattledger.streaming.totals import (
    HourlyEnergy,
    HubSessions,
    LivePricing,
    SlidingLoad,
)

NUM_DELIVERIES = 3
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}


@dataclass(frozen=True)
class StreamCase:
    make: Callable[..., StreamJob]
    statics: tuple[str, ...] = ()
    tables: tuple[str, ...] = ("hub_readings",)
    in_arrival_order: bool = False
    settings: dict = field(default_factory=dict)


CASES = {
    "stream_usage_ingest": StreamCase(UsageIngest, tables=("usage_lines",)),
    "stream_dedupe_readings": StreamCase(DistinctReadings),
    "stream_current_mappings": StreamCase(CurrentMappings, tables=("sensor_mappings",)),
    "stream_price_usage": StreamCase(
        LivePricing, ("hub_locations", "sensor_mappings", "electricity_rates")
    ),
    "stream_hourly_energy": StreamCase(
        HourlyEnergy, ("hub_locations",), settings=NO_BROADCASTS
    ),
    "stream_sliding_load": StreamCase(SlidingLoad),
    "stream_hub_sessions": StreamCase(HubSessions),
    "stream_budget_alerts": StreamCase(BudgetAlerts, in_arrival_order=True),
    "stream_late_readings": StreamCase(LateReadings, in_arrival_order=True),
    "stream_stale_requests": StreamCase(
        StaleRequests, tables=("pricing_requests", "hub_readings")
    ),
}


def deliver(input_dir: Path, table_name: str, table, delivery_id: int) -> None:
    (input_dir / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table, input_dir / f"{table_name}.parquet" / f"{delivery_id}.parquet"
    )


def inject_failure_after_write(job: StreamJob) -> StreamJob:
    """Make a job fail after writing a batch but before checkpointing, so a restart replays the batch."""
    original_commit = job.commit

    def commit_and_fail(batch_df, batch_id):
        original_commit(batch_df, batch_id)
        raise RuntimeError("stopped before the checkpoint")

    job.commit = commit_and_fail
    return job


@pytest.mark.parametrize("name", CASES)
def test_batches_and_restarts_do_not_change_the_result(
    spark, folder, tmp_path, hostile_dir, name
):
    case, input_dir = CASES[name], tmp_path / "inbox"
    tables = {
        table: pq.read_table(f"{hostile_dir}/{table}.parquet") for table in case.tables
    }
    if case.in_arrival_order:
        tables = {
            table: arrow_table.sort_by("landed_at")
            for table, arrow_table in tables.items()
        }

    def create_job() -> StreamJob:
        return case.make(
            folder / "job", *map(Inputs(spark, hostile_dir).table, case.statics)
        )

    def read_stream():
        streams = [Inputs(spark, str(input_dir)).stream(table) for table in case.tables]
        return StaleRequests.interleave(*streams) if len(streams) > 1 else streams[0]

    with session_settings(spark, case.settings):
        for delivery_id in range(NUM_DELIVERIES):
            for table, arrow_table in tables.items():
                chunk_size = arrow_table.num_rows // NUM_DELIVERIES + 1
                deliver(
                    input_dir,
                    table,
                    arrow_table.slice(delivery_id * chunk_size, chunk_size),
                    delivery_id,
                )
            if delivery_id == 1:
                with pytest.raises(Exception, match="stopped before the checkpoint"):
                    inject_failure_after_write(create_job()).catch_up(read_stream())
            (job := create_job()).catch_up(read_stream())
    if isinstance(job, BudgetAlerts):
        job.flush()
    assert_same_rows(job.result(), run_sql(statement(name), hostile_dir))
    if isinstance(job, LivePricing):
        assert (
            job.result().agg(F.sum("value_count")).first()[0]
            == job.priced.read().count()
        )


def feed(job: StreamJob, batch_id: int, *readings: dict) -> list[tuple]:
    job.commit(frame(job.spark, "hub_readings", readings), batch_id)
    return rows(job.result())


def test_alert_is_emitted_after_delivery_completes_and_never_updated(folder):
    job = BudgetAlerts(folder)
    alert = (HUB, date(2019, 12, 21), 5, 33.0)
    assert (
        feed(
            job,
            0,
            make_reading(MORNING_TS, 20.0, landed_at=4),
            make_reading(MORNING_TS + 1, 11.0, landed_at=5),
        )
        == []
    )
    next_delivery = make_reading(MORNING_TS, 1.0, loc_id="other", landed_at=6)
    assert feed(
        job, 1, make_reading(MORNING_TS + 2, 2.0, landed_at=5), next_delivery
    ) == [alert]
    assert feed(job, 2, make_reading(MORNING_TS + 3, 50.0, landed_at=7)) == [alert]
    job.flush()
    assert rows(job.result()) == [alert]


def test_delivery_split_across_runs_emits_one_alert_with_full_total(
    spark, lake, tmp_path
):
    for index, kwh in enumerate((31.0, 5.0)):
        deliver(
            tmp_path,
            "hub_readings",
            make_arrow_table(
                "hub_readings", [make_reading(MORNING_TS, kwh, landed_at=5)]
            ),
            index,
        )
        assert rows(stream_budget_alerts(spark, str(tmp_path), lake)) == []
    assert rows(stream_budget_alerts(spark, str(tmp_path), lake, finished=True)) == [
        (HUB, date(2019, 12, 21), 5, 36.0)
    ]


@pytest.mark.parametrize("make", [BudgetAlerts, LateReadings])
def test_rejects_out_of_order_batch(folder, make):
    job = make(folder)
    feed(job, 0, make_reading(landed_at=MORNING_TS + 9))
    feed(job, 1)
    with pytest.raises(ValueError, match="landed at"):
        feed(
            job,
            2,
            make_reading(landed_at=MORNING_TS + 8),
            make_reading(landed_at=MORNING_TS + 10),
        )


@pytest.mark.parametrize("make", [BudgetAlerts, HubSessions, CurrentMappings])
def test_small_batch_does_not_read_or_rewrite_old_state(spark, folder, make):
    def make_batch(day: int):
        if make is CurrentMappings:
            return frame(spark, "sensor_mappings", [make_mapping(last_modified=day)])
        return frame(
            spark, "hub_readings", [make_reading(MORNING_TS + day * 86_400, 1.0)]
        )

    job = make(folder)
    job.commit(make_batch(0), 0)
    old_files = [path for path in list_data_files(folder) if "version=0" in path.parts]
    for path in old_files:
        path.write_text("unreadable on purpose")
    job.commit(make_batch(1), 1)
    assert old_files and all(
        path.read_text() == "unreadable on purpose" for path in old_files
    )


def test_deduplicates_readings_within_and_across_batches(folder):
    job = DistinctReadings(folder)
    for batch_id, values in enumerate([(1.0, 1.0), (1.0, None), (None, 2.0)]):
        job.commit(
            job.transform(
                frame(
                    job.spark,
                    "hub_readings",
                    [make_reading(MORNING_TS, kwh) for kwh in values],
                )
            ),
            batch_id,
        )
    assert rows(job.result(), "s_01") == [(1.0,), (2.0,), (None,)]


def test_lateness_is_measured_against_earlier_deliveries_only(folder):
    job = LateReadings(folder)
    landed_at = MORNING_TS + 100_000
    feed(
        job,
        0,
        make_reading(MORNING_TS, landed_at=landed_at - 1),
        make_reading(MORNING_TS + 50_000, landed_at=landed_at),
    )
    same_delivery = make_reading(MORNING_TS + 1, landed_at=landed_at), make_reading(
        MORNING_TS - 21_601, landed_at=landed_at
    )
    assert feed(job, 1, *same_delivery) == [(HUB, 4, 1, 21_601, MORNING_TS + 50_000)]


def test_late_reading_merges_two_sessions(folder):
    job = HubSessions(folder)
    assert (
        len(
            feed(
                job,
                0,
                make_reading(MORNING_TS, 1.0),
                make_reading(MORNING_TS + 14_400, 2.0),
            )
        )
        == 2
    )
    assert feed(job, 1, make_reading(MORNING_TS + 7_200)) == [
        (HUB, MORNING_TS, MORNING_TS + 14_400, 3, 3.0)
    ]


def test_running_stream_ingests_new_raw_files(folder, tmp_path):
    (tmp_path / "raw/dt=2019-12-21").mkdir(parents=True)
    job = UsageIngest(folder / "job")
    query = job.start(
        read_lines(folder / "raw", RAW_USAGE.folder_schema, stream=True),
        every="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        for name, text in {
            "first.json": '{"ts":1}\ncut {',
            "late.json": '{"ts":2,"loc_id":"x"}',
        }.items():
            write_files(tmp_path, {name: text})
            (tmp_path / name).rename(tmp_path / "raw/dt=2019-12-21" / name)
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows(job.result()) == [(date(2019, 12, 21), 2, 1, 1, 2)]


def test_late_file_is_loaded_regardless_of_modification_time(folder, tmp_path):
    def run_ingest() -> list[tuple]:
        lines_df = read_lines(folder / "raw", RAW_USAGE.folder_schema, stream=True)
        return rows(UsageIngest(folder / "job").catch_up(lines_df), "loaded")

    write_files(tmp_path / "raw", {"dt=2019-12-21/prompt.json": "{}"})
    assert run_ingest() == [(1,)]
    write_files(tmp_path / "raw", {"dt=2019-12-21/late.json": "{}"})
    os.utime(tmp_path / "raw/dt=2019-12-21/late.json", (MORNING_TS, MORNING_TS))
    assert run_ingest() == [(2,)]


def test_backlog_is_processed_in_bounded_batches(spark, folder, tmp_path):
    for delivery_id in range(3):
        deliver(
            tmp_path / "inbox",
            "hub_readings",
            make_arrow_table("hub_readings", [make_reading(MORNING_TS, 6.0)]),
            delivery_id,
        )
    job = SlidingLoad(folder / "job")
    query = job.start(
        Inputs(spark, str(tmp_path / "inbox")).stream("hub_readings", max_batch_bytes=1)
    )
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1, 1]
    assert rows(job.result(), "readings", "kwh") == [(3, 18.0)] * 3
