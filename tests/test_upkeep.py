"""Maintained tables match a full recomputation, and corrections are idempotent."""

from __future__ import annotations

import shutil
from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import (
    DAY,
    HUB,
    MORNING_TS,
    list_data_files,
    frame,
    location,
    make_meter_data,
    make_reading,
    rows,
    tariffs,
)
from tests.compare import assert_same_rows
from wattledger.plans.billing.summaries import DASHBOARD, EXTRACTS, refresh_extracts
from wattledger.plans.pricing.monthly import price_by_month
from wattledger.plans.quality.readings import (
    CLEAN_READINGS,
    REJECTED_READINGS,
    split_readings,
)
from wattledger.plans.upkeep.layout import compact_readings
from wattledger.plans.upkeep.merges import (
    CURRENT_LOCATIONS,
    upsert_newer,
    deduplicate_locations,
)
from wattledger.plans.upkeep.retention import (
    ARCHIVE,
    READINGS,
    IncompleteErasureError,
    erase_hubs,
    expire_readings,
    history,
)
from wattledger.schemas import TableSpec
from wattledger.sinks.versioned import VersionedTable
from wattledger.sources.inputs import INPUT_SCHEMAS, MeterData

SECONDS_PER_DAY = 86_400


def test_upsert_moves_hub_between_partitions_without_rewriting_others(spark, folder):
    def make_locations(*records: dict):
        return deduplicate_locations(frame(spark, "hub_locations", records))

    table = VersionedTable(CURRENT_LOCATIONS, folder)
    table.replace(
        make_locations(
            location("mover", state="or"), location("stayer", state="ny", landed_at=5)
        )
    )
    incoming_df = make_locations(
        location("mover", state="ca", landed_at=2),
        location("stayer", landed_at=5),
        location("new", state="ca"),
    )
    assert rows(upsert_newer(table, incoming_df, ["hash"])) == [
        ("mover", "updated"),
        ("new", "inserted"),
    ]
    assert rows(table.read(), "hash", "state") == [
        ("mover", "ca"),
        ("new", "ca"),
        ("stayer", "ny"),
    ]
    assert [path.parent.name for path in list_data_files(folder / "version=1")] == [
        "state=ca"
    ]
    assert upsert_newer(table, incoming_df, ["hash"]).isEmpty() and table.version == 1


def test_expiry_preserves_history_and_resumes_after_interruption(
    spark, lake, monkeypatch
):
    readings, archive = (
        VersionedTable(spec, lake.root / spec.name, lake.database)
        for spec in (READINGS, ARCHIVE)
    )
    records = [
        make_reading(MORNING_TS - SECONDS_PER_DAY, 1.0),
        make_reading(MORNING_TS - SECONDS_PER_DAY + 1, 2.0),
        make_reading(MORNING_TS, 4.0),
    ]
    readings.replace(frame(spark, "hub_readings", [*records, records[0]]))
    expected_totals = [
        (HUB, DAY - timedelta(days=1), "s_01", 2, 3.0, 2.0),
        (HUB, DAY, "s_01", 1, 4.0, 4.0),
    ]
    original_replace = VersionedTable.replace

    def interrupt_before_delete(table, *args):
        if table is readings:
            raise KeyboardInterrupt
        original_replace(table, *args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(VersionedTable, "replace", interrupt_before_delete)
        expire_readings(readings, archive, DAY)
    assert rows(history(readings, archive).drop("archived")) == expected_totals
    for _ in range(2):
        expire_readings(readings, archive, DAY)
        assert rows(history(readings, archive)) == [
            (*expected_totals[0], True),
            (*expected_totals[1], False),
        ]
    assert rows(spark.sql(f"SHOW PARTITIONS {readings.name}")) == [("dt=2019-12-21",)]
    assert [path.parent.name for path in list_data_files(readings.folder)] == [
        "dt=2019-12-21"
    ]
    assert spark.table(archive.name).count() == 1


@pytest.mark.parametrize("is_stopped", [False, True])
def test_late_reading_is_added_to_archived_daily_totals(
    spark, lake, monkeypatch, is_stopped
):
    readings, archive = (
        VersionedTable(spec, lake.root / spec.name) for spec in (READINGS, ARCHIVE)
    )
    initial_records = [
        make_reading(MORNING_TS, 5.0, loc_id="a"),
        make_reading(MORNING_TS, 7.0, loc_id="b"),
    ]
    readings.replace(frame(spark, "hub_readings", initial_records))
    next_day = DAY + timedelta(days=1)
    original_replace = VersionedTable.replace
    with monkeypatch.context() as patch:
        if is_stopped:
            patch.setattr(
                VersionedTable,
                "replace",
                lambda table, *args: table is archive
                and original_replace(table, *args),
            )
        expire_readings(readings, archive, next_day)
    readings.update(
        frame(spark, "hub_readings", [make_reading(MORNING_TS + 60, 1.0, loc_id="a")]),
        DataFrame.unionByName,
    )
    for _ in range(3):
        assert rows(history(readings, archive), "loc_id", "value_count", "kwh") == [
            ("a", 2, 6.0),
            ("b", 1, 7.0),
        ]
        expire_readings(readings, archive, next_day)
    assert archive.read().agg(F.sum("kwh")).first()[0] == 13 and not list_data_files(
        readings.folder
    )


@pytest.mark.parametrize("job", ["erase", "expire"])
def test_job_fails_while_stale_files_contain_deleted_rows(spark, folder, job):
    def open_table(spec: TableSpec) -> VersionedTable:
        return VersionedTable(spec, folder / spec.name)

    def run_job() -> None:
        if job == "erase":
            erase_hubs(
                {"loc_id": [open_table(READINGS)]},
                spark.createDataFrame([("gone",)], "hub string"),
            )
        else:
            expire_readings(open_table(READINGS), open_table(ARCHIVE), DAY)

    open_table(READINGS).replace(
        frame(
            spark,
            "hub_readings",
            [make_reading(MORNING_TS - SECONDS_PER_DAY, loc_id="gone"), make_reading()],
        )
    )
    open_table(READINGS).replace(frame(spark, "hub_readings", [make_reading()]))
    for _ in range(2):
        with pytest.raises(IncompleteErasureError) as exc_info:
            run_job()
        assert exc_info.value.folders == [f"{folder}/readings/version=0/dt=2019-12-20"]
    shutil.rmtree(*exc_info.value.folders)
    run_job()
    assert rows(open_table(READINGS).read(), "loc_id") == [(HUB,)]


def test_erasure_removes_hub_rows_from_all_files(spark, lake):
    table = VersionedTable(READINGS, lake.root / READINGS.name, lake.database)
    records = [
        make_reading(loc_id=hub) for hub in ("gone", " GONE ", "stays", "", None)
    ] + [make_reading(MORNING_TS + SECONDS_PER_DAY, loc_id="gone")]
    table.replace(frame(spark, "hub_readings", records))
    hubs_df = spark.createDataFrame([("Gone",), (None,), ("",)], "hub string")
    report = rows(erase_hubs({"loc_id": [table]}, hubs_df))
    assert report == [
        ("readings", "dt=2019-12-21", 2, 1, 3, 1),
        ("readings", "dt=2019-12-22", 1, 1, 0, 0),
    ]
    assert {
        hub
        for path in list_data_files(table.folder)
        for hub in pq.read_table(path)["loc_id"].to_pylist()
    } == {"stays", "", None}
    assert (
        rows(erase_hubs({"loc_id": [table]}, hubs_df))
        == [("readings", "dt=2019-12-21", 0, 0, 3, 1)]
        and table.version == 1
    )


def test_union_of_clean_and_rejected_readings_equals_input(spark, lake, hostile_dir):
    data = MeterData.load(spark, hostile_dir)
    split_readings(data.readings, data.locations, lake)
    clean_df, rejected_df = (
        lake.table(spec).read() for spec in (CLEAN_READINGS, REJECTED_READINGS)
    )
    assert_same_rows(clean_df.unionByName(rejected_df.drop("verdict")), data.readings)


def test_refresh_replaces_all_extracts_with_consistent_totals(spark, folder):
    table = VersionedTable(DASHBOARD, folder)
    for kwh in (1.0, 2.0):
        data = make_meter_data(
            spark,
            [
                make_reading(MORNING_TS, kwh, kwh),
                make_reading(MORNING_TS + SECONDS_PER_DAY, kwh),
            ],
        )
        refresh_extracts(price_by_month(data), table)
    totals_df = table.read().groupBy("extract").agg(F.sum("cost_cents"))
    assert rows(totals_df) == [(name, Decimal(60)) for name in sorted(EXTRACTS)]


def test_compaction_preserves_rows_and_writes_one_file_per_small_partition(spark, lake):
    spec = TableSpec("arrived", INPUT_SCHEMAS["hub_readings"], ("dt",))
    source = lake.table(spec)
    compacted = lake.table(replace(spec, name="compacted"))
    for days_late in range(3):
        delivery = [
            make_reading(
                MORNING_TS, landed_at=MORNING_TS + days_late * SECONDS_PER_DAY
            ),
            make_reading(MORNING_TS + SECONDS_PER_DAY, loc_id=None),
        ]
        source.append(frame(spark, "hub_readings", delivery))
    report_df = compact_readings(source, compacted).drop("bytes_after")
    assert rows(report_df) == [(DAY, 3, 1, 3, 1), (DAY + timedelta(days=1), 3, 0, 1, 1)]
    assert rows(compacted.read()) == rows(source.read())
