from __future__ import annotations

import json
import re

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    HUB,
    MORNING_TS,
    PACIFIC,
    make_arrow_table,
    list_data_files,
    location,
    make_mapping,
    make_reading,
    rows,
    tariffs,
    write_files,
    write_inputs,
)
from wattledger.cli import main
from wattledger.jobs import JOBS


@pytest.fixture
def run(spark, capsys):
    def run_and_capture(*args: object) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    yield run_and_capture
    spark.catalog.setCurrentDatabase("default")


def test_raw_files_are_converted_priced_published_and_reported(run, spark, tmp_path):
    files = {
        "usage/dt=2019-12-21/a.json": json.dumps(
            {"loc_id": HUB, "ts": MORNING_TS, "data": {"s_01": 50}}
        ),
        "mappings/state=or/a.json": json.dumps(make_mapping()),
        "locations/state=or/a.csv": f"header\n,,,,,,,,97201,,{HUB},{PACIFIC}",
        "rates/a.xml": "<root><row><state>or</state><year>2019</year><to>08:59:59</to><rate>3</rate></row></root>",
    }
    write_files(tmp_path / "raw", files | {"rates/cut.xml": "<root>"})
    lake_args = ("--lake", tmp_path / "lake", "--database", "by_hand")
    with pytest.raises(SystemExit, match="run `convert` first"):
        run("price", *lake_args, "2019-12-21", "2019-12-21")
    run("convert", *lake_args, "--raw", tmp_path / "raw")
    assert re.search(
        r"usage_parquet\| *1\|", run("refresh", *lake_args, "--raw", tmp_path / "raw")
    )
    run("price", *lake_args, "2019-12-21", "2019-12-21", "--hub", HUB)
    run("publish", *lake_args)
    assert "was left as it is" in run("publish", *lake_args)
    assert "2019-12-21 08:00:00.000" in run("preview", *lake_args)
    assert "$1.50" in run("device-cost", *lake_args, "2019-12-21")
    assert "150.0" in run(
        "device-usage", *lake_args, "Kettle", "2019-12-21T08:00", "2019-12-21T09:00"
    )
    assert "97201" in run("postcodes", *lake_args, "OR")
    spark.sql("DROP TABLE by_hand.rates_parquet_malformed")
    assert "cut.xml" in run("sql", *lake_args, "SELECT * FROM rates_parquet_malformed")
    assert "Kettle" in run(
        "sql",
        *lake_args,
        "SELECT device FROM costs WHERE loc_id = :hub",
        "--bind",
        f"hub={HUB}",
    )
    assert "Kettle" not in run(
        "sql",
        *lake_args,
        "SELECT device FROM costs WHERE loc_id = :hub",
        "--bind",
        "hub=' OR ''='",
    )


def test_deliver_updates_costs_and_crawl_registers_tables(run, spark, tmp_path):
    tariff = "<state>or</state><year>2019</year><month>12</month><to>08:59:59</to><rate>3</rate>"
    files = {
        "usage/dt=2019-12-21/a.json": json.dumps(
            {"loc_id": HUB, "ts": MORNING_TS, "data": {"s_01": 50}}
        ),
        "mappings/state=or/a.json": json.dumps(make_mapping()),
        "locations/state=or/a.csv": f"header\n,,,,,,,,97201,,{HUB},{PACIFIC}",
        "rates/a.xml": f"<root><row>{tariff}</row></root>",
    }
    write_files(tmp_path / "raw", files)
    lake_args = ("--lake", tmp_path / "lake", "--database", "Delivered")
    assert re.search(
        r"inserted\| *1\|", run("deliver", *lake_args, "--raw", tmp_path / "raw")
    )
    spark.range(7, 8).write.parquet(str(tmp_path / "trees" / "fees"))
    assert "fees gained id" in run("crawl", *lake_args, tmp_path / "trees")
    assert "157.0" in run(
        "sql", *lake_args, "SELECT cost + (SELECT id FROM fees) FROM priced_values"
    )


def test_price_and_reconcile_handle_new_column_differing_only_by_case(run, tmp_path):
    raw_dir = tmp_path / "raw"
    lake_args = ("--lake", tmp_path / "lake", "--database", "namesakes")
    write_files(
        raw_dir,
        {
            "mappings/state=or/a.json": "{}",
            "locations/state=or/a.csv": "",
            "rates/a.xml": "<root/>",
        },
    )
    write_files(
        raw_dir,
        {
            "usage/dt=2019-12-21/a.json": json.dumps(
                {"loc_id": HUB, "ts": MORNING_TS, "TS": "other"}
            )
        },
    )
    run("refresh", *lake_args, "--raw", raw_dir)
    run("price", *lake_args, "2019-12-21", "2019-12-21")
    assert f"{MORNING_TS}|other" in run(
        "sql", *lake_args, "SELECT ts, TS FROM usage_parquet"
    )
    write_files(raw_dir, {"usage/dt=2019-12-22/b.json": "{}"})
    assert re.findall(r"2019-12-\d+", run("reconcile", *lake_args)) == ["2019-12-22"]

    built_lake_args = ("--lake", tmp_path / "built", "--database", "built")
    run(
        "build",
        *built_lake_args,
        "--raw",
        raw_dir,
        "--new-columns",
        "2019-12-21",
        "2019-12-21",
    )
    assert "other" in run("sql", *built_lake_args, "SELECT TS FROM usage_parquet")


def test_refreshed_tables_can_be_compacted(run, spark, tmp_path):
    raw_dir = tmp_path / "raw"
    lake_args = ("--lake", tmp_path / "lake", "--database", "refreshed")
    write_files(
        raw_dir,
        {
            "mappings/state=or/a.json": "{}",
            "locations/state=or/a.csv": "",
            "rates/a.xml": "<root/>",
        },
    )
    for i in range(2):
        write_files(raw_dir, {f"usage/dt=2019-12-21/{i}.json": json.dumps({"ts": i})})
        assert re.search(
            rf"usage_parquet\| *{i + 1}\|", run("refresh", *lake_args, "--raw", raw_dir)
        )
    run("compact", *lake_args, "usage_parquet", "usage_compact")
    assert [
        len(list_data_files(tmp_path / "lake" / name))
        for name in ("usage_parquet", "usage_compact")
    ] == [2, 1]
    assert rows(spark.table("refreshed.usage_compact"), "ts") == [(0,), (1,)]


def test_billing_rows_are_backfilled_and_repriced(run, tmp_path):
    lake_args = ("--lake", tmp_path / "lake", "--database", "billing")
    hub_inputs = {
        "hub_readings": [make_reading(MORNING_TS, 2.0)],
        "hub_locations": [location()],
    }
    initial_dir = write_inputs(
        tmp_path / "first", **hub_inputs, electricity_rates=tariffs(10.0)
    )
    corrected_dir = write_inputs(
        tmp_path / "corrected", **hub_inputs, electricity_rates=tariffs(12.5)
    )
    run("backfill", *lake_args, "--data", initial_dir, "2019-12-21", "2019-12-21")
    assert "20.0000|  25.0000" in run("reprice", *lake_args, "--data", corrected_dir)
    assert "25.0" in run("sql", *lake_args, "SELECT cost FROM priced_values")


def test_stream_resumes_from_lake_checkpoint(run, spark, tmp_path):
    data_dir = tmp_path / "data"
    lake_args = ("--lake", tmp_path / "lake", "--database", "streamed")
    for i in range(2):
        (data_dir / "hub_readings.parquet").mkdir(parents=True, exist_ok=True)
        batch = make_arrow_table("hub_readings", [make_reading(MORNING_TS + i, 1.0)])
        pq.write_table(batch, data_dir / "hub_readings.parquet" / f"{i}.parquet")
        run(
            "job",
            "stream_hub_sessions",
            *lake_args,
            "--data",
            data_dir,
            "--output",
            tmp_path / f"run{i}",
        )
    assert rows(spark.read.parquet(str(tmp_path / "run1"))) == [
        (HUB, MORNING_TS, MORNING_TS + 1, 2, 2.0)
    ]
    assert (tmp_path / "lake/hub_sessions/checkpoint/commits/1").exists()


def test_job_writes_all_result_rows(run, spark, tmp_path, small_dir):
    run("job", "reporting_gaps", "--data", small_dir, "--output", tmp_path / "gaps")
    assert (
        spark.read.parquet(str(tmp_path / "gaps")).count()
        == JOBS["reporting_gaps"](spark, small_dir).count()
    )


def test_every_job_is_listed_with_description(run):
    listed_jobs = [line.split(maxsplit=1) for line in run("jobs").splitlines()]
    assert [name for name, _ in listed_jobs] == list(JOBS)
