"""Test pricing and pricing reports on cases small enough to verify by hand."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    DAY,
    HUB,
    MORNING_TS,
    list_data_files,
    frame,
    location,
    make_mapping,
    make_meter_data,
    make_reading,
    rows,
    tariffs,
    write_inputs,
)
from wattledger.crosscheck import statement
from wattledger.plans.billing.proration import compare_prorated_with_billed
from wattledger.plans.pricing.monthly import price_by_month
from wattledger.plans.pricing.requests import (
    CLAIMS,
    OUTCOMES,
    requests_to_reports,
    process_pending_requests,
)
from wattledger.plans.pricing.staging import (
    SKIPPED_SENSORS,
    TARIFFS_PER_ROW,
    match_range,
    price_range,
    stage_costs,
)
from wattledger.schemas import FINAL_COSTS, STAGED_COSTS, USAGE_TABLE
from wattledger.sinks.tables import Lake, ParquetTable
from wattledger.sources.inputs import MeterData
from wattledger.storage import SharedPath

TARIFF_BANDS = [
    *tariffs(4.209, [*range(7), 22, 23], type="off-peak"),
    *tariffs(7.232, [*range(7, 13), 20, 21], type="partial-peak"),
    *tariffs(12.623, range(13, 20), type="peak"),
]


def priced(data: MeterData, *column_names: str, day: date = DAY) -> list[tuple]:
    return rows(price_range(data, day, day), *column_names)


def inject_failure_before_publish(monkeypatch, table_name: str) -> None:
    original_publish = SharedPath.publish

    def publish_or_interrupt(folder, write):
        if table_name in str(folder).split("/"):
            raise KeyboardInterrupt
        return original_publish(folder, write)

    monkeypatch.setattr(SharedPath, "publish", publish_or_interrupt)


@pytest.fixture
def one_morning(spark) -> MeterData:
    kwh_by_ts = {
        1576886400: 0.1,
        1576940399: 0.2,
        1576940400: 0.2,
        1576946700: 0.15,
        1576948500: 0.05,
    }
    return make_meter_data(
        spark,
        [make_reading(ts, kwh) for ts, kwh in kwh_by_ts.items()],
        rates=TARIFF_BANDS,
    )


def test_prices_each_reading_at_local_hour_tariff(one_morning):
    assert priced(one_morning, "ts", "type", "cost") == [
        ("2019-12-20 16:00:00.000", "peak", 1.2623),
        ("2019-12-21 06:59:59.000", "off-peak", 0.8418),
        ("2019-12-21 07:00:00.000", "partial-peak", 1.4464),
        ("2019-12-21 08:45:00.000", "partial-peak", 1.0848),
        ("2019-12-21 09:15:00.000", "partial-peak", 0.3616),
    ]


@pytest.mark.parametrize(
    "lacking",
    [
        {"locations": [location(HUB.upper())]},
        {"locations": [location(tz="Pacific Time")]},
        {"mappings": [make_mapping(state="ca")]},
        {"mappings": [make_mapping(description=None)]},
        {"mappings": [make_mapping(), make_mapping()]},
        {"rates": tariffs(year=2020)},
    ],
    ids=[
        "location",
        "zone",
        "mapping in the state",
        "description",
        "single mapping",
        "tariff in the year",
    ],
)
def test_reading_is_not_priced_without_valid_reference_data(spark, lacking):
    assert (
        priced(make_meter_data(spark, [make_reading(MORNING_TS, 1.0)], **lacking)) == []
    )


def test_range_pricing_uses_all_tariff_months_and_monthly_pricing_only_matching_month(
    spark,
):
    data = make_meter_data(
        spark,
        [make_reading(MORNING_TS, 1.0)],
        rates=tariffs(10.0) + tariffs(20.0, month=11),
    )
    assert priced(data, "cost") == [(10.0,), (20.0,)]
    assert rows(price_by_month(data), "cost") == [(10.0,)]


def test_proration_prices_energy_by_hour_of_use(spark):
    # Peak starts at 13:00. The preceding hour is billed as peak, and half of the last interval falls after peak ends.
    timestamps = [
        MORNING_TS + minutes * 60
        for minutes in (4 * 60, 5 * 60, 11 * 60 + 30, 12 * 60 + 30)
    ]
    data = make_meter_data(
        spark, [make_reading(ts, 1.5, 0.5) for ts in timestamps], rates=TARIFF_BANDS
    )
    ((_, month, *amounts),) = rows(compare_prorated_with_billed(data))
    assert month == "2019-12"
    assert amounts == pytest.approx(
        [4.0, 3.0, 2 * 12.623 + 2 * 7.232, 2 * 7.232 + 12.623 + 7.232]
    )


def test_sensors_sharing_a_description_fan_out_across_locations(spark):
    mappings = [
        make_mapping("s_01", "Lamp", location="Hall"),
        make_mapping("s_02", "Lamp", location="Loft"),
    ]
    actual = priced(
        make_meter_data(
            spark, [make_reading(MORNING_TS, 1.0, None)], mappings=mappings
        ),
        "location",
        "kwh",
        "cost",
    )
    assert actual == [
        ("Hall", 1.0, 10.0),
        ("Hall", None, None),
        ("Loft", 1.0, 10.0),
        ("Loft", None, None),
    ]


def test_repeated_dst_hour_is_staged_twice_in_chronological_order(spark, lake):
    day = date(2019, 11, 3)
    data = make_meter_data(
        spark,
        [
            make_reading(1572773400, 3.0),
            make_reading(1572769800, 1.0),
            make_reading(1572771000, 2.0),
        ],
    )
    (data_file,) = list_data_files(stage_costs(data, lake, day, day).folder)
    staged = pq.ParquetFile(data_file).read().to_pydict()
    assert [ts[11:16] for ts in staged["ts"]] == ["01:30", "01:50", "01:30"]
    assert staged["kwh"] == [1.0, 2.0, 3.0]


def test_stage_costs_appends_for_one_or_all_hubs_and_reports_skipped_sensors(
    spark, lake, caplog
):
    hubs = ["0012345678901234", "it's"]
    mappings = [make_mapping(loc_id=hub) for hub in hubs] + [
        make_mapping("s_02", "Twice", loc_id="it's")
    ] * 2
    data = make_meter_data(
        spark,
        [make_reading(MORNING_TS, 1.0, loc_id=hub) for hub in hubs],
        map(location, hubs),
        mappings,
    )
    stage_costs(data, lake, DAY, DAY)
    staging_table = stage_costs(data, lake, DAY, DAY, loc_id=hubs[0])
    assert caplog.text.count("1 sensors are mapped more than once") == 1
    assert rows(spark.table(staging_table.name), "loc_id") == [
        ("it's",),
        (hubs[0],),
        (hubs[0],),
    ]
    assert rows(lake.table(SKIPPED_SENSORS).read()) == [("it's", "s_02", 2, DAY, DAY)]


def test_requests_are_processed_exactly_once_after_interruption_at_any_step(
    spark, lake, one_morning, monkeypatch
):
    def make_requests_df(count: int):
        base_request = {
            "loc_id": HUB,
            "date_from": "2019-12-21",
            "date_to": "2019-12-21",
        }
        return frame(
            spark,
            "pricing_requests",
            [base_request | {"request_id": request_id} for request_id in range(count)],
        )

    for count, spec in enumerate((CLAIMS, STAGED_COSTS, OUTCOMES), start=1):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            inject_failure_before_publish(patch, spec.name)
            process_pending_requests(make_requests_df(count), one_morning, lake)
    outcomes = rows(process_pending_requests(make_requests_df(3), one_morning, lake))
    assert outcomes == [
        (request_id, "done", 5, Decimal("4.9969")) for request_id in range(3)
    ]
    assert (
        rows(process_pending_requests(make_requests_df(3), one_morning, lake))
        == outcomes
    )
    assert rows(lake.table(STAGED_COSTS).read()) == sorted(
        priced(one_morning) * 3, key=repr
    )


def test_processed_requests_reach_final_table_and_report_after_interruptions(
    spark, folder, tmp_path, monkeypatch
):
    base_request = {"loc_id": HUB, "date_from": "2019-12-21", "date_to": "2019-12-22"}
    data_dir = write_inputs(
        tmp_path / "data",
        pricing_requests=[
            base_request | {"request_id": 1},
            base_request | {"request_id": 2},
            base_request | {"request_id": 3, "date_to": "x"},
        ],
        hub_readings=[
            make_reading(MORNING_TS, 1.0, 2.525),
            make_reading(MORNING_TS + 86_400, None, 0.1),
        ],
        hub_locations=[location()],
        sensor_mappings=[make_mapping(), make_mapping("s_02", "Oven")],
        electricity_rates=tariffs(),
    )

    def run_pipeline():
        return requests_to_reports(
            spark, data_dir, replace(Lake.scratch(spark), root=folder / "lake")
        )

    for spec in (OUTCOMES, FINAL_COSTS):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            inject_failure_before_publish(patch, spec.name)
            run_pipeline()
    assert rows(run_pipeline()) == [
        (HUB, DAY, "Kettle", 2, Decimal(20), "$0.20", 2),
        (HUB, DAY, "Oven", 2, Decimal("50.5"), "$0.51", 1),
        (HUB, date(2019, 12, 22), "Kettle", 2, None, None, 2),
        (HUB, date(2019, 12, 22), "Oven", 2, Decimal(2), "$0.02", 1),
    ]


@pytest.mark.parametrize("fault", [OSError, KeyboardInterrupt])
def test_retry_after_failure_or_interruption_at_last_step_adds_no_duplicates(
    spark, lake, monkeypatch, fault
):
    data = make_meter_data(
        spark,
        [make_reading(MORNING_TS, 1.0)],
        mappings=[make_mapping(), *[make_mapping("s_02", "Twice")] * 2],
    )
    original_register = ParquetTable.register

    def fail_for_staging(table, *partitions):
        if table.spec is STAGED_COSTS:
            raise fault
        original_register(table, *partitions)

    def get_row_counts() -> list[int]:
        return [
            lake.table(spec).read().count() for spec in (STAGED_COSTS, SKIPPED_SENSORS)
        ]

    with monkeypatch.context() as patch, pytest.raises(fault):
        patch.setattr(ParquetTable, "register", fail_for_staging)
        stage_costs(data, lake, DAY, DAY)
    assert fault is KeyboardInterrupt or get_row_counts() == [0, 0]
    for run_count in (1, 2):
        stage_costs(data, lake, DAY, DAY)
        assert get_row_counts() == [run_count, run_count]


@pytest.mark.parametrize("count, shuffled", [(12, 1), (2 * TARIFFS_PER_ROW + 1, 3)])
def test_reading_is_shuffled_once_per_tariff_batch_and_priced_at_every_tariff(
    spark, count, shuffled
):
    cents_per_kwh = [float(i % 5) for i in range(count)]
    rates = [
        row
        for i, rate in enumerate(cents_per_kwh)
        for row in tariffs(rate, month=i % 12 + 1)
    ]
    data = make_meter_data(
        spark,
        [make_reading(MORNING_TS, 2.0)],
        rates=[*rates, *tariffs(99.0, year=2020)],
    )
    assert match_range(data, DAY, DAY).count() == shuffled
    assert priced(data, "cents_per_kwh", "cost") == sorted(
        (rate, 2 * rate) for rate in cents_per_kwh
    )
