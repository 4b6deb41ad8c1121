"""Jobs that write priced rows shuffle and sort readings before exploding them. All test data is synthetic."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from itertools import accumulate

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.builders import (
    DAY,
    HUB,
    MORNING_TS,
    frame,
    make_lines,
    location,
    make_mapping,
    make_reading,
    rows,
    tariffs,
    write_inputs,
)
from wattledger import session
from wattledger.plans.billing.ledger import cost_ledger
from wattledger.plans.energy.appliances import appliance_runs, standby_load
from wattledger.plans.models.forecast import forecast_hub_load
from wattledger.plans.pricing.monthly import PRICED_VALUES
from wattledger.plans.upkeep.merges import upsert_readings
from wattledger.plans.upkeep.retention import erase_departed_hubs
from wattledger.session import session_settings
from wattledger.sinks.versioned import VersionedTable
from wattledger.streaming.totals import stream_price_usage

HUBS = [HUB, *(f"hub {index}" for index in range(7))]
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@dataclass
class RecordedWrite:
    """A captured Parquet write: its output path, columns, physical plan and session config at write time."""

    path: str
    columns: list[str]
    plan: str
    settings: dict[str, str]

    @property
    def steps(self) -> list[str]:
        """The plan's shuffle, sort, explode and scan operators, in reverse execution order."""
        return re.findall(r"\b(Exchange|Sort|Generate|FileScan) ", self.plan)

    @property
    def sorts_by_partition(self) -> bool:
        return self.settings.get("spark.sql.maxConcurrentOutputFileWriters", "0") == "0"


def get_executed_plan(df: DataFrame) -> str:
    return df.select("*")._jdf.queryExecution().executedPlan().toString()


def get_shuffle_partition_counts(plan: str) -> set[int]:
    return set(
        map(int, re.findall(r"Exchange hashpartitioning\(.*?, (\d+)\), [A-Z]", plan))
    )


@pytest.fixture
def writes(monkeypatch) -> list[RecordedWrite]:
    recorded_writes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, path: str, **options) -> None:
        df = writer._df
        recorded_writes.append(
            RecordedWrite(
                path, df.columns, get_executed_plan(df), df.sparkSession.conf.getAll
            )
        )
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return recorded_writes


@pytest.fixture
def fleet_dir(tmp_path) -> str:
    """Write inputs for eight hubs over three mornings. The first hub's data arrived long before the others'."""
    timestamps = [MORNING_TS + day * 86_400 for day in range(3)]
    readings = [
        make_reading(ts, 1.0, 2.0, loc_id=hub, landed_at=1 if hub == HUB else ts)
        for hub in HUBS
        for ts in timestamps
    ]
    return write_inputs(
        tmp_path / "inputs",
        hub_readings=readings,
        hub_locations=[location(hub) for hub in HUBS],
        sensor_mappings=[make_mapping(loc_id=hub) for hub in HUBS],
        electricity_rates=tariffs(),
    )


@pytest.fixture
def costs(folder) -> VersionedTable:
    return VersionedTable(PRICED_VALUES, folder / "costs")


def filter_priced_writes(writes: list[RecordedWrite]) -> list[RecordedWrite]:
    return [write for write in writes if "cents_per_kwh" in write.columns]


def test_erasure_does_not_shuffle_or_sort_priced_rows(spark, fleet_dir, writes):
    report_df = erase_departed_hubs(spark, fleet_dir).filter("table_name = 'costs'")
    assert rows(report_df, "rows_erased", "rows_left") == [(6, 42)]
    initial_write, rewrite = filter_priced_writes(writes)
    assert initial_write.steps[0] == "Generate" and "Exchange" not in rewrite.steps
    assert not initial_write.sorts_by_partition and not rewrite.sorts_by_partition


def test_live_pricing_joins_batch_once_and_does_not_sort_priced_rows(
    spark, fleet_dir, writes
):
    assert (
        rows(stream_price_usage(spark, fleet_dir), "value_count", "kwh")
        == [(2, 3.0)] * 24
    )
    (append_write,) = filter_priced_writes(writes)
    assert (
        append_write.steps == ["Generate", "FileScan"]
        and not append_write.sorts_by_partition
    )
    assert (
        sum(
            "Join" in write.plan and "from_utc_timestamp" in write.plan
            for write in writes
        )
        == 1
    )


def test_forecast_features_use_small_partitions(spark, fleet_dir, writes):
    forecast_hub_load(spark, fleet_dir)
    (features_write,) = writes
    assert (
        features_write.settings[ADVISORY_PARTITION_SIZE_KEY]
        == features_write.settings["spark.sql.files.maxPartitionBytes"]
        == str(8 << 20)
    )


def test_upsert_joins_only_readings_in_affected_time_range(spark, tmp_path, writes):
    incoming_lines = [
        json.dumps({"loc_id": HUB, "ts": ts, "data": {"s_01": 5.0}})
        for ts in (MORNING_TS, MORNING_TS + 60)
    ]
    existing_readings = [
        make_reading(ts, 1.0)
        for ts in (MORNING_TS - 9 * 86_400, MORNING_TS, MORNING_TS + 30)
    ]
    input_dir = write_inputs(
        tmp_path / "inputs",
        hub_readings=existing_readings,
        usage_lines=make_lines(incoming_lines, dt=DAY, landed_at=2**31),
    )
    merged_df = upsert_readings(spark, input_dir)
    actual = [(row.s_01, row.action) for row in merged_df.orderBy("ts").collect()]
    assert actual == [(1.0, "kept"), (5.0, "updated"), (1.0, "kept"), (5.0, "inserted")]
    join_scan, passthrough_scan = re.findall(
        "FileScan.*s_01.*", get_executed_plan(merged_df)
    )
    assert f">= {MORNING_TS}" in join_scan and f"< {MORNING_TS}" in passthrough_scan


def test_standby_load_reuses_shuffle_for_histogram_and_sort(spark, fleet_dir):
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        plan = get_executed_plan(standby_load(spark, fleet_dir))
    assert re.search(
        r"ReusedExchange .*power.*hashpartitioning\(loc_id#\d+, slot#\d+, _band", plan
    )


def test_ledger_prices_readings_once_and_joins_devices_at_daily_grain(spark, fleet_dir):
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        ledger_df = cost_ledger(spark, fleet_dir)
        plan = get_executed_plan(ledger_df)
    assert re.search(r"ReusedExchange .*cost_9.*hashpartitioning\(loc_id", plan)
    assert len(re.findall("Join.*hour", plan)) == 1
    hub_rows = ledger_df.filter(ledger_df.loc_id == HUB).orderBy("position").collect()
    assert [row.position for row in hub_rows] == [1, 2, 3, 4, 5, 6]
    assert [float(row.running_cents) for row in hub_rows] == list(
        accumulate(row.cost for row in hub_rows)
    )


def test_appliance_runs_uses_small_partitions_and_scales_count_with_input(
    spark, fleet_dir, monkeypatch
):
    monkeypatch.setattr(session, "_INPUT_PER_TASK", 100)
    original_conf = spark.conf.getAll
    runs_df = appliance_runs(spark, fleet_dir)
    assert runs_df.sparkSession.conf.get("spark.sql.files.maxPartitionBytes") == str(
        8 << 20
    )
    assert min(get_shuffle_partition_counts(get_executed_plan(runs_df))) > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert runs_df.count() == len(HUBS) * 3 * 2 and spark.conf.getAll == original_conf
