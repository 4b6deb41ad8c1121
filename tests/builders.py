"""Builders for small test inputs. All hubs, addresses and values are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wattledger.schemas import SENSORS
from wattledger.session import session_settings
from wattledger.sinks.tables import Lake
from wattledger.sources.inputs import INPUT_SCHEMAS, MeterData

HUB = "00000000000000a1"
PACIFIC = "America/Los_Angeles"

# 2019-12-21 08:00:00 Pacific time.
MORNING_TS = 1_576_944_000
DAY = date(2019, 12, 21)


def make_reading(
    ts: int | None = MORNING_TS,
    *values: float | None,
    loc_id: str | None = HUB,
    **fields,
) -> dict:
    """Build a reading in its UTC date partition that lands a minute after `ts`, unless overridden by `fields`."""
    valid_ts = MORNING_TS if ts is None or not 0 <= ts < 2**32 else ts
    defaults = {
        "dt": datetime.fromtimestamp(valid_ts, UTC).date(),
        "landed_at": valid_ts + 60,
    }
    return {
        "loc_id": loc_id,
        "ts": ts,
        "data": dict(zip(SENSORS, values, strict=False)),
        **defaults,
        **fields,
    }


def location(hub: str | None = HUB, **fields) -> dict:
    return {"hash": hub, "state": "or", "tz": PACIFIC, "landed_at": 1, **fields}


def make_mapping(
    sensor: str | None = "s_01", description: str | None = "Kettle", **fields
) -> dict:
    defaults = {
        "loc_id": HUB,
        "location": "Kitchen",
        "watts": 1000,
        "last_modified": 1,
        "state": "or",
    }
    return {"id": sensor, "description": description, **defaults, **fields}


def tariffs(
    rate: float = 10.0, hours: Iterable[int] = range(24), **fields
) -> list[dict]:
    defaults = {
        "rate": rate,
        "type": "peak",
        "year": 2019,
        "month": 12,
        "state": "or",
        "landed_at": 1,
    }
    return [
        {
            "from_time": f"{hour:02d}:00:00",
            "to_time": f"{hour:02d}:59:59",
            **defaults,
            **fields,
        }
        for hour in hours
    ]


def make_lines(texts: Iterable[str], file_path: str = "file", **fields) -> list[dict]:
    numbered = enumerate(texts, start=1)
    return [
        {"file_path": file_path, "line_no": n, "line": text, "landed_at": 1, **fields}
        for n, text in numbered
    ]


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[name]))


def frame(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), INPUT_SCHEMAS[name])


def make_meter_data(
    spark: SparkSession, readings, locations=None, mappings=None, rates=None
) -> MeterData:
    """Build `MeterData`, defaulting to one hub location, a kettle on the first sensor and a flat December tariff."""
    return MeterData(
        frame(spark, "hub_readings", readings),
        frame(spark, "hub_locations", [location()] if locations is None else locations),
        frame(
            spark, "sensor_mappings", [make_mapping()] if mappings is None else mappings
        ),
        frame(spark, "electricity_rates", tariffs() if rates is None else rates),
    )


def write_inputs(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every input table to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(folder: Path, files: dict[str, str]) -> None:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text, encoding="utf-8")


def read_data_file_bytes(folder: object) -> dict[Path, bytes]:
    """Return the contents of each file from `list_data_files`, keyed by path."""
    return {path: path.read_bytes() for path in list_data_files(folder)}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan with adaptive query execution disabled."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.maxMetadataStringLength": 1000,
    }
    with session_settings(df.sparkSession, settings):
        return df.select("*")._jdf.queryExecution().executedPlan().toString()


def reopen_lake(lake: Lake) -> Lake:
    """Reopen the same lake root with an empty catalog to simulate a new session."""
    return replace(Lake.scratch(lake.spark), root=lake.root)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only `columns`."""
    return sorted(
        (tuple(row) for row in df.select(*(columns or df.columns)).collect()), key=repr
    )


def list_data_files(folder: object) -> list[Path]:
    """List the Parquet files under `folder`, skipping underscore-prefixed paths, which readers ignore."""
    root = Path(str(folder).removeprefix("file:"))
    paths = root.rglob("*.parquet")
    return sorted(
        path
        for path in paths
        if not any(part.startswith("_") for part in path.relative_to(root).parts)
    )
