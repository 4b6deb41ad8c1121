"""Input tables, each stored as `<name>.parquet` in a data folder and read with a fixed schema."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattledger import schemas
from wattledger.schemas import DATE, LONG, TEXT, columns
from wattledger.sources.raw import file_reader

_LINES_SCHEMA = columns(file_path=TEXT, line_no=LONG, line=TEXT)

INPUT_SCHEMAS = {
    "hub_readings": columns(*schemas.USAGE, landed_at=LONG),
    "hub_locations": columns(*schemas.LOCATIONS, landed_at=LONG),
    "sensor_mappings": schemas.MAPPINGS,
    "electricity_rates": columns(*schemas.RATES, landed_at=LONG),
    "pricing_requests": schemas.REQUESTS,
    "usage_lines": columns(*_LINES_SCHEMA, dt=DATE, landed_at=LONG),
    "location_lines": columns(*_LINES_SCHEMA, state=TEXT, landed_at=LONG),
    "mapping_lines": columns(*_LINES_SCHEMA, state=TEXT, landed_at=LONG),
    "rate_files": columns(file_path=TEXT, body=TEXT, landed_at=LONG),
}


@dataclass(frozen=True)
class Inputs:
    """Reader for the raw input tables in `folder`. Any table may contain null or duplicate keys."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, max_batch_bytes: int | None = None) -> DataFrame:
        """Read a table as a file stream, including files added while the stream is running.

        A backlog is split into micro-batches of about `max_batch_bytes` at arbitrary file boundaries.
        Leave it unset for jobs that need rows in arrival order, as they do their own batching.
        """
        reader = file_reader(
            self.spark,
            INPUT_SCHEMAS[name],
            stream=True,
            max_batch_bytes=max_batch_bytes,
        )
        # The file source requires a directory or a glob. Use a glob, since a table may be a single file.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    @property
    def readings(self) -> DataFrame:
        return self.table("hub_readings")

    @property
    def locations(self) -> DataFrame:
        return self.table("hub_locations")

    @property
    def mappings(self) -> DataFrame:
        return self.table("sensor_mappings")

    @property
    def rates(self) -> DataFrame:
        return self.table("electricity_rates")


@dataclass(frozen=True)
class MeterData:
    """The four DataFrames required for pricing, independent of their source."""

    readings: DataFrame
    locations: DataFrame
    mappings: DataFrame
    rates: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> MeterData:
        inputs = Inputs(spark, data_dir)
        return cls(inputs.readings, inputs.locations, inputs.mappings, inputs.rates)

    def filed_between(self, date_from: date, date_to: date) -> MeterData:
        """Filter readings to the `dt` partitions from `date_from` to `date_to`, inclusive."""
        return replace(
            self, readings=self.readings.filter(col("dt").between(date_from, date_to))
        )

    def for_hub(self, loc_id: str | None) -> MeterData:
        """Filter to a single hub, or return all data if `loc_id` is None."""
        if loc_id is None:
            return self
        return MeterData(
            self.readings.filter(col("loc_id") == loc_id),
            self.locations.filter(col("hash") == loc_id),
            self.mappings.filter(col("loc_id") == loc_id),
            self.rates,
        )
