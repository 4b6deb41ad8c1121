"""Streaming jobs that ingest source data into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit

from wattledger.operators.keyed import latest
from wattledger.operators.pruning import near_instants
from wattledger.plans.curated import flatten_readings
from wattledger.plans.ingest.conversion import quarantine_of
from wattledger.schemas import (
    DATE,
    LONG,
    MAPPINGS,
    SENSOR_VALUES,
    TEXT,
    USAGE_TABLE,
    TableSpec,
    columns,
)
from wattledger.session import computed_once
from wattledger.sinks.tables import Lake
from wattledger.sources.inputs import Inputs
from wattledger.sources.raw import MAX_BATCH_BYTES, parse_json_lines
from wattledger.storage import SharedPath
from wattledger.streaming.job import StreamJob, get_job_folder

DISTINCT_READINGS = TableSpec(
    "distinct_readings",
    columns(*columns(loc_id=TEXT, ts=LONG), *SENSOR_VALUES),
    sorted_by=("ts",),
)
CURRENT_MAPPINGS = TableSpec("current_mappings", MAPPINGS)
_DAYS_SEEN = TableSpec("days_seen", columns(dt=DATE))


class UsageIngest(StreamJob):
    """Appends raw usage records to the date-partitioned table and quarantines malformed lines.

    Expects `(file_path, line, dt)` rows, as returned by `read_lines(..., stream=True)` for a raw folder.
    """

    def __init__(self, folder: SharedPath):
        super().__init__(folder)
        self.usage = self.table(USAGE_TABLE)
        self.quarantine = self.table(quarantine_of(USAGE_TABLE))
        self.days = self.table(_DAYS_SEEN)

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        with computed_once(
            parse_json_lines(batch_df, USAGE_TABLE.file_schema)
        ) as parsed_df:
            self.usage.append(parsed_df.filter("readable"), self.key(batch_id))
            self.quarantine.append(parsed_df.filter("NOT readable"), self.key(batch_id))
        self.days.append(batch_df.select("dt").distinct(), self.key(batch_id))

    def result(self) -> DataFrame:
        """Return usage and quarantine statistics per date partition, including those with only blank lines."""
        combined_df = self.usage.read().select(
            "dt", "loc_id", "ts", lit(True).alias("is_loaded")
        )
        for other_df in (
            self.quarantine.read().select("dt", lit(False).alias("is_loaded")),
            self.days.read(),
        ):
            combined_df = combined_df.unionByName(other_df, allowMissingColumns=True)
        return combined_df.groupBy("dt").agg(
            count_if("is_loaded").alias("loaded"),
            count_if(~col("is_loaded")).alias("quarantined"),
            count_distinct("loc_id").alias("hub_count"),
            F.max("ts").alias("max_ts"),
        )


class DistinctReadings(StreamJob):
    """Appends deduplicated readings, however late a duplicate arrives. Corrections count as new readings.

    The output table serves as the deduplication state: each batch is deduplicated map-side before any
    shuffle, and the remaining rows are checked against the stored readings for the same days.
    """

    def __init__(self, folder: SharedPath):
        super().__init__(folder)
        self.readings = self.table(DISTINCT_READINGS)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        valid_df = flatten_readings(stream_df).filter(
            col("loc_id").isNotNull() & col("ts").isNotNull()
        )
        return valid_df.select(*DISTINCT_READINGS.schema.names)

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self.readings.read().filter(near_instants(batch_df))
        self.readings.append(
            batch_df.distinct().subtract(existing_df), self.key(batch_id)
        )

    def result(self) -> DataFrame:
        return self.readings.read()


class CurrentMappings(StreamJob):
    """Maintains a table of the latest mapping for each sensor, even when updates arrive out of order."""

    def __init__(self, folder: SharedPath):
        super().__init__(folder)
        order_cols = ["last_modified", "description", "location", "watts", "state"]
        self.mappings = self.change_log(
            CURRENT_MAPPINGS, lambda df: latest(df, ["loc_id", "id"], order_cols)
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(col("loc_id").isNotNull() & col("id").isNotNull())

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        self.mappings.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.mappings.read()


def stream_usage_ingest(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Ingest the raw usage stream exactly once and return counts of loaded and quarantined records."""
    lines = Inputs(spark, data_dir).stream("usage_lines", MAX_BATCH_BYTES)
    return UsageIngest(get_job_folder(spark, lake, "usage_ingest")).catch_up(lines)


def stream_dedupe_readings(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Deduplicate the readings stream, dropping exact duplicates and keeping corrections."""
    readings = Inputs(spark, data_dir).stream("hub_readings", MAX_BATCH_BYTES)
    return DistinctReadings(get_job_folder(spark, lake, "dedupe_readings")).catch_up(
        readings
    )


def stream_current_mappings(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Maintain a table of each sensor's current appliance from the stream of mapping changes."""
    mappings = Inputs(spark, data_dir).stream("sensor_mappings", MAX_BATCH_BYTES)
    return CurrentMappings(get_job_folder(spark, lake, "current_mappings")).catch_up(
        mappings
    )
