"""Deduplicate incoming records by key and upsert them into stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from wattledger.operators.keyed import latest, lookup_join
from wattledger.operators.pruning import near_instants
from wattledger.plans.curated import READING_KEY, flatten_readings
from wattledger.schemas import (
    DATE,
    LOCATIONS,
    LONG,
    RAW_LOCATIONS,
    RAW_USAGE,
    SENSOR_VALUES,
    SENSORS,
    TEXT,
    TableSpec,
    columns,
)
from wattledger.session import materialize, tune_for_bulk_writes
from wattledger.sinks.tables import Lake
from wattledger.sinks.versioned import VersionedTable
from wattledger.sources.inputs import Inputs
from wattledger.sources.raw import parse_csv_lines, parse_json_lines

CURRENT_READINGS = TableSpec(
    "current_readings",
    columns(*columns(loc_id=TEXT, ts=LONG), *SENSOR_VALUES, dt=DATE, landed_at=LONG),
    ("dt",),
    sorted_by=("ts",),
)
CURRENT_LOCATIONS = TableSpec(
    "current_locations",
    columns(
        LOCATIONS["hash"],
        *(field for field in LOCATIONS if field.name != "hash"),
        landed_at=LONG,
    ),
    ("state",),
)

_READING_ORDER = ("landed_at", *SENSORS, "dt")
_ADDRESS_COLUMNS = ("id", "number", "street", "unit", "city", "district", "region")
_LOCATION_ORDER = (
    "landed_at",
    "state",
    "tz",
    "postcode",
    "lon",
    "lat",
    *_ADDRESS_COLUMNS,
)


def _get_keyed_readings(readings: DataFrame) -> DataFrame:
    return flatten_readings(readings).filter(
        col("loc_id").isNotNull() & col("ts").isNotNull()
    )


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Return the most recently landed row for each hub and timestamp, even if the timestamp is out of range."""
    return latest(_get_keyed_readings(readings), READING_KEY, _READING_ORDER)


def deduplicate_locations(locations: DataFrame) -> DataFrame:
    """Return the most recently landed row for each hub."""
    return latest(locations.filter(col("hash") != ""), ["hash"], _LOCATION_ORDER)


def count_duplicates(readings: DataFrame) -> DataFrame:
    """Return the rows of `deduplicate_readings`, with each key's count of `copies` and distinct `versions`."""
    versions = latest(
        _get_keyed_readings(readings),
        [*READING_KEY, *SENSORS],
        ["landed_at", "dt"],
        copies=count("*"),
    )
    deduped = latest(
        versions,
        READING_KEY,
        _READING_ORDER,
        copies=F.sum("copies"),
        versions=count("*"),
    )
    return deduped.select(*CURRENT_READINGS.schema.names, "copies", "versions")


def upsert_newer(
    table: VersionedTable,
    incoming: DataFrame,
    keys: Sequence[str],
    pruning_filter: Column | str = "true",
) -> DataFrame:
    """Upsert rows with unique keys into a table, and return the `action` taken for each changed key.

    A row is 'inserted' if its key is new, and 'updated' if it landed later than the existing row, which
    may be in another partition. Only partitions that gain or lose a row are rewritten. The upsert is
    idempotent, even after an interruption. Only existing rows that pass `pruning_filter` are
    compared, so it must not exclude any key present in `incoming`.
    """
    (partition_col,) = table.spec.partition_by
    existing = table.read().filter(pruning_filter)
    existing = existing.select(
        *keys, col("landed_at").alias("_landed"), col(partition_col).alias("_was_in")
    )
    is_new = col("_landed").isNull()
    changes = materialize(
        incoming.join(existing, list(keys), "left")
        .filter(is_new | (col("landed_at") > col("_landed")))
        .withColumn("action", when(is_new, "inserted").otherwise("updated"))
    )
    # Only updates replace an existing row. Materialized separately, their keys are usually small enough to broadcast.
    updated_keys = materialize(
        changes.filter(~is_new).select(*keys, col("_was_in").alias(partition_col))
    )
    affected_partitions = table.partitions_of(
        changes.select(partition_col).union(updated_keys.select(partition_col))
    )
    if affected_partitions:
        unchanged = table.read(affected_partitions).join(
            updated_keys, list(keys), "left_anti"
        )
        table.replace(
            unchanged.unionByName(changes.select(*unchanged.columns)),
            affected_partitions,
        )
    return changes.select(*keys, "action")


def merge_readings(table: VersionedTable, incoming: DataFrame) -> DataFrame:
    """Apply `upsert_newer` to readings, pruning by timestamp because a match may be in another date partition."""
    with tune_for_bulk_writes(table.folder.spark):
        incoming = materialize(incoming)
        return upsert_newer(table, incoming, READING_KEY, near_instants(incoming))


def _stored(lake: Lake, spec: TableSpec, initial_df: DataFrame) -> VersionedTable:
    table = VersionedTable(spec, lake.root / spec.name, lake.database)
    with tune_for_bulk_writes(lake.spark):
        table.replace(initial_df, version=0)
    return table


def _with_actions(
    table: VersionedTable,
    actions: DataFrame,
    keys: Sequence[str],
    pruning_filter: Column,
) -> DataFrame:
    """Return all stored rows with their `action`, joining only those that pass `pruning_filter` (must not be null)."""
    stored = table.read()
    joined = lookup_join(stored.filter(pruning_filter), actions, keys, "left")
    merged = joined.unionByName(
        stored.filter(~pruning_filter), allowMissingColumns=True
    ).fillna({"action": "kept"})
    return merged.select(*table.spec.schema.names, "action")


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated, resent and corrected readings, keeping the latest row per hub and timestamp."""
    return count_duplicates(Inputs(spark, data_dir).readings)


def upsert_readings(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert the raw usage lines into a readings table initialized from the input readings."""
    inputs = Inputs(spark, data_dir)
    incoming = parse_json_lines(
        inputs.table("usage_lines"), RAW_USAGE.file_schema
    ).filter("readable")
    table = _stored(
        lake or Lake.scratch(spark),
        CURRENT_READINGS,
        deduplicate_readings(inputs.readings),
    )
    actions = merge_readings(table, deduplicate_readings(incoming))
    return _with_actions(table, actions, READING_KEY, near_instants(actions))


def upsert_locations(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert the raw location lines into a locations table initialized from the input locations."""
    inputs = Inputs(spark, data_dir)
    incoming = parse_csv_lines(
        inputs.table("location_lines"), RAW_LOCATIONS.file_schema
    )
    table = _stored(
        lake or Lake.scratch(spark),
        CURRENT_LOCATIONS,
        deduplicate_locations(inputs.locations),
    )
    return _with_actions(
        table,
        upsert_newer(table, deduplicate_locations(incoming), ["hash"]),
        ["hash"],
        lit(True),
    )
