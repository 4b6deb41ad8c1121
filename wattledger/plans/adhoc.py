"""Ad hoc SQL access to an existing data lake, given only its root path."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattledger import schemas
from wattledger.plans.ingest.conversion import CONVERTED, quarantine_of
from wattledger.plans.ingest.registration import RAW_TABLES, read_raw_table
from wattledger.plans.ingest.tariffs import MALFORMED_FILES
from wattledger.plans.pricing.monthly import PRICED_VALUES
from wattledger.plans.pricing.requests import OUTCOMES
from wattledger.plans.pricing.staging import SKIPPED_SENSORS
from wattledger.session import (
    CASE_SENSITIVE_KEY,
    run_concurrently,
    create_isolated_session,
)
from wattledger.sinks.tables import Lake
from wattledger.sinks.versioned import VersionedTable
from wattledger.sources.listing import get_bulk_listing_settings
from wattledger.storage import SharedPath

# Tables that jobs write to a lake under well-known names. Any others must be recorded with `remember`.
LAKE_TABLES = {
    spec.name: spec
    for spec in (
        *CONVERTED.values(),
        *map(quarantine_of, CONVERTED.values()),
        schemas.RATES_TABLE,
        MALFORMED_FILES,
        SKIPPED_SENSORS,
        OUTCOMES,
        schemas.STAGED_COSTS,
        schemas.FINAL_COSTS,
    )
}


def _register_recorded_view(
    lake: Lake, spec: schemas.TableSpec, folder: SharedPath
) -> None:
    table_name = lake.declare(spec, folder)
    lake.widen(spec.name, spec.file_schema)
    if any(
        raw_spec.with_file_schema(spec.file_schema) == spec for raw_spec in RAW_TABLES
    ):
        read_raw_table(lake.spark, table_name).createOrReplaceTempView(spec.name)


def open_lake(spark: SparkSession, root: object, database: str | None = None) -> Lake:
    """Open the lake at `root` in an isolated session, `lake.spark`, where tables resolve by unqualified name.

    Tables reflect their current files, partitions and columns; reopen the lake to pick up later
    changes. No stored rows are modified. By its unqualified name, a raw table returns exactly the rows
    that a conversion would. By its database-qualified name, it uses Spark's built-in readers, which parse
    malformed lines permissively. Names are case-sensitive only if some table has two that differ only in case.
    """
    folder = SharedPath(spark, root)
    if not folder.exists():
        raise FileNotFoundError(f"there is no lake at {folder}")
    database = (
        database or f"lake_{hashlib.sha256(folder.uri.encode()).hexdigest()[:16]}"
    )
    lake = Lake.open(
        create_isolated_session(spark, get_bulk_listing_settings(spark)), database, root
    )
    if lake.needs_exact_names():
        lake.spark.conf.set(CASE_SENSITIVE_KEY, "true")

    recorded = lake.recorded()
    unrecorded_names = set(lake.root.entries()) - {spec.name for spec, _ in recorded}
    registrations = [
        partial(_register_recorded_view, lake, spec, folder)
        for spec, folder in recorded
        if folder.exists()
    ]
    registrations += [
        lake.table(spec).register
        for name, spec in LAKE_TABLES.items()
        if name in unrecorded_names
    ]
    if PRICED_VALUES.name in unrecorded_names:
        registrations.append(
            VersionedTable(
                PRICED_VALUES, lake.root / PRICED_VALUES.name, lake.database
            ).register
        )
    run_concurrently(lake.spark, registrations)
    lake.spark.catalog.setCurrentDatabase(lake.database)
    return lake


def query_lake(
    spark: SparkSession,
    root: object,
    statement: str,
    params: Mapping | None = None,
    database: str | None = None,
) -> DataFrame:
    """Open a lake and run one SQL statement on it, binding `params` to its `:name` parameter markers."""
    return open_lake(spark, root, database).spark.sql(
        statement, args=dict(params or {})
    )
