"""Reconcile a lake's derived tables against their source tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit

from wattledger.plans.adhoc import open_lake
from wattledger.plans.ingest.conversion import CONVERTED
from wattledger.plans.ingest.tariffs import renamed_tariffs
from wattledger.schemas import (
    FINAL_COSTS,
    RATES_TABLE,
    RAW_RATES,
    STAGED_COSTS,
    TableSpec,
)
from wattledger.session import (
    materialize,
    get_shuffle_partition_settings,
    tune_for_small_file_reads,
    run_concurrently,
    create_scratch_folder,
    session_settings,
    create_local_df,
)
from wattledger.sinks.tables import conform_to_schema
from wattledger.storage import SharedPath

# Maps each comparison's name in the report to its source table name and its target's original spec.
_SOURCE_TARGET_PAIRS = {
    **{raw: (raw, target) for raw, target in CONVERTED.items()},
    RAW_RATES.name: (RAW_RATES.name, RATES_TABLE),
    FINAL_COSTS.name: (STAGED_COSTS.name, FINAL_COSTS),
}


def count_unmatched_rows(
    source: DataFrame, target: DataFrame, slice_col: str
) -> DataFrame:
    """Match equal rows one to one, and count the unmatched rows on each side per `slice` (a `slice_col` value).

    The comparison is null-safe. Duplicates are counted rather than joined, so they cause no fan-out.
    """
    tagged = source.withColumn("_is_source", lit(True)).unionByName(
        target.withColumn("_is_source", lit(False))
    )
    row_counts = tagged.groupBy(*source.columns).agg(
        count_if("_is_source").alias("_sources"),
        count_if(~col("_is_source")).alias("_targets"),
    )
    source_count = col("_sources")
    target_count = col("_targets")
    return row_counts.groupBy(col(slice_col).cast("string").alias("slice")).agg(
        F.sum(source_count).alias("source_rows"),
        F.sum(target_count).alias("target_rows"),
        F.sum(source_count - least(source_count, target_count)).alias("missing_rows"),
        F.sum(target_count - least(source_count, target_count)).alias("extra_rows"),
    )


def _stored_bytes(root: SharedPath) -> int:
    """Return the total size in bytes of the Parquet tables being compared."""
    names = {
        STAGED_COSTS.name,
        *(target.name for _, target in _SOURCE_TARGET_PAIRS.values()),
    }.intersection(root.entries())
    return sum(run_concurrently(root.spark, [(root / name).size for name in names]))


def reconcile_lake(spark: SparkSession, root: object) -> DataFrame:
    """Run `count_unmatched_rows` per `table_name`: raw against converted tables, and staged against final costs.

    Both sides are conformed by column name to the target's original schema, and counts are grouped
    by the target's partition column. A missing table is treated as empty.
    """
    lake, size = run_concurrently(
        spark,
        [
            partial(open_lake, spark, root),
            partial(_stored_bytes, SharedPath(spark, root)),
        ],
    )
    session = lake.spark

    def read_conformed(table: str, spec: TableSpec) -> DataFrame:
        if not session.catalog.tableExists(table):
            return create_local_df(session, [], spec.schema)
        df = session.table(table)
        return conform_to_schema(
            renamed_tariffs(df) if table == RAW_RATES.name else df, spec
        )

    def compare_tables(name: str, source: str, target: TableSpec) -> DataFrame:
        dfs = (read_conformed(table, target) for table in (source, target.name))
        return count_unmatched_rows(*dfs, target.partition_by[0]).select(
            lit(name).alias("table_name"), "*"
        )

    report = reduce(
        DataFrame.union,
        (
            compare_tables(name, *tables)
            for name, tables in _SOURCE_TARGET_PAIRS.items()
        ),
    )
    with tune_for_small_file_reads(session), session_settings(
        session, get_shuffle_partition_settings(session, size)
    ):
        return materialize(report, create_scratch_folder(spark, "reconciliation"))
