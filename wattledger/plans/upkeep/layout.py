"""Compact stored readings. Every delivery adds files to each date partition that it has readings for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from wattledger.functions.clock import DAY, period_index
from wattledger.sinks.compaction import DEFAULT_FILE_BYTES, compact
from wattledger.sinks.tables import ParquetTable


def compact_readings(
    source: ParquetTable, target: ParquetTable, target_bytes: int = DEFAULT_FILE_BYTES
) -> DataFrame:
    """Compact a date-partitioned readings table, and return statistics for each output partition.

    The counts are control totals to reconcile with the source; `deliveries` is the number of UTC days
    on which the partition's rows landed.
    """
    compact(source, target, target_bytes)
    row_stats = target.read().groupBy("dt")
    row_stats = row_stats.agg(
        count("*").alias("row_count"),
        count_distinct("loc_id").alias("hub_count"),
        count_distinct(period_index(col("landed_at"), DAY)).alias("deliveries"),
    )
    file_stats = (
        target.files()
        .groupBy("dt")
        .agg(count("*").alias("files_after"), F.sum("bytes").alias("bytes_after"))
    )
    return row_stats.join(file_stats, "dt")
