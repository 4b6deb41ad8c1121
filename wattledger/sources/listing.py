"""Recursive file listings as DataFrames, for joining against other tables."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, substr, unix_millis

from wattledger.functions.parsing import unescape_path
from wattledger.schemas import LONG, TEXT, columns
from wattledger.session import session_settings, create_local_df
from wattledger.storage import SharedPath

FILE_LISTING_SCHEMA = columns(file=TEXT, bytes=LONG, modified=LONG)


def _tasks(spark: SparkSession) -> int:
    return max(spark.sparkContext.defaultParallelism, 8)


def get_bulk_listing_settings(spark: SparkSession) -> dict[str, int]:
    """Return the Spark config that runs partition discovery with one task per core instead of one per folder."""
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": _tasks(spark)}


def tune_for_bulk_listing(spark: SparkSession) -> AbstractContextManager:
    return session_settings(spark, get_bulk_listing_settings(spark))


def relative_path(uri: Column, folder: SharedPath) -> Column:
    """Convert a percent-encoded Spark file URI to a decoded path relative to `folder`."""
    return substr(
        unescape_path(replace(uri, lit(":///"), lit(":/"))), lit(len(folder.uri) + 2)
    )


def list_files(folder: SharedPath) -> DataFrame:
    """List files recursively as `file` (relative path), `bytes` and `modified` (epoch milliseconds).

    Spark tasks list the subfolders without opening any files. Hidden and empty files are skipped, as in any scan.
    """
    spark = folder.spark
    if not folder.exists():
        return create_local_df(spark, [], FILE_LISTING_SCHEMA)
    with tune_for_bulk_listing(spark):
        files = spark.read.format("binaryFile").load(
            str(folder), recursiveFileLookup=True
        )
    return files.select(
        relative_path(col("_metadata.file_path"), folder).alias("file"),
        col("length").alias("bytes"),
        unix_millis("modificationTime").alias("modified"),
    ).coalesce(_tasks(spark))
