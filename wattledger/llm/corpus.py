"""Shared Spark helpers for tokenization, document keys and checkpointing intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    regexp_extract_all,
    sequence,
    struct,
    xxhash64,
)

from wattledger.operators.keyed import fits_broadcast
from wattledger.session import materialize, create_scratch_folder, session_settings
from wattledger.storage import SharedPath

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key of ID and text hash, so that different documents with null or reused IDs stay distinct.
KEY_COLUMNS = ["id_key", "text_key"]

# Each step is materialized to shared storage, so its shuffle files are never read again and can be cleaned up.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

CheckpointFn = Callable[[DataFrame], DataFrame]


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def document_key() -> list[Column]:
    """Return non-null expressions for `KEY_COLUMNS`, derived from `doc_id` and `text`."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(-(2**63)))
    return [doc_id.alias("id_key"), xxhash64(text_or_empty()).alias("text_key")]


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select `doc_id`, `KEY_COLUMNS` and a non-null `text`. Other columns are dropped, so names cannot collide."""
    return docs_df.select(
        col("doc_id").cast("long"), *document_key(), text_or_empty().alias("text")
    )


def select_documents(
    docs_df: DataFrame,
    decisions_df: DataFrame,
    num_copies: Column,
    row_count: Column | int = 1,
) -> DataFrame:
    """Return each document `num_copies` times, as evaluated on `decisions_df`, preserving all columns.

    `decisions_df` must cover all of `docs_df` by `KEY_COLUMNS`, with each decision representing `row_count`
    input rows. Rows with the same ID and text are deduplicated to one document. Most documents pass through
    unchanged, and their texts are shuffled only if the remaining documents have too many keys to broadcast.
    """
    keyed_df = docs_df.select(*document_key(), struct("*").alias("row"))
    decisions_df = decisions_df.groupBy(*KEY_COLUMNS).agg(
        F.max(num_copies).alias("copies"), F.sum(lit(row_count)).alias("rows")
    )
    changes_df = checkpoint_table(
        decisions_df.filter("copies != 1 OR rows != 1").drop("rows")
    )

    def replicate_documents(copy_counts_df: DataFrame, join_hint: str) -> DataFrame:
        deduplicated_df = keyed_df.join(
            copy_counts_df.filter("copies > 0").hint(join_hint), KEY_COLUMNS
        ).dropDuplicates(KEY_COLUMNS)
        return deduplicated_df.select(
            "row", explode(sequence(lit(1), "copies"))
        ).select("row.*")

    if not fits_broadcast(changes_df):
        return replicate_documents(decisions_df, "merge")
    return (
        keyed_df.join(broadcast(changes_df), KEY_COLUMNS, "anti")
        .select("row.*")
        .union(replicate_documents(changes_df, "broadcast"))
    )


def bounded_sample(df: DataFrame, max_ids: int, id_col: str) -> DataFrame:
    """Sample the rows with the `max_ids` smallest hashes of `id_col`. The result is independent of partitioning."""
    hashes_df = (
        df.select(xxhash64(id_col).alias("drawn_hash"))
        .orderBy("drawn_hash")
        .limit(max_ids)
    )
    return df.join(
        broadcast(hashes_df), xxhash64(df[id_col]) == hashes_df["drawn_hash"], "semi"
    )


def checkpoint_table(df: DataFrame, folder: SharedPath | None = None) -> DataFrame:
    """Materialize `df` to shared storage. The table survives executor loss and lasts until the application ends."""
    with session_settings(df.sparkSession, _STEP_SETTINGS):
        return materialize(df, folder)


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[CheckpointFn]:
    """Yield a `checkpoint_table` wrapper for one operator's intermediate tables, which are deleted on exit."""
    folder = create_scratch_folder(spark, label)
    try:
        yield lambda df: checkpoint_table(df, folder.new_subfolder("step"))
    finally:
        folder.remove()
