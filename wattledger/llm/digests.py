"""Exact deduplication against a persistent index of text digests.

The index consists of sorted runs: Parquet tables bucketed and sorted by digest, with one file per bucket.
Each incoming batch is aggregated to one row per digest and sort-merge joined with each run, bucket by
bucket. An anti-join against the matches yields the new digests, which are appended as the next run. The
index grows with the full history, but this way it is scanned once and needs no shuffle or sort.
"""

from __future__ import annotations

import hashlib
import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    length,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    unhex,
)

from wattledger.llm.corpus import (
    KEY_COLUMNS,
    WHITESPACE_PATTERN,
    select_keyed_texts,
    checkpoint_table,
    select_documents,
    workspace,
)
from wattledger.operators.keyed import lookup_join
from wattledger.session import create_scratch_folder, session_settings
from wattledger.storage import SharedPath

DIGESTS_PER_BUCKET = 5_000_000
MAX_RUNS = 16

# Without this setting, Spark ignores the sort order of bucket files and sorts them again.
SORTED_BUCKET_SCAN_SETTINGS = {
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true"
}


class DigestIndex:
    """Persistent index mapping the digest of every ingested text to the ID of the retained document.

    The first batch fixes the bucket count: `num_buckets` if given (recommended if much more data is
    expected), otherwise a count sized for that batch. Once there are more than `max_runs` runs, they are
    compacted into one, and folders no longer listed by `runs()` may be deleted. Concurrent writers are
    not supported.
    """

    def __init__(
        self,
        folder: SharedPath,
        num_buckets: int | None = None,
        max_runs: int = MAX_RUNS,
    ):
        self.spark = folder.spark
        self.folder = folder
        self.max_runs = max_runs
        self._layout = folder / "_BUCKETS"
        self.buckets = (
            int(self._layout.read_text()) if self._layout.exists() else num_buckets
        )

    def runs(self) -> list[SharedPath]:
        """Return the active runs: the latest compacted run, if any, and all runs appended since."""
        run_names = self.folder.entries()
        start = max(
            (i for i, name in enumerate(run_names) if name.endswith("all")), default=0
        )
        return [self.folder / name for name in run_names[start:]]

    def read(self) -> DataFrame:
        return self.spark.read.schema("digest binary, keep_id long").parquet(
            *map(str, self.runs())
        )

    def matches(self, digests_df: DataFrame) -> DataFrame:
        """Return the index rows matching the given distinct digests, using a bucketed sort-merge join per run."""
        lookup_df = digests_df.select("digest").repartition(self.buckets, "digest")
        run_dfs = (
            self.spark.table(self._declare(run)).hint("merge")
            for run in self.runs() or [self.folder]
        )
        return reduce(
            DataFrame.union,
            (run_df.join(lookup_df, "digest", "semi") for run_df in run_dfs),
        )

    def deduplicate(self, docs_df: DataFrame) -> DataFrame:
        """Flag duplicates in a batch and add its new digests to the index. Returns one row per input row.

        Texts are compared with all ASCII whitespace removed, and null is treated as empty. If a text is
        already indexed, the earlier document is retained. Otherwise the longest original text is retained,
        with ties broken by lowest ID, nulls last. If that row is repeated, exactly one copy is marked `kept`.
        `group_size` is the number of rows in this batch with the same digest. An empty batch adds no run.

        The operation is idempotent: reprocessing a batch returns the same result and appends nothing, so an
        interrupted job can be retried. Long texts are not truncated. Other columns are ignored, so their
        names cannot collide.
        """
        digest = unhex(sha2(regexp_replace("text", f"{WHITESPACE_PATTERN}+", ""), 256))
        rank = struct(
            -length("text"),
            isnull("doc_id"),
            "doc_id",
            monotonically_increasing_id().alias("row"),
        )
        with workspace(self.spark, "digests") as checkpoint:
            hashed_df = checkpoint(
                select_keyed_texts(docs_df).select(
                    "doc_id", *KEY_COLUMNS, digest.alias("digest"), rank.alias("rank")
                )
            )
            groups_df = checkpoint(
                hashed_df.groupBy("digest").agg(
                    count("*").alias("group_size"), F.min("rank").alias("best")
                )
            )
            self._fix_buckets(groups_df)
            with session_settings(self.spark, SORTED_BUCKET_SCAN_SETTINGS):
                existing_df = checkpoint(self.matches(groups_df))
            candidates_df = groups_df.select(
                "digest", col("best.doc_id").alias("keep_id")
            )
            appended_df = self._append(
                checkpoint(
                    candidates_df.join(existing_df.hint("merge"), "digest", "anti")
                )
            )
            is_kept = (col("rank.row") == col("best.row")) & col("doc_id").eqNullSafe(
                col("keep_id")
            )
            joined_df = lookup_join(
                hashed_df,
                groups_df.join(existing_df.union(appended_df).hint("merge"), "digest"),
                ["digest"],
            )
            return checkpoint_table(
                joined_df.select(
                    "doc_id",
                    *KEY_COLUMNS,
                    "keep_id",
                    "group_size",
                    is_kept.alias("kept"),
                    "digest",
                )
            )

    def _fix_buckets(self, digests_df: DataFrame) -> None:
        if not self._layout.exists():
            parallelism = self.spark.sparkContext.defaultParallelism
            self.buckets = self.buckets or max(
                math.ceil(digests_df.count() / DIGESTS_PER_BUCKET), parallelism
            )
            self._layout.write_text(str(self.buckets))

    def _declare(self, run: SharedPath) -> str:
        table_name = f"digest_index_{hashlib.sha256(run.uri.encode()).hexdigest()[:16]}"
        location = run.uri.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        return table_name

    def _append(self, new_digests_df: DataFrame) -> DataFrame:
        """Append new digests as a run, compacting if needed, and return them as read back from the index."""
        if new_digests_df.isEmpty():
            return new_digests_df
        self._write_run(new_digests_df, "new")
        appended_df = self.spark.table(self._declare(self.runs()[-1]))
        if len(self.runs()) > self.max_runs:
            self._write_run(self.read(), "all")
        return appended_df

    def _write_run(self, df: DataFrame, run_type: str) -> None:
        def write(staging_path: SharedPath) -> None:
            table_name = self._declare(staging_path)
            df.repartition(self.buckets, "digest").write.insertInto(table_name)
            self.spark.sql(f"DROP TABLE {table_name}")

        run_names = self.folder.entries()
        run_number = int(run_names[-1].partition("-")[0]) + 1 if run_names else 0
        (self.folder / f"{run_number:08d}-{run_type}").publish(write)


def find_exact_duplicates(
    docs_df: DataFrame, index: DigestIndex | None = None
) -> DataFrame:
    """Run `DigestIndex.deduplicate`, by default against a temporary index that lasts until the application ends."""
    return (
        index
        or DigestIndex(create_scratch_folder(docs_df.sparkSession, "digest-index"))
    ).deduplicate(docs_df)


def drop_exact_duplicates(
    docs_df: DataFrame, index: DigestIndex | None = None
) -> DataFrame:
    """Return the deduplicated documents, preserving all input columns regardless of their names."""
    return select_documents(
        docs_df, find_exact_duplicates(docs_df, index), col("kept").cast("int")
    )
