"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes `(spark, docs, data_dir)` and processes the full output of the previous stage. All
but the last preserve the columns of `docs`. Null text is treated as empty and dropped by the first
stage; rows with the same id and text are deduplicated by the second; empty input gives empty output.
No stage truncates long texts, and extra columns pass through regardless of their names. Cheap stages
run first, so low-quality documents and exact duplicates are removed before the similarity join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.llm.corpus import read_table, checkpoint_table
from wattledger.llm.digests import drop_exact_duplicates
from wattledger.llm.mixing import apply_mixture
from wattledger.llm.quality import filter_by_rules
from wattledger.llm.queries import mix_languages, pack_for_training
from wattledger.llm.similarity import drop_near_duplicates
from wattledger.session import create_scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return filter_by_rules(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest text, breaking ties by lowest id."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of documents that share 80% of their five-word shingles."""
    return drop_near_duplicates(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample domains that exceed their target weight. Never upsample, as that would undo deduplication.

    The domain classifier is trained on the non-null `lang` values of the documents listed in `labels`. If there
    are none, all documents are kept. Warns if fewer than half of the words are retained.
    """
    return apply_mixture(
        docs, mix_languages(docs, read_table(spark, data_dir, "labels"), max_rate=1.0)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise every document and pack the token ids into sequences, returning one row per chunk.

    Long texts are split into as many chunks as needed, null text yields only the end token, and no row is dropped.
    """
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        checkpoint_dir = create_scratch_folder(spark, name)
        docs = checkpoint_table(stage(spark, docs, sf_dir), checkpoint_dir)
        if previous_dir:
            previous_dir.remove()
        previous_dir = checkpoint_dir
    return docs
