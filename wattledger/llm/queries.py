"""Queries that run each operator with production settings. Every query takes `(spark, data_dir)`.

`data_dir` contains the tables `documents` (doc_id, text, lang), `labels` (doc_id, quality, toxic) and `pages`
(page_id, url, html). Results contain digests instead of text and token ids, so runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    crc32,
    element_at,
    isnull,
    length,
    lit,
    lower,
    regexp_count,
    sha2,
    size,
    when,
)
from pyspark.sql.types import StructType

from wattledger.llm import quality
from wattledger.llm.corpus import KEY_COLUMNS, read_table, text_or_empty, split_words
from wattledger.llm.digests import find_exact_duplicates
from wattledger.llm.extraction import extract_text
from wattledger.llm.interactions import audit_filters
from wattledger.llm.matrices import write_matrices
from wattledger.llm.mixing import MAX_RATE, Mixture, fit_domain_classifier, plan_mixture
from wattledger.llm.packing import pack_documents
from wattledger.llm.similarity import find_near_duplicates
from wattledger.llm.substrings import remove_duplicate_substrings
from wattledger.llm.tokens import Encoder
from wattledger.llm.urls import filter_urls
from wattledger.session import create_scratch_folder, create_local_df

# Each rule is (action, host, path prefix).
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

# Target token share of high-quality text per language. Text labelled as poor is a separate domain.
DOMAIN_WEIGHTS = {"en": 0.55, "de": 0.17, "fr": 0.17, "es": 0.11, "poor": 0.0}

# The end-of-document token id in packed sequences, and the default tokenizer's end-of-text token id.
SEPARATOR_ID = 1
END_OF_TEXT_ID = 49_407


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it passes the quality rules, and the rejecting rule, if any."""
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated_df = quality.evaluate_rules(
        read_table(spark, data_dir, "documents"), report=metric_names
    )
    base_failed = (col("n_words") < 50) | (
        100 * col("n_repeat_words") > 50 * col("n_words")
    )
    passes_rules = isnull("rejected_by")
    return evaluated_df.select(
        "doc_id",
        *metric_names,
        base_failed.alias("base_failed"),
        passes_rules.alias("kept"),
        "rejected_by",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 35 or more words that are duplicated in the corpus, and report words removed per document."""
    deduplicated_df = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2("text", 256).alias("kept_sha256"),
        "spans",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether `URL_RULES` allows each page, based on its own URL or an alias."""
    rules_df = create_local_df(
        spark, URL_RULES, StructType.fromDDL("action string, host string, path string")
    )
    return filter_urls(read_table(spark, data_dir, "pages"), rules_df)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, without boilerplate."""
    return extract_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def token_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token id matrices, and return metadata for each sequence."""
    output_dir = create_scratch_folder(spark, "matrices") / "sequences"
    sequences_df = write_matrices(
        read_table(spark, data_dir, "documents"),
        output_dir,
        Encoder(spark, END_OF_TEXT_ID),
    )
    return sequences_df.select(
        "sequence_id",
        element_at("cu_seqlens", -1).cast("long").alias("n_tokens"),
        "cu_seqlens",
        "doc_ids",
        "starts",
        crc32("input_ids").alias("input_ids_crc32"),
        crc32("position_ids").alias("position_ids_crc32"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using 80% Jaccard similarity on five-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        *KEY_COLUMNS
    )


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack `docs` into 2,048-token sequences, returning each chunk with its token ids and their checksum."""
    chunks_df = pack_documents(docs, Encoder(docs.sparkSession, SEPARATOR_ID))
    checksum = crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed sequences."""
    return pack_for_training(read_table(spark, data_dir, "documents")).drop("ids")


def mix_languages(
    docs: DataFrame, labels: DataFrame, max_rate: float = MAX_RATE
) -> Mixture:
    """Plan a mixture of `docs` targeting `DOMAIN_WEIGHTS`, with a domain classifier trained on the labelled documents."""
    domain = when(col("quality") == 0, "poor").when(col("quality") == 1, col("lang"))
    labelled_df = docs.select("doc_id", "lang").join(
        labels.select("doc_id", "quality"), "doc_id"
    )
    training_df = labelled_df.select("doc_id", domain.alias("domain")).filter(
        col("domain").isin(*DOMAIN_WEIGHTS)
    )
    return plan_mixture(
        docs, fit_domain_classifier(docs, training_df), DOMAIN_WEIGHTS, max_rate
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posterior, fitted sampling rate and number of sampled copies."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    posterior_columns = [
        coalesce(col("posterior")[domain], lit(0.0)).alias(f"p_{domain}")
        for domain in DOMAIN_WEIGHTS
    ]
    return mix_languages(docs, labels).documents.select(
        "doc_id", "n_tokens", *posterior_columns, "rate", "copies"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace differences."""
    duplicate_groups_df = find_exact_duplicates(
        read_table(spark, data_dir, "documents")
    )
    return duplicate_groups_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per language, what five common filters remove under every possible ordering.

    The filters reject texts that are short (A), repetitive (B), uppercase-heavy (C), contain symbols (D) or are duplicates (E).
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "lang", text_or_empty().alias("text")
    )
    docs = docs.withColumn("words", split_words(col("text")))
    reject_conditions = {
        "A": size("words") < 100,
        "B": 100 * size(array_distinct("words")).cast("long")
        < 80 * size("words").cast("long"),
        "C": 10 * regexp_count("text", lit("[A-Z]")).cast("long") > length("text"),
        "D": col("text").rlike("[#$%&*|]"),
    }
    return audit_filters(
        docs,
        read_table(spark, data_dir, "labels"),
        reject_conditions,
        part=col("lang"),
        copies="E",
    )
