"""Near-duplicate clustering with an exact Jaccard similarity join on word shingles (grouped prefix join).

Two sufficiently similar sets must share one of their first few shingles, called the prefix. Following
Bouros, Ge and Mamoulis, "Spatio-Textual Similarity Joins" (2012), sets with the same size and prefix
are collapsed into a group. Pairs of groups that share a prefix shingle are filtered by size, position
and prefix overlap. Only the remaining candidates are expanded into member pairs, and only their full
shingle sets are recomputed from the texts and compared.

A cluster needs only enough edges to be connected, so pairs are verified in two passes. The first
joins each group to one pivot per shingle, which connects many near duplicates in linear time. The
second checks every remaining pair whose sets are not yet connected, so no cluster is left split.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    element_at,
    explode,
    floor,
    greatest,
    isnull,
    least,
    log,
    max_by,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    struct,
    when,
)

from wattledger.llm.arrays import slice_batches
from wattledger.llm.corpus import (
    KEY_COLUMNS,
    CheckpointFn,
    select_keyed_texts,
    checkpoint_table,
    select_documents,
    workspace,
)
from wattledger.llm.shingles import compute_frequency_levels, iter_sorted_shingle_sets
from wattledger.operators.components import connected_components
from wattledger.operators.keyed import fits_broadcast, lookup_join

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80
COUNTER_BITS = 22

_BLOCKS_PER_LOG_UNIT = 128

_PROFILE_SCHEMA = "doc_id long, id_key long, text_key long, size long, set_key binary, group_key binary, prefix array<long>"


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    counter_bits: int = COUNTER_BITS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `class_size` and a `kept` flag for each row of `docs`.

    Documents match if their sets of lowercased shingles have a Jaccard similarity of at least
    `min_percent` (inclusive). A cluster is a connected component of matches. Its id is its minimum
    `doc_id`, null only if all are null, and that document is kept, only once if its row is duplicated.
    A text shorter than a shingle counts as one shingle, long texts are not truncated, and null or
    blank texts match nothing. Other columns are ignored, and empty input gives an empty result.
    `counter_bits` sizes the broadcast frequency table (one byte per counter) and affects only performance.
    """
    spark = docs.sparkSession
    texts = select_keyed_texts(docs)
    levels = spark.sparkContext.broadcast(
        compute_frequency_levels(texts, shingle_words, counter_bits)
    )
    with workspace(spark, "similarity") as checkpoint:
        compute_profiles = partial(
            _compute_profiles,
            width=shingle_words,
            levels=levels,
            min_percent=min_percent,
        )
        profiles = checkpoint(
            texts.mapInArrow(compute_profiles, _PROFILE_SCHEMA).withColumn(
                "row", monotonically_increasing_id()
            )
        )
        members = checkpoint(_build_group_members(profiles))
        postings = _build_shared_postings(profiles, members, min_percent, checkpoint)
        compute_sets = partial(
            _compute_shingle_sets, width=shingle_words, levels=levels
        )

        def filter_candidates(pairs: DataFrame) -> DataFrame:
            return _filter_by_prefixes(
                checkpoint(pairs), profiles, min_percent, checkpoint
            )

        def verify_candidates(pairs: DataFrame) -> DataFrame:
            candidate_keys = checkpoint(
                _get_paired_profiles(
                    pairs, profiles.select("row", *KEY_COLUMNS), checkpoint
                )
            )
            candidate_texts = (
                texts.join(_broadcast_if_small(candidate_keys), KEY_COLUMNS)
                .dropDuplicates(KEY_COLUMNS)
                .select("row", "text")
            )
            shingle_sets = checkpoint(
                candidate_texts.mapInArrow(
                    compute_sets, "row long, shingles array<long>"
                )
            )
            return checkpoint(_verify_pairs(pairs, shingle_sets, min_percent))

        intra_group_pairs = members.filter("member != group").select(
            *_ordered_pair("group", "member")
        )
        first_pass_pairs = checkpoint(
            filter_candidates(_find_pivot_pairs(postings, min_percent)).union(
                intra_group_pairs
            )
        )
        components = connected_components(verify_candidates(first_pass_pairs))

        labelled = checkpoint(
            _with_component(members, components).select("group", "component", "member")
        )
        remaining_pairs = _expand_to_member_pairs(
            filter_candidates(
                _find_cross_component_pairs(postings, labelled, min_percent, checkpoint)
            ),
            labelled,
        )
        new_edges = verify_candidates(
            checkpoint(
                remaining_pairs.join(first_pass_pairs, ["first", "second"], "anti")
            )
        )
        levels.destroy()
        if not new_edges.isEmpty():
            components = connected_components(
                components.toDF("first", "second").union(new_edges)
            )
        return checkpoint_table(
            _assign_duplicate_clusters(
                profiles, _with_component(members, components), checkpoint
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """Keep the document with the minimum id in each cluster, preserving all columns regardless of their names."""
    clusters = find_near_duplicates(docs, shingle_words, min_percent)
    return select_documents(docs, clusters, col("kept").cast("int"))


def _build_group_members(profiles: DataFrame) -> DataFrame:
    """Return one `member` per distinct non-empty set, with its `group`. Each is identified by its minimum row id."""
    distinct_sets = (
        profiles.filter("size > 0")
        .groupBy("group_key", "set_key")
        .agg(F.min("row").alias("member"))
    )
    groups = distinct_sets.groupBy("group_key").agg(
        F.min("member").alias("group"), count("*").alias("members")
    )
    return lookup_join(distinct_sets, groups, ["group_key"]).drop("group_key")


def _build_shared_postings(
    profiles: DataFrame, members: DataFrame, min_percent: int, checkpoint: CheckpointFn
) -> DataFrame:
    """Return `(token, group, size, position, reach)` for shingles in the prefixes of two or more sets.

    `reach` counts a group's shingles from this position on, excluding prefix shingles found in no other prefix.
    Postings dominate the join's data volume, so each shuffle of them is a separate step that frees its files.
    """
    with workspace(profiles.sparkSession, "postings") as temp_checkpoint:
        representatives = members.filter("member = group").select("group", "members")
        representatives = temp_checkpoint(
            profiles.select(col("row").alias("group"), "size", "prefix").join(
                representatives, "group"
            )
        )
        postings = representatives.select(
            "group", "members", "size", posexplode("prefix").alias("position", "token")
        )
        shared_tokens = temp_checkpoint(
            postings.groupBy("token")
            .agg(F.sum("members").alias("sets"))
            .filter("sets > 1")
            .drop("sets")
        )
        shared_postings = lookup_join(
            postings.drop("members"), shared_tokens, ["token"], "semi"
        )
        suffix_length = col("size") - floor(col("size") * (100 - min_percent) / 100) - 1
        remaining_shared = row_number().over(
            Window.partitionBy("group").orderBy(desc("position"))
        )
        return checkpoint(
            shared_postings.withColumn("reach", suffix_length + remaining_shared)
        )


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, min_percent: int
) -> Column:
    return 100 * overlap.cast("long") >= min_percent * (
        total_size.cast("long") - overlap
    )


def _passes_positional_filter(min_percent: int) -> Column:
    """Check whether a posting could match `other`, assuming this is their first shared shingle.

    The overlap is bounded by the `reach` of whichever set's prefix ends first.
    """
    remaining = col("size") - col("position"), col("other.size") - col("other.position")
    max_overlap = least(*remaining, greatest("reach", "other.reach"))
    return _meets_jaccard_threshold(
        max_overlap, col("size") + col("other.size"), min_percent
    )


def _ordered_pair(one: str, other: str) -> list[Column]:
    return [least(one, other).alias("first"), greatest(one, other).alias("second")]


def _find_pivot_pairs(postings: DataFrame, min_percent: int) -> DataFrame:
    """Return candidate pairs of each group and a shared shingle's pivot, the group where it appears earliest.

    The pivot has the fewest rare shingles, so it is closest to the original that the others were copied from.
    """
    pivots = postings.groupBy("token").agg(
        F.min(struct("position", "group", "size", "reach")).alias("other")
    )
    pairs = (
        lookup_join(postings, pivots, ["token"])
        .filter(_passes_positional_filter(min_percent))
        .select(*_ordered_pair("group", "other.group"))
    )
    return pairs.filter("first != second").distinct()


def _find_cross_component_pairs(
    postings: DataFrame, members: DataFrame, min_percent: int, checkpoint: CheckpointFn
) -> DataFrame:
    """Return all candidate group pairs, once per pair of distinct components that their members belong to."""
    entries = lookup_join(
        postings, members.select("group", "component").distinct(), ["group"]
    )
    cross_component_tokens = (
        entries.groupBy("token", "component")
        .count()
        .groupBy("token")
        .agg(
            max_by("component", struct("count", "component")).alias("largest"),
            count("*").alias("components"),
        )
        .filter("components > 1")
    )
    entries = checkpoint(
        lookup_join(
            entries, cross_component_tokens.select("token", "largest"), ["token"]
        )
    )
    is_canonical_order = (col("other.component") == col("largest")) | (
        col("component") < col("other.component")
    )
    return (
        _meetings(entries, min_percent)
        .filter(is_canonical_order & _passes_positional_filter(min_percent))
        .select("group", "component", "other.group", "other.component")
        .toDF("first", "first_component", "second", "second_component")
        .distinct()
    )


def _meetings(entries: DataFrame, min_percent: int) -> DataFrame:
    """Self-join postings on shingle, pairing each with the `other` postings in blocks it could match.

    A block holds postings of similar set size and is filtered on the best-case bounds across all of them.
    Pages that share only a template are therefore pruned per block rather than per pair.
    A shingle's largest component is excluded from the probe side, so its internal pairs are never generated.
    """
    entries = entries.withColumn("block", floor(log("size") * _BLOCKS_PER_LOG_UNIT))
    position = F.min("size") - F.max(col("size") - col("position"))
    block_bounds = struct(
        F.min("size").alias("size"),
        position.alias("position"),
        F.max("reach").alias("reach"),
    )
    blocks = entries.groupBy("token", "block").agg(block_bounds.alias("other"))
    probes = lookup_join(
        entries.filter("component != largest").drop("block"), blocks, ["token"]
    )
    other = struct("group", "component", "size", "position", "reach").alias("other")
    probes = probes.filter(_passes_positional_filter(min_percent)).drop("other")
    return lookup_join(
        probes, entries.select("token", "block", other), ["token", "block"]
    )


def _expand_to_member_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand the group pairs from `_find_cross_component_pairs` into member pairs."""
    for side in ("first", "second"):
        join_keys = [side, f"{side}_component"]
        pairs = lookup_join(
            pairs, members.toDF(*join_keys, f"{side}_member"), join_keys
        )
    return pairs.select(*_ordered_pair("first_member", "second_member"))


def _broadcast_if_small(table: DataFrame) -> DataFrame:
    return broadcast(table) if fits_broadcast(table) else table


def _get_paired_profiles(
    pairs: DataFrame, profiles: DataFrame, checkpoint: CheckpointFn
) -> DataFrame:
    """Return the profiles that appear in any pair, typically a small fraction of the corpus."""
    row_ids = checkpoint(
        pairs.select(explode(array("first", "second")).alias("row")).distinct()
    )
    return profiles.join(_broadcast_if_small(row_ids), "row", "semi")


def _filter_by_prefixes(
    pairs: DataFrame, profiles: DataFrame, min_percent: int, checkpoint: CheckpointFn
) -> DataFrame:
    """Keep the group pairs that can still meet the threshold given their prefix overlap.

    Any other shared shingle lies after the prefix that ends first, so that set's suffix length bounds their number.
    """
    prefixes = checkpoint(
        _get_paired_profiles(
            pairs, profiles.select("row", struct("size", "prefix")), checkpoint
        )
    )
    joined = lookup_join(
        lookup_join(pairs, prefixes.toDF("first", "one"), ["first"]),
        prefixes.toDF("second", "other"),
        ["second"],
    )
    left, right = col("one"), col("other")
    earliest_ending = when(
        element_at("one.prefix", -1) < element_at("other.prefix", -1), left
    ).otherwise(right)
    suffix_length = earliest_ending["size"] - size(earliest_ending["prefix"])
    max_overlap = size(array_intersect("one.prefix", "other.prefix")) + suffix_length
    return joined.filter(
        _meets_jaccard_threshold(max_overlap, left["size"] + right["size"], min_percent)
    ).select(*pairs.columns)


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    joined = lookup_join(
        lookup_join(pairs, shingle_sets.toDF("first", "ones"), ["first"]),
        shingle_sets.toDF("second", "others"),
        ["second"],
    )
    overlap = size(array_intersect("ones", "others"))
    return joined.filter(
        _meets_jaccard_threshold(overlap, size("ones") + size("others"), min_percent)
    ).select("first", "second")


def _with_component(members: DataFrame, components: DataFrame) -> DataFrame:
    joined = members.join(
        components.withColumnRenamed("node", "member"), "member", "left"
    )
    return joined.withColumn("component", coalesce("component", "member"))


def _assign_duplicate_clusters(
    profiles: DataFrame, members: DataFrame, checkpoint: CheckpointFn
) -> DataFrame:
    rank = struct(isnull("doc_id"), "doc_id", "text_key", "row")
    labelled = lookup_join(
        profiles, members.select("set_key", "component"), ["set_key"], "left"
    )
    component = coalesce("component", "row").alias("component")
    labelled = checkpoint(
        labelled.select("doc_id", *KEY_COLUMNS, "size", rank.alias("rank"), component)
    )
    clusters = labelled.groupBy("component").agg(
        F.min("rank").alias("best"), count("*").alias("class_size")
    )
    return lookup_join(labelled, clusters, ["component"]).select(
        "doc_id",
        *KEY_COLUMNS,
        col("size").alias("n_shingles"),
        col("best.doc_id").alias("component_id"),
        "class_size",
        (col("rank.row") == col("best.row")).alias("kept"),
    )


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, arrays)], dtype=np.int32), np.concatenate(arrays)
    )


def _compute_profiles(
    batches: Iterator[pa.RecordBatch], width: int, levels: Broadcast, min_percent: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingle_sets = list(
            iter_sorted_shingle_sets(batch["text"], width, levels.value)
        )
        prefixes = [
            shingles[: len(shingles) * (100 - min_percent) // 100 + 1]
            for shingles in shingle_sets
        ]
        sizes = [len(shingles) for shingles in shingle_sets]
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ("doc_id", *KEY_COLUMNS)},
                "size": pa.array(sizes, pa.int64()),
                "set_key": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "group_key": list(map(xxhash.xxh3_128_digest, prefixes, sizes)),
                "prefix": _to_list_array(prefixes),
            }
        )


def _compute_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int, levels: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingle_sets = list(
            iter_sorted_shingle_sets(batch["text"], width, levels.value)
        )
        yield pa.record_batch(
            {"row": batch["row"], "shingles": _to_list_array(shingle_sets)}
        )
