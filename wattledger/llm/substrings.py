"""Exact substring deduplication using matching statistics against suffix automata.

Documents are matched against the corpus itself, which is too large for one executor, so it is split
into independent shards. Each window of `min_words` words has an anchor (minimizer), its n-gram with
the smallest hash. Equal windows have equal anchors, and adjacent windows usually share one, forming
a window run. A run whose anchor occurs only once cannot be a duplicate and is skipped.

The most frequent runs fill a fixed number of shards whose automata are broadcast. Documents are
matched against those map-side, so boilerplate and large groups of duplicates are never shuffled.
All other windows are shuffled to their anchor's shard, whose automaton is built in the task. The
limits only determine which path a window takes and never affect the result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    flatten,
    inline,
    length,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wattledger.llm import automaton
from wattledger.llm.arrays import (
    RollingHasher,
    TokenizedTexts,
    to_record_batch,
    concat_ranges,
    runs,
    slice_batches,
)
from wattledger.llm.corpus import (
    KEY_COLUMNS,
    select_keyed_texts,
    checkpoint_table,
    split_words,
    workspace,
)
from wattledger.operators.keyed import lookup_join

MIN_WORDS = 35
BROADCAST_SHARDS = 4
SHARD_PASSAGES = 512

# Longer passages are shuffled instead, which caps a broadcast shard at `SHARD_PASSAGES` times this size.
_BROADCAST_PASSAGE_BYTES = 4_096

_WINDOW_RUN_SCHEMA = (
    "id_key long, text_key long, anchor long, content long, first int, windows int"
)
_PART_SCHEMA = pa.schema(
    {
        **dict.fromkeys(KEY_COLUMNS, "int64"),
        "first": "int32",
        "windows": "int32",
        "shard": "int64",
        "passage": "binary",
    }
)
_REPEAT_SCHEMA = pa.schema(
    {"shard": "int64", "content": "int64", "offset": "int32", "windows": "int32"}
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "n_words": "int64",
        "n_removed": "int64",
        "spans": _SPANS_TYPE,
        "text": "string",
    }
)


def remove_duplicate_substrings(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    broadcast_shards: int = BROADCAST_SHARDS,
    shard_passages: int = SHARD_PASSAGES,
) -> DataFrame:
    """Remove every sequence of at least `min_words` consecutive words that also occurs elsewhere in the corpus.

    Returns a row for each row of `docs`: `doc_id`, `n_words`, `n_removed`, the maximal removed `spans`
    (zero-based word indices, stop exclusive) and `text`, the remaining words joined by single spaces.
    All occurrences are removed, including the first and repeats within a document. Null or empty texts
    have no words, and long texts are not truncated. Repeated rows count as duplicates. Ids may be null
    or non-unique, other columns are ignored, and empty input gives an empty result.
    """
    texts = select_keyed_texts(docs)
    with workspace(docs.sparkSession, "substrings") as checkpoint:
        window_runs = checkpoint(
            texts.mapInArrow(
                partial(_find_window_runs, min_words=min_words), _WINDOW_RUN_SCHEMA
            )
        )
        repeated_anchors = (
            window_runs.groupBy("anchor").count().where("count > 1").select("anchor")
        )
        candidate_runs = checkpoint(
            lookup_join(window_runs, repeated_anchors, ["anchor"], "semi")
        )
        first_occurrence = F.min(struct(*KEY_COLUMNS, "first", "windows")).alias(
            "place"
        )
        variants = checkpoint(
            candidate_runs.groupBy("anchor", "content").agg(
                F.count("*").alias("copies"), first_occurrence
            )
        )

        shards = _broadcast_shards(
            texts, variants, min_words, broadcast_shards, shard_passages
        )
        skewed_anchors = (
            variants.groupBy("anchor")
            .agg((F.count("*") > shard_passages).alias("crowded"))
            .where("crowded")
        )
        candidates = (
            lookup_join(candidate_runs, skewed_anchors, ["anchor"], "left")
            .groupBy(*KEY_COLUMNS)
            .agg(
                collect_set(struct("first", "windows", "anchor", "crowded")).alias(
                    "stretches"
                )
            )
        )
        scan_documents = partial(_scan_documents, shards=shards, min_words=min_words)
        parts = checkpoint(
            texts.drop("doc_id")
            .join(candidates, KEY_COLUMNS)
            .mapInArrow(scan_documents, from_arrow_schema(_PART_SCHEMA))
        )
        shards.destroy()

        matched = parts.where("passage IS NULL").select(
            *KEY_COLUMNS, "first", "windows"
        )
        matched = matched.union(
            _match_in_shards(parts.where("passage IS NOT NULL"), min_words)
        )
        duplicate_runs = checkpoint_table(
            matched.groupBy(*KEY_COLUMNS).agg(
                collect_set(struct("first", "windows")).alias("marks")
            )
        )
    return texts.join(duplicate_runs, KEY_COLUMNS, "left").mapInArrow(
        partial(_remove_marked_spans, min_words=min_words),
        from_arrow_schema(_RESULT_SCHEMA),
    )


def _broadcast_shards(
    texts: DataFrame, variants: DataFrame, min_words: int, count: int, size: int
) -> Broadcast:
    """Broadcast the most frequent passages as up to `count` `(anchors, automaton)` shards of `size` passages each."""
    top_variants = (
        variants.where("copies > 1")
        .orderBy(desc("copies"), "anchor", "content")
        .limit(count * size)
    )
    runs_by_doc = (
        top_variants.select("anchor", "place.*")
        .groupBy(*KEY_COLUMNS)
        .agg(collect_list(struct("*")).alias("wanted"))
    )

    def extract_passages(words: Column) -> Column:
        def extract_passage(window_run: Column) -> Column:
            passage = array_join(
                F.slice(
                    words,
                    window_run["first"] + 1,
                    window_run["windows"] + min_words - 1,
                ),
                " ",
            )
            return struct(
                window_run["first"], window_run["anchor"], passage.cast("binary")
            )

        return transform("wanted", extract_passage)

    # A long text may contain many of the passages, so split it into words only once.
    passage_rows = sorted(
        texts.join(broadcast(runs_by_doc), KEY_COLUMNS)
        .select(
            *KEY_COLUMNS,
            inline(
                flatten(transform(array(split_words(col("text"))), extract_passages))
            ),
        )
        .toDF(*KEY_COLUMNS, "first", "anchor", "passage")
        .where(length("passage") <= _BROADCAST_PASSAGE_BYTES)
        .distinct()
        .collect()
    )
    shards = []
    for start in range(0, len(passage_rows), size):
        rows = passage_rows[start : start + size]
        states, _ = automaton.build_suffix_automaton(
            bytes(row.passage).split() for row in rows
        )
        shards.append(({row.anchor for row in rows}, states))
    return texts.sparkSession.sparkContext.broadcast(shards)


def _match_in_shards(parts: DataFrame, min_words: int) -> DataFrame:
    """Repartition passages by shard and return their repeated windows. Passages are deduplicated before the shuffle."""
    # Windows of a skewed anchor arrive individually with a null shard, so each is sharded by its content.
    content_hash = xxhash64("passage")
    parts = parts.withColumns(
        {
            "content": content_hash,
            "shard": coalesce("shard", xxhash64(content_hash, "passage")),
        }
    )
    repeats = (
        parts.groupBy("shard", "content", "windows", "passage")
        .count()
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(
            partial(_find_repeats, min_words=min_words),
            from_arrow_schema(_REPEAT_SCHEMA),
        )
    )
    occurrences = lookup_join(
        parts.select(*KEY_COLUMNS, "first", "shard", "content"),
        repeats,
        ["shard", "content"],
    )
    return occurrences.select(
        *KEY_COLUMNS, (col("first") + col("offset")).alias("first"), "windows"
    )


def _find_window_runs(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Group each text's windows into runs that share an anchor, using winnowing (Schleimer et al., 2003)."""
    anchor_words = max(1, min_words * 2 // 5)
    ngrams_per_window = min_words - anchor_words + 1
    for batch in slice_batches(batches):
        words = TokenizedTexts(batch["text"])
        window_starts = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - min_words + 1, 0)
        )
        if not len(window_starts):
            continue
        hasher = RollingHasher(words)
        positions = np.arange(words.bounds[-1] - anchor_words + 1)
        ngram_hashes = hasher.of(positions, anchor_words)
        # Pack the position into the low 32 bits so the sliding minimum picks the leftmost n-gram on ties.
        minima = ngram_hashes >> np.uint64(32) << np.uint64(32) | positions.astype(
            np.uint64
        )
        width = 1
        while step := min(width, ngrams_per_window - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        anchor_positions = (minima[window_starts] & np.uint64(0xFFFFFFFF)).astype(
            np.int64
        )
        run_offsets = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
        run_starts = window_starts[run_offsets]
        run_lengths = np.diff(run_offsets, append=len(window_starts))
        row_indices = np.searchsorted(words.bounds, run_starts, "right") - 1
        yield pa.record_batch(
            {
                **{name: batch[name].take(row_indices) for name in KEY_COLUMNS},
                "anchor": ngram_hashes[anchor_positions[run_offsets]].view(np.int64),
                "content": hasher.of(run_starts, run_lengths + min_words - 1).view(
                    np.int64
                ),
                "first": (run_starts - words.bounds[row_indices]).astype(np.int32),
                "windows": run_lengths.astype(np.int32),
            }
        )


def _matched_windows(match_lengths: Sequence[int], min_words: int) -> np.ndarray:
    """Return a mask of the passage's windows that are fully covered by the match ending at their last word."""
    return np.array(match_lengths[min_words - 1 :]) >= min_words


def _records(list_array: pa.Array) -> list[list[tuple]]:
    """Convert lists of structs to lists of tuples, treating null as empty. Columnar conversion is much faster than row-wise."""
    fields = (
        field.to_numpy(zero_copy_only=False).tolist()
        for field in list_array.flatten().flatten()
    )
    records = list(zip(*fields, strict=True))
    ends = np.cumsum(list_array.value_lengths().fill_null(0).to_numpy())
    return [records[start:stop] for start, stop in pairwise([0, *ends.tolist()])]


def _scan_documents(
    batches: Iterator[pa.RecordBatch], shards: Broadcast, min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each document's window runs that match a broadcast shard, and its unmatched runs with their `passage`."""
    for batch in slice_batches(batches):
        parts = []
        columns = (
            *(batch[name] for name in KEY_COLUMNS),
            batch["text"].cast(pa.binary()),
        )
        rows = zip(
            *(column.to_pylist() for column in columns),
            _records(batch["stretches"]),
            strict=True,
        )
        for id_key, text_key, text, window_runs in rows:
            words = text.split()
            matched = _match_broadcast(words, window_runs, shards.value, min_words)
            match_flags = matched.tobytes()
            if 1 in match_flags:
                parts += [
                    (id_key, text_key, start, stop - start, None, None)
                    for start, stop in runs(matched)
                ]
            for run_start, num_windows, anchor, is_skewed in window_runs:
                for start, stop in _iter_unmatched_runs(
                    match_flags, run_start, run_start + num_windows, is_skewed
                ):
                    passage = b" ".join(words[start : stop + min_words - 1])
                    parts.append(
                        (
                            id_key,
                            text_key,
                            start,
                            stop - start,
                            None if is_skewed else anchor,
                            passage,
                        )
                    )
        yield to_record_batch(parts, _PART_SCHEMA)


def _match_broadcast(
    words: list[bytes], window_runs: list[tuple], shards: list, min_words: int
) -> np.ndarray:
    matched = np.zeros(len(words), bool)
    for anchors, states in shards:
        if candidate_runs := [
            (start, num_windows)
            for start, num_windows, anchor, _ in window_runs
            if anchor in anchors
        ]:
            is_candidate = np.zeros(len(words), bool)
            for start, num_windows in candidate_runs:
                is_candidate[start : start + num_windows] = True
            for start, stop in runs(is_candidate):
                match_lengths = automaton.compute_matching_statistics(
                    states, words[start : stop + min_words - 1]
                )
                matched[start:stop] |= _matched_windows(match_lengths, min_words)
    return matched


def _iter_unmatched_runs(
    match_flags: bytes, start: int, stop: int, per_window: bool
) -> Iterator[tuple[int, int]]:
    """Yield the runs of unmatched windows in `[start, stop)`, or one range per window if `per_window` is set."""
    while (start := match_flags.find(0, start, stop)) >= 0:
        end = start + 1 if per_window else match_flags.find(1, start, stop)
        end = stop if end < 0 else end
        yield start, end
        start = end


def _find_repeats(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Match the distinct passages of each shard against the shard's automaton. Rows must be sorted by shard."""
    column_names = ("shard", "content", "windows", "passage", "count")
    rows = (
        row
        for batch in batches
        for row in zip(*(batch[name].to_pylist() for name in column_names), strict=True)
    )
    repeats = []
    for shard, shard_rows in groupby(rows, itemgetter(0)):
        _, content_hashes, run_lengths, passages, counts = zip(*shard_rows, strict=True)
        # A duplicated passage matches in full, while a unique passage alone in its shard cannot match.
        repeats += [
            (shard, content_hashes[index], 0, run_lengths[index])
            for index, count in enumerate(counts)
            if count > 1
        ]
        if 1 in counts and len(passages) > 1:
            states, paths = automaton.build_suffix_automaton(
                passage.split() for passage in passages
            )
            for content_hash, path, count in zip(
                content_hashes, paths, counts, strict=True
            ):
                if (
                    count == 1
                    and max(
                        match_lengths := automaton.compute_repeat_statistics(
                            states, path
                        )
                    )
                    >= min_words
                ):
                    matched_runs = runs(_matched_windows(match_lengths, min_words))
                    repeats += [
                        (shard, content_hash, start, stop - start)
                        for start, stop in matched_runs
                    ]
        if len(repeats) >= 10_000:
            yield to_record_batch(repeats, _REPEAT_SCHEMA)
            repeats = []
    yield to_record_batch(repeats, _REPEAT_SCHEMA)


def _remove_marked_spans(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        rows = []
        columns = (batch["doc_id"], batch["text"].cast(pa.binary()))
        runs_by_doc = _records(batch["marks"])
        for doc_id, text, duplicate_runs in zip(
            *(column.to_pylist() for column in columns), runs_by_doc, strict=True
        ):
            words, spans = text.split(), []
            remaining_words = words
            if duplicate_runs:
                is_removed = np.zeros(len(words), bool)
                for run_start, num_windows in duplicate_runs:
                    is_removed[run_start : run_start + num_windows + min_words - 1] = (
                        True
                    )
                spans = runs(is_removed)
                remaining_words = [
                    word
                    for start, stop in runs(~is_removed)
                    for word in words[start:stop]
                ]
            rows.append(
                (
                    doc_id,
                    len(words),
                    len(words) - len(remaining_words),
                    spans,
                    b" ".join(remaining_words),
                )
            )
        yield to_record_batch(rows, _RESULT_SCHEMA)
