"""Shingle sets sorted in a global order, rarest shingles first.

Prefix filtering is exact under any fixed order; rarest-first also makes it selective. Frequencies are
estimated with a table of hashed counters over all documents, which has a fixed size and can be broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wattledger.llm.arrays import (
    RollingHasher,
    TokenizedTexts,
    concat_ranges,
    slice_batches,
)

# The counter table is aggregated in partitions ("shares"), one per cluster core within these limits.
_LEAST_SHARES, _MOST_SHARES = 16, 4_096
_LEVEL_BITS = 6


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle hashes and each text's offset. A text shorter than `width` is one shingle."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    lengths = np.repeat(np.minimum(words.counts, width), counts)
    return RollingHasher(words).of(starts, lengths), np.concatenate(
        [[0], np.cumsum(counts)]
    )


def _get_counter_indices(hashes: np.ndarray, counters: int) -> np.ndarray:
    return (hashes >> np.uint64(_LEVEL_BITS) & np.uint64(counters - 1)).view(np.int64)


def compute_frequency_levels(
    texts: DataFrame, width: int, counter_bits: int, num_tasks: int | None = None
) -> np.ndarray:
    """Return each hashed counter's frequency level: log2 of its excess count relative to hash collision noise.

    Aggregation is split over about `num_tasks` tasks, by default one per core. This does not affect the result.
    """
    counters = 1 << counter_bits
    num_tasks = num_tasks or max(
        texts.sparkSession.sparkContext.defaultParallelism, _LEAST_SHARES
    )
    shares = min(1 << (num_tasks - 1).bit_length(), _MOST_SHARES, counters)
    totals = (
        texts.select("text")
        .mapInArrow(
            partial(_count_shingles, width=width, counters=counters, shares=shares),
            "share int, counts binary",
        )
        .repartitionById(shares, "share")
        .mapInArrow(
            partial(_merge_counts, size=counters // shares), "share int, counts binary"
        )
        .collect()
    )
    counts = np.zeros((shares, counters // shares), np.int64)
    for partition_id, compressed in totals:
        counts[partition_id] = _decompress_counts(compressed, counters // shares)
    noise_floor = np.median(counts)
    excess = (counts.ravel() - noise_floor) / (1 + 3 * np.sqrt(noise_floor))
    return np.ceil(np.log2(np.clip(excess, 1, 2**31))).astype(np.uint8)


def _packed(shares: dict[int, np.ndarray]) -> pa.RecordBatch:
    compressed = [
        pa.compress(counts, "zstd", asbytes=True) for counts in shares.values()
    ]
    return pa.record_batch(
        {
            "share": pa.array(shares.keys(), pa.int32()),
            "counts": pa.array(compressed, pa.binary()),
        }
    )


def _decompress_counts(compressed: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(compressed, 8 * size, "zstd"), np.int64)


def _count_shingles(
    batches: Iterator[pa.RecordBatch], width: int, counters: int, shares: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(counters, np.int64)
    for batch in slice_batches(batches):
        np.add.at(
            counts,
            _get_counter_indices(_hash_shingles(batch["text"], width)[0], counters),
            1,
        )
    if counts.any():
        yield _packed(dict(enumerate(np.split(counts, shares))))


def _merge_counts(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for partition_id, compressed in zip(
            batch["share"].to_pylist(), batch["counts"].to_pylist(), strict=True
        ):
            totals[partition_id] = totals.get(partition_id, 0) + _decompress_counts(
                compressed, size
            )
    yield _packed(totals)


def iter_sorted_shingle_sets(
    texts: pa.Array, width: int, levels: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as ascending integers: the frequency level followed by 58 hash bits."""
    hashes, offsets = _hash_shingles(texts, width)
    shingle_levels = levels[_get_counter_indices(hashes, len(levels))].astype(np.uint64)
    tokens = (
        shingle_levels << np.uint64(64 - _LEVEL_BITS) | hashes >> np.uint64(_LEVEL_BITS)
    ).view(np.int64)
    for start, stop in pairwise(offsets):
        sorted_tokens = np.sort(tokens[start:stop])
        distinct_mask = np.ones(len(sorted_tokens), bool)
        distinct_mask[1:] = sorted_tokens[1:] != sorted_tokens[:-1]
        yield sorted_tokens[distinct_mask]
