"""A cache of token ids for previously encoded short byte strings, with vectorised batch lookups."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from wattledger.llm.arrays import TOKEN_ID_DTYPE, LOW_BYTE_MASKS, concat_ranges

_KEY_BYTES = 16
_ENTRY_DTYPE = np.dtype(
    [("low", "<u8"), ("high", "<u8"), ("start", "<u4"), ("count", "<u4")]
)
_SPACE_MASK = np.uint64(0x2020202020202020)
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9], np.uint64)

# The concatenated token ids of a batch of parts, and the token count of each part.
Encoded = tuple[np.ndarray, np.ndarray]


def _compute_cache_keys(
    parts: pa.LargeBinaryArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each part's first 16 bytes as two uint64 values, and whether the whole part fits in that key.

    Bytes are XORed with the space character, which no part contains, so zero can be used as padding.
    """
    offsets = np.frombuffer(
        parts.buffers()[1], np.int64, len(parts) + 1, 8 * parts.offset
    )
    data = parts.buffers()[2].to_pybytes() + bytes(_KEY_BYTES)
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    starts, lengths = offsets[:-1], np.diff(offsets)
    low = (uint64_view[starts] ^ _SPACE_MASK) & LOW_BYTE_MASKS.take(
        lengths, mode="clip"
    )
    high = (uint64_view[8:][starts] ^ _SPACE_MASK) & LOW_BYTE_MASKS.take(
        lengths - 8, mode="clip"
    )
    return low, high, lengths <= _KEY_BYTES


class PartCache:
    """A fixed-size, direct-mapped cache. Keys are compared byte for byte, so its size affects only performance.

    A slot collision evicts the previous entry. The cache is cleared once it holds more than `max_ids` token ids.
    """

    def __init__(self, slot_bits: int = 21, max_ids: int = 8_000_000):
        self._slot_bits = slot_bits
        self._max_ids = max_ids
        self._forget()

    def ids_of(
        self, parts: pa.LargeBinaryArray, encode: Callable[[pa.Array], Encoded]
    ) -> Encoded:
        """Return token ids and counts for non-empty, space-free `parts`. Cache misses are deduplicated before `encode`."""
        low, high, is_cacheable = _compute_cache_keys(parts)
        slots = (
            (low ^ high * _HASH_MULTIPLIERS[1]) * _HASH_MULTIPLIERS[0]
            >> np.uint64(64 - self._slot_bits)
        ).view(np.int64)
        entries = self._entries.take(slots)
        misses = np.flatnonzero(
            (entries["low"] != low) | (entries["high"] != high) | ~is_cacheable
        )
        if len(misses):
            missed_parts = parts.take(misses).dictionary_encode()
            ids, counts = encode(missed_parts.dictionary)
            starts = self._store(ids) + np.cumsum(counts) - counts
            dictionary_indices = missed_parts.indices.to_numpy()
            entries[misses] = np.rec.fromarrays(
                [
                    low[misses],
                    high[misses],
                    starts[dictionary_indices],
                    counts[dictionary_indices],
                ],
                _ENTRY_DTYPE,
            )
            cacheable_misses = misses[is_cacheable[misses]]
            self._entries[slots[cacheable_misses]] = entries[cacheable_misses]
        counts = entries["count"].astype(np.int64)
        ids = self._ids.take(concat_ranges(entries["start"], counts))
        if self._stored > self._max_ids:
            self._forget()
        return ids, counts

    def _store(self, ids: np.ndarray) -> int:
        start, self._stored = self._stored, self._stored + len(ids)
        if self._stored > len(self._ids):
            self._ids = np.concatenate([self._ids[:start], ids])
        else:
            self._ids[start : self._stored] = ids
        return start

    def _forget(self) -> None:
        self._entries = np.zeros(1 << self._slot_bits, _ENTRY_DTYPE)
        self._ids, self._stored = np.empty(self._max_ids, TOKEN_ID_DTYPE), 0
