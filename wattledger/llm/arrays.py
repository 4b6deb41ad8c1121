"""Vectorized NumPy helpers for tokenizing and hashing batches of text on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20
TOKEN_ID_DTYPE = np.dtype("<u4")

# Masks that keep the first 0 to 8 bytes of a 64-bit load.
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

_HASH_BASE = 0x9E3779B97F4A7C15
_LONG_WORD_BYTES = 32


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `SLICE_BYTES` of text. A single text is never split, even if larger."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        slice_starts = np.flatnonzero(
            np.diff(cumulative_bytes // SLICE_BYTES, prepend=-1)
        )
        for start, stop in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, stop - start)


def to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [
        pa.array([row[i] for row in rows], dtype)
        for i, dtype in enumerate(schema.types)
    ]
    return pa.record_batch(columns, schema=schema)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def runs(mask: np.ndarray) -> list[tuple[int, int]]:
    """Return `(start, stop)` for each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return list(zip(edges[::2], edges[1::2], strict=True))


def _splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to each value."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class TokenizedTexts:
    """Whitespace-tokenized texts with batch-wide word indices. Text `i` spans words `[bounds[i], bounds[i + 1])`."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        terminated = pc.binary_join_element_wise(
            texts, *pa.array([b"", b" "], pa.large_binary())
        )
        offsets = np.frombuffer(terminated.buffers()[1], np.int64, len(texts) + 1)
        # Pad with eight spaces so that every word can be read eight bytes at a time.
        self._bytes = np.frombuffer(
            terminated.buffers()[2].to_pybytes()[: offsets[-1]] + b" " * 8, np.uint8
        )
        self._in_word = (self._bytes != 32) & (self._bytes - np.uint8(9) > 4)
        edges = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self._starts = edges[::2]
        self._lengths = edges[1::2] - edges[::2]
        self.bounds = np.searchsorted(self._starts, offsets)
        self.counts = np.diff(self.bounds)

    def joined(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bytes of all words and their offsets, including the final end offset."""
        return self._bytes[self._in_word], np.concatenate(
            [[0], np.cumsum(self._lengths)]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        uint64_view = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=(1,))
        starts, lengths = self._starts, self._lengths
        hashes = lengths.astype(np.uint64) * np.uint64(_HASH_BASE)
        hashes = _splitmix64_finalise(
            hashes ^ (uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            chunk = (
                uint64_view[starts[pending] + offset]
                & LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
            )
            hashes[pending] = _splitmix64_finalise(hashes[pending] ^ chunk)
            pending = pending[lengths[pending] > offset + 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self._bytes[starts[i] : starts[i] + lengths[i]]
            )
        return hashes


class RollingHasher:
    """Computes a 64-bit polynomial hash of any word range in constant time, using prefix sums."""

    def __init__(self, words: TokenizedTexts):
        hashes = words.hashes()
        powers = np.cumprod(np.full(len(hashes), _HASH_BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(len(hashes), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(hashes * powers)]
        )

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return _splitmix64_finalise(
            (self._sums[starts + lengths] - self._sums[starts])
            * self._inverse_powers[starts]
        )
