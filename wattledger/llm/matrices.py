"""Pack token ids into training matrices using best-fit decreasing (Ding et al., "Fewer Truncations", 2024).

Only documents longer than the sequence length are split, into full-length chunks plus a remainder,
so no tokens are dropped. Each task packs its chunks in bounded pools, longest first, assigning each
to the sequence with the smallest remaining capacity that fits it. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from wattledger.llm.arrays import to_record_batch
from wattledger.llm.corpus import select_keyed_texts
from wattledger.llm.tokens import Encoder
from wattledger.storage import SharedPath

SEQUENCE_LENGTH = 2048
POOL_TOKENS = 4 << 20

_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "cu_seqlens": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
        "starts": pa.list_(pa.int64()),
        "input_ids": pa.binary(),
        "position_ids": pa.binary(),
    }
)
_ROWS_PER_BATCH = 256


class CapacitySegmentTree:
    """A segment tree of sequences keyed by remaining capacity. Each node stores the maximum in its subtree."""

    def __init__(self, length: int):
        self._leaves = 1 << length.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._sequences: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, capacity: int, sequence_index: int) -> None:
        self._sequences[capacity].append(sequence_index)
        self._update(capacity)

    def take(self, size: int) -> tuple[int, int] | None:
        """Pop the `(capacity, sequence_index)` with the smallest capacity >= `size`, or return None if none fits."""
        if self._most[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < size)
        capacity = node - self._leaves
        sequence_index = self._sequences[capacity].pop()
        self._update(capacity)
        return capacity, sequence_index

    def _update(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._most[node] = capacity if self._sequences[capacity] else 0
        while node := node // 2:
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])


def best_fit_decreasing(sizes: Sequence[int], length: int) -> list[list[int]]:
    """Bin-pack items and return the item indices in each sequence. Items of equal size keep their input order."""
    tree, sequences = CapacitySegmentTree(length), []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        capacity, sequence_index = tree.take(sizes[i]) or (length, len(sequences))
        if sequence_index == len(sequences):
            sequences.append([])
        sequences[sequence_index].append(i)
        tree.add(capacity - sizes[i], sequence_index)
    return sequences


def write_matrices(
    docs: DataFrame,
    output_dir: SharedPath,
    encoder: Encoder,
    length: int = SEQUENCE_LENGTH,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Pack `docs`, write one Parquet row per sequence to `output_dir`, and return the written table.

    `input_ids` and `position_ids` are zero-padded to `length` little-endian integers: uint16 if all
    values fit, otherwise uint32. Positions reset to 0 in every segment. `cu_seqlens` holds cumulative
    segment lengths starting at 0; `doc_ids` and `starts` give each segment's source document and offset.

    A null or empty text is encoded as just the end-of-document token. Every row is packed, including
    duplicates and rows with null ids. Other columns are ignored, and empty input returns an empty
    result. The output is published atomically, and previously completed output is not overwritten.
    """
    pack_partition = partial(
        _pack_batches, encoder=encoder, length=length, pool_tokens=pool_tokens
    )
    packed_df = (
        select_keyed_texts(docs)
        .select("doc_id", "text")
        .mapInArrow(pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA))
    )
    output_dir.publish(
        lambda staging_dir: packed_df.write.mode("append").parquet(
            str(staging_dir), compression="zstd"
        )
    )
    return docs.sparkSession.read.schema(packed_df.schema).parquet(str(output_dir))


def to_matrix(
    column: pa.Array | pa.ChunkedArray, length: int = SEQUENCE_LENGTH
) -> np.ndarray:
    """Decode a batch of binary `input_ids` or `position_ids` into an array with one row per sequence."""
    rows = column.to_pylist()
    return np.frombuffer(
        b"".join(rows), f"<u{len(rows[0]) // length if rows else 2}"
    ).reshape(len(rows), length)


def _iter_chunk_pools(
    documents: Iterable[tuple], length: int, pool_tokens: int
) -> Iterator[list[tuple]]:
    """Yield lists of `(doc_id, start, token_ids)` chunks, with about `pool_tokens` tokens per list."""
    pool, num_tokens = [], 0
    for doc_id, token_ids in documents:
        pool += [
            (doc_id, start, token_ids[start : start + length])
            for start in range(0, len(token_ids), length)
        ]
        if (num_tokens := num_tokens + len(token_ids)) >= pool_tokens:
            yield pool
            pool, num_tokens = [], 0
    yield pool


def _pack_batches(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, length: int, pool_tokens: int
) -> Iterator[pa.RecordBatch]:
    dtype = np.dtype("<u2" if max(encoder.id_limit, length) <= 1 << 16 else "<u4")
    position_range = np.arange(length, dtype=dtype)
    sequence_id = TaskContext.get().partitionId() << 32
    rows = []

    def to_padded_bytes(arrays: Sequence[np.ndarray]) -> bytes:
        return (
            np.concatenate(arrays)
            .astype(dtype)
            .tobytes()
            .ljust(length * dtype.itemsize, b"\0")
        )

    for pool in _iter_chunk_pools(encoder.documents(batches), length, pool_tokens):
        for chunk_indices in best_fit_decreasing(
            [len(token_ids) for _, _, token_ids in pool], length
        ):
            doc_ids, starts, segments = zip(
                *(pool[i] for i in chunk_indices), strict=True
            )
            cu_seqlens = [0, *accumulate(map(len, segments))]
            positions = [position_range[: len(token_ids)] for token_ids in segments]
            rows.append(
                (
                    sequence_id,
                    cu_seqlens,
                    doc_ids,
                    starts,
                    to_padded_bytes(segments),
                    to_padded_bytes(positions),
                )
            )
            sequence_id += 1
            if len(rows) == _ROWS_PER_BATCH:
                yield to_record_batch(rows, _SEQUENCE_SCHEMA)
                rows = []
    yield to_record_batch(rows, _SEQUENCE_SCHEMA)
