"""Online, bounded-space bin packing of documents into training sequences.

Each task makes a single pass over its documents and keeps a fixed number of windows open. A document
goes into the window with the least remaining capacity that fits it. If none fits, the fullest window
is emitted to free a slot. Windows still open at the end of a partition are merged with the leftovers
of neighbouring partitions; only those few windows are shuffled.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, shiftright
from pyspark.sql.pandas.types import from_arrow_schema

from wattledger.llm.arrays import TOKEN_ID_DTYPE, to_record_batch
from wattledger.llm.corpus import select_keyed_texts, checkpoint_table
from wattledger.llm.tokens import Encoder

SEQUENCE_LENGTH = 2048
OPEN_WINDOWS = 64
MAX_PADDING = 16

# Number of partitions whose leftover windows are merged by a single task.
_MERGED_PARTITIONS = 8
_CHUNKS_PER_BATCH = 1_000
_CHUNK_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"],
            pa.int64(),
        ),
        "ids": pa.binary(),
        # Leftover token ids go in a separate column so that the merge does not have to read `ids`.
        "open_ids": pa.binary(),
    }
)
_CAPACITY_KEY = attrgetter("room")
_POSITION_KEY = itemgetter("doc_id", "doc_tokens", "start")


class Chunk(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray


@dataclass
class PackingWindow:
    room: int
    pieces: list[Chunk] = field(default_factory=list)

    def fill(self, chunk: Chunk) -> Chunk:
        """Append as much of `chunk` as fits, and return the remainder."""
        num_tokens = min(self.room, len(chunk.ids))
        self.pieces.append(chunk._replace(ids=chunk.ids[:num_tokens]))
        self.room -= num_tokens
        return chunk._replace(
            start=chunk.start + num_tokens, ids=chunk.ids[num_tokens:]
        )


def fill_windows(
    pieces: Iterable[Chunk], length: int, open_windows: int, max_padding: int
) -> Iterator[PackingWindow]:
    """Pack chunks using bounded-space best fit. Windows still open at the end are yielded last.

    A chunk is split only if it is longer than a window, or to fill a window that would otherwise be
    emitted with more than `max_padding` unused positions.
    """
    windows: list[PackingWindow] = []
    for chunk in pieces:
        while len(chunk.ids):
            best_fit_index = bisect_left(windows, len(chunk.ids), key=_CAPACITY_KEY)
            if best_fit_index < len(windows):
                window = windows.pop(best_fit_index)
            elif len(windows) < open_windows or len(chunk.ids) >= length:
                window = PackingWindow(length)
            elif (window := windows.pop(0)).room <= max_padding:
                yield window
                continue
            chunk = window.fill(chunk)
            if window.room:
                insort(windows, window, key=_CAPACITY_KEY)
            else:
                yield window
    yield from windows


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    length: int = SEQUENCE_LENGTH,
    open_windows: int = OPEN_WINDOWS,
    max_padding: int = MAX_PADDING,
) -> DataFrame:
    """Tokenize and pack `docs` into sequences of at most `length` tokens, returning one row per chunk.

    Each row has `doc_id`, the chunk's `start` and `length` within the document's `doc_tokens` tokens,
    its `sequence_id` and `offset` in that sequence, and its token `ids` as little-endian uint32. Apart
    from one per 8 partitions, no sequence needs more than `max_padding` padding tokens.

    A null or empty text produces only the end-of-document token, and a long text spans as many
    sequences as needed. Every row is packed, including duplicates and rows with a null id. Ties on
    remaining capacity go to the window that reached it first. Other columns are ignored, and an empty
    table gives an empty result.
    """
    schema = from_arrow_schema(_CHUNK_SCHEMA)
    pack_chunks = partial(fill_windows, length=length, max_padding=max_padding)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            Chunk(doc_id, len(ids), 0, ids)
            for doc_id, ids in encoder.documents(batches)
        )
        return _windows_to_batches(
            pack_chunks(chunks, open_windows=open_windows),
            TaskContext.get().partitionId() << 32,
            max_padding,
        )

    def merge_leftovers(leftovers: pa.Table) -> pa.Table:
        rows = leftovers.sort_by(
            [("sequence_id", "ascending"), ("offset", "ascending")]
        ).to_pylist()
        chunks = (
            Chunk(*_POSITION_KEY(row), np.frombuffer(row["open_ids"], TOKEN_ID_DTYPE))
            for row in rows
        )
        # Merged sequences use the upper half of their first partition's id range.
        first_sequence_id = rows[0]["sequence_id"] >> 32 << 32 | 1 << 31
        return pa.Table.from_batches(
            _windows_to_batches(
                pack_chunks(chunks, open_windows=1), first_sequence_id, length
            ),
            _CHUNK_SCHEMA,
        )

    packed_df = checkpoint_table(
        select_keyed_texts(docs)
        .select("doc_id", "text")
        .mapInArrow(pack_partition, schema)
    )
    partition_group = floor(shiftright("sequence_id", 32) / _MERGED_PARTITIONS)
    leftovers_df = packed_df.where("open_ids IS NOT NULL").drop("ids")
    merged_df = leftovers_df.groupBy(partition_group).applyInArrow(
        merge_leftovers, schema
    )
    return packed_df.where("open_ids IS NULL").union(merged_df).drop("open_ids")


def _windows_to_batches(
    windows: Iterable[PackingWindow], first_sequence_id: int, max_padding: int
) -> Iterator[pa.RecordBatch]:
    rows = []
    for sequence_id, window in enumerate(windows, first_sequence_id):
        offset = 0
        for doc_id, doc_tokens, start, ids in window.pieces:
            token_columns = (
                (ids.tobytes(), None)
                if window.room <= max_padding
                else (None, ids.tobytes())
            )
            rows.append(
                (
                    doc_id,
                    start,
                    len(ids),
                    doc_tokens,
                    sequence_id,
                    offset,
                    *token_columns,
                )
            )
            offset += len(ids)
        if len(rows) >= _CHUNKS_PER_BATCH:
            yield to_record_batch(rows, _CHUNK_SCHEMA)
            rows = []
    yield to_record_batch(rows, _CHUNK_SCHEMA)
