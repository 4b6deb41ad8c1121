from __future__ import annotations

import os
import zlib
from collections import defaultdict
from itertools import pairwise
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import documents, sort_rows, make_edge_case_rows, prose
from wattledger.llm.arrays import TOKEN_ID_DTYPE
from wattledger.llm.corpus import read_table
from wattledger.llm.matrices import to_matrix, best_fit_decreasing, write_matrices
from wattledger.llm.packing import Chunk, fill_windows, pack_documents
from wattledger.llm.part_cache import PartCache
from wattledger.llm.queries import packed_pieces, token_matrices
from wattledger.llm.tokens import DEFAULT_TOKENIZER, Encoder

ROWS = make_edge_case_rows(5_000) + [
    (doc_id, prose(doc_id, Random(doc_id).randint(1, 60))) for doc_id in range(300)
]
ROWS += [(400, "It's  DON'T\x0bΣΑΣ é ́a\x1cb 12.5%\r\n<|startoftext|>x")]


def tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def tokenize_documents(rows, end_id, name=DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id])
        for doc_id, text in rows
    ]


def get_token_positions(chunks):
    """Return sorted (doc_id, position, token_id) tuples, which are independent of how documents are chunked."""
    return sort_rows(
        (doc_id, start + i, int(token))
        for doc_id, start, ids in chunks
        for i, token in enumerate(ids)
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 16), max_size=60))
def test_best_fit_decreasing_matches_linear_search(sizes):
    capacities = []
    for size in sorted(sizes, reverse=True):
        capacity = min(
            (capacity for capacity in capacities if capacity >= size), default=None
        )
        if capacity:
            capacities.remove(capacity)
        capacities.append((capacity or 16) - size)
    bins = best_fit_decreasing(sizes, 16)
    assert sorted(item for items in bins for item in items) == list(range(len(sizes)))
    assert sorted(16 - sum(sizes[item] for item in items) for items in bins) == sorted(
        capacities
    )


@pytest.mark.parametrize(
    "name, end_id", [(DEFAULT_TOKENIZER, 49_407), ("byte_bpe_50k.json", 70_000)]
)
def test_matrices_preserve_token_ids_and_positions(spark, folder, name, end_id):
    encoder = Encoder(spark, end_id, tokenizer_path(name))
    written = write_matrices(
        documents(spark, ROWS), folder / "out", encoder, 256, pool_tokens=9_000
    ).toArrow()
    ids, positions = (
        to_matrix(written[column], 256) for column in ("input_ids", "position_ids")
    )
    assert ids.itemsize == (2 if end_id < 65_536 else 4)
    chunks = []
    for row, row_ids, row_positions in zip(
        written.to_pylist(), ids, positions, strict=True
    ):
        for doc_id, start, (first, stop) in zip(
            row["doc_ids"], row["starts"], pairwise(row["cu_seqlens"]), strict=True
        ):
            assert start % 256 == 0 and row_positions[first:stop].tolist() == list(
                range(stop - first)
            )
            chunks.append((doc_id, start, row_ids[first:stop]))
        assert not row_ids[row["cu_seqlens"][-1] :].any()
    expected = tokenize_documents(ROWS, end_id, name)
    assert get_token_positions(chunks) == get_token_positions(
        (doc_id, 0, tokens) for doc_id, tokens in expected
    )
    assert len(chunks) == sum(-(-len(tokens) // 256) for _, tokens in expected)
    assert len(set(written["sequence_id"].to_pylist())) == len(written)
    assert write_matrices(
        documents(spark, []), folder / "out", encoder, 256
    ).count() == len(written)


def test_cached_encoding_matches_full_text_tokenization(spark):
    rng = Random(7)
    symbols = [
        *"AJWabjs'.,!9<| \n\x00\x1c\x85\u00a0\u030c\u0338\u0307İÉßΣ😀",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    rows = [
        (doc_id, "".join(rng.choices(symbols, k=doc_id % 40)))
        for doc_id in range(5_000)
    ]
    batch = pa.record_batch(
        [list(column) for column in zip(*rows, strict=True)], ["doc_id", "text"]
    )
    assert [
        (doc_id, ids.tolist()) for doc_id, ids in Encoder(spark, 1).documents([batch])
    ] == tokenize_documents(rows, 1)


def test_lowercase_word_encoding_matches_full_text_tokenization(spark):
    letters = "".join(map(chr, range(0xDF, 0x100))) + "aeinrst" * 5
    rows = [
        *((doc_id, prose(doc_id, 40, letters)) for doc_id in range(200)),
        (200, "a" * 16 + " " + "a" * 17),
    ]
    batch = pa.record_batch(
        [list(column) for column in zip(*rows, strict=True)], ["doc_id", "text"]
    )
    actual = [
        (doc_id, ids.tolist())
        for doc_id, ids in Encoder(spark, 1).documents([batch, batch])
    ]
    assert actual == tokenize_documents(rows, 1) * 2


@pytest.mark.parametrize("slot_bits, max_ids", [(1, 1), (4, 300), (16, 100_000)])
def test_part_cache_returns_correct_ids_at_any_capacity(slot_bits, max_ids):
    def encode_bytes(parts):
        byte_strings = parts.to_pylist()
        return np.array(list(b"".join(byte_strings)), TOKEN_ID_DTYPE), np.array(
            list(map(len, byte_strings))
        )

    rng = Random(3)
    cache = PartCache(slot_bits, max_ids)
    similar_parts = [
        stem * n + suffix
        for stem in (b"a", b"\0")
        for n in range(1, 19)
        for suffix in (b"", b"\0", b"\xff")
    ]
    for size in (0, 1, 200, 5, 200, 0, 30):
        parts = rng.choices(similar_parts, k=size)
        ids, counts = cache.ids_of(pa.array(parts, pa.large_binary()), encode_bytes)
        assert (ids.tolist(), counts.tolist()) == (
            list(b"".join(parts)),
            list(map(len, parts)),
        )


def test_fill_windows_uses_best_fit_and_evicts_fullest_window():
    def pack(sizes, max_padding):
        chunks = [
            Chunk(doc_id, size, 0, np.zeros(size)) for doc_id, size in enumerate(sizes)
        ]
        windows = fill_windows(chunks, 10, 2, max_padding)
        return [
            [(chunk.doc_id, len(chunk.ids)) for chunk in window.pieces]
            for window in windows
        ]

    assert pack([5, 7, 2, 6, 4], 9) == [[(1, 7), (2, 2)], [(3, 6), (4, 4)], [(0, 5)]]
    assert pack([6, 7, 5], 1) == [[(1, 7), (2, 3)], [(0, 6), (2, 2)]]
    assert pack([23], 1) == [[(0, 10)], [(0, 10)], [(0, 3)]]


def test_online_packing_preserves_tokens_and_merges_partial_sequences(spark):
    chunks = pack_documents(
        documents(spark, ROWS, parts=5), Encoder(spark, 1), 256, 4, max_padding=3
    ).collect()
    expected = tokenize_documents(ROWS, 1)
    actual = (
        (chunk.doc_id, chunk.start, np.frombuffer(chunk.ids, "<u4")) for chunk in chunks
    )
    assert get_token_positions(actual) == get_token_positions(
        (doc_id, 0, ids) for doc_id, ids in expected
    )
    assert {(chunk.doc_id, chunk.doc_tokens) for chunk in chunks} == {
        (doc_id, len(ids)) for doc_id, ids in expected
    }
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id] and chunk.length > 0
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert (
        max(sequence_lengths.values()) == 256
        and sum(length < 253 for length in sequence_lengths.values()) <= 1
    )


def test_empty_input_returns_empty_results(spark, folder):
    docs = documents(spark, [])
    encoder = Encoder(spark, 1)
    assert (
        pack_documents(docs, encoder).isEmpty()
        and write_matrices(docs, folder / "out", encoder).isEmpty()
    )


def test_queries_cover_all_documents_with_under_one_percent_padding(spark, medium_dir):
    ids = dict(
        tokenize_documents(
            read_table(spark, medium_dir, "documents")
            .select("doc_id", "text")
            .collect(),
            1,
        )
    )
    total = sum(map(len, ids.values()))
    chunks = packed_pieces(spark, medium_dir).collect()
    for chunk in chunks:
        expected_ids = ids[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        assert chunk.ids_crc32 == zlib.crc32(np.array(expected_ids, "<u4").tobytes())
    assert (
        sum(chunk.length for chunk in chunks)
        == total
        > 0.99 * 2048 * len({chunk.sequence_id for chunk in chunks})
    )
    sequences = token_matrices(spark, medium_dir).collect()
    assert (
        sum(sequence.n_tokens for sequence in sequences)
        == total
        > 0.99 * 2048 * len(sequences)
    )
