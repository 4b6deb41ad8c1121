"""Encode full documents as token ids for the two packers, using a `tokenizers` file."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from wattledger.llm.arrays import (
    TOKEN_ID_DTYPE,
    TokenizedTexts,
    concat_ranges,
    slice_batches,
)
from wattledger.llm.part_cache import Encoded, PartCache

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_PARTS_PER_CALL = 2_000
_PROBE_TEXT = "It's  One,\ttwo...\n\nThree4 \x0b56\x0c\r É! J\u030c x(y)"

# A plain part contains only lowercase Latin-1 letters, given here as a string and as a regex over UTF-8 bytes.
_PLAIN_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PLAIN_PART_PATTERN = r"^(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+$"


def _parts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into short, frequently repeated parts and return them with each text's start offset.

    Parts are words with the initial capital lowercased, split where a digit or common punctuation follows a letter.
    """
    words = TokenizedTexts(texts)
    data, offsets = words.joined()
    capital_offsets = offsets[:-1][data[offsets[:-1]] - np.uint8(ord("A")) < 26]
    # Skip capitals followed by non-ASCII: a combining mark might compose with the lowercase letter only.
    data[
        capital_offsets[data[np.minimum(capital_offsets + 1, len(data) - 1)] < 128]
    ] += ord("a") - ord("A")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[:-1] - np.uint8(ord("a")) < 26) & (data[1:] < ord("A"))
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    parts = pa.Array.from_buffers(
        pa.large_binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    return parts, np.searchsorted(boundaries, offsets[words.bounds])


def _supports_partwise_encoding(tokenizer: Tokenizer) -> bool:
    """Check whether a text and its `_parts` encode to the same ids, i.e. the tokenizer ignores whitespace and case."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = " ".join(
        [
            _PROBE_TEXT,
            *added_tokens,
            *(token[:1].upper() + token[1:] for token in added_tokens),
        ]
    )
    texts = [
        probe,
        *(part.decode() for part in _parts(pa.array([probe]))[0].to_pylist()),
    ]
    full_ids, *ids_per_part = (
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    )
    return full_ids == [token_id for part_ids in ids_per_part for token_id in part_ids]


def _build_plain_tokenizer(tokenizer: Tokenizer) -> Tokenizer:
    """Return a tokenizer that skips costly normalization and splitting, or the original if plain parts need them."""
    plain_tokenizer = Tokenizer(tokenizer.model)
    plain_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probes = [
        _PLAIN_LETTERS,
        *_PLAIN_LETTERS,
        *(f"a{token}a" for token in added_tokens if set(token) <= set(_PLAIN_LETTERS)),
    ]
    expected_ids, plain_ids = (
        [tok.encode(text, add_special_tokens=False).ids for text in probes]
        for tok in (tokenizer, plain_tokenizer)
    )
    return plain_tokenizer if expected_ids == plain_ids else tokenizer


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> list[np.ndarray]:
    return [
        np.array(encoding.ids, TOKEN_ID_DTYPE)
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _part_ids(tokenizer: Tokenizer, parts: pa.Array) -> Encoded:
    """Encode parts in batches, delimited by newlines, which never occur within a part."""
    texts = [
        b"\n".join(
            [
                *parts[start : start + _PARTS_PER_CALL].to_numpy(zero_copy_only=False),
                b"",
            ]
        )
        for start in range(0, len(parts), _PARTS_PER_CALL)
    ]
    encoded_batches = (
        _encode_texts(tokenizer, [text.decode(errors="replace")])[0] for text in texts
    )
    ids = np.concatenate([np.empty(0, TOKEN_ID_DTYPE), *encoded_batches])
    is_delimiter = ids == tokenizer.token_to_id("\n")
    return ids[~is_delimiter], np.diff(np.flatnonzero(is_delimiter), prepend=-1) - 1


class _WorkerCache:
    """Per-worker state reused across tasks: the loaded tokenizer and the token ids of previously seen parts."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    def whole(self, texts: pa.Array) -> list[np.ndarray]:
        return _encode_texts(self._tokenizer, texts.to_pylist())

    def by_parts(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the same ids as `whole` without re-encoding cached parts."""
        parts, offsets = _parts(texts)
        ids, counts = self._cache.ids_of(parts, self._encode_parts)
        return np.split(ids, np.concatenate([[0], np.cumsum(counts)])[offsets[1:-1]])

    def _encode_parts(self, parts: pa.Array) -> Encoded:
        is_plain = pc.match_substring_regex(parts, _PLAIN_PART_PATTERN).to_numpy(
            zero_copy_only=False
        )
        group_indices = np.flatnonzero(is_plain), np.flatnonzero(~is_plain)
        encoded = map(_part_ids, self._part_tokenizers, map(parts.take, group_indices))
        ids, counts = map(np.concatenate, zip(*encoded, strict=True))
        order = np.argsort(np.concatenate(group_indices))
        return (
            ids[concat_ranges((np.cumsum(counts) - counts)[order], counts[order])],
            counts[order],
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs a task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _part_tokenizers(self) -> tuple[Tokenizer, Tokenizer]:
        """The tokenizers for plain parts and for all other parts, each with newline added as a special token."""
        part_tokenizers = _build_plain_tokenizer(self._tokenizer), self._tokenizer
        for tokenizer in part_tokenizers:
            tokenizer.add_special_tokens(["\n"])
        return part_tokenizers

    @cached_property
    def _cache(self) -> PartCache:
        return PartCache()


class Encoder:
    """Encodes texts on executors without special tokens and appends `end_id` to each.

    The tokenizer file is read on the driver and then broadcast. It defaults to
    `DEFAULT_TOKENIZER` in the directory set by the `TOKENIZER_DIR` environment variable.
    """

    def __init__(self, spark: SparkSession, end_id: int, path: str | None = None):
        tokenizer_json = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.end_id = end_id
        self.id_limit = max(tokenizer.get_vocab_size(), end_id + 1)
        self._by_parts = _supports_partwise_encoding(tokenizer)
        # Workers reuse broadcast values across tasks, so the lazily loaded tokenizer and cache are reused too.
        self._shared = spark.sparkContext.broadcast(_WorkerCache(tokenizer_json))

    def documents(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        """Yield `(doc_id, ids)` for each row. A null text is treated as empty and produces only `end_id`."""
        worker_cache = self._shared.value
        end_token = np.array([self.end_id], TOKEN_ID_DTYPE)
        encode = worker_cache.by_parts if self._by_parts else worker_cache.whole
        for batch in slice_batches(batches):
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(),
                encode(batch["text"].fill_null("")),
                strict=True,
            ):
                yield doc_id, np.concatenate([ids, end_token])
