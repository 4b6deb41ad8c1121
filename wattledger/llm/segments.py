"""Executor-side exact inner-product search that prunes candidate pairs using segment summaries.

Over a segment of `n` components, the inner product of two vectors is `n` times the product of their
means, plus or minus at most `n` times the product of their standard deviations (Cauchy-Schwarz).
Summing over all segments gives lower and upper bounds on the score, which tighten as the segments
get shorter. See Hwang, Han and Ahn, "A Fast Nearest Neighbor Search Algorithm by Nonlinear
Embedding" (2012), for the same summaries under Euclidean distance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

COMPONENT = np.dtype("<i4")
SUMMARY = np.dtype("<f4")

# Vector norms are below this limit, so every score lies strictly between `-SCORE_LIMIT` and `SCORE_LIMIT`.
NORM_LIMIT = 1 << 30
SCORE_LIMIT = 1 << 61

# Queries and index rows are compared in tiles of this many rows each, regardless of block or batch size.
_TILE_ROWS = 512
# Gathering the summaries of one pair costs about as much as computing this many pairs in a matrix product.
_GATHER_COST = 16


@dataclass(frozen=True)
class SegmentLayout:
    """The vector size (`dimensions`) and the segment `widths` used for summaries, widest first."""

    dimensions: int
    widths: tuple[int, ...]

    @classmethod
    def fitting(cls, max_length: int, widths: tuple[int, ...]) -> SegmentLayout:
        """Create a layout that zero-pads vectors of up to `max_length` components to a whole number of segments."""
        alignment = int(np.lcm.reduce(widths))
        return cls(
            -(-max(max_length, 1) // alignment) * alignment,
            tuple(sorted(widths, reverse=True)),
        )

    def quantise(self, vectors: pa.ListArray, scale: float) -> np.ndarray:
        """Return the vectors as an integer matrix of `floor(scale * component)`."""
        matrix = np.floor(
            scale * padded(vectors, 0, self.dimensions).astype(np.float64)
        )
        if not (np.linalg.norm(matrix, axis=1) < NORM_LIMIT).all():
            raise ValueError(
                f"at a scale of {scale} some scores would not fit 64 bits; choose a smaller one"
            )
        return matrix.astype(COMPONENT)

    def summarise(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's segment means followed by its segment standard deviations, for each width in turn."""
        segments_by_width = (
            vectors.reshape(len(vectors), self.dimensions // width, width)
            for width in self.widths
        )
        return np.hstack(
            [
                stat
                for segments in segments_by_width
                for stat in (segments.mean(axis=2), segments.std(axis=2))
            ]
        ).astype(SUMMARY)


def padded(
    lists: pa.ListArray, fill_value: int, width: int | None = None
) -> np.ndarray:
    """Convert lists to matrix rows, padded to `width` or, by default, to the length of the longest list."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = lists.flatten().to_numpy()
    matrix = np.full((len(lists), width or lengths.max()), fill_value, values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialise each matrix row as one binary value."""
    return pa.array(map(np.ndarray.tobytes, matrix), pa.binary(), size=len(matrix))


def from_binary(rows: pa.Array | pa.ChunkedArray, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(rows.to_numpy(zero_copy_only=False)), kind).reshape(
        len(rows), -1
    )


class Tile:
    """A slice of index rows as matrices. Each entry of `levels` holds the centre and radius factors of a score bound."""

    def __init__(self, rows: pa.RecordBatch | pa.Table, layout: SegmentLayout):
        self.ids = rows["vec_id"].to_numpy()
        self.labels = rows["label"].to_numpy()
        self.label_set = frozenset(self.labels.tolist())
        self.vectors = from_binary(rows["vector"], COMPONENT).astype(np.int64)
        norms = np.linalg.norm(self.vectors, axis=1, keepdims=True)
        self.levels = []
        remaining = from_binary(rows["summaries"], SUMMARY)
        for width in layout.widths:
            num_segments = layout.dimensions // width
            means, deviations, remaining = np.hsplit(
                remaining, [num_segments, 2 * num_segments]
            )
            # The extra term widens the radius enough to cover float32 rounding error.
            radii = np.hstack(
                [
                    deviations * width**0.5,
                    norms * ((num_segments + 8) * 2.0**-21) ** 0.5,
                ]
            )
            self.levels.append((means * width**0.5, radii.astype(SUMMARY)))


def _paired_dot_products(
    left: np.ndarray, right: np.ndarray, pairs: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Compute the inner products of the given row pairs, in batches small enough to stay in the CPU cache."""
    products = np.empty(len(pairs[0]), left.dtype)
    for start in range(0, len(products), _TILE_ROWS):
        batch = slice(start, start + _TILE_ROWS)
        products[batch] = np.einsum(
            "ij,ij->i", left.take(pairs[0][batch], 0), right.take(pairs[1][batch], 0)
        )
    return products


def within_reach(
    queries: Tile,
    rows: Tile,
    is_candidate: np.ndarray,
    min_scores: np.ndarray,
    max_scores: np.ndarray,
) -> np.ndarray:
    """Return a mask of the candidate (query, row) pairs whose bounds overlap the query's score range at every level."""
    for (means, radii), (row_means, row_radii) in zip(
        queries.levels, rows.levels, strict=True
    ):
        if np.count_nonzero(is_candidate) * _GATHER_COST > is_candidate.size:
            centre = means @ row_means.T
            radius = radii @ row_radii.T
            is_candidate = (
                is_candidate
                & (centre + radius >= min_scores[:, None])
                & (centre - radius <= max_scores[:, None])
            )
        else:
            pairs = np.nonzero(is_candidate)
            is_candidate = np.zeros_like(is_candidate)
            centre = _paired_dot_products(means, row_means, pairs)
            radius = _paired_dot_products(radii, row_radii, pairs)
            is_candidate[pairs] = (centre + radius >= min_scores[pairs[0]]) & (
                centre - radius <= max_scores[pairs[0]]
            )
    return is_candidate


class BandSearch:
    """Tracks the top `count` rows per query and score band, ordered by descending score, then ascending id.

    `lows` and `highs` are inclusive bounds with one row per query. A band is empty if its low exceeds its high.
    """

    def __init__(
        self,
        queries: Tile,
        lows: np.ndarray,
        highs: np.ndarray,
        count: int,
        same_label: bool,
    ):
        self.queries = queries
        self.lows = lows
        self.highs = highs
        self.same_label = same_label
        # Empty slots hold a sentinel: a score just below the band, with an id that never loses a tie.
        self.scores = np.repeat(lows[:, :, None] - 1, count, axis=2)
        self.ids = np.full(self.scores.shape, np.iinfo(np.int64).min)

    def may_pair(self, rows: Tile) -> bool:
        """Return whether any row satisfies the label condition of at least one query."""
        if self.same_label:
            return not self.queries.label_set.isdisjoint(rows.label_set)
        return len(self.queries.label_set | rows.label_set) > 1

    def add(self, rows: Tile) -> None:
        """Compute exact scores for rows that could still enter the top k. Accepted rows tighten later pruning."""
        if not self.may_pair(rows):
            return
        is_valid_band = self.lows <= self.highs
        min_scores = self.scores[:, :, -1].min(
            axis=1, where=is_valid_band, initial=SCORE_LIMIT
        )
        max_scores = self.highs.max(axis=1, where=is_valid_band, initial=-SCORE_LIMIT)
        label_mask = (self.queries.labels[:, None] == rows.labels) == self.same_label
        is_candidate = label_mask & (self.queries.ids[:, None] != rows.ids)
        query_indices, row_indices = pairs = np.nonzero(
            within_reach(self.queries, rows, is_candidate, min_scores, max_scores)
        )
        scores = _paired_dot_products(self.queries.vectors, rows.vectors, pairs)
        meets_threshold = scores >= min_scores[query_indices]
        query_indices = query_indices[meets_threshold]
        scores = scores[meets_threshold]
        ids = rows.ids[row_indices[meets_threshold]]
        for band in range(self.lows.shape[1]):
            kth_score = self.scores[query_indices, band, -1]
            kth_id = self.ids[query_indices, band, -1]
            qualifies = (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))
            qualifies &= scores <= self.highs[query_indices, band]
            self._admit(
                band, query_indices[qualifies], scores[qualifies], ids[qualifies]
            )

    def found(self) -> pa.RecordBatch:
        query_indices, band_indices, _ = filled_slots = np.nonzero(
            self.scores >= self.lows[:, :, None]
        )
        columns = [
            self.queries.ids[query_indices],
            band_indices.astype(np.int32),
            self.ids[filled_slots],
            self.scores[filled_slots],
        ]
        return pa.record_batch(columns, names=["anchor_id", "band", "vec_id", "score"])

    def _admit(
        self, band: int, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        updated_queries = np.unique(query_indices)
        count = self.scores.shape[2]
        query_indices = np.concatenate(
            [query_indices, np.repeat(updated_queries, count)]
        )
        scores = np.concatenate([scores, self.scores[updated_queries, band].ravel()])
        ids = np.concatenate([ids, self.ids[updated_queries, band].ravel()])
        order = np.lexsort((ids, -scores, query_indices))
        top_indices = order[
            np.searchsorted(query_indices[order], updated_queries)[:, None]
            + np.arange(count)
        ]
        self.scores[updated_queries, band], self.ids[updated_queries, band] = (
            scores[top_indices],
            ids[top_indices],
        )


def split_into_tiles(rows: pa.RecordBatch | pa.Table) -> list:
    return [rows.slice(start, _TILE_ROWS) for start in range(0, len(rows), _TILE_ROWS)]
