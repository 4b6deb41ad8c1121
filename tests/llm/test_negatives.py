"""Hard negative mining tests against a brute-force baseline. All vectors are synthetic."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import lit

from tests.llm.corpora import sort_rows
from wattledger.llm import negatives, segments
from wattledger.llm.negatives import SEGMENT_WIDTHS, build_index, mine_negatives
from wattledger.llm.segments import (
    COMPONENT,
    BandSearch,
    SegmentLayout,
    Tile,
    to_binary,
    within_reach,
)


def table(spark, rows):
    vectors = spark.createDataFrame(
        rows, "vec_id long, label string, embedding array<double>"
    ).repartition(3)
    return vectors.withColumns(
        {name: lit(name) for name in ("vector", "summaries", "rank", "score", "lows")}
    )


def brute_force_negatives(
    rows, anchor_stride: int, positives=5, count=5, low=80, high=100
) -> list[tuple]:
    ids = np.array([row[0] for row in rows])
    labels = np.array([row[1] for row in rows])
    width = max(len(row[2]) for row in rows)
    matrix = np.array(
        [
            [math.floor(256 * x) for x in row[2]] + [0] * (width - len(row[2]))
            for row in rows
        ]
    )
    triplets = []
    for anchor in np.flatnonzero(ids % anchor_stride == 0):
        scores = (matrix @ matrix[anchor]).tolist()
        ranked = sorted(
            (row for row in range(len(rows)) if row != anchor),
            key=lambda row: (-scores[row], ids[row]),
        )
        for positive in [row for row in ranked if labels[row] == labels[anchor]][
            :positives
        ]:
            candidates = (row for row in ranked if labels[row] != labels[anchor])
            hard = [
                row
                for row in candidates
                if low * scores[positive]
                <= 100 * scores[row]
                <= high * scores[positive]
            ]
            for rank, row in enumerate(hard[:count], start=1):
                triplets.append(
                    (
                        rows[anchor][0],
                        rows[positive][0],
                        rank,
                        rows[row][0],
                        scores[positive],
                        scores[row],
                    )
                )
    return sort_rows(triplets)


def make_tile(matrix: np.ndarray, labels: list[int] | None = None) -> Tile:
    layout = SegmentLayout(matrix.shape[1], SEGMENT_WIDTHS)
    vectors = matrix.astype(COMPONENT)
    ids = np.arange(len(matrix))
    binary_columns = {
        "vector": to_binary(vectors),
        "summaries": to_binary(layout.summarise(vectors)),
    }
    return Tile(
        pa.record_batch({"vec_id": ids, "label": labels or ids, **binary_columns}),
        layout,
    )


def test_mining_matches_brute_force_with_tied_scores(spark, monkeypatch):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(2_400, 21)) / 4
    matrix[::3] = matrix[0]
    rows = [
        (int(n), f"label {n % 4}", vector)
        for n, vector in zip(rng.permutation(2_400) - 50, matrix.tolist())
    ]
    original_search = negatives._search
    broadcast_sizes = []

    def search_spy(index, block, *args):
        broadcast_sizes.append(block.count())
        return original_search(index, block, *args)

    monkeypatch.setattr(negatives, "_search", search_spy)
    result = mine_negatives(
        build_index(table(spark, rows)), "vec_id % 25 = 0", block_components=50 * 32
    )
    assert sort_rows(result.collect()) == brute_force_negatives(rows, 25)
    assert len(broadcast_sizes) == 4 and max(broadcast_sizes) <= 50


def test_drops_invalid_rows_and_deduplicates_ids(spark):
    rng = np.random.default_rng(2)
    rows = [
        (n, "abc"[n % 3], (rng.integers(-2, 3, n % 5) / 256).tolist())
        for n in range(60)
    ]
    rows += [(60, "alone", [1.0]), (62, "a", [0.01] * 3_000)]
    invalid_rows = [
        (None, "a", [1.0]),
        (70, None, [1.0]),
        (72, "a", None),
        (74, "a", [1.0, None]),
    ]
    invalid_rows += [(76, "a", [math.nan]), (78, "b", [1.0, -math.inf])]
    duplicate_rows = [rows[4], (8, "a", [9.0])]
    index = build_index(table(spark, rows + invalid_rows + duplicate_rows))
    result = mine_negatives(
        index,
        "vec_id % 2 = 0",
        positives=30,
        negatives=2,
        min_percent=50,
        max_percent=150,
    )
    assert sort_rows(result.collect()) == brute_force_negatives(
        rows, 2, positives=30, count=2, low=50, high=150
    )


def test_score_band_bounds_are_inclusive(spark):
    scores = {1: ("a", 10), 2: ("b", 11), 3: ("b", 10), 4: ("b", 8), 5: ("b", 7)}
    rows = [
        (0, "a", [1.0]),
        *((n, label, [float(score)]) for n, (label, score) in scores.items()),
    ]
    result = mine_negatives(build_index(table(spark, rows), scale=1), "vec_id = 0")
    assert sort_rows(result.collect()) == [(0, 1, 1, 3, 10, 10), (0, 1, 2, 4, 10, 8)]


@pytest.mark.parametrize("rows", [[], [(0, "a", [1.0]), (1, "b", [1.0])]])
def test_returns_empty_result_without_rows_or_positives(spark, rows):
    result = mine_negatives(build_index(table(spark, rows)), "true")
    assert result.collect() == [] and result.dtypes[2] == ("rank", "int")


def test_raises_when_scores_would_overflow_int64():
    with pytest.raises(ValueError, match="64 bits"):
        SegmentLayout.fitting(1, SEGMENT_WIDTHS).quantise(pa.array([[1e30]]), 256)


@settings(deadline=None, max_examples=60)
@given(
    arrays(
        np.int64, (20, 32), elements=st.integers(-(2**27), 2**27) | st.integers(-3, 3)
    ),
    st.booleans(),
)
def test_pruning_keeps_pair_when_bounds_equal_its_score(matrix, is_dense):
    queries = make_tile(matrix)
    rows = make_tile(matrix[::-1])
    scores = np.diag(queries.vectors @ rows.vectors.T)
    candidate_mask = np.eye(20, dtype=bool) | is_dense
    assert within_reach(queries, rows, candidate_mask, scores, scores).diagonal().all()


def test_each_level_prunes_more_pairs():
    matrix = (
        np.random.default_rng(3)
        .normal(0, 20, size=(500, 64))
        .cumsum(axis=1)
        .astype(np.int64)
    )
    min_scores = np.sort(matrix @ matrix.T, axis=1)[:, -5]
    pass_rates = []
    for depth in (1, 2, 3):
        rows = make_tile(matrix)
        del rows.levels[depth:]
        pass_rates.append(
            within_reach(
                rows, rows, np.ones((500, 500), bool), min_scores, min_scores * 10
            ).mean()
        )
    assert 0.1 > pass_rates[0] > pass_rates[1] > pass_rates[2] >= 0.01


@pytest.mark.parametrize(
    "same_label, wanted", [(True, [[1, 1], [1, 2]]), (False, [[1, 2], [2, 3]])]
)
def test_skips_tiles_without_eligible_labels(monkeypatch, same_label, wanted):
    matrix, searched_labels = np.ones((2, 16)), []

    def pruning_spy(queries, rows, *args):
        searched_labels.append(rows.labels.tolist())
        return within_reach(queries, rows, *args)

    monkeypatch.setattr(segments, "within_reach", pruning_spy)
    search = BandSearch(
        make_tile(matrix, [1, 1]),
        np.full((2, 1), 0),
        np.full((2, 1), 99),
        1,
        same_label,
    )
    for labels in ([1, 1], [1, 2], [2, 3]):
        search.add(make_tile(matrix, labels))
    assert searched_labels == wanted


def test_index_sorts_by_label_and_skips_deduplication_for_unique_ids(
    spark, monkeypatch
):
    monkeypatch.delattr(negatives, "latest")
    index = build_index(
        table(spark, [(n, "abc"[n % 3], [1.0]) for n in range(30)]).coalesce(1)
    )
    labels = [row.label for row in index.rows.collect()]
    assert len(labels) == 30 and labels == sorted(labels)
