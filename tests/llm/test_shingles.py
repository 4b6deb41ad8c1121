"""Tests for ordering shingles by corpus-wide frequency."""

from __future__ import annotations

import pyarrow as pa

from tests.llm.corpora import documents, prose
from wattledger.llm.shingles import compute_frequency_levels, iter_sorted_shingle_sets


def test_frequent_shingles_sort_last_regardless_of_task_count(spark):
    prefix = prose("common", 5)
    docs = documents(
        spark, [(doc_id, f"{prefix} {prose(doc_id, 10)}") for doc_id in range(100)]
    )
    levels, *other_levels = (
        compute_frequency_levels(docs, 5, 14, num_tasks) for num_tasks in (None, 1, 40)
    )
    assert all((levels == other).all() for other in other_levels)
    doc_shingles, prefix_shingles = iter_sorted_shingle_sets(
        pa.array([f"{prefix} {prose(0, 10)}", prefix]), 5, levels
    )
    assert len(doc_shingles) == 11 and doc_shingles[-1] == prefix_shingles[0]
