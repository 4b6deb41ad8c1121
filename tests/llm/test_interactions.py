"""Tests comparing the filter audit with a brute-force run of every filter permutation."""

from __future__ import annotations

from itertools import permutations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, length, lit

from tests.compare import assert_same_rows, run_sql
from tests.llm.corpora import sort_rows, make_edge_case_rows
from wattledger.crosscheck import statement
from wattledger.llm.interactions import audit_filters, compute_subset_totals
from wattledger.llm.queries import filter_interactions


def run_audit(spark, rows, labels, dedup_code="C"):
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string"
    ).repartition(3)
    docs = docs.withColumns(
        {
            name: lit(name)
            for name in ("part", "mask", "digest", "good", "toxic", "first_id")
        }
    )
    reject_conditions = {"S": length("text") < 4, "X": col("text").contains("x")}
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    return audit_filters(docs, labels, reject_conditions, col("lang"), dedup_code)


def brute_force_audit(rows, labels, filter_codes: str) -> list[tuple]:
    def get_failed_filters(doc_id, text) -> set[str]:
        matching_ids = [
            other_id
            for other_id, other_text, _ in rows
            if (other_text or "") == (text or "") and other_id is not None
        ]
        is_duplicate = any(
            doc_id is None or other_id < doc_id for other_id in matching_ids
        )
        rejected_by = {
            "S": text is not None and len(text) < 4,
            "X": "x" in (text or ""),
            "C": is_duplicate,
        }
        return {code for code in filter_codes if rejected_by[code]}

    good_ids, toxic_ids = (
        {label[0] for label in labels if label[index] == 1} - {None} for index in (1, 2)
    )
    steps = []
    for group in {lang or "" for _, _, lang in rows}:
        docs = [
            (doc_id, get_failed_filters(doc_id, text))
            for doc_id, text, lang in rows
            if (lang or "") == group
        ]
        for order in map("".join, permutations(filter_codes)):
            remaining, already_removed = docs, []
            for step, code in enumerate(order, start=1):
                removed, remaining = [doc for doc in remaining if code in doc[1]], [
                    doc for doc in remaining if code not in doc[1]
                ]
                overlap = sum(code in failures for _, failures in already_removed), sum(
                    failures == {code} for _, failures in docs
                )
                removed_by_label = (
                    sum(doc_id in ids for doc_id, _ in removed)
                    for ids in (good_ids, toxic_ids)
                )
                steps.append(
                    (
                        group,
                        order,
                        step,
                        len(remaining),
                        len(removed),
                        *overlap,
                        *removed_by_label,
                        code,
                    )
                )
                already_removed += removed

    def compute_shapley_total(group: str, code: str) -> int:
        return sum(step[4] for step in steps if (step[0], step[-1]) == (group, code))

    return sort_rows(
        (*step[:-1], compute_shapley_total(step[0], step[-1]), step[-1])
        for step in steps
    )


@pytest.mark.parametrize("filters", range(1, 8))
def test_subset_totals_count_rows_passing_each_filter_subset(filters):
    counts = np.random.default_rng(filters).integers(0, 1_000, (1 << filters, 3))
    masks = np.arange(len(counts))
    assert compute_subset_totals(counts).tolist() == [
        counts[masks & subset == 0].sum(axis=0).tolist() for subset in masks
    ]


@pytest.mark.parametrize("copies", ["C", None])
def test_audit_matches_brute_force(spark, copies):
    rng = Random(1)
    rows = (
        [(n, "".join(rng.choices("ax ", k=rng.randint(0, 6)))) for n in range(200)]
        + make_edge_case_rows()
        + [(None, "one")]
    )
    rows = [(*row, rng.choice(["en", "en", "de", "", None])) for row in rows] + [
        (500, "nothing wrong", "fr")
    ]
    labels = [
        (rng.randrange(220), rng.choice([0, 1, None]), rng.choice([0, 1, None]))
        for _ in range(150)
    ]
    labels.append((None, 1, 1))
    assert sort_rows(
        run_audit(spark, rows, labels, copies).collect()
    ) == brute_force_audit(rows, labels, "SX" + (copies or ""))


def test_empty_input_returns_empty_result(spark):
    assert run_audit(spark, [], []).collect() == []


@pytest.mark.parametrize("copies", ["S", "copies"])
def test_rejects_duplicate_or_multi_letter_filter_codes(spark, copies):
    with pytest.raises(ValueError, match="letter of its own"):
        run_audit(spark, [], [], copies)


def test_filter_interactions_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        filter_interactions(spark, medium_dir),
        run_sql(statement("filter_interactions"), medium_dir),
    )
