from __future__ import annotations

from itertools import combinations
from random import Random
from string import ascii_lowercase, ascii_uppercase

import pytest

from tests.llm.corpora import (
    assert_documents_retained,
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    words,
)
from wattledger.llm import similarity
from wattledger.llm.corpus import read_table
from wattledger.llm.queries import near_duplicate_classes
from wattledger.llm.similarity import drop_near_duplicates, find_near_duplicates

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def brute_force_clusters(rows, width=5, percent=80):
    texts = [words((text or "").translate(LOWER)) for _, text in rows]
    shingle_sets = [
        {tuple(text[i : i + width]) for i in range(max(len(text) - width + 1, 1))}
        - {()}
        for text in texts
    ]
    clusters = [{index} for index in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            merged = clusters[left] | clusters[right]
            for index in merged:
                clusters[index] = merged
    for (doc_id, _), shingles, members in zip(
        rows, shingle_sets, clusters, strict=True
    ):
        ids = [rows[index][0] for index in members if rows[index][0] is not None]
        yield doc_id, len(shingles), min(ids, default=None), len(members)


def collect_clusters(df):
    return sort_rows(
        df.select("doc_id", "n_shingles", "component_id", "class_size").collect()
    )


@pytest.mark.parametrize("percent, counter_bits", [(80, 22), (60, 4)])
def test_clusters_match_brute_force_near_similarity_threshold(
    spark, percent, counter_bits
):
    rng = Random(percent)
    vocabulary = prose("pool", 22 if percent == 80 else 34).split()
    rows = [
        (doc_id, " ".join(rng.sample(vocabulary, rng.randint(9, 15))))
        for doc_id in range(400)
    ]
    expected = sort_rows(brute_force_clusters(rows, 1, percent))
    assert 20 < len({row[2] for row in expected}) < 390
    assert (
        collect_clusters(
            find_near_duplicates(documents(spark, rows), 1, percent, counter_bits)
        )
        == expected
    )


def test_handles_exact_threshold_transitive_matches_short_texts_and_edge_cases(spark):
    chain_words = prose("chain", 400).split()
    rows = make_edge_case_rows() + [
        (100 + i, " ".join(chain_words[10 * i : 10 * i + 104])) for i in range(25)
    ]
    tie_words = prose("tie", 14).split()
    rows += [
        (1, " ".join(tie_words)),
        (2, " ".join(tie_words[:12]).upper()),
        (3, " ".join(tie_words[3:])),
    ]
    rows += [
        (4, "Few  words"),
        (5, "few\nWORDS"),
        (6, "few words more"),
        (7, "É"),
        (8, "é"),
        (None, "few words"),
    ]
    result = find_near_duplicates(documents(spark, rows))
    assert collect_clusters(result) == sort_rows(brute_force_clusters(rows))
    component_ids = {row.doc_id: row.component_id for row in result.collect()}
    assert [component_ids[doc_id] for doc_id in (2, 3, 5, 6, 8, 124, 9002)] == [
        1,
        3,
        4,
        6,
        8,
        100,
        9002,
    ]


def test_keeps_one_document_per_cluster(spark):
    base_words = prose("centre", 200).split()
    rng = Random(3)
    duplicates = [(doc_id, " ".join(base_words)) for doc_id in range(5, 50)]
    for doc_id in range(50, 350):
        index = rng.randrange(len(base_words))
        duplicates.append(
            (
                doc_id,
                " ".join(
                    [*base_words[:index], f"edit{doc_id}", *base_words[index + 1 :]]
                ),
            )
        )
    rows = make_edge_case_rows(100)
    assert_documents_retained(
        drop_near_duplicates(documents(spark, rows + duplicates)),
        [*set(rows), duplicates[0]],
    )


@pytest.mark.parametrize("own_words", [[30], range(18, 38)])
def test_shared_boilerplate_does_not_inflate_join_candidates(
    spark, monkeypatch, own_words
):
    lengths = Random(4).choices(own_words, k=600)
    rows = [
        (doc_id, f"{prose('template', 170)} {prose(doc_id, length)}")
        for doc_id, length in enumerate(lengths)
    ]
    find_candidates = similarity._meetings
    candidate_counts = []

    def candidates_spy(*args):
        candidate_counts.append(find_candidates(*args).count())
        return find_candidates(*args)

    monkeypatch.setattr(similarity, "_meetings", candidates_spy)
    assert collect_clusters(find_near_duplicates(documents(spark, rows))) == sort_rows(
        brute_force_clusters(rows)
    )
    assert candidate_counts[0] <= len(rows)


def test_empty_input_returns_empty_result(spark):
    assert_documents_retained(drop_near_duplicates(documents(spark, [])), [])


def test_query_matches_brute_force(spark, medium_dir):
    rows = read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    assert collect_clusters(near_duplicate_classes(spark, medium_dir)) == sort_rows(
        brute_force_clusters(rows)
    )
