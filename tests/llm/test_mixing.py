from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    assert_documents_retained,
    documents,
    make_edge_case_rows,
    prose,
    words,
)
from wattledger.llm.corpus import read_table
from wattledger.llm.mixing import (
    apply_mixture,
    fit_domain_classifier,
    fit_max_feasible_total,
    fit_rates,
    plan_mixture,
)
from wattledger.llm.queries import DOMAIN_WEIGHTS, mixing_rates

# Two synthetic languages with disjoint alphabets; the first has three times as many documents.
DOMAIN_ALPHABETS = {"big": "abc", "small": "xyz"}
DOMAINS = {doc_id: "big" if doc_id % 4 else "small" for doc_id in range(400)}
ROWS = [
    (doc_id, prose(doc_id, 100, DOMAIN_ALPHABETS[domain]))
    for doc_id, domain in DOMAINS.items()
]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, domain string")


@pytest.fixture(scope="module")
def classifier(spark):
    labels = [*list(DOMAINS.items())[:100], (None, "big"), (101, None), (1, "big")]
    return fit_domain_classifier(
        documents(spark, ROWS), make_labels_df(spark, labels), max_rows=80
    )


def test_sampling_rates_meet_targets_and_determine_copy_counts(spark, classifier):
    docs = documents(spark, ROWS)
    mixture = plan_mixture(docs, classifier, {"big": 1, "small": 1, "unheard of": 5})
    assert mixture.targets == pytest.approx({"big": 20_000, "small": 20_000})
    assert mixture.expected == pytest.approx(mixture.targets, rel=0.005)
    plan_rows = mixture.documents.collect()
    for row in plan_rows:
        assert row.posterior[DOMAINS[row.doc_id]] > 0.99
        assert row.rate == pytest.approx(
            {"big": 2 / 3, "small": 2}[DOMAINS[row.doc_id]], rel=0.02
        )
    sampled = [ROWS[row.doc_id] for row in plan_rows for _ in range(row.copies)]
    assert Counter(DOMAINS[doc_id] for doc_id, _ in sampled) == pytest.approx(
        {"big": 200, "small": 200}, rel=0.12
    )
    assert_documents_retained(apply_mixture(docs, mixture), sampled)


def test_fit_rates_meets_targets_within_bounds_for_soft_memberships(spark):
    rng = np.random.default_rng(0)
    posteriors = rng.dirichlet([0.5] * 3, 300)
    tokens = rng.integers(1, 500, 300)
    memberships = spark.createDataFrame(
        zip(tokens.tolist(), posteriors.tolist()),
        "n_tokens long, posterior array<double>",
    )
    domain_tokens = tokens @ posteriors
    targets = domain_tokens * [1.2, 0.6, 0.35]
    rates_df, expected = fit_rates(
        memberships, targets.tolist(), domain_tokens.tolist(), max_rate=2.0
    )
    rows = rates_df.collect()
    assert min(row.rate for row in rows) == 0 and max(row.rate for row in rows) <= 2
    assert sum(
        row.rate * row.n_tokens * np.array(row.posterior) for row in rows
    ) == pytest.approx(expected)
    assert expected == pytest.approx(targets, abs=0.002 * targets.sum())


def test_fit_rates_separates_nearly_identical_domains(spark):
    rows = [(1_000, [0.52, 0.48]), (1_000, [0.48, 0.52])]
    memberships = spark.createDataFrame(rows, "n_tokens long, posterior array<double>")
    rates_df, _ = fit_rates(
        memberships, [1_030, 970], [1_000, 1_000], max_rate=4.0, max_steps=5
    )
    assert [row.rate for row in rates_df.collect()] == pytest.approx([1.75, 0.25])
    with pytest.raises(ArithmeticError, match="after 1 steps"):
        fit_rates(memberships, [1_030, 970], [1_000, 1_000], max_rate=4.0, max_steps=1)


def compute_min_residual(
    matrix: np.ndarray, targets: np.ndarray, max_rate: float
) -> float:
    """Solve bounded least squares by exact coordinate descent and return the residual norm."""
    rates, residual = np.zeros(len(matrix)), -targets
    for _ in range(1_000):
        for i, row in enumerate(matrix):
            rate = min(max(rates[i] - row @ residual / (row @ row), 0), max_rate)
            residual, rates[i] = residual + (rate - rates[i]) * row, rate
    return np.linalg.norm(residual)


@pytest.mark.parametrize("overlap, change", [(1, 0.2), (1, 0.9), (30, 0.05), (30, 0.5)])
def test_fit_rates_residual_matches_reference_solver(spark, overlap, change):
    rng = np.random.default_rng(overlap)
    posteriors = rng.dirichlet([overlap] * 4, 60)
    tokens = rng.integers(1, 500, 60)
    memberships = spark.createDataFrame(
        pa.table({"n_tokens": tokens, "posterior": posteriors.tolist()})
    )
    domain_tokens = tokens @ posteriors
    targets = domain_tokens * (1 + change * np.array([1, -1, 0.5, -0.5]))
    scale = np.sqrt(domain_tokens * domain_tokens.sum())
    rates_df, _ = fit_rates(
        memberships,
        targets.tolist(),
        domain_tokens.tolist(),
        max_rate=2.0,
        max_steps=100,
    )
    fitted_tokens = sum(
        row.rate * row.n_tokens * np.array(row.posterior) for row in rates_df.collect()
    )
    min_residual = compute_min_residual(
        tokens[:, None] * posteriors / scale, targets / scale, 2.0
    )
    assert np.linalg.norm((fitted_tokens - targets) / scale) == pytest.approx(
        min_residual, abs=0.004 if min_residual < 1e-6 else 0.001
    )


def test_warns_when_rare_domain_forces_heavy_downsampling(spark, classifier):
    rows = [row for row in ROWS if DOMAINS[row[0]] == "big"] + ROWS[:1]
    with pytest.warns(UserWarning, match="keep only 0.7%"):
        mixture = plan_mixture(
            documents(spark, rows), classifier, {"big": 1, "small": 1}, max_rate=1
        )
    assert mixture.share == pytest.approx(2 / 301, rel=0.01)


def test_retains_all_documents_when_corpus_matches_target_weights(spark, classifier):
    docs = documents(spark, ROWS)
    assert_documents_retained(
        apply_mixture(
            docs, plan_mixture(docs, classifier, {"big": 3, "small": 1}, max_rate=1)
        ),
        ROWS,
    )


def test_rarest_domain_is_not_downsampled(spark, classifier):
    mixture = plan_mixture(
        documents(spark, ROWS), classifier, {"big": 1, "small": 1}, max_rate=1
    )
    assert mixture.expected == pytest.approx(
        {"big": 10_000, "small": 10_000}, rel=0.002
    )
    assert all(
        row.copies == 1
        for row in mixture.documents.collect()
        if DOMAINS[row.doc_id] == "small"
    )


def test_total_is_reduced_only_as_needed_for_mixed_domain_documents(spark):
    rows = [(1_000, [1.0, 0.0]), (1_000, [0.02, 0.98])]
    memberships = spark.createDataFrame(rows, "n_tokens long, posterior array<double>")
    # The second document adds 49 off-target tokens per target-domain token, so only the first can be used.
    _, expected, targets = fit_max_feasible_total(
        memberships, [1.0, 0.0], [1_020, 980], max_rate=1.0
    )
    assert targets == pytest.approx([1_000, 0], abs=2) and expected == pytest.approx(
        targets, abs=1
    )


def test_total_is_not_reduced_when_weights_are_infeasible_at_any_total(spark):
    memberships = spark.createDataFrame(
        [(1_000, [0.5, 0.5])], "n_tokens long, posterior array<double>"
    )
    assert fit_max_feasible_total(memberships, [0.6, 0.4], [500, 500], max_rate=4.0)[
        2
    ] == pytest.approx([600, 400])


def test_warns_on_infeasible_targets(spark, classifier):
    with pytest.warns(UserWarning, match="in place of"):
        mixture = plan_mixture(
            documents(spark, ROWS),
            classifier,
            {"small": 1},
            max_rate=1,
            total_tokens=30_000,
        )
    assert mixture.expected == pytest.approx({"big": 0, "small": 10_000}, abs=200)


def test_assigns_posterior_and_rate_to_edge_case_rows(spark, classifier):
    rows = ROWS + make_edge_case_rows()
    plan_rows = plan_mixture(
        documents(spark, rows), classifier, {"big": 1, "small": 1}
    ).documents.collect()
    assert Counter((row.doc_id, row.n_tokens) for row in plan_rows) == Counter(
        (doc_id, len(words(text))) for doc_id, text in set(rows)
    )
    assert all(
        sum(row.posterior.values()) == pytest.approx(1) and 0 <= row.rate <= 4
        for row in plan_rows
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(100), []])
def test_retains_all_distinct_documents_without_labels(spark, rows):
    docs = documents(spark, rows)
    mixture = plan_mixture(
        docs, fit_domain_classifier(docs, make_labels_df(spark, [])), {"big": 1}
    )
    assert_documents_retained(apply_mixture(docs, mixture), list(set(rows)))


def test_classifies_unlabelled_documents_and_matches_language_weights(
    spark, medium_dir
):
    rates_df = mixing_rates(spark, medium_dir).join(
        read_table(spark, medium_dir, "documents").drop("text"), "doc_id"
    )
    unlabelled = (
        rates_df.join(read_table(spark, medium_dir, "labels"), "doc_id", "anti")
        .filter("p_poor < 0.5")
        .collect()
    )
    assert np.mean([row[f"p_{row.lang}"] > 0.5 for row in unlabelled]) > 0.95
    tokens = Counter()
    for row in rates_df.collect():
        tokens[row.lang] += row.rate * row.n_tokens
    assert all(
        count / tokens.total() == pytest.approx(DOMAIN_WEIGHTS[lang], abs=0.02)
        for lang, count in tokens.items()
    )
