from __future__ import annotations

import re
from collections import Counter
from random import Random

from pyspark.sql.functions import isnull, length, raise_error, when

from tests.llm.corpora import (
    assert_documents_retained,
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    words,
)
from wattledger.llm import quality
from wattledger.llm.corpus import read_table
from wattledger.llm.quality import Rule, RuleProfile
from wattledger.llm.queries import quality_verdicts


def compute_expected_counts(text: str | None) -> tuple:
    tokens = words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
    counts = Counter(trigrams)
    repeated = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    lines = [line for line in (text or "").split("\n") if words(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(tokens) < 50 or 100 * repeated > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def test_counts_match_reference_implementation(spark, tmp_path):
    rng = Random(1)
    fragments = ["a", "b", "c", "#", "😀", "a b", " ", " ", "\n", "\n", "\r", "\x0b"]
    rows = make_edge_case_rows() + [
        (doc_id, "".join(rng.choices(fragments, k=doc_id))) for doc_id in range(200)
    ]
    rows += [
        (300, "a a a a"),
        (301, "a b c " * 30_000),
        (302, f"{prose(1, 25)} {prose(2, 50)} {prose(1, 25)}"),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result = quality_verdicts(spark, str(tmp_path)).collect()
    assert sort_rows(row[:7] for row in result) == sort_rows(
        (doc_id, *compute_expected_counts(text)) for doc_id, text in rows
    )
    assert not any(row.kept for row in result if row.base_failed)
    assert [row.kept for row in result if row.doc_id == 302] == [True]


def test_each_rule_rejects_only_its_target_case(spark):
    text_by_rule = {
        "too_short": prose(1, 49),
        "repeated_phrases": f"{prose(2, 30)} " * 3,
        "repeated_lines": prose(3, 200) + "\nmore" * 12,
        "symbols": prose(4, 60).replace(" ", "# "),
        "odd_word_length": " ".join(word * 5 for word in prose(5, 60).split()),
        "few_letters": f"{prose(6, 40)} {prose(7, 40, '0123456789')}",
        "shouting": prose(8, 60).upper(),
        None: prose(9, 50),
    }
    result = quality.evaluate_rules(
        documents(spark, list(enumerate(text_by_rule.values())))
    )
    assert sorted(map(tuple, result.collect())) == list(enumerate(text_by_rule))


def test_filter_evaluates_edge_case_rows_independently_and_preserves_columns(spark):
    rows = make_edge_case_rows()
    assert_documents_retained(
        quality.filter_by_rules(documents(spark, rows)),
        [row for row in rows if len(words(row[1])) >= 50],
    )
    assert_documents_retained(quality.filter_by_rules(documents(spark, [])), [])


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [
        Rule(name, isnull)
        for name in ("idle", "shadowed", "slow", "broad", "cheap_idle")
    ]
    costs = {"idle": 50, "shadowed": 10, "slow": 100, "broad": 10, "cheap_idle": 1}
    rejections = {
        frozenset({"broad", "shadowed"}): 30,
        frozenset({"broad"}): 5,
        frozenset({"slow"}): 20,
    }
    ordered = quality.order_rules(rules, RuleProfile(costs, rejections))
    assert [rule.name for rule in ordered] == [
        "broad",
        "slow",
        "cheap_idle",
        "shadowed",
        "idle",
    ]


def test_profiling_measures_cost_and_rule_evaluation_short_circuits(spark):
    docs = documents(
        spark,
        [(doc_id, prose(doc_id, 5 if doc_id % 2 else 2_000)) for doc_id in range(200)],
    )
    short_rule = Rule("short", lambda text: length(text.whole) < 100)
    profile = quality.profile_rules(docs, [quality.RULES[1], short_rule])
    assert profile.costs["repeated_phrases"] > 3 * profile.costs["short"] > 0
    assert profile.rejections == {frozenset({"short"}): 100, frozenset(): 100}

    error_rule = Rule(
        "fussy",
        lambda text: when(
            short_rule.rejects(text), raise_error(text.whole).cast("boolean")
        ),
    )
    assert (
        docs.filter(
            isnull(quality.first_rejecting_rule([short_rule, error_rule]))
        ).count()
        == 100
    )


def test_verdicts_match_labels_without_python_udfs_or_shuffles(spark, medium_dir):
    verdicts = quality_verdicts(spark, medium_dir)
    labeled_rows = (
        verdicts.join(read_table(spark, medium_dir, "labels"), "doc_id")
        .filter("NOT base_failed")
        .collect()
    )
    assert all(row.kept == bool(row.quality) for row in labeled_rows)
    assert not re.search(
        "Python|Arrow|Exchange",
        verdicts._jdf.queryExecution().executedPlan().toString(),
    )
