"""Text quality rules evaluated as a short-circuit cascade, using only SQL expressions.

Rules are profiled on a sample to measure their cost and the documents they reject. They are then
ordered by rejections per unit of cost, and evaluation stops at the first rule that rejects a document.
The order affects the amount of work and which rule is reported, but never whether a document is kept.

Null text is treated as empty and rejected as too short. Each row is evaluated independently on its
full text, so ids may be null or duplicated. An empty table gives an empty result. Only `text` is read;
other columns pass through `filter_by_rules` unchanged, regardless of their names.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    java_method,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from wattledger.llm.corpus import WORD_PATTERN, text_or_empty, split_words

SAMPLE_ROWS = 2_000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_duplicates(array: Column) -> Column:
    return _let(array, lambda items: size(items) - size(array_distinct(items)))


def _find_adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that have the same `key` as an adjacent element."""

    def select_duplicates(items: Column) -> Column:
        def matches_previous(i: Column) -> Column:
            return key(get(items, i)) == key(get(items, i - 1))

        match_indices = F.filter(sequence(lit(1), size(items)), matches_previous)
        duplicate_indices = array_distinct(
            flatten(transform(match_indices, lambda i: F.array(i - 1, i)))
        )
        return transform(duplicate_indices, lambda i: items[i])

    return _let(sorted_array, select_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by any word trigram that occurs more than once in the text.

    Sorting makes equal trigrams adjacent, so even a huge text takes O(n log n). The first pass sorts
    hashes, with the position in the low 32 bits. The second sorts by text, only for trigrams with a duplicate hash.
    """

    def hash_trigram(word: Column, start: Column) -> Column:
        return (
            shiftleft(F.hash(word, words[start + 1], words[start + 2]).cast("long"), 32)
            + start
        )

    def resolve_trigram(entry: Column) -> Column:
        start = entry.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            array_join(F.slice(words, start + 1, 3), " ").alias("phrase"),
            start.alias("start"),
        )

    hashes = transform(
        F.slice(words, 1, greatest(size(words) - 2, lit(0))), hash_trigram
    )
    candidates = _find_adjacent_duplicates(
        sort_array(hashes), lambda entry: shiftright(entry, 32)
    )
    starts = _find_adjacent_duplicates(
        sort_array(transform(candidates, resolve_trigram)),
        lambda entry: entry["phrase"],
    )["start"]
    return size(
        array_distinct(
            flatten(transform(starts, lambda start: sequence(start, start + 2)))
        )
    )


def _count_words_with_letters(words: Column) -> Column:
    # Most words start with a-z, so checking the first character usually avoids the regex.
    words_without_letters = F.filter(
        words, lambda word: ((word < "a") | (word >= "{")) & ~word.rlike(r"\p{L}")
    )
    return size(words) - size(words_without_letters)


# Metrics available to rules, each computed from the text and its words.
METRICS: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: size(words),
    "word_chars": lambda text, words: length(concat_ws("", words)),
    "n_symbols": lambda text, words: regexp_count(text, lit("[#*$%&|<>]")),
    "n_lines": lambda text, words: size(_non_blank_lines(text)),
    "n_dup_lines": lambda text, words: _count_duplicates(_non_blank_lines(text)),
    "n_repeat_words": lambda text, words: _count_repeated_words(words),
    "n_lettered_words": lambda text, words: _count_words_with_letters(words),
    "n_capitals": lambda text, words: regexp_count(text, lit(r"\p{Lu}")),
}


@dataclass(frozen=True)
class TextMetrics:
    """Metrics for a non-null text. Those in `known` are read from columns; the rest are computed on demand."""

    whole: Column
    words: Column
    known: Collection[str] = ()

    def __getitem__(self, metric: str) -> Column:
        return (
            col(metric)
            if metric in self.known
            else METRICS[metric](self.whole, self.words).cast("long")
        )

    def has_over(self, percent: int, numerator: str, denominator: str) -> Column:
        return 100 * self[numerator] > percent * self[denominator]


@dataclass(frozen=True)
class Rule:
    """A named predicate that is true when a text should be rejected."""

    name: str
    rejects: Callable[[TextMetrics], Column]


# Language-agnostic thresholds adapted from Rae et al., "Scaling Language Models" (2021), appendix A.
RULES = (
    Rule("too_short", lambda metrics: metrics["n_words"] < 50),
    Rule(
        "repeated_phrases",
        lambda metrics: metrics.has_over(50, "n_repeat_words", "n_words"),
    ),
    Rule(
        "repeated_lines", lambda metrics: metrics.has_over(50, "n_dup_lines", "n_lines")
    ),
    Rule("symbols", lambda metrics: metrics.has_over(10, "n_symbols", "n_words")),
    Rule(
        "odd_word_length",
        lambda metrics: ~try_divide(metrics["word_chars"], metrics["n_words"]).between(
            3, 12
        ),
    ),
    Rule(
        "few_letters",
        lambda metrics: 100 * metrics["n_lettered_words"] < 75 * metrics["n_words"],
    ),
    Rule("shouting", lambda metrics: metrics.has_over(50, "n_capitals", "word_chars")),
)


def _apply_to_text(
    body: Callable[[TextMetrics], Column], precomputed: Collection[str] = ()
) -> Column:
    """Apply `body` to a row's text metrics, splitting the text into words only once."""
    return _let(
        split_words(text_or_empty()),
        lambda words: body(TextMetrics(text_or_empty(), words, precomputed)),
    )


def _add_metrics(
    docs: DataFrame, metric_names: Collection[str], *passthrough_columns: str
) -> DataFrame:
    metrics_struct = _apply_to_text(
        lambda metrics: struct(*(metrics[name].alias(name) for name in metric_names))
    )
    # A generator stops the optimizer from duplicating the computation at every use of a metric.
    return docs.select(
        *passthrough_columns,
        "text",
        *([inline(F.array(metrics_struct))] if metric_names else []),
    )


@dataclass(frozen=True)
class RuleProfile:
    """Profiling results for a sample: nanoseconds per rule, and rejected row counts per combination of rules."""

    costs: dict[str, int]
    rejections: dict[frozenset[str], int]


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
    precomputed: Collection[str] = (),
) -> RuleProfile:
    """Run every rule on about `sample_rows` documents, timing each evaluation on the executor.

    The `precomputed` metrics are calculated up front, so they do not count towards a rule's cost.
    """

    def nano_time() -> Column:
        return java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")

    def time_rule(rule: Rule, metrics: TextMetrics) -> Column:
        rejected = when(rule.rejects(metrics), rule.name)
        return _let(
            nano_time(),
            lambda start_time: struct(
                rejected.alias("rejected"), (nano_time() - start_time).alias("cost")
            ),
        )

    sample_df = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    calls = _apply_to_text(
        lambda metrics: F.array(*(time_rule(rule, metrics) for rule in rules)),
        precomputed,
    )
    outcomes = (
        _add_metrics(sample_df, precomputed)
        .select(calls.alias("calls"))
        .groupBy(col("calls.rejected"))
        .agg(
            F.count("*").alias("rows"),
            *(F.sum(col("calls")[i]["cost"]) for i in range(len(rules))),
        )
        .collect()
    )
    return RuleProfile(
        costs={
            rule.name: sum(outcome[2 + i] for outcome in outcomes)
            for i, rule in enumerate(rules)
        },
        rejections={
            frozenset(filter(None, outcome.rejected)): outcome.rows
            for outcome in outcomes
        },
    )


def order_rules(rules: Sequence[Rule], profile: RuleProfile) -> list[Rule]:
    """Order rules greedily by rejections per unit of cost, counting only rows that pass the earlier rules.

    Rules that reject none of those rows come last, cheapest first. Ties preserve the input order.
    """
    remaining_rules, ordered_rules, remaining_rejections = (
        list(rules),
        [],
        profile.rejections,
    )

    def priority(rule: Rule) -> tuple[float, int]:
        cost = max(profile.costs[rule.name], 1)
        return (
            sum(
                count
                for names, count in remaining_rejections.items()
                if rule.name in names
            )
            / cost,
            -cost,
        )

    while remaining_rules:
        best_rule = max(remaining_rules, key=priority)
        remaining_rules.remove(best_rule)
        ordered_rules.append(best_rule)
        remaining_rejections = {
            names: count
            for names, count in remaining_rejections.items()
            if best_rule.name not in names
        }
    return ordered_rules


def first_rejecting_rule(
    rules: Sequence[Rule], precomputed: Collection[str] = ()
) -> Column:
    """Return the name of the first rule that rejects a row's `text`, or null. Later rules are not evaluated."""

    def build_case_when(metrics: TextMetrics) -> Column:
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in rules:
            case_expr = case_expr.when(rule.rejects(metrics), rule.name)
        return case_expr

    return _apply_to_text(build_case_when, precomputed)


def evaluate_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
    report: Sequence[str] = (),
) -> DataFrame:
    """Return each row's `doc_id`, the metrics listed in `report`, and `rejected_by` (null if it passes)."""
    rejected_by = first_rejecting_rule(
        order_rules(rules, profile_rules(docs, rules, sample_rows, report)), report
    )
    return _add_metrics(docs, report, "doc_id").select(
        "doc_id", *report, rejected_by.alias("rejected_by")
    )


def filter_by_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the rows that pass every rule. Requires at least one rule."""
    return docs.filter(
        first_rejecting_rule(
            order_rules(rules, profile_rules(docs, rules, sample_rows))
        ).isNull()
    )
