"""Mixing a corpus to target weights when its documents belong to domains only by degrees. All in SQL expressions.

A naive Bayes classifier, fitted on labelled documents, gives every document a posterior over the
domains. A document that is drawn at some rate is then expected to add `rate * tokens * posterior`
tokens to each. Projected gradient descent finds the rates whose expected totals are nearest to the
targets in least squares. Each step is one aggregation, and only a number per domain leaves it.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    map_from_arrays,
    pmod,
    posexplode_outer,
    transform,
    when,
    xxhash64,
)

from wattledger.llm.corpus import (
    KEY_COLUMNS,
    bounded_sample,
    select_keyed_texts,
    checkpoint_table,
    select_documents,
    split_words,
    workspace,
)
from wattledger.session import create_scratch_folder

MAX_LABELLED_ROWS = 5_000
WORD_BUCKETS = 1 << 16
MAX_RATE = 4.0

EVIDENCE_WORDS = 30
MAX_STEPS = 2_000
MIN_SHARE = 0.5

_SMOOTHING = 0.1
_TOLERANCE = 1e-3
# A whole step is taken if it ends below the worst loss of so many before it. It is never longer than this.
_LOSSES_REMEMBERED, _LONGEST_STEP = 10, 1e12
_STEPS_PER_CHECKPOINT = 8
# A smaller total is taken only if it cuts the worst miss, as a share of the total, by at least this part.
_MIN_IMPROVEMENT = 0.05


@dataclass(frozen=True)
class DomainClassifier:
    """Log priors per domain, and a table of at most `WORD_BUCKETS` rows with a log likelihood per domain."""

    domains: list[str]
    log_priors: list[float]
    log_likelihoods: DataFrame
    evidence_words: float


@dataclass(frozen=True)
class Mixture:
    """A row per document with its `rate` and drawn `copies`, and per domain the tokens wanted and expected.

    `share` is all expected tokens as a part of those that the corpus has.
    """

    documents: DataFrame
    targets: dict[str, float]
    expected: dict[str, float]
    share: float


def _hash_bucket(word: str) -> Column:
    return when(col(word).isNotNull(), pmod(F.hash(word), lit(WORD_BUCKETS))).alias(
        "bucket"
    )


def _double_array(columns: Sequence[Column]) -> Column:
    return array(*columns).cast("array<double>")


def fit_domain_classifier(
    docs: DataFrame,
    labelled: DataFrame,
    max_rows: int = MAX_LABELLED_ROWS,
    evidence_words: float = EVIDENCE_WORDS,
) -> DomainClassifier:
    """Fit on the texts of at most `max_rows` ids of `labelled`, which has `doc_id` and `domain`; nulls are skipped.

    Naive Bayes takes every word as independent proof, and is falsely certain of any long text. So the
    mean evidence of all a text's words counts as that of at most `evidence_words`; infinity turns that off.
    """
    drawn = bounded_sample(
        labelled.select("doc_id", "domain").dropna(), max_rows, "doc_id"
    )
    drawn = drawn.groupBy("doc_id").agg(F.min("domain").alias("domain"))
    examples = docs.select("doc_id", "text").join(broadcast(drawn), "doc_id")
    words = examples.select("domain", explode(split_words(col("text"))).alias("word"))
    counts = checkpoint_table(words.groupBy("domain", _hash_bucket("word")).count())
    totals = dict(sorted(counts.groupBy("domain").sum("count").collect()))

    def log_likelihood(domain: str) -> Column:
        count = F.sum(when(col("domain") == domain, col("count")).otherwise(0))
        return log((count + _SMOOTHING) / (totals[domain] + _SMOOTHING * WORD_BUCKETS))

    table = counts.groupBy("bucket").agg(
        _double_array([log_likelihood(domain) for domain in totals]).alias("evidence")
    )
    log_priors = [math.log(total / sum(totals.values())) for total in totals.values()]
    return DomainClassifier(list(totals), log_priors, table, evidence_words)


def predict_domain_posteriors(
    docs: DataFrame, classifier: DomainClassifier
) -> DataFrame:
    """Per document: its number of `rows`, its words as `n_tokens`, and from all of those its `posterior`."""
    places = range(len(classifier.domains))
    words = select_keyed_texts(docs).select(
        "doc_id",
        *KEY_COLUMNS,
        posexplode_outer(split_words(col("text"))).alias("place", "word"),
    )
    summed = (
        words.select("doc_id", *KEY_COLUMNS, "place", _hash_bucket("word"))
        .join(broadcast(classifier.log_likelihoods), "bucket", "left")
        .groupBy("doc_id", *KEY_COLUMNS)
        .agg(
            coalesce(F.max("place") + 1, lit(0)).cast("long").alias("n_tokens"),
            count_if(coalesce("place", lit(0)) == 0).alias("rows"),
            _double_array(
                [coalesce(avg(col("evidence")[place]), lit(0.0)) for place in places]
            ).alias("evidence"),
        )
    )
    weight = least("n_tokens", lit(classifier.evidence_words))
    scores = _double_array(
        [
            classifier.log_priors[place] + weight * col("evidence")[place]
            for place in places
        ]
    )
    return (
        summed.withColumn("scores", scores)
        .withColumn(
            "odds", transform("scores", lambda score: exp(score - array_max("scores")))
        )
        .withColumn(
            "all_odds", aggregate("odds", lit(0.0), lambda total, odds: total + odds)
        )
        .withColumn("posterior", transform("odds", lambda odds: odds / col("all_odds")))
        .select("doc_id", *KEY_COLUMNS, "rows", "n_tokens", "posterior")
    )


def _compute_expected_tokens(rated: DataFrame, domains: int) -> list[float]:
    sums = [
        F.sum(col("rate") * col("n_tokens") * col("posterior")[place])
        for place in range(domains)
    ]
    return [total or 0.0 for total in rated.agg(F.count("*"), *sums).first()[1:]]


def _max_relative_error(expected: Sequence[float], targets: Sequence[float]) -> float:
    return max(
        abs(tokens - target) for tokens, target in zip(expected, targets, strict=True)
    ) / sum(targets)


def fit_rates(
    members: DataFrame,
    targets: Sequence[float],
    supply: Sequence[float],
    max_rate: float,
    max_steps: int = MAX_STEPS,
) -> tuple[DataFrame, list[float]]:
    """Add the `rate` that minimises the sum of `(expected - target)^2 / supply`, and give the expected tokens.

    Measured per token, the gradient is a posterior-weighted mean of the domains' relative misses, and
    the projection is a clip. Each step is as long as the curvature along the last one suggests (Birgin,
    Martínez and Raydan, "Nonmonotone Spectral Projected Gradient Methods", 2000). The descent ends when
    every target is met to 0.1% of the total, or when the duality gap proves that no rates come nearer
    by that much. Failing both within `max_steps` is an `ArithmeticError`.
    """

    def product(ones: Sequence[float], others: Sequence[float]) -> float:
        return sum(
            one * other / tokens
            for one, other, tokens in zip(ones, others, supply, strict=True)
            if tokens
        )

    first = min(max_rate, sum(targets) / sum(supply))
    rated, expected = members.withColumn("rate", lit(first)), [
        first * tokens for tokens in supply
    ]
    rate = col("rate")
    tokens = col("n_tokens")
    allowed = _TOLERANCE * sum(targets)
    length, losses, folders = 1.0, [], []
    for step in range(1, max_steps + 1):
        misses = [
            reached - target for reached, target in zip(expected, targets, strict=True)
        ]
        if max(map(abs, misses)) <= allowed:
            return rated, expected
        losses.append(product(misses, misses))
        slopes = [
            miss / held if held else 0.0
            for miss, held in zip(misses, supply, strict=True)
        ]
        gradient = reduce(
            add, (slope * col("posterior")[place] for place, slope in enumerate(slopes))
        )
        move = _clip_rate(rate - length * gradient, max_rate) - rate
        gap, moved, *changes = rated.agg(
            F.sum(tokens * (gradient * rate - least(gradient * max_rate, lit(0.0)))),
            F.sum(tokens * move * move),
            *(
                F.sum(tokens * move * col("posterior")[place])
                for place in range(len(targets))
            ),
        ).first()
        slope, curvature = product(misses, changes), product(changes, changes)
        if not curvature or gap <= allowed * math.sqrt(losses[-1] / sum(supply)):
            return rated, expected

        is_acceptable = losses[-1] + (2 - _TOLERANCE) * slope + curvature <= max(
            losses[-_LOSSES_REMEMBERED:]
        )
        part = 1.0 if is_acceptable else min(-slope / curvature, 1.0)
        rated = rated.withColumn("rate", _clip_rate(rate + part * move, max_rate))
        expected = [
            reached + part * change
            for reached, change in zip(expected, changes, strict=True)
        ]
        length = min(moved / curvature, _LONGEST_STEP)
        if step % _STEPS_PER_CHECKPOINT == 0:
            folders.append(create_scratch_folder(members.sparkSession, "rates"))
            rated = checkpoint_table(rated, folders[-1])
            if len(folders) > 1:
                folders.pop(0).remove()
    raise ArithmeticError(
        f"after {max_steps} steps the rates still give {expected} tokens for {list(targets)}"
    )


def _clip_rate(rate: Column, max_rate: float) -> Column:
    return least(greatest(rate, lit(0.0)), lit(max_rate))


def fit_max_feasible_total(
    members: DataFrame,
    shares: Sequence[float],
    supply: Sequence[float],
    max_rate: float,
) -> tuple[DataFrame, list[float], list[float]]:
    """Like `fit_rates` for the largest total, up to the supply, that can be met in `shares`; also gives the targets.

    The first total takes all of the scarcest domain at `max_rate`. If its documents feed other domains
    too much, it falls short, and the total is lowered to what it reached, for as long as that helps.
    """
    limits = (
        max_rate * tokens / share
        for tokens, share in zip(supply, shares, strict=True)
        if share
    )
    total = min(sum(supply), *limits)
    targets = [share * total for share in shares]
    rated, expected = fit_rates(members, targets, supply, max_rate)
    while total and (miss := _max_relative_error(expected, targets)) > _TOLERANCE:
        total = min(
            tokens / share
            for tokens, share in zip(expected, shares, strict=True)
            if share
        )
        if not 0 < total < sum(targets):
            break
        lower = [share * total for share in shares]
        refitted, reached = fit_rates(members, lower, supply, max_rate)
        if _max_relative_error(reached, lower) > (1 - _MIN_IMPROVEMENT) * miss:
            break
        rated, expected, targets = refitted, reached, lower
    return rated, expected, targets


def plan_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    max_rate: float = MAX_RATE,
    total_tokens: float | None = None,
    seed: int = 0,
    min_share: float = MIN_SHARE,
) -> Mixture:
    """Fit a rate from 0 to `max_rate` per document, and draw its copies: the rate, rounded up or down by lot.

    Tokens are words. `total_tokens` defaults to as many as the corpus has, or else to the most with
    which `max_rate` lets the weights be met, so a corpus that is already at its weights loses nothing.
    A domain without a weight gets 0, and weights of domains that the classifier lacks are left out.
    If no weight is left, or the corpus has no word, every rate is 1. Targets that cannot be met to
    within 1% of the total are approached as far as possible, with a warning. Another is given if a
    scarce domain holds the total below `min_share` of the corpus.

    Rows that agree in id and text are one document; ids may be null. A null or empty text has no
    tokens and the prior as its posterior, and a long one counts in full. Equal documents get equal
    rates. Other columns are ignored, and an empty table gives an empty result.
    """
    domains = classifier.domains
    wanted = [weights.get(domain, 0.0) for domain in classifier.domains]
    if min(weights.values(), default=0) < 0:
        raise ValueError("weights must not be negative")
    with workspace(docs.sparkSession, "mixing") as save:
        rated = save(predict_domain_posteriors(docs, classifier)).withColumn(
            "rate", lit(1.0)
        )
        targets = expected = supply = _compute_expected_tokens(rated, len(domains))
        if sum(wanted) and sum(supply):
            shares = [weight / sum(wanted) for weight in wanted]
            if total_tokens is None:
                rated, expected, targets = fit_max_feasible_total(
                    rated, shares, supply, max_rate
                )
            else:
                targets = [share * total_tokens for share in shares]
                rated, expected = fit_rates(rated, targets, supply, max_rate)
        lot = pmod(xxhash64(lit(seed), *KEY_COLUMNS), lit(1 << 53)) / (1 << 53)
        posterior = map_from_arrays(
            array(*map(lit, domains)).cast("array<string>"), "posterior"
        )
        copies = floor(col("rate") + lot).cast("int")
        documents = checkpoint_table(
            rated.withColumns({"copies": copies, "posterior": posterior})
        )
    by_domain = (
        dict(zip(domains, tokens, strict=True)) for tokens in (targets, expected)
    )
    mixture = Mixture(
        documents, *by_domain, sum(expected) / sum(supply) if sum(supply) else 1.0
    )
    if total_tokens is None and mixture.share < min_share:
        held = {
            domain: round(tokens)
            for domain, tokens in zip(domains, supply, strict=True)
        }
        warnings.warn(
            f"the weights keep only {mixture.share:.1%} of a corpus with the tokens {held}",
            stacklevel=2,
        )
    if any(
        abs(tokens - target) > 0.01 * sum(targets)
        for tokens, target in zip(expected, targets, strict=True)
    ):
        warnings.warn(
            f"the mixture expects {mixture.expected} tokens in place of {mixture.targets}",
            stacklevel=2,
        )
    return mixture


def apply_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Each document as often as it was drawn, with all its columns, whatever they are called."""
    return select_documents(docs, mixture.documents, col("copies"), col("rows"))
