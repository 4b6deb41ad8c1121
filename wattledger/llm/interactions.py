"""Filter overlap analysis: count the rows each filter would remove at each step of every filter order.

Documents are scanned once and aggregated by corpus part and failure bitmask. All filter subsets are
then enumerated in Gray-code order, toggling one filter at a time. The traversal tracks how many
active filters each mask fails, along with a running total over the masks that fail none. Every
audit metric is derived from these per-subset totals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    sha2,
    split,
    transform,
    translate,
    unhex,
    when,
)

from wattledger.llm.corpus import (
    CheckpointFn,
    checkpoint_table,
    text_or_empty,
    workspace,
)
from wattledger.operators.keyed import lookup_join

# The audit emits one row per step of each permutation: 35,280 rows per part at this limit.
MAX_FILTERS = 7

_METRICS = ("documents", "good", "toxic")


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    fail_conditions: Mapping[str, Column],
    part: Column,
    copies: str | None = None,
) -> DataFrame:
    """Return the `filter` and its row counts for each `part`, `filter_order` and `step`, including zero counts.

    `fail_conditions` maps single-letter filter codes to predicates that reject a row of `docs`; a null
    result passes. `copies` is the code of an optional deduplication filter, which rejects a row if its
    text also appears under a smaller `doc_id` in any part, even if that other row is removed.
    `labels` has the columns `doc_id`, `quality` and `toxic`.

    - `kept`: rows remaining after this step.
    - `removed`: rows removed at this step.
    - `redundant`: rows that fail this filter but were removed earlier.
    - `unique_fails`: rows that fail only this filter.
    - `good_lost`, `toxic_lost`: rows removed at this step that are labelled quality 1 or toxic, respectively.
    - `shapley`: this filter's removals summed over all orders (its Shapley value times the number of orders).

    A null text or part is treated as empty, and long texts are not truncated. Repeated rows are all
    counted and are not duplicates of each other, since neither id is smaller. A null id is unlabelled
    and sorts last. An id is good or toxic if any of its labels marks it so. Other columns, regardless
    of name, are used only by the predicates. Empty input returns an empty result.
    """
    filter_codes = [*fail_conditions, *([copies] if copies else [])]
    if not 0 < len(filter_codes) == len(set(filter_codes)) <= MAX_FILTERS or any(
        len(code) != 1 for code in filter_codes
    ):
        raise ValueError(
            f"name 1 to {MAX_FILTERS} filters, each by a letter of its own"
        )
    with workspace(docs.sparkSession, "interactions") as checkpoint:
        mask_counts_df = _cells(
            _compute_failure_masks(
                docs, list(fail_conditions.values()), part, bool(copies), checkpoint
            ),
            labels,
        )
        pass_counts_df = checkpoint_table(
            _aggregate_pass_counts(mask_counts_df, len(filter_codes))
        )
    return _build_audit_steps(pass_counts_df, filter_codes)


def compute_subset_totals(mask_counts: np.ndarray) -> np.ndarray:
    """Convert counts per exact failure mask to totals passing each filter subset. Both are indexed by bitmask."""
    masks = np.arange(len(mask_counts))
    active_failures = np.zeros_like(masks)
    pass_counts = np.empty_like(mask_counts)
    subset = 0
    pass_counts[subset] = running_total = mask_counts.sum(axis=0)
    for step in range(1, len(mask_counts)):
        toggled_bit = step & -step
        subset ^= toggled_bit
        failing_masks = masks[masks & toggled_bit > 0]
        if subset & toggled_bit:
            running_total -= mask_counts[
                failing_masks[active_failures[failing_masks] == 0]
            ].sum(axis=0)
            active_failures[failing_masks] += 1
        else:
            active_failures[failing_masks] -= 1
            running_total += mask_counts[
                failing_masks[active_failures[failing_masks] == 0]
            ].sum(axis=0)
        pass_counts[subset] = running_total
    return pass_counts


def _failure_bit(condition: Column, bit_index: int) -> Column:
    return when(condition, 1 << bit_index).otherwise(0)


def _compute_failure_masks(
    docs: DataFrame,
    fail_conditions: Sequence[Column],
    part: Column,
    flag_duplicates: bool,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Return each row's `doc_id`, `part` and `mask` of failed filters, without shuffling the text."""
    columns = [
        col("doc_id").cast("long"),
        coalesce(part.cast("string"), lit("")).alias("part"),
        sum(
            (_failure_bit(condition, i) for i, condition in enumerate(fail_conditions)),
            lit(0),
        ).alias("mask"),
    ]
    if not flag_duplicates:
        return docs.select(*columns)
    hashed_df = checkpoint(
        docs.select(*columns, unhex(sha2(text_or_empty(), 256)).alias("digest"))
    )
    duplicates_df = (
        hashed_df.groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("rows"))
        .filter("rows > 1")
    )
    is_duplicate = col("first_id").isNotNull() & ~col("doc_id").eqNullSafe(
        col("first_id")
    )
    return lookup_join(hashed_df, duplicates_df, ["digest"], "left").withColumn(
        "mask", col("mask") + _failure_bit(is_duplicate, len(fail_conditions))
    )


def _cells(failures_df: DataFrame, labels: DataFrame) -> DataFrame:
    doc_labels_df = labels.groupBy(col("doc_id").cast("long").alias("doc_id")).agg(
        bool_or(col("quality") == 1).alias("good"),
        bool_or(col("toxic") == 1).alias("toxic"),
    )
    labelled_df = lookup_join(failures_df, doc_labels_df, ["doc_id"], "left")
    return labelled_df.groupBy("part", "mask").agg(
        count("*").alias("documents"),
        count_if("good").alias("good"),
        count_if("toxic").alias("toxic"),
    )


def _aggregate_pass_counts(mask_counts_df: DataFrame, num_filters: int) -> DataFrame:
    """Return each metric per part as an array indexed by filter subset. Group size is bounded by the subset count."""

    def compute_part_totals(group: pa.Table) -> pa.Table:
        counts = np.zeros((1 << num_filters, len(_METRICS)), np.int64)
        counts[group["mask"].to_numpy()] = np.column_stack(
            [group[metric].to_numpy() for metric in _METRICS]
        )
        metric_totals = zip(
            _METRICS, compute_subset_totals(counts).T.tolist(), strict=True
        )
        return pa.table(
            {
                "part": group["part"][:1],
                **{metric: [totals] for metric, totals in metric_totals},
            }
        )

    output_schema = ", ".join(
        ["part string", *(f"{metric} array<long>" for metric in _METRICS)]
    )
    return mask_counts_df.groupBy("part").applyInArrow(
        compute_part_totals, output_schema
    )


def _shapley_contributions(num_filters: int) -> Column:
    """Sum each filter's marginal removals over all subsets, weighted by the orders in which exactly that subset precedes it."""
    order_counts = lit(
        [
            factorial(size) * factorial(num_filters - 1 - size)
            for size in range(num_filters)
        ]
        + [0]
    )
    pass_counts = col("documents")

    def sum_contributions(filter_bit: Column) -> Column:
        def add_contribution(acc: Column, subset: Column) -> Column:
            return acc + order_counts[bit_count(subset)] * (
                pass_counts[subset] - pass_counts[subset.bitwiseOR(filter_bit)]
            )

        return aggregate(
            sequence(lit(0), lit((1 << num_filters) - 1)),
            lit(0).cast("long"),
            add_contribution,
        )

    return transform(lit([1 << i for i in range(num_filters)]), sum_contributions)


def _build_audit_steps(
    pass_counts_df: DataFrame, filter_codes: Sequence[str]
) -> DataFrame:
    """Build the audit rows. Orders are encoded as strings of filter indices until the final projection."""
    digits = "".join(map(str, range(len(filter_codes))))
    full_mask = (1 << len(filter_codes)) - 1
    orders = split(lit(" ".join(map("".join, permutations(digits)))), " ")
    steps_df = (
        pass_counts_df.withColumn("shapley", _shapley_contributions(len(filter_codes)))
        .withColumn("order", explode(orders))
        .withColumn("places", split("order", "").cast("array<int>"))
        .select("*", posexplode("places").alias("earlier", "place"))
        .withColumn(
            "before",
            expr(
                "aggregate(slice(places, 1, earlier), 0, (mask, done) -> mask | (1 << done))"
            ),
        )
    )
    filter_bit = expr("1 << place")
    applied_mask = col("before")

    def count_removed(metric: str, subset: Column | int) -> Column:
        """Count the rows this step's filter removes when applied after `subset`."""
        return col(metric)[subset] - col(metric)[filter_bit + subset]

    return steps_df.select(
        "part",
        translate("order", digits, "".join(filter_codes)).alias("filter_order"),
        (col("earlier") + 1).alias("step"),
        col("documents")[applied_mask + filter_bit].alias("kept"),
        count_removed("documents", applied_mask).alias("removed"),
        (
            count_removed("documents", 0) - count_removed("documents", applied_mask)
        ).alias("redundant"),
        count_removed("documents", full_mask - filter_bit).alias("unique_fails"),
        count_removed("good", applied_mask).alias("good_lost"),
        count_removed("toxic", applied_mask).alias("toxic_lost"),
        col("shapley")[col("place")].alias("shapley"),
        lit(list(filter_codes))[col("place")].alias("filter"),
    )
