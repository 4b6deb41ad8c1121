"""Running totals, ranks and exact quantiles that never sort a whole group in one task.

A plain window shuffles all rows of a key to one task. These operators split each key's rows into
ordered chunks, process the chunks in parallel, and propagate only one summary row per chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    coalesce,
    col,
    count,
    desc,
    floor,
    lit,
    log1p,
    signum,
    when,
)

Position = Callable[[Column], Column]

_BUCKETS_PER_LOG_UNIT = 64


def magnitude_bucket(value: Column) -> Column:
    """Return an order-preserving, log-scale bucket index for any finite value. Buckets are about 1.6% wide.

    The result is non-nullable, so joining on it adds no null filter and both sides can reuse one shuffle.
    """
    return coalesce(
        floor(signum(value) * log1p(F.abs(value) * 1e6) * _BUCKETS_PER_LOG_UNIT), lit(0)
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    chunk: Column,
    order: Sequence[Column | str],
    amounts: Mapping[str, Column],
    agg_func: Callable[[str], Column] = F.sum,
    exclusive: bool = False,
) -> DataFrame:
    """Add a per-key running total column for each of `amounts`, excluding the current row if `exclusive`.

    Rows are sorted by `chunk` ascending and then by `order`, so `chunk` must be non-decreasing in the
    intended order. `agg_func` is `F.sum`, `F.min` or `F.max`. Summing a constant 1 produces row numbers.
    """
    df = df.withColumns({"_chunk": chunk, "_carry": lit(False), **amounts})
    preceding_chunks = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_offsets = (
        df.groupBy(*keys, "_chunk")
        .agg(*(agg_func(name).alias(name) for name in amounts))
        .withColumns(
            {
                "_carry": lit(True),
                **{name: agg_func(name).over(preceding_chunks) for name in amounts},
            }
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy(desc("_carry"), *order)
        .rowsBetween(Window.unboundedPreceding, -1 if exclusive else Window.currentRow)
    )
    return (
        df.unionByName(chunk_offsets, allowMissingColumns=True)
        .withColumns({name: agg_func(name).over(running_window) for name in amounts})
        .filter(~col("_carry"))
        .drop("_chunk", "_carry")
    )


def get_values_at_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, ranks: Mapping[str, Position]
) -> DataFrame:
    """Return the non-null count `n` and the value at each requested rank, per key.

    Each rank is a function of `n` and is 1-based in ascending order. Keys must not be null. A
    histogram of magnitude buckets locates the few buckets that contain a requested rank, and only
    the distinct values in those buckets are sorted.
    """
    value_counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_count"))
        .withColumn("_band", magnitude_bucket(col(value_col)))
        .repartition(*keys, "_band")
    )

    def contains_rank(rank_func: Position) -> Column:
        rank = rank_func(col("n"))
        return (rank > col("_through") - col("_count")) & (rank <= col("_through"))

    # Order buckets by their minimum value so the histogram reads the same columns as the sort, and both
    # reuse one shuffle of the distinct values.
    key_window = Window.partitionBy(*keys)
    target_buckets = (
        value_counts.groupBy(*keys, "_band")
        .agg(F.sum("_count").alias("_count"), F.min(value_col).alias("_least"))
        .withColumns(
            {
                "n": F.sum("_count").over(key_window),
                "_through": F.sum("_count").over(key_window.orderBy("_least")),
            }
        )
        .filter(array_contains(array(*map(contains_rank, ranks.values())), True))
        .select(*keys, "_band", "n", (col("_through") - col("_count")).alias("_before"))
    )
    bucket_window = Window.partitionBy(*keys, "_band").orderBy(value_col)
    return (
        value_counts.join(target_buckets, [*keys, "_band"])
        .withColumn("_through", col("_before") + F.sum("_count").over(bucket_window))
        .groupBy(*keys, "n")
        .agg(
            *(
                F.max(when(contains_rank(rank_func), col(value_col))).alias(name)
                for name, rank_func in ranks.items()
            )
        )
    )


def nearest_rank(percentile: int) -> Position:
    """Return a function that computes the rank `ceil(n * percentile / 100)` using integer arithmetic."""
    return lambda n: floor((n * percentile + 99) / 100)


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return `n` and exact quantiles per key, linearly interpolated at the zero-based position `q * (n - 1)`."""
    ranks: dict[str, Position] = {}
    for name, quantile in quantiles.items():
        ranks[f"_below_{name}"] = lambda n, q=quantile: floor((n - 1) * q) + 1
        ranks[f"_above_{name}"] = lambda n, q=quantile: ceil((n - 1) * q) + 1

    def interpolate(name: str, quantile: float) -> Column:
        lower = col(f"_below_{name}")
        upper = col(f"_above_{name}")
        position = (col("n") - 1) * quantile
        return (lower + (upper - lower) * (position - floor(position))).alias(name)

    rank_values = get_values_at_ranks(df, keys, value_col, ranks)
    return rank_values.select(
        *keys,
        "n",
        *(interpolate(name, quantile) for name, quantile in quantiles.items()),
    )
