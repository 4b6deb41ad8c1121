"""Deduplication and join operators that tolerate heavily skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, struct

from wattledger.storage import SharedPath

# Compressed files of this size stay under a few hundred megabytes as a hash table.
MAX_BROADCAST_INPUT_BYTES = 10 << 20


def latest(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Deduplicate to one row per key, keeping the maximum tuple of `order_cols`. Nulls sort lowest.

    This is an aggregation, so duplicates are combined map-side before the shuffle.
    `extra_aggs` are additional aggregates over all of a key's rows.
    """
    aggregates = [column.alias(name) for name, column in extra_aggs.items()]
    deduplicated = df.groupBy(*keys).agg(
        F.max(struct(*order_cols)).alias("_latest"), *aggregates
    )
    return deduplicated.select(*keys, "_latest.*", *extra_aggs)


def lookup_join(
    facts: DataFrame, dimension: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split a hot key.

    Spark broadcasts `dimension` if its runtime size allows. Otherwise it shuffles, and splits skewed
    partitions only if each side reads directly from its own shuffle and no downstream operator
    relies on the partitioning. That fails when the dimension was just aggregated by the join key, or
    the result is grouped by it next. A second join key, derived from the first, restores both conditions.
    """
    key_hash = F.hash(
        col(join_keys[0]).try_cast(facts.schema[join_keys[0]].dataType.simpleString())
    )
    return (
        facts.withColumn("_spread", key_hash)
        .join(dimension.withColumn("_spread", key_hash), [*join_keys, "_spread"], how)
        .drop("_spread")
    )


def fits_broadcast(
    dimension: DataFrame, max_bytes: int = MAX_BROADCAST_INPUT_BYTES
) -> bool:
    """Return whether `dimension` is small enough to broadcast, assuming it is no larger than its input files.

    Spark estimates a join's size as the product of its sides, even for unique keys, so it would miss
    this broadcast on its own. Returns False if the session has automatic broadcasts disabled.
    """
    spark = dimension.sparkSession
    files = dimension.inputFiles()
    if not files or spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return False
    sizes = (SharedPath(spark, unquote(path)).size() for path in files)
    return all(total <= max_bytes for total in accumulate(sizes))


def salted_lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    join_keys: Sequence[str],
    how: str,
    salt_by: Column,
    num_salts: int,
) -> DataFrame:
    """Equi-join with each key salted into `num_salts` buckets by a hash of the fact column `salt_by`.

    Intended for stateful streams, where AQE is disabled. The dimension is replicated `num_salts` times.
    """
    replicated = dimension.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    salted = facts.withColumn("_salt", pmod(F.hash(salt_by), lit(num_salts)))
    return salted.join(replicated.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )
