"""Iterative outlier removal (sigma clipping) per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, stddev_pop

from wattledger.operators.keyed import lookup_join
from wattledger.session import materialize, scratch_space, make_iteration_materializer

_CLIP_TOLERANCE = 1e-6


def clip_outliers(
    df: DataFrame, key_col: str, value_col: str, num_stddevs: float = 3.0
) -> DataFrame:
    """Repeatedly drop values more than `num_stddevs` standard deviations from their key's mean, until convergence.

    Returns the key, the initial count (`values`), the retained count (`kept`), the number of iterations
    that dropped values (`rounds`), and the `mean`, `low` and `high` of the retained values. Keys and
    values must not be null.

    The retained values always form a contiguous range, so even very large groups stay distributed.
    Each iteration joins the values to one row per unconverged group and aggregates them once.
    """
    with scratch_space(df.sparkSession, "values") as tmp_dir:
        stats = _clip_until_converged(
            materialize(df.select(key_col, value_col).toDF("key", "value"), tmp_dir),
            num_stddevs,
        )
    return stats.select(
        col("key").alias(key_col), "values", "kept", "rounds", "mean", "low", "high"
    )


def _clip_until_converged(df: DataFrame, num_stddevs: float) -> DataFrame:
    checkpoint = make_iteration_materializer(df.sparkSession, "ranges")
    stats = checkpoint(
        _compute_stats(df).withColumns({"values": col("kept"), "rounds": lit(0)})
    )

    def is_inlier(name: str) -> Column:
        return (
            F.abs(col(name) - col("mean"))
            <= num_stddevs * col("deviation") + _CLIP_TOLERANCE
        )

    is_converged = is_inlier("low") & is_inlier("high")
    while not (unconverged := stats.filter(~is_converged)).isEmpty():
        inliers = lookup_join(df, unconverged, ["key"]).filter(
            col("value").between(col("low"), col("high"))
        )
        inliers = inliers.filter(is_inlier("value")).withColumn(
            "rounds", col("rounds") + 1
        )
        stats = checkpoint(
            stats.filter(is_converged).unionByName(
                _compute_stats(inliers, "values", "rounds")
            )
        )
    return stats


def _compute_stats(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    return df.groupBy("key", *passthrough_cols).agg(
        count("*").alias("kept"),
        avg("value").alias("mean"),
        stddev_pop("value").alias("deviation"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
