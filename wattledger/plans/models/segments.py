"""Segment homes by daily load shape."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from wattledger.functions.clock import hour_of_day
from wattledger.plans.curated import (
    join_homes,
    compute_reading_energy,
    get_valid_readings,
    get_homes_with_timezone,
)
from wattledger.session import materialize
from wattledger.sources.inputs import Inputs

MAX_STARTS = 20
MAX_ITERATIONS = 1_000


def load_shapes(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Return `(loc_id, shares)`: the fraction of a hub's energy used in each of the 24 local hours.

    Only hubs with positive total energy and readings for every hour of the day are included.
    """
    hourly_energy = (
        join_homes(
            compute_reading_energy(get_valid_readings(readings)),
            get_homes_with_timezone(locations),
        )
        .groupBy("loc_id", hour_of_day(col("local")).alias("hour"))
        .agg(F.sum("kwh").alias("kwh"))
    )
    return (
        hourly_energy.groupBy("loc_id")
        .agg(
            sort_array(collect_list(struct("hour", "kwh")))["kwh"].alias("day"),
            F.sum("kwh").alias("total"),
        )
        .filter((size("day") == 24) & (col("total") > 0))
        .select(
            "loc_id", transform("day", lambda kwh: kwh / col("total")).alias("shares")
        )
    )


def segment(
    load_shapes: DataFrame,
    num_clusters: int = 5,
    max_starts: int = MAX_STARTS,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Add a `cluster` column by running k-means to convergence.

    A run that leaves a cluster empty or does not converge is retried with a new seed. Raises
    `RuntimeError` if all `max_starts` runs fail.
    """
    load_shapes = materialize(load_shapes)
    effective_k = load_shapes.select("shares").distinct().limit(num_clusters).count()
    if effective_k < 2:
        return load_shapes.withColumn("cluster", lit(0))
    points = load_shapes.withColumn("features", array_to_vector(col("shares")))
    kmeans = KMeans(
        predictionCol="cluster", k=effective_k, maxIter=max_iterations, tol=0.0
    )
    for seed in range(max_starts):
        model = kmeans.setSeed(seed).fit(points)
        all_clusters_populated = (
            all(model.summary.clusterSizes)
            and len(model.clusterCenters()) == effective_k
        )
        if all_clusters_populated and model.summary.numIter < max_iterations:
            return model.transform(points).drop("features")
    raise RuntimeError(
        f"none of {max_starts} starts settled on {effective_k} clusters in {max_iterations} iterations"
    )


def cluster_load_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster homes into five segments by daily load shape."""
    inputs = Inputs(spark, data_dir)
    return segment(load_shapes(inputs.readings, inputs.locations))
