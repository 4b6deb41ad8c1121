"""Connected components of a graph of any size and diameter.

The alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), shorten every path by a constant factor per iteration. Before each
iteration, every task also contracts its local edges, which resolves most short paths immediately.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from wattledger.operators import kernels
from wattledger.operators.keyed import lookup_join
from wattledger.session import make_iteration_materializer

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return `(node, component)` for a two-column DataFrame of undirected edges between non-null nodes.

    A component is identified by its minimum node. That node and any isolated nodes are omitted from the result.
    """
    src_col, dst_col = edges.columns
    checkpoint = make_iteration_materializer(edges.sparkSession, "edges")
    edges = edges.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("link")
    )
    edges = checkpoint(edges.filter("node != link").distinct())
    while (num_tasks := math.ceil(edges.count() / edges_per_task)) > 0:
        # Range partitioning co-locates edges with the same link, but still splits a hot link across tasks.
        partitioned = (
            edges.repartitionByRange(num_tasks, "link", "node")
            if num_tasks > 1
            else edges.coalesce(1)
        )
        edges = checkpoint(partitioned.mapInArrow(kernels.contract_edges, edges.schema))
        if num_tasks == 1 or _is_forest_of_stars(edges):
            break
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.select("node", col("link").alias("component")).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("link", "node"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_links = (
        edges.groupBy("node")
        .agg(F.min("link").alias("least"))
        .withColumnRenamed("node", "link")
    )
    return (
        lookup_join(edges, min_links, ["link"], "left")
        .select("node", coalesce("least", "link").alias("link"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to their minimum."""
    min_links = edges.groupBy("node").agg(F.min("link").alias("least"))
    neighbours = (
        lookup_join(edges, min_links, ["node"])
        .filter("link != least")
        .select("link", "least")
    )
    return min_links.union(neighbours).toDF("node", "link").distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node that links to a smaller node has no other neighbour."""
    bounds = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("link").alias("least"), F.max("link").alias("greatest"))
    )
    return bounds.filter("least < node AND least != greatest").isEmpty()
