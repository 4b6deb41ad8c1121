"""Geospatial aggregation of hubs, and clustering by distance or shared address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit

from wattledger.operators.components import connected_components
from wattledger.operators.keyed import lookup_join
from wattledger.operators.proximity import cluster_by_distance, find_nearest_neighbours
from wattledger.plans.curated import (
    get_latest_readings,
    get_homes_with_coordinates,
    compute_reading_energy,
)
from wattledger.sources.inputs import Inputs

CELLS_PER_DEGREE = 100


def aggregate_energy_by_grid_cell(
    readings: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return the hub count, reporting hub count and total energy for each 0.01-degree grid cell."""
    energy_by_hub = (
        compute_reading_energy(get_latest_readings(readings))
        .groupBy("loc_id")
        .agg(F.sum("kwh").alias("kwh"))
    )
    cell_indices = [
        floor(col(axis) * CELLS_PER_DEGREE).cast("int") for axis in ("lon", "lat")
    ]
    return (
        get_homes_with_coordinates(locations)
        .join(energy_by_hub, "loc_id", "left")
        .groupBy(cell_indices[0].alias("cell_x"), cell_indices[1].alias("cell_y"))
        .agg(
            F.count("*").alias("hub_count"),
            F.count("kwh").alias("reporting_hubs"),
            coalesce(F.sum("kwh"), lit(0.0)).alias("kwh"),
        )
    )


def _with_hub_count(hubs: DataFrame, **sum_columns: str) -> DataFrame:
    agg_exprs = [
        F.count("*").alias("hub_count"),
        *(F.sum(column).alias(name) for name, column in sum_columns.items()),
    ]
    group_totals = hubs.groupBy("group_id").agg(*agg_exprs)
    return lookup_join(hubs, group_totals, ["group_id"]).select(
        "loc_id", "group_id", "hub_count", *sum_columns
    )


def neighbourhoods(locations: DataFrame, max_metres: float) -> DataFrame:
    """Transitively cluster hubs within `max_metres` of each other, using the minimum hub ID as the neighbourhood ID."""
    clusters = _with_hub_count(
        cluster_by_distance(get_homes_with_coordinates(locations), max_metres)
    )
    return clusters.withColumnRenamed("group_id", "neighbourhood_id")


def group_hubs_by_address(locations: DataFrame) -> DataFrame:
    """Group hubs into connected components by shared past or current addresses.

    The group ID is the component's minimum hub ID. Each hub is linked to the minimum hub ID at its
    address, which needs one edge per hub rather than one per pair.
    """
    hub_locations = locations.filter(col("hash") != "").select(
        col("hash").alias("loc_id"), "id"
    )
    hub_addresses = hub_locations.filter(col("id") != "").distinct()
    min_hub_by_address = hub_addresses.groupBy("id").agg(
        F.min("loc_id").alias("keeper")
    )
    components = connected_components(
        lookup_join(hub_addresses, min_hub_by_address, ["id"]).select(
            "loc_id", "keeper"
        )
    )

    address_counts = min_hub_by_address.select(
        col("keeper").alias("loc_id"), lit(1).alias("addresses")
    )
    hubs = (
        address_counts.union(hub_locations.select("loc_id", lit(0)))
        .groupBy("loc_id")
        .agg(F.sum("addresses").alias("addresses"))
    )
    hubs = hubs.join(components.withColumnRenamed("node", "loc_id"), "loc_id", "left")
    return _with_hub_count(
        hubs.withColumn("group_id", coalesce("component", "loc_id")),
        address_count="addresses",
    )


def usage_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hub counts and energy by grid cell."""
    inputs = Inputs(spark, data_dir)
    return aggregate_energy_by_grid_cell(inputs.readings, inputs.locations)


def nearest_hubs(
    spark: SparkSession, data_dir: str, count: int = 3, max_metres: float = 1000.0
) -> DataFrame:
    """Find each hub's nearest neighbours, for comparisons between homes."""
    return find_nearest_neighbours(
        get_homes_with_coordinates(Inputs(spark, data_dir).locations), count, max_metres
    )


def cluster_neighbourhoods(
    spark: SparkSession, data_dir: str, max_metres: float = 100.0
) -> DataFrame:
    """Group hubs into neighbourhoods."""
    return neighbourhoods(Inputs(spark, data_dir).locations, max_metres)


def link_hub_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hubs that are transitively connected through moves and replacements."""
    return group_hubs_by_address(Inputs(spark, data_dir).locations)
