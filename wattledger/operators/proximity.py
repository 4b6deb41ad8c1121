"""Exact nearest-neighbour search and distance clustering that scale near-linearly for dense or co-located homes.

Both take points as `(loc_id, lon, lat)` with unique ids and valid coordinates.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    posexplode,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from wattledger.functions.geo import (
    AXES,
    chord_distance,
    arc_to_chord,
    great_circle_metres,
    to_cartesian,
    z_order,
)
from wattledger.operators.components import connected_components
from wattledger.operators.keyed import lookup_join
from wattledger.session import materialize

# Distances are compared in whole millimetres, so the search radius is padded to include ties.
_TIE_TOLERANCE_METRES = 0.002
_CUBE_GROWTH = 4.0

_POINTS_PER_PATCH = 27
_CUTS_PER_AXIS = 3


def _as_point() -> Column:
    cartesian = to_cartesian(col("lon"), col("lat"))
    return struct(
        "lon", "lat", *(value.alias(axis) for axis, value in cartesian.items())
    )


def _cube_coordinates(point: Column, cube_size: Column | float) -> dict[str, Column]:
    return {f"cube_{axis}": floor(point[axis] / cube_size) for axis in AXES}


def _explode_nearby_cubes(
    df: DataFrame,
    low: Column,
    high: Column,
    radius: Column | float,
    cube_size: Column | float,
) -> DataFrame:
    """Explode to one row per grid cube that overlaps the bounding box from `low` to `high`, padded by `radius`."""
    for axis in AXES:
        cube_indices = sequence(
            floor((low[axis] - radius) / cube_size),
            floor((high[axis] + radius) / cube_size),
        )
        df = df.withColumn(f"cube_{axis}", explode(cube_indices))
    return df


_CUBE_COLUMNS = [f"cube_{axis}" for axis in AXES]


def _compute_search_radii(
    candidates: DataFrame, k: int, max_radius: float
) -> DataFrame:
    """Compute a `radius` per location that is guaranteed to contain its `k` nearest candidates within `max_radius`.

    Any `k` candidates give an upper bound. Those adjacent in Z-order give a tight one.
    """
    z_index = z_order(col("point.lon"), col("point.lat"))
    partitioned = candidates.withColumn("curve", z_index).repartitionByRange(
        "curve", "point"
    )
    z_window = (
        Window.partitionBy("slice").orderBy("curve", "point").rowsBetween(1 - k, k - 1)
    )
    distances = sort_array(
        transform("around", lambda other: chord_distance(col("point"), other))
    )
    return (
        partitioned.withColumn("slice", spark_partition_id())
        .withColumn("around", collect_list("point").over(z_window))
        .filter("turn = 1")
        .select(
            "point",
            (
                least(get(distances, k - 1), lit(max_radius)) + _TIE_TOLERANCE_METRES
            ).alias("radius"),
        )
        .withColumn("level", ceil(log(_CUBE_GROWTH, col("radius"))))
    )


def find_nearest_neighbours(
    points: DataFrame, count: int, max_metres: float
) -> DataFrame:
    """Return `(loc_id, position, neighbour_id, metres)` for each point's `count` nearest neighbours within `max_metres`.

    Neighbours are ranked by distance in whole millimetres, then by id. Only the lowest few ids at a
    location can be selected, so the search runs between distinct locations. Each uses a grid sized to
    its own search radius, which keeps the candidate set small in both dense and sparse areas.
    """
    k = count + 1
    id_window = Window.partitionBy("lon", "lat").orderBy("loc_id")
    lowest_ids = points.withColumn("turn", row_number().over(id_window)).filter(
        col("turn") <= k
    )
    candidates = materialize(
        lowest_ids.select(
            col("loc_id").alias("neighbour_id"), "turn", _as_point().alias("point")
        )
    )
    search_radii = materialize(
        _compute_search_radii(candidates, k, arc_to_chord(max_metres))
    )
    levels = [row.level for row in search_radii.select("level").distinct().collect()]

    point = col("point")
    other = col("other")
    radius = col("radius")
    cube_size = F.pow(_CUBE_GROWTH, "level")
    grid_index = (
        candidates.select("neighbour_id", point.alias("other"))
        .withColumn("level", explode(lit(levels).cast("array<bigint>")))
        .withColumns(_cube_coordinates(other, cube_size))
    )
    distance_window = Window.partitionBy("lon", "lat").orderBy(
        F.round(col("metres") * 1000), "neighbour_id"
    )
    nearest = (
        lookup_join(
            grid_index,
            _explode_nearby_cubes(search_radii, point, point, radius, cube_size),
            [*_CUBE_COLUMNS, "level"],
        )
        .filter(chord_distance(point, other) <= radius)
        .select(
            "point.lon",
            "point.lat",
            "neighbour_id",
            great_circle_metres(point, other).alias("metres"),
        )
        .filter(col("metres") <= max_metres)
        .withColumn("turn", row_number().over(distance_window))
        .filter(col("turn") <= k)
        .groupBy("lon", "lat")
        .agg(
            sort_array(collect_list(struct("turn", "neighbour_id", "metres"))).alias(
                "nearest"
            )
        )
    )
    neighbours = F.slice(
        F.filter(
            "nearest", lambda candidate: candidate["neighbour_id"] != col("loc_id")
        ),
        1,
        count,
    )
    return (
        lookup_join(points, nearest, ["lon", "lat"])
        .select("loc_id", posexplode(neighbours).alias("index", "found"))
        .select(
            "loc_id",
            (col("index") + 1).alias("position"),
            "found.neighbour_id",
            "found.metres",
        )
    )


def _summarize_patches(patch_points: DataFrame) -> DataFrame:
    """Return each patch's `cell`, bounding box, point count and one `sample` point."""
    point = col("point")
    return patch_points.groupBy("patch", "parent", "cell").agg(
        struct(*(F.min(point[axis]).alias(axis) for axis in AXES)).alias("low"),
        struct(*(F.max(point[axis]).alias(axis) for axis in AXES)).alias("high"),
        F.count("*").alias("points"),
        F.min(point).alias("sample"),
    )


def _split(patch_points: DataFrame, patches: DataFrame) -> DataFrame:
    """Reassign the points of `patches` to child patches: one per point if few, otherwise subdivisions of the bounding box."""
    point = col("point")
    low = col("low")
    high = col("high")
    fractions = (
        coalesce(try_divide(point[axis] - low[axis], high[axis] - low[axis]), lit(0))
        for axis in AXES
    )
    sub_box_id = concat(
        *(
            least(floor(fraction * _CUTS_PER_AXIS), lit(_CUTS_PER_AXIS - 1))
            for fraction in fractions
        )
    )
    child_id = when(col("points") <= _POINTS_PER_PATCH, point.cast("string")).otherwise(
        sub_box_id
    )
    return lookup_join(
        patch_points, patches.select("patch", "low", "high", "points"), ["patch"]
    ).select(
        "cell",
        "point",
        col("patch").alias("parent"),
        concat_ws("/", "patch", child_id).alias("patch"),
    )


def _find_connected_cells(patch_points: DataFrame, radius: float) -> DataFrame:
    """Return the pairs of cells where a point in one is within `radius` of a point in the other.

    Two patches are connected if their sample points are within `radius`, and are pruned if their bounding
    boxes are too far apart. The few unresolved pairs are split and rechecked, down to single points if needed.
    """
    a, b = col("a"), col("b")
    gaps = [
        greatest(
            a["low"][axis] - b["high"][axis], b["low"][axis] - a["high"][axis], lit(0)
        )
        for axis in AXES
    ]
    boxes_in_range = (
        sqrt(gaps[0] * gaps[0] + gaps[1] * gaps[1] + gaps[2] * gaps[2]) <= radius
    )
    samples_in_range = (chord_distance(a["sample"], b["sample"]) <= radius).alias(
        "touches"
    )
    cell_cols = [a["cell"].alias("first"), b["cell"].alias("second")]
    parent_cols = [a["patch"].alias("a_parent"), b["patch"].alias("b_parent")]

    def nest_as(patches: DataFrame, alias: str) -> DataFrame:
        return patches.select(
            col("parent").alias(f"{alias}_parent"), struct("*").alias(alias)
        )

    patches = materialize(_summarize_patches(patch_points))
    cube_size = 2 * radius
    grid_index = nest_as(patches, "a").withColumns(
        _cube_coordinates(a["sample"], cube_size)
    )
    probes = _explode_nearby_cubes(
        nest_as(patches, "b"), b["low"], b["high"], 2 * radius, cube_size
    )
    pairs = lookup_join(grid_index, probes, _CUBE_COLUMNS).filter(a["cell"] < b["cell"])

    edge_dfs = []
    while True:
        candidates = materialize(
            pairs.filter(boxes_in_range).select(
                *cell_cols, samples_in_range, *parent_cols
            )
        )
        edge_dfs.append(candidates.filter("touches").select("first", "second"))
        unresolved = candidates.filter("NOT touches").join(
            edge_dfs[-1], ["first", "second"], "left_anti"
        )
        if unresolved.isEmpty():
            return reduce(DataFrame.union, edge_dfs)
        unresolved_patches = unresolved.select(
            explode(array("a_parent", "b_parent")).alias("patch")
        )
        patch_points = materialize(
            _split(patch_points, patches.join(unresolved_patches, "patch", "left_semi"))
        )
        patches = _summarize_patches(patch_points)
        pairs = lookup_join(
            lookup_join(unresolved, nest_as(patches, "a"), ["a_parent"]),
            nest_as(patches, "b"),
            ["b_parent"],
        )


def cluster_by_distance(points: DataFrame, max_metres: float) -> DataFrame:
    """Return `(loc_id, group_id)` from single-linkage clustering with a distance threshold of `max_metres`.

    `group_id` is the minimum id in the cluster. Points are binned into cubes small enough that all points
    in a cube are within the threshold of each other, so only cubes need linking, never the pairs inside one.
    """
    radius = arc_to_chord(max_metres)
    binned = points.select("loc_id", _as_point().alias("point"))
    binned = binned.withColumns(
        _cube_coordinates(col("point"), radius / math.sqrt(3) * (1 - 1e-9))
    )
    cell_ids = binned.groupBy(*_CUBE_COLUMNS).agg(F.min("loc_id").alias("cell"))
    binned = materialize(
        lookup_join(binned, cell_ids, _CUBE_COLUMNS).select("loc_id", "cell", "point")
    )

    cell_points = binned.select(
        "cell",
        struct(*(col("point")[axis].alias(axis) for axis in AXES)).alias("point"),
    )
    patch_points = cell_points.distinct().withColumns(
        {"patch": F.hex("cell"), "parent": lit("")}
    )
    components = connected_components(
        _find_connected_cells(patch_points, radius)
    ).withColumnRenamed("node", "cell")
    return lookup_join(binned, components, ["cell"], "left").select(
        "loc_id", coalesce("component", "cell").alias("group_id")
    )
