"""Test generic operators against brute-force results on data with skewed keys, ties and long chains."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, sha2, when

from tests.builders import rows
from wattledger import session
from wattledger.functions.geo import EARTH_RADIUS_METRES
from wattledger.operators.clipping import clip_outliers
from wattledger.operators.components import connected_components
from wattledger.operators.fields import (
    FieldMapping,
    NonNullCounts,
    map_fields,
    drop_all_null_fields,
)
from wattledger.operators.keyed import (
    fits_broadcast,
    latest,
    lookup_join,
    salted_lookup_join,
)
from wattledger.operators.ordered import (
    nearest_rank,
    compute_exact_quantiles,
    with_running_totals,
    get_values_at_ranks,
)
from wattledger.operators.proximity import cluster_by_distance, find_nearest_neighbours
from wattledger.operators.timeseries import join_as_of, merge_spans, with_intervals
from wattledger.schemas import DOUBLE, INT, LONG, TEXT, columns
from wattledger.session import materialize, session_settings, create_local_df

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


def find_connected_components(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in nodes}


def haversine_metres(point_a, point_b) -> float:
    (lon1, lat1), (lon2, lat2) = (
        map(math.radians, point) for point in (point_a, point_b)
    )
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_METRES * math.asin(math.sqrt(min(haversine, 1)))


def test_latest_selects_whole_row_and_orders_nulls_lowest(spark):
    versions = [("a", 1, "z"), ("a", 2, None), ("a", None, "zz"), ("b", None, None)]
    df = create_local_df(spark, versions, columns(k=TEXT, at=INT, v=TEXT))
    assert rows(latest(df, ["k"], ["at", "v"], n=F.count("*"))) == [
        ("a", 2, None, 3),
        ("b", None, None, 1),
    ]


def test_lookup_join_uses_skew_join_between_aggregations(spark):
    fact_df = spark.range(0, 60_000, numPartitions=8).select(
        when(col("id") % 3 == 0, 0).otherwise(col("id") % 500).alias("k"),
        sha2(col("id").cast("string"), 256).alias("v"),
    )
    dim_df = (
        spark.range(1000)
        .groupBy((col("id") % 500).alias("k"))
        .agg(F.max("id").alias("top"))
    )
    skew_settings = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with session_settings(spark, NO_BROADCAST | skew_settings):
        totals_df = (
            lookup_join(fact_df, dim_df, ["k"])
            .groupBy("k")
            .agg(F.count("*").alias("n"), F.max("v"), F.max("top"))
        )
        assert sum(row.n for row in totals_df.collect()) == 60_000
        assert "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()


def test_lookup_joins_match_plain_join(spark):
    fact_df = create_local_df(
        spark, [(1, 10), (1, 11), (2, 12), (None, 13)], columns(k=LONG, v=INT)
    )
    dim_df = create_local_df(
        spark, [(1, "x"), (1, "y"), (None, "z")], columns(k=INT, name=TEXT)
    )
    expected = rows(fact_df.join(dim_df, "k", "left"))
    assert rows(lookup_join(fact_df, dim_df, ["k"], "left")) == expected
    assert (
        rows(salted_lookup_join(fact_df, dim_df, ["k"], "left", col("v"), 4))
        == expected
    )


def test_fits_broadcast_requires_measured_size_within_threshold(spark):
    materialized_df = materialize(spark.range(1000))
    assert fits_broadcast(materialized_df)
    assert not fits_broadcast(materialized_df, max_bytes=100)
    assert not fits_broadcast(spark.range(10))
    with session_settings(spark, NO_BROADCAST):
        assert not fits_broadcast(materialized_df)


def test_running_totals_carry_across_chunks(spark):
    rng = random.Random(1)
    data = [
        (key, at, rng.randint(-5, 9))
        for key in ("hot", "cold", None)
        for at in range(300 if key == "hot" else 7)
    ]
    df = create_local_df(
        spark, rng.sample(data, len(data)), columns(k=TEXT, at=INT, v=LONG)
    )
    chunk = floor(col("at") / 16)
    totals_df = with_running_totals(df, ["k"], chunk, ["at"], {"t": col("v")})
    running_sum = {row[:2]: row[2] for row in rows(totals_df, "k", "at", "t")}
    running_max = with_running_totals(
        df, ["k"], chunk, ["at"], {"t": col("v")}, F.max, exclusive=True
    )
    running_max = {row[:2]: row[2] for row in rows(running_max, "k", "at", "t")}
    for key in ("hot", "cold", None):
        values = [v for k, _, v in data if k == key]
        assert [running_sum[key, at] for at in range(len(values))] == list(
            accumulate(values)
        )
        assert [running_max[key, at] for at in range(len(values))] == [
            None,
            *accumulate(values[:-1], max),
        ]


def test_order_statistics_are_exact(spark):
    rng = random.Random(2)
    groups = {
        "wide": [rng.choice([-1, 1]) * rng.lognormvariate(0, 6) for _ in range(999)],
        "tied": [0.0] * 400 + [1 + rng.random() * 1e-9 for _ in range(600)],
        "pair": [1.0, 3.0],
        "single": [-7.0],
    }
    data = [(key, value) for key, values in groups.items() for value in values] + [
        ("pair", None),
        ("none", None),
    ]
    df = create_local_df(spark, data, columns(k=TEXT, v=DOUBLE))
    ranks = {"p10": nearest_rank(10), "top": nearest_rank(100)}
    ranked = {
        row.k: row for row in get_values_at_ranks(df, ["k"], "v", ranks).collect()
    }
    quantiles = {
        row.k: row
        for row in compute_exact_quantiles(
            df, ["k"], "v", {"median": 0.5, "p90": 0.9}
        ).collect()
    }
    assert set(ranked) == set(quantiles) == set(groups)
    for key, values in groups.items():
        assert tuple(ranked[key])[1:] == (
            len(values),
            sorted(values)[math.ceil(len(values) / 10) - 1],
            max(values),
        )
        assert tuple(quantiles[key])[2:] == pytest.approx(
            np.quantile(values, [0.5, 0.9]), rel=1e-13
        )


def test_intervals_span_day_boundaries(spark):
    timestamps = [
        86_400 - 7_200,
        86_400,
        86_430,
        2 * 86_400 - 1,
        2 * 86_400 + 7_199,
        2 * 86_400 + 14_400,
    ]
    df = create_local_df(
        spark, [("hub", ts) for ts in timestamps], columns(loc_id=TEXT, ts=LONG)
    )
    assert set(rows(with_intervals(df, 60, 7_200), "ts", "interval")) == {
        (timestamps[1], 7_200),
        (timestamps[4], 7_200),
    }


def test_as_of_join_uses_latest_non_null_value_per_column(spark):
    readings = [("hub", ts) for ts in (5, 10, 500_000, 900_000)] + [("other", 10)]
    readings_df = create_local_df(spark, readings, columns(loc_id=TEXT, ts=LONG))
    changes = [("hub", -90_000, "a0", None), ("hub", 10, None, "b1")]
    changes += [("hub", 200_000, "a2", None), ("hub", 500_001, "a3", None)]
    joined_df = join_as_of(
        readings_df,
        create_local_df(spark, changes, columns(loc_id=TEXT, ts=LONG, a=TEXT, b=TEXT)),
    )
    assert set(rows(joined_df)) == {
        ("hub", 5, "a0", None),
        ("hub", 10, "a0", "b1"),
        ("hub", 500_000, "a2", "b1"),
        ("hub", 900_000, "a3", "b1"),
        ("other", 10, None, None),
    }


def test_merge_spans_handles_nested_spans(spark):
    spans = [
        ("hub", 0, 100, 1),
        ("hub", 20, 25, 1),
        ("hub", 60, 61, 1),
        ("hub", 110, 110, 1),
        ("hub", 121, 130, 1),
    ]
    df = create_local_df(
        spark, spans, columns(loc_id=TEXT, start_ts=LONG, end_ts=LONG, n=LONG)
    )
    assert rows(merge_spans(df, 10, ["n"])) == [
        ("hub", 0, 110, 4),
        ("hub", 121, 130, 1),
    ]


@pytest.mark.parametrize("edges_per_task", [10_000, 150])
def test_connected_components_handles_long_chain_star_and_small_groups(
    spark, edges_per_task
):
    rng = random.Random(3)
    nodes = [f"n{number:04d}" for number in rng.sample(range(1000), 1000)]
    edges = [
        *zip(nodes[:400], nodes[1:400], strict=False),
        *((nodes[400], node) for node in nodes[400:700]),
    ]
    edges += [tuple(rng.choices(nodes[700:], k=2)) for _ in range(150)] + edges[:20]
    components_df = connected_components(
        create_local_df(spark, edges, columns(a=TEXT, b=TEXT)), edges_per_task
    )
    expected = [
        (node, root)
        for node, root in find_connected_components(nodes, edges).items()
        if node != root
    ]
    assert rows(components_df) == sorted(expected)


def test_clip_outliers_matches_brute_force(spark):
    rng = random.Random(4)
    groups = {
        "tail": [rng.gauss(0, 1) for _ in range(400)] + [-9.0, 30.0, 900.0],
        "flat": [2.5] * 200,
        "one": [1.0],
    }
    df = create_local_df(
        spark,
        [(key, v) for key, values in groups.items() for v in values],
        columns(k=TEXT, v=DOUBLE),
    )
    actual = {
        row.k: tuple(row)[1:] for row in clip_outliers(df, "k", "v", 3.0).collect()
    }
    for key, values in groups.items():
        inliers, rounds = values, 0
        while len(
            filtered := [
                v
                for v in inliers
                if abs(v - np.mean(inliers)) <= 3 * np.std(inliers) + 1e-6
            ]
        ) < len(inliers):
            inliers, rounds = filtered, rounds + 1
        assert actual[key] == pytest.approx(
            (
                len(values),
                len(inliers),
                rounds,
                np.mean(inliers),
                min(inliers),
                max(inliers),
            )
        )
    assert actual["tail"][2] >= 3


@pytest.fixture(scope="module")
def awkward_points() -> dict[str, tuple[float, float]]:
    """Return hub coordinates covering geospatial edge cases.

    Includes co-located points, dense clusters just within and just beyond the clustering distance
    of each other, sparse points, and points near the North Pole and the antimeridian.
    """
    rng = random.Random(5)
    m_per_deg = 2 * math.pi * EARTH_RADIUS_METRES / 360

    def sample_circle(lon: float, lat: float, radius_m: float, count: int):
        angles = [rng.uniform(0, 2 * math.pi) for _ in range(count)]
        return [
            (
                lon + radius_m / m_per_deg * math.cos(angle),
                lat + radius_m / m_per_deg * math.sin(angle),
            )
            for angle in angles
        ]

    points = (
        [(20.0, 0.1)] * 60
        + sample_circle(20.0, 0.1, 0.0004, 8)
        + sample_circle(20.0, 0.1, 700, 5)
    )
    for i, gap_m in enumerate((99.9, 100.4)):
        points += sample_circle(30.0 + i, 0.0, 12, 120)
        points += sample_circle(
            30.0 + i + (gap_m + 24) * 0.6 / m_per_deg,
            (gap_m + 24) * 0.8 / m_per_deg,
            12,
            120,
        )
    points += [
        (40 + rng.uniform(0, 0.04), 50 + rng.uniform(0, 0.02)) for _ in range(150)
    ]
    points += [(rng.uniform(-180, 180), 90 - rng.uniform(0, 0.003)) for _ in range(25)]
    points += [(179.9996, 10.0), (-179.9997, 10.0), (-179.992, 10.0), (5.0, 5.0)]
    hub_numbers = rng.sample(range(5000), len(points))
    return {
        f"hub{number:04d}": point
        for number, point in zip(hub_numbers, points, strict=True)
    }


@pytest.fixture(scope="module")
def distances(awkward_points) -> dict[tuple[str, str], float]:
    return {
        (a, b): haversine_metres(awkward_points[a], awkward_points[b])
        for a, b in combinations(awkward_points, 2)
    }


def make_points_df(spark, points):
    records = [(hub, *point) for hub, point in points.items()]
    return create_local_df(spark, records, columns(loc_id=TEXT, lon=DOUBLE, lat=DOUBLE))


def test_nearest_neighbours_match_brute_force(spark, awkward_points, distances):
    neighbours_by_hub = defaultdict(list)
    for (a, b), metres in distances.items():
        if metres <= 1000:
            neighbours_by_hub[a].append((math.floor(metres * 1000 + 0.5), b))
            neighbours_by_hub[b].append((math.floor(metres * 1000 + 0.5), a))
    expected = {
        (hub, rank, neighbour)
        for hub, candidates in neighbours_by_hub.items()
        for rank, (_, neighbour) in enumerate(sorted(candidates)[:3], 1)
    }
    neighbours_df = find_nearest_neighbours(
        make_points_df(spark, awkward_points), 3, 1000.0
    )
    assert rows(neighbours_df, "loc_id", "position", "neighbour_id") == sorted(expected)


def test_cluster_by_distance_matches_brute_force(spark, awkward_points, distances):
    expected = find_connected_components(
        awkward_points, [pair for pair, metres in distances.items() if metres <= 100]
    )
    borderline_clusters = [
        {
            expected[hub]
            for hub, (lon, lat) in awkward_points.items()
            if round(lon) == base_lon and lat < 1
        }
        for base_lon in (30, 31)
    ]
    assert [len(cluster_ids) for cluster_ids in borderline_clusters] == [1, 2]
    assert rows(
        cluster_by_distance(make_points_df(spark, awkward_points), 100.0)
    ) == sorted(expected.items())


def test_map_fields_reads_nested_fields_and_returns_null_for_invalid_casts(spark):
    df = spark.sql(
        "SELECT named_struct('n', n) AS inner, big FROM VALUES (' 12 ', 1L), ('12A', 3000000000L) AS t(n, big)"
    )
    mapped_df = map_fields(
        df, [FieldMapping("big", "small", INT), FieldMapping("inner.n", "number", INT)]
    )
    assert (mapped_df.columns, rows(mapped_df)) == (
        ["small", "number"],
        [(1, 12), (None, None)],
    )


def test_drops_only_all_null_fields(spark):
    df = spark.sql("""
        SELECT id, CAST(NULL AS int) AS `a.b`, named_struct('gone', CAST(NULL AS int)) AS hollow,
               IF(id = 0, NULL, named_struct('gone', CAST(NULL AS int), 'text', '')) AS mixed
        FROM range(2)""")
    pruned_df = drop_all_null_fields(df, NonNullCounts.of(df))
    assert (
        pruned_df.schema.simpleString() == "struct<id:bigint,mixed:struct<text:string>>"
    )
    assert rows(pruned_df) == [(0, None), (1, ("",))]
    assert (
        drop_all_null_fields(df.limit(0), NonNullCounts.of(df.limit(0))).schema.names
        == df.schema.names
    )


def test_iterative_operators_keep_only_final_checkpoint(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "_shared_root", lambda _: str(tmp_path))
    chain_df = spark.range(40).select("id", (col("id") + 1).alias("next"))
    components_df = connected_components(chain_df, edges_per_task=10)
    powers_df = spark.range(20).select(lit("k").alias("k"), F.pow(10, "id").alias("v"))
    clipped_df = clip_outliers(powers_df, "k", "v", 4.0)
    assert len(list(tmp_path.iterdir())) == 2
    assert (
        rows(components_df, "component") == [(0,)] * 40
        and clipped_df.first().rounds > 1
    )
