"""Tests that compare sketch-based estimates and samples with exact results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, date_add, lit, when

from tests.builders import rows
from tests.compare import run_sql
from wattledger.crosscheck import inline_dependencies
from wattledger.plans.fleet import estimates
from wattledger.sources.inputs import Inputs


@pytest.fixture(params=["hostile_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def records(sql: str, data_dir: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in run_sql(inline_dependencies(sql), data_dir).to_pylist()
    ]


def test_active_hub_counts_are_exact_at_low_cardinality(spark, data_dir):
    daily_hubs = defaultdict(set)
    for day, hub in records(
        "SELECT dt, loc_id FROM hub_readings WHERE loc_id IS NOT NULL", data_dir
    ):
        daily_hubs[day].add(hub)
    weekly_hubs = {
        day: set().union(
            *(daily_hubs.get(day - timedelta(lag), ()) for lag in range(7))
        )
        for day in daily_hubs
    }
    expected = {
        (day, len(daily_hubs[day]), len(weekly_hubs[day])) for day in daily_hubs
    }
    assert set(rows(estimates.approx_active_hubs(spark, data_dir))) == expected


def test_active_hub_counts_are_within_tolerance_at_high_cardinality_and_ignore_duplicates(
    spark,
):
    day = (col("id") / 100_000).cast("int")
    hub = col("id") % 100_000
    readings = spark.range(300_000).select(
        date_add(lit(date(2020, 1, 1)), day).alias("dt"),
        (hub + day * 50_000).cast("string").alias("loc_id"),
    )
    actual = rows(estimates.estimate_active_hubs(readings))
    expected = [
        pytest.approx([100_000, weekly_count], rel=0.03)
        for weekly_count in (100_000, 150_000, 200_000)
    ]
    assert [counts for _, *counts in actual] == expected
    assert (
        rows(estimates.estimate_active_hubs(readings.union(readings).repartition(5)))
        == actual
    )


def test_energy_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sql = """-- uses: unpivot_sensors, current_mappings
        SELECT device, list(kwh ORDER BY kwh) FROM unpivot_sensors JOIN current_mappings USING (loc_id, sensor_id)
        WHERE device IS NOT NULL AND kwh BETWEEN 0 AND 100 GROUP BY device"""
    values = dict(records(sql, data_dir))
    actual = rows(estimates.approx_energy_quantiles(spark, data_dir))
    assert {row[:3] for row in actual} == {
        (device, p, len(v)) for device, v in values.items() for p in (50, 90, 99)
    }
    for device, percentile, count, kwh in actual:
        min_rank = np.searchsorted(values[device], kwh, "left") + 1
        max_rank = np.searchsorted(values[device], kwh, "right")
        tolerance = 0.001 * count + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
        )


def assert_heavy_hitter_estimates(actual, exact_counts: Counter, one_in: int) -> None:
    total = exact_counts.total()
    estimated_counts = {hub: count for hub, count, _ in actual}
    assert {row[2] for row in actual} == {total} and len(estimated_counts) == len(
        actual
    )
    assert {
        hub for hub, count in exact_counts.items() if count * one_in >= total
    } <= set(estimated_counts)
    for hub, count in estimated_counts.items():
        assert (
            exact_counts[hub] * 2 * one_in
            >= total
            >= abs(count - exact_counts[hub]) * 2 * one_in
        )


def test_all_heavy_hitter_hubs_are_detected(spark, data_dir):
    exact_counts = Counter(
        hub
        for (hub,) in records(
            "SELECT loc_id FROM hub_readings WHERE loc_id IS NOT NULL", data_dir
        )
    )
    assert_heavy_hitter_estimates(
        rows(estimates.approx_heavy_hubs(spark, data_dir)), exact_counts, 1000
    )


def test_heavy_hitter_hubs_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    hub = (
        when(row_id % 3 == 0, -1)
        .when(row_id % 20 == 1, -2)
        .when(row_id % 100 == 2, -3)
        .otherwise(row_id)
    )
    readings = spark.range(0, 120_000, numPartitions=6).select(
        hub.cast("string").alias("loc_id")
    )
    exact_counts = Counter(row.loc_id for row in readings.collect())
    assert_heavy_hitter_estimates(
        rows(estimates.find_heavy_hitter_hubs(readings, one_in=30)), exact_counts, 30
    )


def test_panel_samples_ten_percent_of_hubs_per_state(spark, data_dir):
    sql = """-- uses: ranked_readings, homes
        SELECT loc_id, state, coalesce(sum(counted_kwh), 0)
        FROM ranked_readings JOIN homes USING (loc_id) GROUP BY ALL"""
    population = {hub: (state, kwh) for hub, state, kwh in records(sql, data_dir)}
    sizes = Counter(state for state, _ in population.values())
    panel = estimates.sample_hub_panel(spark, data_dir).collect()
    assert Counter(row.state for row in panel) == {
        state: math.ceil(size / 10) for state, size in sizes.items()
    }
    for row in panel:
        assert (row.state, pytest.approx(row.kwh)) == population[row.loc_id]
        assert (row.population, row.weight) == (
            sizes[row.state],
            sizes[row.state] / math.ceil(sizes[row.state] / 10),
        )


def test_panel_depends_on_seed_but_not_on_row_order_or_duplicates(spark, medium_dir):
    inputs = Inputs(spark, medium_dir)
    shuffled_df = inputs.readings.union(
        inputs.readings.filter("ts % 7 = 0")
    ).repartition(5)
    baseline_sample, shuffled_sample, reseeded_sample = (
        rows(
            estimates.sample_hubs_by_state(readings, inputs.locations, seed=seed),
            "loc_id",
        )
        for readings, seed in (
            (inputs.readings, 1),
            (shuffled_df, 1),
            (inputs.readings, 2),
        )
    )
    assert baseline_sample == shuffled_sample != reseeded_sample
