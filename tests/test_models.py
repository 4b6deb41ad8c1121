"""Tests that check each model's output rows exactly and evaluate its predictions on held-out data."""

from __future__ import annotations

import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    least,
    lit,
    rand,
    struct,
    when,
)

from tests.builders import frame, make_mapping, make_reading, rows
from tests.compare import assert_same_rows, run_sql
from wattledger.crosscheck import statement
from wattledger.plans.curated import compute_hourly_energy
from wattledger.plans.models import faults, forecast, imputation, recognition, segments
from wattledger.schemas import SENSORS
from wattledger.sources.inputs import Inputs


@pytest.fixture(params=["hostile_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def rmse(table, prediction_col: str) -> float:
    return float(np.sqrt(((table[prediction_col] - table["actual_kwh"]) ** 2).mean()))


def test_load_shapes_converge_to_five_clusters(spark, medium_dir):
    result = (
        segments.cluster_load_shapes(spark, medium_dir).toPandas().sort_values("loc_id")
    )
    expected = (
        run_sql(statement("load_shapes"), medium_dir).to_pandas().sort_values("loc_id")
    )
    shares = np.stack(result["shares"])
    cluster_ids = result["cluster"].to_numpy()
    assert list(result["loc_id"]) == list(expected["loc_id"]) and np.allclose(
        shares, np.stack(expected["shares"])
    )
    assert set(cluster_ids) == set(range(5))
    centroids = np.stack([shares[cluster_ids == i].mean(axis=0) for i in range(5)])
    squared_distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == cluster_ids).all()
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.75 * ((shares - shares.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("shapes", [1, 3, 5])
def test_each_distinct_shape_gets_own_cluster_up_to_k(spark, shapes):
    shape_id = least("id", lit(shapes - 1))
    hubs = spark.range(200).select(
        "id", array(shape_id * 0.01, 1 - shape_id * 0.01).alias("shares")
    )
    assert rows(segments.segment(hubs).select("cluster").distinct()) == [
        (i,) for i in range(shapes)
    ]


def test_clustering_raises_on_non_convergence(spark):
    hubs = spark.range(300).select("id", array(rand(1), rand(2)).alias("shares"))
    with pytest.raises(RuntimeError, match="none of 2 starts"):
        segments.segment(hubs, max_starts=2, max_iterations=2)


def test_forecast_beats_hub_mean_baseline(spark, medium_dir):
    result = forecast.forecast_hub_load(spark, medium_dir).toArrow()
    assert_same_rows(
        result.drop_columns("forecast_kwh"),
        run_sql(statement("held_out_hours"), medium_dir),
    )
    result = result.to_pandas()
    assert (result["forecast_kwh"] >= 0).all()
    assert rmse(result, "forecast_kwh") < 0.95 * rmse(result, "baseline_kwh")


def test_forecast_has_no_holdout_leakage(spark, small_dir):
    hourly_df = compute_hourly_energy(Inputs(spark, small_dir).readings)
    expected_df = forecast.forecast_last_day(hourly_df)
    holdout_df = expected_df.select("loc_id", "hour_start", lit(50.0).alias("extra"))
    perturbed_df = hourly_df.join(
        holdout_df, ["loc_id", "hour_start"], "left"
    ).withColumn("kwh", coalesce("extra", "kwh"))
    assert not expected_df.isEmpty()
    assert_same_rows(
        forecast.forecast_last_day(perturbed_df).drop("actual_kwh"),
        expected_df.drop("actual_kwh"),
    )


def test_imputation_beats_sensor_mean_baseline(spark, data_dir, medium_dir):
    result = imputation.impute_sensor_values(spark, data_dir).toArrow()
    assert_same_rows(
        result.drop_columns("estimated_kwh"),
        run_sql(statement("values_to_impute"), data_dir),
    )
    result = result.to_pandas()
    assert result["estimated_kwh"].between(0, 100).all()
    if data_dir == medium_dir:
        assert rmse(result, "estimated_kwh") < 0.85 * rmse(result, "baseline_kwh")


def test_imputation_has_no_holdout_leakage(spark, small_dir):
    readings = Inputs(spark, small_dir).readings
    is_holdout = floor(col("ts") / 60) % imputation.HOLDOUT_EVERY_MINUTES == 0
    halved = struct(
        *(when(col("data")[s] <= 100, col("data")[s] / 2).alias(s) for s in SENSORS)
    )
    perturbed_df = readings.withColumn(
        "data", when(is_holdout, halved).otherwise(col("data"))
    )
    assert_same_rows(
        imputation.impute(perturbed_df).drop("actual_kwh"),
        imputation.impute(readings).drop("actual_kwh"),
    )


def test_classifier_recognises_appliances_of_held_out_hubs(spark, data_dir, medium_dir):
    result = recognition.classify_devices(spark, data_dir).toArrow()
    assert_same_rows(
        result.drop_columns("predicted"),
        run_sql(statement("sensors_to_classify"), data_dir),
    )
    labelled = result.to_pandas().dropna(subset="label")
    assert result["predicted"].null_count == 0
    if data_dir == medium_dir:
        assert (labelled["predicted"] == labelled["label"]).mean() >= 0.85


@pytest.mark.parametrize(("labels", "predicted"), [([], None), ([" KETTLE"], "kettle")])
def test_classifier_handles_zero_or_one_class(spark, labels, predicted):
    timestamps = [1_576_944_000 + 900 * step for step in range(24)]
    readings = [
        make_reading(ts, 0.1, loc_id=hub)
        for hub in ("test0", "train")
        for ts in timestamps
    ]
    mappings = frame(
        spark,
        "sensor_mappings",
        [make_mapping(description=label, loc_id="train") for label in labels],
    )
    result = recognition.classify_appliances(
        frame(spark, "hub_readings", readings), mappings
    )
    assert rows(result.where("loc_id = 'test0'")) == [
        ("test0", "s_01", None, predicted)
    ]


def test_classifier_learns_many_classes_including_rare_ones(spark):
    # 150 synthetic classes, each with a distinct power and time-of-day profile. Later classes have fewer examples.
    def make_hub_data(hub: str, power: int) -> tuple[list[dict], list[dict]]:
        def compute_kwh(hour: int, slot: int) -> float:
            return 0.01 * 1.5**power * ((hour - 2 * slot) % 24 < 3)

        hub_readings = [
            make_reading(
                1_575_158_400 + 3600 * hour,
                *(compute_kwh(hour, slot) for slot in range(10)),
                loc_id=hub,
            )
            for hour in range(24)
        ]
        return hub_readings, [
            make_mapping(sensor, f"kind {power} {sensor}", loc_id=hub)
            for sensor in SENSORS
        ]

    hubs = [
        make_hub_data(f"{power}-{suffix}", power)
        for power in range(15)
        for suffix in "0456789abc"[: 10 if power < 11 else 5]
    ]
    readings, mappings = ([row for hub in hubs for row in hub[i]] for i in (0, 1))
    result = recognition.classify_appliances(
        frame(spark, "hub_readings", readings),
        frame(spark, "sensor_mappings", mappings),
    ).collect()
    correct_labels = {row.label for row in result if row.predicted == row.label}
    assert (
        len(result) == 150
        and len(correct_labels) >= 140
        and "kind 14 s_10" in correct_labels
    )


def test_disaggregation_preserves_totals_and_beats_even_split_baseline(
    spark, data_dir, medium_dir
):
    result = recognition.disaggregate_load(spark, data_dir).toArrow()
    assert_same_rows(
        result.drop_columns("estimated_kwh"),
        run_sql(statement("held_out_sensor_days"), data_dir),
    )
    result = result.to_pandas()
    daily_totals = result.groupby(["loc_id", "utc_day"])[
        ["actual_kwh", "estimated_kwh"]
    ].sum()
    assert (result["estimated_kwh"] >= 0).all() and np.allclose(
        daily_totals["actual_kwh"], daily_totals["estimated_kwh"]
    )
    mae = (
        result[["estimated_kwh", "baseline_kwh"]]
        .sub(result["actual_kwh"], axis=0)
        .abs()
        .mean()
    )
    if data_dir == medium_dir:
        assert mae["estimated_kwh"] <= 0.5 * mae["baseline_kwh"]


def test_injected_faults_are_detected_without_false_positives(spark):
    # Synthetic homes, each with a fridge, a kettle that idles at a constant 3 W, and a lamp that is always on.
    rng, start_ts = random.Random(6), 1_575_158_400
    readings, mappings = [], []
    for hub in map(str, range(8)):
        appliances = (("Fridge", 200), ("Kettle", 1500), ("Lamp", 60))
        for sensor, (name, watts) in zip(SENSORS, appliances, strict=False):
            mappings.append(make_mapping(sensor, name, loc_id=hub, watts=watts))
        for hour in range(10 * 24):
            fridge_kwh = rng.uniform(0.08, 0.12)
            kettle_kwh = rng.uniform(0.2, 0.3) if hour % 24 in (7, 18) else 0.003
            match hub, hour // 24:
                case "0", 3:
                    fridge_kwh = 0.074
                case "1", 5:
                    kettle_kwh *= 1.8
                case "2", 7:
                    fridge_kwh = 0.0
            readings.append(
                make_reading(
                    start_ts + hour * 3600, fridge_kwh, kettle_kwh, 0.06, loc_id=hub
                )
            )
    result = faults.find_faults(
        frame(spark, "hub_readings", readings),
        frame(spark, "sensor_mappings", mappings),
    )
    assert rows(result, "loc_id", "device", "utc_day", "fault") == [
        ("0", "Fridge", date(2019, 12, 4), "stuck"),
        ("1", "Kettle", date(2019, 12, 6), "overdraw"),
        ("2", "Fridge", date(2019, 12, 8), "stopped"),
    ]


def test_sensor_with_insufficient_history_is_marked_not_judged(spark):
    readings = frame(
        spark,
        "hub_readings",
        [
            make_reading(1_575_158_400 + hour * 3600, 0.1 + hour / 1e3)
            for hour in range(48)
        ],
    )
    mappings = frame(spark, "sensor_mappings", [make_mapping()])
    assert rows(faults.find_faults(readings, mappings), "utc_day", "fault") == [
        (date(2019, 12, 2), "not_judged")
    ]
    assert faults.find_faults(readings, mappings, min_days=2).isEmpty()


def test_fault_rate_is_low_for_typical_fleet(spark, medium_dir):
    sensor_days = run_sql(
        "SELECT 10 * count(DISTINCT (loc_id, dt)) FROM hub_readings", medium_dir
    )[0][0].as_py()
    assert (
        0
        < faults.detect_appliance_faults(spark, medium_dir)
        .where("fault != 'not_judged'")
        .count()
        < 0.03 * sensor_days
    )
