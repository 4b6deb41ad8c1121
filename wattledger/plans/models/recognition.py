"""Classify appliances from sensor readings, and disaggregate a home's total load."""

from __future__ import annotations

import math

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    cos,
    count,
    count_distinct,
    exp,
    greatest,
    lit,
    log,
    sin,
    stddev_pop,
    try_divide,
    var_pop,
)

from wattledger.functions.clock import (
    DAY,
    HOUR,
    day_of,
    hour_of_day,
    is_weekend,
    period_index,
)
from wattledger.functions.sensors import slot_to_sensor_id
from wattledger.operators.keyed import lookup_join
from wattledger.operators.timeseries import explode_sensors
from wattledger.plans.curated import (
    get_current_mappings,
    compute_daily_sensor_energy,
    get_valid_readings,
)
from wattledger.plans.models.common import (
    normalize_appliance_type,
    is_test_hub,
    rated_watts,
)
from wattledger.session import materialize
from wattledger.sources.inputs import Inputs

MIN_VALUES = 24
MIN_DAYS_PER_APPLIANCE_TYPE = 20

_SMALLEST_KWH = 1e-5


def extract_sensor_features(readings: DataFrame) -> DataFrame:
    """Compute power-level and seasonality features for each sensor with enough values.

    Values are scaled by the hub's readings per hour, so features are independent of the reporting interval.
    """
    valid_readings = get_valid_readings(readings)
    ts = col("ts")
    kwh = col("kwh")
    reporting_rates = valid_readings.groupBy("loc_id").agg(
        (count("*") / count_distinct(period_index(ts, HOUR))).alias("per_hour")
    )

    angle = ts % DAY * (2 * math.pi / DAY)
    time_features = {"weekend": is_weekend(day_of(ts)).cast("double")}
    time_features |= {
        f"{trig_fn.__name__}_{harmonic}": trig_fn(harmonic * angle)
        for trig_fn in (cos, sin)
        for harmonic in (1, 2)
    }
    values = (
        explode_sensors(valid_readings.withColumns(time_features))
        .filter(kwh.isNotNull())
        .withColumn("log", log(kwh + _SMALLEST_KWH))
    )
    level_features = {
        "low": F.min(kwh),
        "high": F.max(kwh),
        "mean": avg(kwh),
        "typical": exp(avg("log")),
        "when_on": try_divide(F.sum(kwh * kwh), F.sum(kwh)),
    }
    shape_features = {
        "spread": stddev_pop("log"),
        "duty": try_divide(level_features["mean"], level_features["when_on"]),
    }
    shape_features |= {
        name: try_divide(F.sum(kwh * col(name)), F.sum(kwh)) for name in time_features
    }
    sensor_stats = values.groupBy("loc_id", "slot").agg(
        count("*").alias("values"),
        *(expr.alias(name) for name, expr in (level_features | shape_features).items()),
    )
    return (
        sensor_stats.filter(col("values") >= MIN_VALUES)
        .join(reporting_rates, "loc_id")
        .select(
            "loc_id",
            slot_to_sensor_id(col("slot")).alias("sensor_id"),
            "per_hour",
            *((col(name) * col("per_hour")).alias(name) for name in level_features),
            *shape_features,
        )
        .fillna(0.0)
    )


def classify_appliances(
    readings: DataFrame, mappings: DataFrame, seed: int = 0
) -> DataFrame:
    """Predict the appliance type for every sensor that is unlabelled or belongs to a test hub.

    Training includes every class, however rare. Tree depth and bin count grow with the number of classes.
    """
    join_keys = ["loc_id", "sensor_id"]
    sensor_features = extract_sensor_features(readings)
    labels = get_current_mappings(mappings).select(
        *join_keys, normalize_appliance_type(col("device")).alias("label")
    )
    sensors = materialize(sensor_features.join(labels, join_keys, "left"))
    is_training = col("label").isNotNull() & ~is_test_hub()

    distinct_labels = [
        row.label
        for row in sensors.filter(is_training)
        .select("label")
        .distinct()
        .limit(2)
        .collect()
    ]
    if len(distinct_labels) < 2:
        constant_prediction = lit(distinct_labels[0] if distinct_labels else None).cast(
            "string"
        )
        return sensors.filter(~is_training).select(
            *join_keys, "label", constant_prediction.alias("predicted")
        )

    feature_cols = [name for name in sensor_features.columns if name not in join_keys]
    sensors = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        sensors
    )
    label_indexer = StringIndexer(inputCol="label", outputCol="kind").fit(
        sensors.filter(is_training)
    )
    label_bits = math.ceil(math.log2(len(label_indexer.labels)))
    model = RandomForestClassifier(
        labelCol="kind",
        numTrees=12,
        impurity="entropy",
        maxDepth=min(label_bits + 4, 30),
        maxBins=10 * label_bits,
        seed=seed,
    ).fit(label_indexer.transform(sensors.filter(is_training)))
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=label_indexer.labels
    )
    return label_decoder.transform(
        model.transform(sensors.filter(~is_training))
    ).select(*join_keys, "label", "predicted")


def _aggregate_sensor_days(readings: DataFrame, mappings: DataFrame) -> DataFrame:
    """Compute energy per sensor and UTC day, with appliance type, rated power and the hub's count of reporting `hours`."""
    reporting_hours = bit_count(
        bit_or(call_function("shiftleft", lit(1), hour_of_day(col("ts"))))
    ).alias("hours")
    appliances = get_current_mappings(mappings).select(
        "loc_id",
        "sensor_id",
        normalize_appliance_type(col("device")).alias("kind"),
        rated_watts().alias("watts"),
    )
    return lookup_join(
        compute_daily_sensor_energy(readings, reporting_hours),
        appliances,
        ["loc_id", "sensor_id"],
        "left",
    )


def disaggregate(
    readings: DataFrame,
    mappings: DataFrame,
    min_days_per_type: int = MIN_DAYS_PER_APPLIANCE_TYPE,
) -> DataFrame:
    """Allocate each test hub's daily total to its sensors, alongside actuals and an even-split baseline.

    The mean and variance of each appliance type's energy are estimated from the training hubs. A sensor
    starts from its type's mean, scaled by rated power, and gets a share of the daily residual proportional
    to its variance, so a spike is attributed to the car charger rather than the freezer. Types with fewer
    than `min_days_per_type` training days fall back to the global mean and variance.
    """
    sensor_days = materialize(_aggregate_sensor_days(readings, mappings))
    hourly_kwh = col("kwh") / col("hours")
    moments = [avg(hourly_kwh).alias("mean"), var_pop(hourly_kwh).alias("variance")]
    training_days = sensor_days.filter(~is_test_hub())
    type_stats = training_days.groupBy("kind").agg(
        *moments, avg("watts").alias("usual_watts"), count("*").alias("days")
    )
    global_mean, global_variance = (
        value or 1.0 for value in training_days.agg(*moments).first()
    )

    scale = col("hours") * coalesce(col("watts") / col("usual_watts"), lit(1.0))
    test_days = lookup_join(
        sensor_days.filter(is_test_hub()),
        type_stats.filter(col("days") >= min_days_per_type),
        ["kind"],
        "left",
    )
    mean = coalesce("mean", lit(global_mean))
    variance = coalesce("variance", lit(global_variance))
    test_days = test_days.withColumns(
        {"mean": mean * scale, "variance": variance * scale * scale}
    )

    def sum_per_hub_day(value: Column | str) -> Column:
        return F.sum(value).over(Window.partitionBy("loc_id", "utc_day"))

    total = col("total")
    residual_share = (total - sum_per_hub_day("mean")) * coalesce(
        try_divide("variance", sum_per_hub_day("variance")), lit(0.0)
    )
    return (
        test_days.withColumns(
            {
                "total": sum_per_hub_day("kwh"),
                "baseline_kwh": sum_per_hub_day("kwh") / sum_per_hub_day(lit(1)),
            }
        )
        .withColumn("weight", greatest(col("mean") + residual_share, 0.1 * col("mean")))
        .select(
            "loc_id",
            "utc_day",
            "sensor_id",
            col("kwh").alias("actual_kwh"),
            "baseline_kwh",
            coalesce(
                total * try_divide("weight", sum_per_hub_day("weight")),
                col("baseline_kwh"),
            ).alias("estimated_kwh"),
        )
    )


def classify_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a sensor's appliance type from its readings, to fill in or validate mappings."""
    inputs = Inputs(spark, data_dir)
    return classify_appliances(inputs.readings, inputs.mappings)


def disaggregate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split a home's total energy among its appliances, as if it had only a whole-house meter."""
    inputs = Inputs(spark, data_dir)
    return disaggregate(inputs.readings, inputs.mappings)
