"""Data quality checks for the dimension tables used in pricing: locations, mappings and tariffs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    month,
    sort_array,
    struct,
    translate,
    when,
    year,
)

from wattledger.functions.clock import day_of, hour_of_day, is_valid_timezone
from wattledger.functions.geo import is_valid_position
from wattledger.operators.keyed import lookup_join
from wattledger.plans.curated import (
    TARIFF_KEY,
    join_homes,
    get_finite_rates,
    get_valid_readings,
    get_homes_with_timezone,
)
from wattledger.schemas import SENSORS
from wattledger.sources.inputs import Inputs

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def count_location_violations(locations: DataFrame) -> DataFrame:
    """Count the location rows that fail validation, per state and rule."""
    home_attrs = struct("state", "tz", "id")
    conflicts = (
        locations.filter(col("hash").isNotNull())
        .groupBy("hash", "landed_at")
        .agg((F.min(home_attrs) != F.max(home_attrs)).alias("conflict"))
        .filter("conflict")
    )

    def is_false_or_null(condition):
        return ~condition.eqNullSafe(True)

    rules = {
        "bad_hash": is_false_or_null(col("hash").rlike(r"\A[0-9a-f]{16}\z")),
        "bad_zone": is_false_or_null(is_valid_timezone("tz")),
        "bad_postcode": is_false_or_null(col("postcode").between(10_000, 99_999)),
        "bad_position": ~is_valid_position(col("lon"), col("lat")),
        "region_mismatch": translate("region", _UPPER, _LOWER)
        != translate("state", _UPPER, _LOWER),
        "conflict": col("conflict"),
    }
    counts = (
        lookup_join(locations, conflicts, ["hash", "landed_at"], "left")
        .groupBy("state")
        .agg(
            count("*").alias("row_count"),
            *(count_if(condition).alias(rule) for rule, condition in rules.items()),
        )
    )
    return counts.unpivot(["state", "row_count"], list(rules), "rule", "failed").select(
        "state", "rule", "row_count", "failed"
    )


def find_mapping_problems(mappings: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the number of affected mapping rows and their sensor ids, per hub and problem."""
    sensor = col("id")
    description = col("description")
    counts = (
        mappings.filter(col("loc_id").isNotNull())
        .groupBy("loc_id", "id", "description", "state")
        .agg(count("*").alias("rows"))
    )
    duplicates = counts.groupBy("loc_id", "id").agg(F.sum("rows").alias("rows"))
    duplicates = duplicates.filter(sensor.isNotNull() & (col("rows") > 1))
    shared = (
        counts.groupBy("loc_id", "description")
        .agg((F.min(sensor) != F.max(sensor)).alias("shared"))
        .filter("shared")
    )
    hub_states = locations.select(col("hash").alias("loc_id"), "state").distinct()
    hubs = hub_states.select("loc_id", lit(True).alias("located")).distinct()
    unmatched = lookup_join(
        lookup_join(counts, hub_states, ["loc_id", "state"], "left_anti"),
        hubs,
        ["loc_id"],
        "left",
    )

    findings = [
        (
            counts.filter(sensor.isNull() | ~sensor.isin(*SENSORS)),
            lit("unknown_sensor"),
        ),
        (
            counts.filter(description.isNull() | (description == "")),
            lit("no_description"),
        ),
        (duplicates, lit("mapped_twice")),
        (
            lookup_join(
                counts.filter(sensor.isNotNull()), shared, ["loc_id", "description"]
            ),
            lit("shared_description"),
        ),
        (unmatched, when(col("located"), "wrong_state").otherwise("unknown_hub")),
    ]
    problems = (
        df.select("loc_id", problem.alias("problem"), "id", "rows")
        for df, problem in findings
    )
    return (
        reduce(DataFrame.union, problems)
        .groupBy("loc_id", "problem")
        .agg(
            F.sum("rows").alias("row_count"),
            sort_array(collect_set("id")).alias("sensor_ids"),
        )
    )


def check_tariff_coverage(
    readings: DataFrame, locations: DataFrame, rates: DataFrame
) -> DataFrame:
    """Check whether each state, local month and hour with readings has exactly one tariff."""
    day = day_of(col("local"))
    reading_counts = (
        join_homes(get_valid_readings(readings), get_homes_with_timezone(locations))
        .groupBy(
            "state",
            year(day).alias("year"),
            month(day).alias("month"),
            hour_of_day(col("local")).alias("hour"),
        )
        .agg(count("*").alias("readings"))
    )
    tariff_counts = get_finite_rates(rates).groupBy(*TARIFF_KEY)
    tariff_counts = tariff_counts.agg(
        count("*").alias("tariff_rows"), count_distinct("rate").alias("distinct_rates")
    )
    status = (
        when(col("tariff_rows") == 0, "missing")
        .when(col("tariff_rows") == 1, "ok")
        .when(col("distinct_rates") == 1, "repeated")
        .otherwise("conflict")
    )
    coverage = reading_counts.join(tariff_counts, list(TARIFF_KEY), "left").fillna(
        0, ["tariff_rows", "distinct_rates"]
    )
    return coverage.withColumn("status", status)


def validate_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the location rows that violate each rule, per state."""
    return count_location_violations(Inputs(spark, data_dir).locations)


def audit_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the mappings that make a pricing run skip, duplicate or drop a hub's readings."""
    inputs = Inputs(spark, data_dir)
    return find_mapping_problems(inputs.mappings, inputs.locations)


def audit_tariff_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, duplicate and conflicting tariffs, and count the readings affected by each."""
    inputs = Inputs(spark, data_dir)
    return check_tariff_coverage(inputs.readings, inputs.locations, inputs.rates)
