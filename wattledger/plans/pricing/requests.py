"""Process pricing requests in batches, pricing all pending requests in one pass over the readings."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    when,
    year,
)

from wattledger.functions.clock import DAY, day_of, day_start, period_index
from wattledger.functions.money import CENTS_TYPE, coalesce_zero, sum_cents
from wattledger.functions.parsing import strict_cast
from wattledger.operators.keyed import lookup_join
from wattledger.operators.pruning import clamped, covering_ranges, in_ranges
from wattledger.plans.pricing.publishing import publish
from wattledger.plans.pricing.reports import daily_device_costs, local_day
from wattledger.plans.pricing.staging import (
    build_cost_rows,
    build_costs_by_hub,
    fan_out_context,
    match_readings,
)
from wattledger.schemas import (
    DATE,
    FINAL_COSTS,
    INT,
    LONG,
    STAGED_COSTS,
    TEXT,
    TableSpec,
    columns,
)
from wattledger.session import materialize, session_settings
from wattledger.sinks.tables import Lake, write_parquet
from wattledger.sources.inputs import Inputs, MeterData
from wattledger.storage import SharedPath

CLAIMS = TableSpec(
    "request_claims",
    columns(
        request_id=LONG,
        loc_id=TEXT,
        date_from=DATE,
        date_to=DATE,
        status=TEXT,
        batch=INT,
    ),
    ("batch",),
    comment="Which batch serves which request",
)
OUTCOMES = TableSpec(
    "request_outcomes",
    columns(
        request_id=LONG, status=TEXT, rows_added=LONG, cost_cents=CENTS_TYPE, batch=INT
    ),
    ("batch",),
    comment="What each request added to staging",
)

# When there are too many requests to broadcast, a fixed-size Bloom filter avoids shuffling other hubs' readings.
BLOOM_FILTER_CONF = {
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1g",
    "spark.sql.optimizer.runtimeFilter.number.threshold": 1,
}

_BLOCK_DAYS = 16


def with_typed_dates(requests: DataFrame) -> DataFrame:
    """Cast `date_from` and `date_to` to dates. Anything other than a valid `yyyy-MM-dd` date becomes null."""
    return requests.withColumns(
        {name: strict_cast(col(name), DATE) for name in ("date_from", "date_to")}
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add `status`: 'done' if the request has a hub and two valid dates, otherwise 'rejected'."""
    is_valid = (
        (col("loc_id") != "")
        & col("date_from").isNotNull()
        & col("date_to").isNotNull()
    )
    return with_typed_dates(requests).withColumn(
        "status", when(is_valid, "done").otherwise("rejected")
    )


def _date_block(date_col: str) -> Column:
    """Return a date's block index. Dates outside the valid year range are clamped to one block at each end."""
    return period_index(clamped(day_start(col(date_col))), _BLOCK_DAYS * DAY)


def match_requests(validated_requests: DataFrame, data: MeterData) -> DataFrame:
    """Apply `match_readings` to each valid request's hub and date range, tagging rows with `request_id`.

    Readings are scanned once and pruned to the requested days. Each request is exploded to one row per
    block of days, which turns the range join into an equi-join and limits fan-out even for extreme ranges.
    """
    blocks = explode(sequence(_date_block("date_from"), _date_block("date_to"))).alias(
        "_block"
    )
    valid_requests = validated_requests.filter("status = 'done'").select(
        "request_id", "loc_id", "date_from", "date_to", blocks
    )
    # Spark only derives a Bloom filter from a join side that is filtered after its scan.
    request_blocks = materialize(valid_requests).filter("date_from <= date_to")
    date_ranges = covering_ranges(
        request_blocks, day_start(col("date_from")), day_start(col("date_to")) + DAY - 1
    )
    readings = data.readings.filter(
        in_ranges(col("dt"), date_ranges, day_of)
    ).withColumn("_block", _date_block("dt"))
    requested_readings = (
        lookup_join(readings, request_blocks, ["loc_id", "_block"])
        .filter("dt BETWEEN date_from AND date_to")
        .withColumns({"first_year": year("date_from"), "last_year": year("date_to")})
        .drop("_block", "date_from", "date_to")
    )
    return match_readings(replace(data, readings=requested_readings))


def _get_or_create_snapshot(
    matched_readings: DataFrame, snapshot_dir: SharedPath
) -> DataFrame:
    """Read the snapshot in `snapshot_dir`, writing it first if absent. Later input changes do not affect it."""
    snapshot_dir.publish(
        lambda attempt_dir: write_parquet(matched_readings, attempt_dir)
    )
    return snapshot_dir.spark.read.schema(matched_readings.schema).parquet(
        str(snapshot_dir)
    )


def _build_outcomes(claimed_requests: DataFrame, staged_costs: DataFrame) -> DataFrame:
    request_totals = staged_costs.groupBy("request_id").agg(
        count("*").alias("rows"), sum_cents(col("cost")).alias("cents")
    )
    return claimed_requests.join(request_totals, "request_id", "left").withColumns(
        {
            "rows_added": coalesce("rows", lit(0)),
            "cost_cents": coalesce_zero(col("cents")),
        }
    )


def process_pending_requests(
    requests: DataFrame, data: MeterData, lake: Lake
) -> DataFrame:
    """Process every request that has no outcome yet, and return all outcomes.

    Each batch claims its requests, snapshots the matching readings, appends their costs to the lake's
    staging table, and records the outcomes. Every step is idempotent per batch number, so a restart
    completes the interrupted batch, and requests that arrived in the meantime go into the next one.
    """
    claims, staging, outcomes = (
        lake.table(spec) for spec in (CLAIMS, STAGED_COSTS, OUTCOMES)
    )
    requests = requests.filter(col("request_id").isNotNull())
    while not (
        pending_requests := requests.join(outcomes.read(), "request_id", "left_anti")
    ).isEmpty():
        batch_id = len(outcomes.folder.entries())
        idempotency_key = f"batch-{batch_id}"
        batch_col = lit(batch_id)
        in_batch = col("batch") == batch_id
        claims.append(
            validate_requests(pending_requests).withColumn("batch", batch_col),
            idempotency_key,
            rebalance=False,
        )
        claimed_requests = claims.read().filter(in_batch)
        with session_settings(lake.spark, BLOOM_FILTER_CONF):
            matched_readings = _get_or_create_snapshot(
                match_requests(claimed_requests, data),
                claims.folder / "_matched" / idempotency_key,
            )
        with fan_out_context(lake.spark):
            staging.append(
                build_costs_by_hub(matched_readings), idempotency_key, rebalance=False
            )
        outcomes.append(
            _build_outcomes(
                claimed_requests, build_cost_rows(matched_readings, "request_id")
            ),
            idempotency_key,
        )
    return outcomes.read().drop("batch")


def serve_pricing_requests(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Process the pricing requests in `data_dir`, and return the outcome of each."""
    requests = Inputs(spark, data_dir).table("pricing_requests")
    return process_pending_requests(
        requests, MeterData.load(spark, data_dir), lake or Lake.scratch(spark)
    )


def requests_to_reports(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Process the pricing requests, publish the final table, and report each hub's daily cost per device.

    Row counts and cents come from the final table and dollars from staging, so the two can be
    reconciled. Every stage is persisted in the lake, so an interrupted run can resume. Final tables are
    immutable, so after the first batch the table name is suffixed with the batch count.
    """
    lake = lake or Lake.scratch(spark)
    serve_pricing_requests(spark, data_dir, lake)
    batch_count = len(lake.table(OUTCOMES).folder.entries())
    spec = (
        FINAL_COSTS
        if batch_count <= 1
        else replace(FINAL_COSTS, name=f"{FINAL_COSTS.name}_{batch_count}")
    )
    staging = lake.table(STAGED_COSTS)
    final = lake.table(spec)
    staging.register()
    publish(staging, final)
    lake.remember(spec, final.folder)
    published = final.read().groupBy("loc_id", local_day(), "device")
    published = published.agg(
        count("*").alias("row_count"), sum_cents(col("cost")).alias("cost_cents")
    )
    report = daily_device_costs(staging.read()).drop("text_position")
    return published.join(report, ["loc_id", "local_day", "device"], "left")
