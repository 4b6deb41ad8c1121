"""Load hub deliveries into a lake, price them and report on the result."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattledger import schemas
from wattledger.jobs import JOBS
from wattledger.plans.adhoc import LAKE_TABLES, query_lake
from wattledger.plans.ingest.crawling import crawl_parquet
from wattledger.plans.ingest.evolution import widen_raw_table
from wattledger.plans.ingest.refresh import load_new_files
from wattledger.plans.ingest.registration import RAW_TABLES, declare_raw_tables
from wattledger.plans.pricing import publishing, reports, staging
from wattledger.plans.quality.reconciliation import reconcile_lake
from wattledger.plans.upkeep import corrections
from wattledger.plans.upkeep.deliveries import BillingTables
from wattledger.plans.upkeep.retention import IncompleteErasureError
from wattledger.session import case_sensitive, get_session, run_concurrently
from wattledger.sinks.compaction import DEFAULT_FILE_BYTES, MIB, compact
from wattledger.sinks.tables import Lake
from wattledger.sources.inputs import Inputs, MeterData
from wattledger.storage import SharedPath


def _resolve_raw_folders(lake: Lake, root: str) -> dict[str, SharedPath]:
    folders = {
        spec.name: SharedPath(lake.spark, root) / spec.name for spec in RAW_TABLES
    }
    if missing := [str(folder) for folder in folders.values() if not folder.exists()]:
        raise SystemExit(f"no such raw folder: {', '.join(missing)}")
    return folders


def _stored(
    lake: Lake, spec: schemas.TableSpec, upstream_command: str, hub: str | None = None
) -> DataFrame:
    table = lake.table(spec)
    if not table.folder.exists():
        raise SystemExit(
            f"{lake.root} has no table {spec.name}; run `{upstream_command}` first"
        )
    return table.read(hub)


def _prepare_raw_folders(lake: Lake, args: argparse.Namespace) -> dict[str, SharedPath]:
    """Return the raw folders, first evolving their table schemas if `--new-columns` is set."""
    folders = _resolve_raw_folders(lake, args.raw)
    if args.new_columns:
        declare_raw_tables(lake, folders)
        run_concurrently(
            lake.spark, [partial(widen_raw_table, lake, spec) for spec in RAW_TABLES]
        )
    return folders


def _convert(lake: Lake, args: argparse.Namespace) -> None:
    publishing.convert_all(lake, _prepare_raw_folders(lake, args))


def _refresh(lake: Lake, args: argparse.Namespace) -> DataFrame:
    return load_new_files(lake, _resolve_raw_folders(lake, args.raw), args.new_columns)


def _price(lake: Lake, args: argparse.Namespace) -> None:
    _stored(lake, schemas.USAGE_TABLE, "convert")
    staging.stage_costs(
        publishing.converted_data(lake), lake, args.date_from, args.date_to, args.hub
    )


def _publish(lake: Lake, args: argparse.Namespace) -> None:
    _stored(lake, schemas.STAGED_COSTS, "price")
    final_table = lake.table(replace(schemas.FINAL_COSTS, name=args.name))
    if not publishing.publish(lake.table(schemas.STAGED_COSTS), final_table):
        print(f"table {args.name} exists and was left as it is")
    else:
        lake.remember(final_table.spec, final_table.folder)


def _build(lake: Lake, args: argparse.Namespace) -> None:
    publishing.build_cost_table(
        lake, _prepare_raw_folders(lake, args), args.date_from, args.date_to, args.hub
    )


def _compact(lake: Lake, args: argparse.Namespace) -> None:
    spec = lake.current(LAKE_TABLES[args.table])
    _stored(lake, spec, "refresh")
    target_table = lake.table(replace(spec, name=args.name))
    if not compact(lake.table(spec), target_table, args.file_mib * MIB):
        print(f"table {args.name} exists and was left as it is")
    else:
        lake.remember(target_table.spec, target_table.folder)


def _backfill(lake: Lake, args: argparse.Namespace) -> None:
    data = MeterData.load(lake.spark, args.data)
    corrections.backfill(BillingTables(lake).costs, data, args.first_day, args.last_day)


def _reprice(lake: Lake, args: argparse.Namespace) -> DataFrame:
    return corrections.reprice(
        BillingTables(lake).costs, Inputs(lake.spark, args.data).rates
    )


def _preview(lake: Lake, args: argparse.Namespace) -> DataFrame:
    return _stored(lake, schemas.FINAL_COSTS, "publish").limit(args.rows)


def _device_cost(lake: Lake, args: argparse.Namespace) -> DataFrame:
    costs_df = _stored(lake, schemas.STAGED_COSTS, "price", args.hub)
    return reports.device_costs(costs_df, args.day, args.hub, args.by_amount)


def _device_usage(lake: Lake, args: argparse.Namespace) -> DataFrame:
    costs_df = _stored(lake, schemas.STAGED_COSTS, "price", args.hub)
    return reports.device_usage(costs_df, args.device, args.start, args.end, args.hub)


def _postcodes(lake: Lake, args: argparse.Namespace) -> DataFrame:
    return reports.hubs_by_postcode(
        _stored(lake, schemas.LOCATIONS_TABLE, "convert"), args.states
    )


def _sql(lake: Lake, args: argparse.Namespace) -> DataFrame:
    bind_params = dict(pair.split("=", 1) for pair in args.bind)
    return query_lake(lake.spark, lake.root, args.statement, bind_params, lake.database)


def _reconcile(lake: Lake, args: argparse.Namespace) -> DataFrame:
    mismatches_df = reconcile_lake(lake.spark, lake.root).filter(
        "missing_rows + extra_rows > 0"
    )
    return mismatches_df.orderBy("table_name", "slice")


def _deliver(lake: Lake, args: argparse.Namespace) -> DataFrame:
    tables = BillingTables(lake)
    raw_folders = _resolve_raw_folders(lake, args.raw)
    if args.data:
        tables.start_from(MeterData.load(lake.spark, args.data))
    return (
        tables.deliver(raw_folders)
        .groupBy("run", "action")
        .count()
        .orderBy("run", "action")
    )


def _crawl(lake: Lake, args: argparse.Namespace) -> None:
    for table, field_paths in crawl_parquet(
        lake, SharedPath(lake.spark, args.folder)
    ).items():
        print(f"{table} gained {', '.join(map('.'.join, field_paths))}")


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = JOBS[args.name]
    if args.lake is None:
        return job(spark, args.data)
    if "lake" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{args.name} keeps no tables in a lake; use --output for its result"
        )
    return job(spark, args.data, lake=Lake.open(spark, args.database, args.lake))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wattledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        handler,
        summary: str,
        *,
        lake: bool = True,
        returns_rows: bool = False,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler, new_columns=False)
        subparser.add_argument(
            "--lake", required=lake, help="folder that holds the tables"
        )
        subparser.add_argument(
            "--database",
            default="metering",
            help="catalog database of the lake (default: %(default)s)",
        )
        if returns_rows:
            subparser.add_argument(
                "--rows",
                type=int,
                default=10 if name == "preview" else 50,
                help="rows to print",
            )
            subparser.add_argument(
                "--output",
                help="write all rows to this new Parquet folder instead of printing some",
            )
        return subparser

    convert_parser = add_command(
        "convert", _convert, "convert raw JSON, CSV and XML files to Parquet tables"
    )
    refresh_parser = add_command(
        "refresh",
        _refresh,
        "load the raw files and fields that no run has seen",
        returns_rows=True,
    )
    price_parser = add_command(
        "price", _price, "price a range of days and append it to the staging table"
    )
    publish_parser = add_command(
        "publish", _publish, "rewrite the staging table as the compact final table"
    )
    build_cmd_parser = add_command(
        "build",
        _build,
        "convert, price and publish, resuming where an earlier run stopped",
    )
    compact_parser = add_command(
        "compact", _compact, "copy a partitioned table into files near a target size"
    )
    backfill_parser = add_command(
        "backfill",
        _backfill,
        "price some local days for billing, replacing what is stored for them",
    )
    reprice_parser = add_command(
        "reprice",
        _reprice,
        "apply corrected tariffs to the stored billing rows",
        returns_rows=True,
    )
    add_command(
        "preview", _preview, "show some rows of the final table", returns_rows=True
    )
    cost_parser = add_command(
        "device-cost",
        _device_cost,
        "dollars per device on one local day",
        returns_rows=True,
    )
    usage_parser = add_command(
        "device-usage",
        _device_usage,
        "one device's costs over a local time range",
        returns_rows=True,
    )
    postcodes_parser = add_command(
        "postcodes", _postcodes, "hub locations per postcode", returns_rows=True
    )
    sql_parser = add_command(
        "sql", _sql, "run Spark SQL on the lake's tables", returns_rows=True
    )
    deliver_parser = add_command(
        "deliver",
        _deliver,
        "carry new raw files through to the stored billing rows",
        returns_rows=True,
    )
    crawl_parser = add_command(
        "crawl",
        _crawl,
        "declare or widen a table over each bare Parquet folder in a folder",
    )
    add_command(
        "reconcile",
        _reconcile,
        "show where derived tables no longer match their sources",
        returns_rows=True,
    )
    job_parser = add_command(
        "job",
        _run_job,
        "run a job on a folder of input tables",
        lake=False,
        returns_rows=True,
    )
    subparsers.add_parser("jobs", help="list the jobs")

    for subparser in (convert_parser, refresh_parser, build_cmd_parser, deliver_parser):
        subparser.add_argument(
            "--raw",
            required=True,
            help="folder with the subfolders usage, mappings, locations and rates",
        )
    for subparser in (convert_parser, refresh_parser, build_cmd_parser):
        flag_options = {
            "action": argparse.BooleanOptionalAction,
            "default": subparser is refresh_parser,
        }
        subparser.add_argument(
            "--new-columns",
            **flag_options,
            help="add undeclared fields as columns (default: %(default)s)",
        )
    for subparser in (price_parser, build_cmd_parser):
        subparser.add_argument(
            "date_from",
            type=date.fromisoformat,
            help="first day folder to price, yyyy-mm-dd",
        )
        subparser.add_argument(
            "date_to", type=date.fromisoformat, help="last day folder to price"
        )
    for subparser in (price_parser, build_cmd_parser, cost_parser, usage_parser):
        subparser.add_argument("--hub", help="only this hub (default: all)")
    for subparser in (backfill_parser, reprice_parser, job_parser):
        subparser.add_argument("--data", required=True, help="folder of input tables")
    deliver_parser.add_argument(
        "--data", help="folder of input tables to start from (default: start empty)"
    )
    crawl_parser.add_argument("folder")
    backfill_parser.add_argument("first_day", type=date.fromisoformat)
    backfill_parser.add_argument("last_day", type=date.fromisoformat)
    compact_parser.add_argument(
        "table",
        choices=[name for name, spec in LAKE_TABLES.items() if spec.partition_by],
    )
    compact_parser.add_argument("name", help="name of the compacted table")
    compact_parser.add_argument(
        "--file-mib",
        type=int,
        default=DEFAULT_FILE_BYTES // MIB,
        help="default: %(default)s",
    )
    publish_parser.add_argument(
        "--name", default=schemas.FINAL_COSTS.name, help="name of the final table"
    )
    cost_parser.add_argument("day", type=date.fromisoformat)
    cost_parser.add_argument(
        "--by-amount",
        action="store_true",
        help="order by the amount instead of its text",
    )
    usage_parser.add_argument("device")
    usage_parser.add_argument("start", type=datetime.fromisoformat)
    usage_parser.add_argument("end", type=datetime.fromisoformat)
    postcodes_parser.add_argument("states", nargs="+", metavar="state", type=str.lower)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--bind",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="the value of a :NAME marker",
    )
    job_parser.add_argument(
        "name", choices=JOBS, metavar="name", help="see `wattledger jobs`"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:26}{inspect.getdoc(job).splitlines()[0]}")
        return

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = get_session()
    lake = None if args.command == "job" else Lake.open(spark, args.database, args.lake)
    with (
        case_sensitive(spark)
        if args.new_columns or lake and lake.needs_exact_names()
        else nullcontext()
    ):
        try:
            result_df = args.run(lake or spark, args)
        except (FileExistsError, IncompleteErasureError) as exc:
            raise SystemExit(str(exc)) from exc
        if result_df is not None and args.output:
            result_df.write.parquet(args.output)
        elif result_df is not None:
            result_df.show(args.rows, truncate=60)
