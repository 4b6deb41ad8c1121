"""Write lines and documents from input tables to the landing zone as raw files."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    floor,
    format_string,
    lit,
    sort_array,
    struct,
    when,
)

from wattledger.session import tune_for_many_file_writes
from wattledger.sources.inputs import Inputs
from wattledger.storage import DATA_FILES_ONLY, SharedPath

# Maps each raw table to its source input table.
SOURCE_INPUT_NAMES = {
    "usage": "usage_lines",
    "mappings": "mapping_lines",
    "locations": "location_lines",
    "rates": "rate_files",
}

_LINES_PER_CSV_FILE = 10_000


def land_json_lines(
    df: DataFrame, key: str, folder: SharedPath, *extra_keys: str
) -> None:
    """Append JSON lines to `folder` unchanged, partitioned by `key` and then by `extra_keys`.

    JSON lines are independent, so each partition is compacted into a few full-size files regardless of source file.
    """
    keys = key, *extra_keys
    writer = (
        df.select(*keys, "line")
        .hint("rebalance", *keys)
        .write.mode("append")
        .options(**DATA_FILES_ONLY)
    )
    writer.partitionBy(*keys).text(str(folder))


def land_csv_lines(
    df: DataFrame, key: str, folder: SharedPath, *extra_keys: str
) -> None:
    """Reassemble lines into CSV files and append them to `folder`, partitioned by `key` and then by `extra_keys`.

    Large files are split into chunks so that no task has to hold one in memory. Line 1 is written
    unchanged, and chunks without it get a placeholder header.
    """
    line_no, line = col("line_no"), col("line")
    header = F.max(when(line_no == 1, line))
    records = sort_array(collect_list(when(line_no != 1, struct(line_no, line))))[
        "line"
    ]
    chunks = df.groupBy(
        key, *extra_keys, "file_path", floor(line_no / _LINES_PER_CSV_FILE)
    ).agg(concat_ws("\n", coalesce(header, lit("header")), records).alias("body"))
    writer = (
        chunks.select(key, *extra_keys, "body")
        .write.mode("append")
        .options(maxRecordsPerFile=1, **DATA_FILES_ONLY)
    )
    with tune_for_many_file_writes(df.sparkSession):
        writer.partitionBy(key, *extra_keys).text(str(folder))


def land_documents(df: DataFrame, folder: SharedPath) -> None:
    """Write each `(file_path, body)` row to its own file at `file_path` under `folder`.

    Spark generates its own output file names, so each file is renamed after the write. This is acceptable
    for tariff files, since only a few arrive per month.
    """
    staging_dir = folder.new_subfolder("_landing")
    try:
        writer = (
            df.select("file_path", "body")
            .write.mode("append")
            .options(**DATA_FILES_ONLY)
        )
        writer.partitionBy("file_path").text(str(staging_dir))
        for entry in staging_dir.entries():
            file_path = unquote(entry.partition("=")[2])
            if ".." in file_path.split("/"):
                raise ValueError(f"{file_path!r} would land outside {folder}")
            target = folder / file_path
            if target.exists():
                raise FileExistsError(f"{target} has been delivered before")
            target.parent.make_folder()
            (part_file,) = (staging_dir / entry).entries()
            (staging_dir / entry / part_file).move_to(target)
    finally:
        staging_dir.remove()


def land(
    inputs: Inputs,
    table: str,
    root: SharedPath,
    where: Column | str = "true",
    by_arrival: bool = False,
) -> SharedPath:
    """Append a raw table's input data, optionally filtered by `where`, to `root/table` and return that folder.

    With `by_arrival`, files are partitioned by `landed_at=SECONDS` to preserve their original arrival time.
    """
    if table not in SOURCE_INPUT_NAMES:
        raise ValueError(f"there is no raw table {table!r}")
    folder = root / table
    df = inputs.table(SOURCE_INPUT_NAMES[table]).filter(where)
    extra_keys = ["landed_at"] * by_arrival
    match table:
        case "usage":
            land_json_lines(df, "dt", folder, *extra_keys)
        case "mappings":
            land_json_lines(df, "state", folder, *extra_keys)
        case "locations":
            land_csv_lines(df, "state", folder, *extra_keys)
        case "rates":
            path = (
                format_string("landed_at=%d/%s", "landed_at", "file_path")
                if by_arrival
                else col("file_path")
            )
            land_documents(df.withColumn("file_path", path), folder)
    return folder
