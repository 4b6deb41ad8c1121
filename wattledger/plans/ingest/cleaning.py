"""Jobs that reshape source tables without dropping rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType

from wattledger.operators.fields import (
    FieldMapping,
    NonNullCounts,
    map_fields,
    drop_all_null_fields,
)
from wattledger.operators.json_shape import (
    JsonShape,
    get_typed_field,
    extract_typed_fields,
)
from wattledger.plans.curated import flatten_readings
from wattledger.schemas import DOUBLE, INT, LONG, SENSORS, TEXT, TableSpec, columns
from wattledger.session import create_local_df
from wattledger.sinks.tables import Lake, ParquetTable
from wattledger.sources.inputs import Inputs
from wattledger.sources.raw import parse_json_objects

ADDRESS_FIELDS = (
    FieldMapping("hash", "loc_id", TEXT),
    FieldMapping("id", "address_id", TEXT),
    FieldMapping("number", "house_number", INT),
    FieldMapping("postcode", "postcode_text", TEXT),
    FieldMapping("lat", "latitude", DOUBLE),
    FieldMapping("lon", "longitude", DOUBLE),
    FieldMapping("state", "state", TEXT),
)

_FIELD_REPORT_SCHEMA = columns(
    source=TEXT, field_name=TEXT, row_count=LONG, non_null=LONG, kept=BooleanType()
)


def unpivot_readings(readings: DataFrame) -> DataFrame:
    """Unpivot each reading into ten rows, one per sensor, keeping nulls and implausible values."""
    return flatten_readings(readings).unpivot(
        ["loc_id", "ts", "dt"], list(SENSORS), "sensor_id", "kwh"
    )


def save_as_table(lake: Lake, name: str, df: DataFrame) -> ParquetTable:
    """Save `df` as a new table with the same schema."""
    table = lake.table(TableSpec(name, df.schema))
    table.create(df)
    return table


def save_populated_fields(lake: Lake, name: str, df: DataFrame) -> NonNullCounts:
    """Save `df` as a new table without its all-null fields, and return the non-null counts."""
    counts = NonNullCounts.of(df)
    populated_df = drop_all_null_fields(df, counts)
    if populated_df.columns:
        save_as_table(lake, name, populated_df)
    return counts


def unpivot_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the readings to long format, with one row per sensor."""
    return unpivot_readings(Inputs(spark, data_dir).readings)


def apply_mapping(
    spark: SparkSession, data_dir: str, fields: Sequence[FieldMapping] = ADDRESS_FIELDS
) -> DataFrame:
    """Select, rename and cast the hub location columns according to `fields`."""
    return map_fields(Inputs(spark, data_dir).locations, fields)


def resolve_choice(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Save the raw mappings with mixed-type fields as structs, and return the two fields known to have mixed types."""
    records = parse_json_objects(Inputs(spark, data_dir).table("mapping_lines"))
    lineage_columns = ("file_path", "line_no")
    shape = JsonShape.of(records, nested=False)
    resolved_df = save_as_table(
        lake or Lake.scratch(spark),
        "mappings_resolved",
        extract_typed_fields(records, shape, *lineage_columns),
    ).read()
    column_names = shape.column_names(lineage_columns)
    typed_columns = (
        get_typed_field(resolved_df, column_names.get(field), type_name).alias(
            f"{field}_{type_name}"
        )
        for field in ("watts", "last_modified")
        for type_name in ("long", "double", "string")
    )
    return resolved_df.select(*lineage_columns, *typed_columns)


def drop_null_fields(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Save the raw mappings and the readings without their all-null fields, and report counts for every field."""
    inputs = Inputs(spark, data_dir)
    lake = lake or Lake.scratch(spark)
    records = parse_json_objects(inputs.table("mapping_lines"))
    shape = JsonShape.of(records, nested=False)
    mapping_counts = save_populated_fields(
        lake, "mappings_filled", extract_typed_fields(records, shape)
    )
    reading_counts = save_populated_fields(lake, "readings_filled", inputs.readings)

    fields = [
        ("mappings", field, mapping_counts, (name,))
        for field, name in shape.column_names().items()
    ]
    fields += [
        ("readings", ".".join(path), reading_counts, path)
        for path in reading_counts.non_null
        if path != ("data",)
    ]
    report_rows = [
        (source, field, counts.rows, counts.non_null[path], counts.is_kept(path))
        for source, field, counts, path in fields
    ]
    return create_local_df(spark, report_rows, _FIELD_REPORT_SCHEMA)
