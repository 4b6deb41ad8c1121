"""Strict readers for raw JSON, CSV and XML files.

Spark's file sources are permissive: they accept numbers in string fields, ignore trailing content
after a JSON object and keep the first rows of a truncated XML file. Billing needs to know exactly
what was malformed, so these readers validate each line or document, using built-in functions only.
"""

from __future__ import annotations

import operator
import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    explode,
    flatten,
    from_csv,
    from_json,
    from_xml,
    get,
    lit,
    map_entries,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from wattledger.functions.parsing import is_blank, quoted, strict_cast
from wattledger.operators import kernels
from wattledger.schemas import CSV_DIALECT, TEXT, TableSpec, columns
from wattledger.session import create_local_df
from wattledger.sources.listing import relative_path
from wattledger.storage import SharedPath

# Approximate micro-batch size limit, so that an interruption during a backlog loses little work.
MAX_BATCH_BYTES = 64 << 30

_MAX_FILE_AGE = "36500d"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "failure",
}

# Spark's parsers stop after the first value, so input is wrapped to detect trailing content. The
# wrapper name is random so that no input can close or spoof it.
_WRAPPER = f"w{secrets.token_hex(8)}"
_XML_PROLOG = (
    r"(?s)\A\uFEFF?(?:\s|<\?.*?\?>|<!--.*?-->)*+(?:<!DOCTYPE[^>\[]*(?:\[.*?\]\s*)?>)?"
)


def file_reader(
    spark: SparkSession, schema: StructType, stream: bool, max_batch_bytes: int | None
) -> DataFrameReader | DataStreamReader:
    """Return a reader for `schema`. Streams read new files of any age, in batches of about `max_batch_bytes`.

    By default Spark would silently skip a late file that was last modified a week before the newest one.
    """
    if not stream:
        return spark.read.schema(schema)
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxBytesPerTrigger", max_batch_bytes)
        if max_batch_bytes
        else reader
    )


def arrival_time() -> Column:
    """Return the file's arrival time from a `landed_at=SECONDS` folder, falling back to its modification time."""
    path_time = regexp_extract(
        "_metadata.file_path", "/landed_at=(-?[0-9]+)/", 1
    ).try_cast("long")
    return coalesce(path_time, unix_seconds("_metadata.file_modification_time"))


def read_lines(
    folder: SharedPath,
    partition_schema: StructType,
    stream: bool = False,
    *extra_cols: Column,
) -> DataFrame:
    """Read the lines under `folder` as `file_path`, `line`, the partition columns and a stream's `extra_cols`.

    `from_start` flags the lines in the first split of each file.
    """
    if not stream and folder.exists() and not folder.has_files():
        # With no files for partition discovery, Spark would treat the partition columns as data columns.
        line_schema = columns(file_path=TEXT, line=TEXT, from_start=BooleanType())
        return create_local_df(
            folder.spark, [], columns(*line_schema, *partition_schema)
        )
    reader = file_reader(
        folder.spark,
        columns(*columns(value=TEXT), *partition_schema),
        stream,
        MAX_BATCH_BYTES,
    )
    return reader.text(str(folder)).select(
        col("_metadata.file_path").alias("file_path"),
        col("value").alias("line"),
        (col("_metadata.file_block_start") == 0).alias("from_start"),
        *partition_schema.names,
        *extra_cols,
    )


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop each file's first line from `read_lines` output, even if blank (Spark's `header` skips blank lines).

    Line position is only known from the scan order within a task, so rows must not be reordered beforehand.
    """
    return lines.mapInArrow(kernels.drop_first_lines, lines.schema)


def read_documents(
    folder: SharedPath, stream: bool = False, *extra_cols: Column
) -> DataFrame:
    """Read each file under `folder` as one row: the relative `file_path`, `body` and any `extra_cols`."""
    reader = file_reader(folder.spark, columns(value=TEXT), stream, MAX_BATCH_BYTES)
    file_path = relative_path(col("_metadata.file_path"), folder)
    files = reader.text(str(folder), wholetext=True, recursiveFileLookup=True)
    return files.select(
        file_path.alias("file_path"), col("value").alias("body"), *extra_cols
    )


def _with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column through a generator, so that the optimizer does not inline the expression into filters."""
    return df.withColumn(name, explode(array(expr)))


def _parse_strict_json_lines(lines: DataFrame, data_type: DataType) -> DataFrame:
    """Add the parsed JSON as `record`, and `is_whole`, true if it matches `data_type` with no trailing content.

    The parser ignores trailing text, so each line is parsed as the first element of an array. The
    second element is a sentinel, which is only found if nothing follows the line's value.
    """
    wrapped = concat(
        lit(f'{{"{_WRAPPER}":['), col("line"), lit(f',{{"{_WRAPPER}":true}}]}}')
    )
    items = col("_json")[_WRAPPER]
    record = get(items, 0)
    sentinel = get(items, 1)
    if isinstance(data_type, StructType):
        data_type = columns(*data_type, **{_WRAPPER: BooleanType()})
        sentinel = sentinel[_WRAPPER]
    else:
        sentinel = try_variant_get(sentinel, f"$.{_WRAPPER}", "boolean")
    wrapper_schema = columns(**{_WRAPPER: ArrayType(data_type), "failure": TEXT})
    is_valid = record.isNotNull() & sentinel.isNotNull() & col("_json.failure").isNull()
    parsed = _with_column_evaluated_once(
        lines, "_json", from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS)
    )
    return parsed.withColumns({"record": record, "is_whole": is_valid}).drop("_json")


def _strings_to_variants(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return columns(
            **{field.name: _strings_to_variants(field.dataType) for field in data_type}
        )
    return VariantType() if isinstance(data_type, StringType) else data_type


def _build_string_type_checks(value: Column, data_type: DataType) -> list[Column]:
    if isinstance(data_type, StructType):
        return [
            check
            for field in data_type
            for check in _build_string_type_checks(value[field.name], field.dataType)
        ]
    if isinstance(data_type, StringType):
        return [value.isNull() | schema_of_variant(value).isin("STRING", "VOID")]
    return []


def json_members(variant: Column) -> Column:
    """Return a variant's members as a map, or null if it is not an object."""
    return variant.try_cast("map<string,variant>")


def validate_json_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Drop blank lines, then add the fields of `schema` and a `readable` flag.

    A line is readable if it is a single JSON object whose declared fields are missing, null or correctly
    typed. Quoted numbers are strings, names are case-sensitive and undeclared fields are ignored.
    """
    # Parse string fields as variants, which preserve the original JSON type.
    parsed = _parse_strict_json_lines(
        lines.filter(~is_blank(col("line"))), _strings_to_variants(schema)
    )
    record = col("record")
    readable = reduce(
        operator.and_, _build_string_type_checks(record, schema), col("is_whole")
    )
    fields = {
        field.name: record[field.name].try_cast(field.dataType) for field in schema
    }
    return parsed.withColumns({**fields, "readable": readable}).drop(
        "record", "is_whole"
    )


def parse_json_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Apply `validate_json_lines`, keeping the raw `line` only for malformed records."""
    return validate_json_lines(lines, schema).withColumn(
        "line", when(~col("readable"), col("line"))
    )


def parse_with_widened_schema(
    validated: DataFrame,
    declared: StructType,
    widened: StructType,
    *passthrough_cols: str,
) -> DataFrame:
    """Project `validate_json_lines` output onto a schema that may have new columns, plus `passthrough_cols`.

    New columns never make a line unreadable. In a string column, non-string values become their JSON text.
    """
    if widened == declared:
        return validated.select(*declared.names, *passthrough_cols)
    members = col("_members")

    def extract_field(field: StructField) -> Column:
        if field.name not in declared.names:
            return members[field.name].try_cast(field.dataType)
        value = col(field.name)
        declared_type = declared[field.name].dataType
        for new_field in (
            field.dataType.fields[len(declared_type) :]
            if isinstance(declared_type, StructType)
            else ()
        ):
            nested_value = json_members(members[field.name])[new_field.name]
            value = value.withField(
                quoted(new_field.name), nested_value.try_cast(new_field.dataType)
            )
        return value

    with_members = _with_column_evaluated_once(
        validated, "_members", json_members(try_parse_json("line"))
    )
    return with_members.select(
        *(extract_field(field).alias(field.name) for field in widened),
        *passthrough_cols,
    )


def parse_json_objects(lines: DataFrame) -> DataFrame:
    """Keep the lines that contain exactly one JSON object, parsed into the variant column `record`."""
    candidates = lines.filter(col("line").rlike(r"\A\s*\{"))
    return (
        _parse_strict_json_lines(candidates, VariantType())
        .filter("is_whole")
        .drop("is_whole")
    )


def _to_string_schema(schema: StructType) -> StructType:
    return columns(**dict.fromkeys(schema.names, TEXT))


def _cast_non_empty(text: Column, data_type: DataType) -> Column:
    return strict_cast(when(text != "", text), data_type)


def parse_csv_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Drop blank lines and add the fields of `schema` by position. Empty, missing and invalid values are null."""
    csv_struct = from_csv("line", _to_string_schema(schema).toDDL(), CSV_DIALECT)
    parsed = _with_column_evaluated_once(
        records.filter(~is_blank(col("line"))), "_csv", csv_struct
    )
    fields = {
        field.name: _cast_non_empty(col("_csv")[field.name], field.dataType)
        for field in schema
    }
    return parsed.withColumns(fields).drop("_csv")


def parse_csv_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Apply `parse_csv_records` to numbered lines, skipping the header at `line_no` 1."""
    return parse_csv_records(lines.filter(col("line_no") != 1), schema)


def _is_single_xml_element(body: Column) -> Column:
    """Check that a document has exactly one root element and no text outside it, by parsing it in a wrapper."""
    wrapped = concat(
        lit(f"<{_WRAPPER}>"),
        regexp_replace(body, _XML_PROLOG, ""),
        lit(f"</{_WRAPPER}>"),
    )
    schema = columns(xs_any=ArrayType(TEXT), _VALUE=TEXT, failure=TEXT)

    def has_single_root(parsed: Column) -> Column:
        return (
            array_size(parsed["xs_any"]).eqNullSafe(1)
            & parsed["_VALUE"].isNull()
            & parsed["failure"].isNull()
        )

    return exists(
        array(from_xml(wrapped, schema, {"columnNameOfCorruptRecord": "failure"})),
        has_single_root,
    )


def unknown_xml_children(body: Column, schema: StructType, row_tag: str) -> Column:
    """Return an array of the rows' child elements not in `schema`, with the tag as `key` and the text as `value`."""
    document_schema = columns(**{row_tag: ArrayType(MapType(TEXT, TEXT))})
    options = {"excludeAttribute": "true", "valueTag": _WRAPPER}
    rows = from_xml(regexp_replace(body, r"\A\uFEFF", ""), document_schema, options)[
        row_tag
    ]
    children = flatten(transform(array_compact(rows), lambda row: map_entries(row)))
    return F.filter(children, lambda child: ~child.key.isin(_WRAPPER, *schema.names))


def parse_xml_documents(
    documents: DataFrame, schema: StructType, row_tag: str, *passthrough_cols: str
) -> DataFrame:
    """Parse `(file_path, body)` into `(file_path, well_formed, rows)`, plus `passthrough_cols`.

    `rows` has one struct of `schema` per `row_tag` element, and is null for a malformed document.
    Values are trimmed; empty, missing and invalid values are null.
    """
    document_schema = columns(
        **{row_tag: ArrayType(_to_string_schema(schema)), "failure": TEXT}
    )
    body = regexp_replace("body", r"\A\uFEFF", "")
    parsed = _with_column_evaluated_once(
        documents,
        "_xml",
        from_xml(body, document_schema, {"columnNameOfCorruptRecord": "failure"}),
    )
    well_formed = col("_xml.failure").isNull() & _is_single_xml_element(body)

    def cast_row(row: Column) -> Column:
        return struct(
            *(
                _cast_non_empty(row[field.name], field.dataType).alias(field.name)
                for field in schema
            )
        )

    rows = when(well_formed, transform(col("_xml")[row_tag], cast_row))
    return parsed.select(
        "file_path",
        well_formed.alias("well_formed"),
        rows.alias("rows"),
        *passthrough_cols,
    )


def read_xml(folder: SharedPath, spec: TableSpec, stream: bool = False) -> DataFrame:
    """Read an XML table's files and parse them with `parse_xml_documents`."""
    return parse_xml_documents(
        read_documents(folder, stream), spec.schema, spec.options["rowTag"]
    )
