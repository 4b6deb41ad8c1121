"""Schema inference and type profiling for a column of JSON objects.

Spark's built-in inference widens mixed-type fields to string and discards the observed types. Counting
each field's types preserves that information, and only the counts are collected to the driver.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    count_if,
    create_map,
    lit,
    posexplode_outer,
    schema_of_variant,
    struct,
    substring,
    try_element_at,
    when,
)
from pyspark.sql.types import BooleanType, DataType, StructField, StructType

from wattledger.operators.fields import FieldPath
from wattledger.schemas import DOUBLE, LONG, TEXT

# Spark type for each non-null JSON type. Objects and arrays are kept as JSON strings.
JSON_TO_SPARK_TYPES = {
    "long": LONG,
    "double": DOUBLE,
    "string": TEXT,
    "boolean": BooleanType(),
    "object": TEXT,
    "array": TEXT,
}

# Exceeding this many (field, type) pairs indicates dynamic keys, such as ids, rather than a fixed schema.
MAX_FIELDS = 10_000

_VARIANT_MAP_TYPE = "map<string,variant>"


def infer_json_type(value: Column) -> Column:
    """Return the JSON type of a variant, or null. A 'long' is an integer literal that fits in 64 bits."""
    type_prefix = substring(schema_of_variant(value), 1, 3)
    json_types = {"BIG": "long", "DEC": "double", "DOU": "double", "STR": "string"}
    json_types |= {"BOO": "boolean", "OBJ": "object", "ARR": "array"}
    return try_element_at(
        create_map(*(lit(text) for pair in json_types.items() for text in pair)),
        type_prefix,
    )


@dataclass(frozen=True)
class JsonShape:
    """The number of JSON objects profiled and the frequency of each JSON type per field path."""

    records: int
    kinds: dict[FieldPath, Counter]

    @classmethod
    def of(cls, records: DataFrame, nested: bool = True) -> JsonShape:
        """Profile the variant column `record`: at every depth if `nested`, otherwise at the top level only."""
        depth = 2 if nested else 1
        count_rows = _count_json_types(records, depth)
        while nested and any(
            row.kind == "object" and len(row.path) == depth for row in count_rows
        ):
            depth *= 2
            count_rows = _count_json_types(records, depth)

        type_counts: dict[FieldPath, Counter] = defaultdict(Counter)
        for row in count_rows:
            path = tuple(row.path)
            for level in range(1, len(path)):
                type_counts[path[:level]]["object"] += row.opens[level]
            if path:
                type_counts[path].update({row.kind: row.values} if row.kind else {})
        return cls(
            sum(row.opens[0] for row in count_rows), dict(sorted(type_counts.items()))
        )

    def members(self, parent: FieldPath = ()) -> list[FieldPath]:
        return [path for path in self.kinds if path[:-1] == parent]

    def leaves(self) -> list[FieldPath]:
        """Return the paths of fields that never hold an object."""
        return [
            path
            for path, type_counts in self.kinds.items()
            if "object" not in type_counts
        ]

    def non_null(self, path: FieldPath) -> int:
        return self.kinds[path].total()

    def data_type(self, path: FieldPath) -> DataType:
        """Return the narrowest Spark type that can read all of a field's values."""
        json_types = set(self.kinds[path])
        if json_types == {"object"} and self.members(path):
            return self.schema(path)
        if json_types == {"long", "double"}:
            return DOUBLE
        return JSON_TO_SPARK_TYPES[json_types.pop()] if len(json_types) == 1 else TEXT

    def column_names(self, reserved_names: Sequence[str] = ()) -> dict[str, str]:
        """Map top-level fields to unique column names. On a case-insensitive collision, the rarer gets a `_` suffix."""
        used_names = {name.lower() for name in reserved_names}
        names_by_field = {}
        for (field,) in sorted(self.members(), key=self.non_null, reverse=True):
            name = field
            while not name or name.lower() in used_names:
                name += "_"
            used_names.add(name.lower())
            names_by_field[field] = name
        return dict(sorted(names_by_field.items()))

    def schema(self, parent: FieldPath = ()) -> StructType:
        return StructType(
            [
                StructField(path[-1], self.data_type(path))
                for path in self.members(parent)
            ]
        )


def _count_json_types(records: DataFrame, depth: int) -> list:
    """Flatten objects up to `depth` levels and count their values by path and JSON type.

    `opens[n]` counts the values that come first in their enclosing object at level `n`.
    Summing it over paths gives the number of those objects.
    """
    flattened = records.select(
        array().cast("array<string>").alias("path"), col("record").alias("value")
    )
    flattened = flattened.withColumn("first_from", lit(0))
    key = col("key")
    for level in range(depth):
        entries = posexplode_outer(col("value").try_cast(_VARIANT_MAP_TYPE)).alias(
            "position", "key", "member"
        )
        flattened = flattened.select("*", entries).select(
            when(key.isNull(), col("path"))
            .otherwise(array_append("path", key))
            .alias("path"),
            when(key.isNull(), col("value")).otherwise(col("member")).alias("value"),
            when(col("position") > 0, level + 1)
            .otherwise(col("first_from"))
            .alias("first_from"),
        )
    object_counts = array(
        *(count_if(col("first_from") <= level) for level in range(depth))
    )
    by_type = flattened.groupBy("path", infer_json_type(col("value")).alias("kind"))
    count_rows = (
        by_type.agg(count("*").alias("values"), object_counts.alias("opens"))
        .limit(MAX_FIELDS + 1)
        .collect()
    )
    if len(count_rows) > MAX_FIELDS:
        raise ValueError(
            f"the objects have over {MAX_FIELDS} different fields; read them as a map instead"
        )
    return count_rows


def extract_typed_fields(
    records: DataFrame, shape: JsonShape, *passthrough_cols: str
) -> DataFrame:
    """Select `passthrough_cols` and one column per top-level field of `record`, preserving each value's type.

    A field with a single JSON type gets the matching Spark type. A mixed-type field becomes a struct
    with one field per type, of which each row populates one.
    """

    def extract(name: str) -> Column:
        value = try_element_at("_members", lit(name))
        json_types = [
            kind for kind in JSON_TO_SPARK_TYPES if kind in shape.kinds[name,]
        ] or ["string"]
        if len(json_types) == 1:
            return value.try_cast(JSON_TO_SPARK_TYPES[json_types[0]])
        value_type = infer_json_type(value)
        fields = (
            when(value_type == kind, value.try_cast(JSON_TO_SPARK_TYPES[kind])).alias(
                kind
            )
            for kind in json_types
        )
        return when(value_type.isNotNull(), struct(*fields))

    df = records.withColumn("_members", col("record").cast(_VARIANT_MAP_TYPE))
    return df.select(
        *passthrough_cols,
        *(
            extract(key).alias(name)
            for key, name in shape.column_names(passthrough_cols).items()
        ),
    )


def get_typed_field(rows: DataFrame, name: str | None, kind: str) -> Column:
    """Return the values of JSON type `kind` in an `extract_typed_fields` column, or nulls if it never had that type."""
    data_type = rows.schema[name].dataType if name in rows.columns else None
    if isinstance(data_type, StructType) and kind in data_type.names:
        return rows[name][kind]
    return (
        rows[name]
        if data_type == JSON_TO_SPARK_TYPES[kind]
        else lit(None).cast(JSON_TO_SPARK_TYPES[kind])
    )
