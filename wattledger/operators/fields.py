"""Operators that select, rename, cast and prune DataFrame columns."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    lit,
    struct,
    trim,
    when,
)
from pyspark.sql.types import DataType, StringType, StructType

from wattledger.functions.parsing import quoted, strict_cast

FieldPath = tuple[str, ...]


def field_column(path: FieldPath) -> Column:
    return col(".".join(map(quoted, path)))


def leaf_types(schema: StructType, parent: FieldPath = ()) -> dict[FieldPath, DataType]:
    """Map the path of each non-struct field to its data type, in schema order."""
    types_by_path = {}
    for field in schema:
        path = (*parent, field.name)
        data_type = field.dataType
        types_by_path |= (
            leaf_types(data_type, path)
            if isinstance(data_type, StructType)
            else {path: data_type}
        )
    return types_by_path


def has_any_value(paths: Iterable[FieldPath]) -> Column:
    return array_contains(
        array(lit(False), *(field_column(path).isNotNull() for path in paths)), True
    )


class FieldMapping(NamedTuple):
    """Mapping from column `source`, which may be a dotted path, to column `target` of type `type`."""

    source: str
    target: str
    type: DataType


def map_fields(df: DataFrame, mappings: Sequence[FieldMapping]) -> DataFrame:
    """Select, rename and cast columns. Values that cannot be cast become null instead of raising an error."""
    source_schema = df.select(*(mapping.source for mapping in mappings)).schema

    def apply_mapping(mapping: FieldMapping, source_type: DataType) -> Column:
        value = col(mapping.source)
        if isinstance(source_type, StringType) and source_type != mapping.type:
            return strict_cast(trim(value), mapping.type).alias(mapping.target)
        return value.try_cast(mapping.type).alias(mapping.target)

    return df.select(
        *(
            apply_mapping(mapping, field.dataType)
            for mapping, field in zip(mappings, source_schema, strict=True)
        )
    )


def _iter_field_paths(
    schema: StructType, parent: FieldPath = ()
) -> Iterator[FieldPath]:
    for field in schema:
        yield (*parent, field.name)
        if isinstance(field.dataType, StructType):
            yield from _iter_field_paths(field.dataType, (*parent, field.name))


@dataclass(frozen=True)
class NonNullCounts:
    """A DataFrame's row count and the non-null count of each column and nested struct field."""

    rows: int
    non_null: dict[FieldPath, int]

    @classmethod
    def of(cls, df: DataFrame) -> NonNullCounts:
        """Compute all counts in a single pass."""
        paths = list(_iter_field_paths(df.schema))
        row_count, *counts = df.agg(
            count("*"), *(count(field_column(path)) for path in paths)
        ).first()
        return cls(row_count, dict(zip(paths, counts, strict=True)))

    def is_kept(self, path: FieldPath) -> bool:
        """Return True if the field has a non-null value, or if there are no rows to infer from."""
        return self.rows == 0 or self.non_null[path] > 0


def drop_all_null_fields(df: DataFrame, counts: NonNullCounts) -> DataFrame:
    """Drop columns and nested struct fields that are null in every row."""

    def prune_fields(schema: StructType, parent: FieldPath) -> list[Column]:
        columns = []
        for field in schema:
            path = (*parent, field.name)
            value = field_column(path)
            if isinstance(field.dataType, StructType):
                if nested_fields := prune_fields(field.dataType, path):
                    columns.append(
                        when(value.isNotNull(), struct(*nested_fields)).alias(
                            field.name
                        )
                    )
            elif counts.is_kept(path):
                columns.append(value.alias(field.name))
        return columns

    return df.select(*prune_fields(df.schema, ()))
