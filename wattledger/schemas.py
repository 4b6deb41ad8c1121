"""Schemas and table specs for the raw, converted and cost tables.

Timestamps are epoch seconds, energy is in kWh, rates are cents per kWh and costs are cents.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

SENSORS = tuple(f"s_{number:02d}" for number in range(1, 11))

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()


def columns(*base_fields: StructField, **types: DataType) -> StructType:
    """Build a schema from `base_fields` followed by one nullable column per keyword argument."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in types.items()),
        ]
    )


@dataclass(frozen=True)
class TableSpec:
    """Catalog metadata for a table, excluding its location.

    Spark writes null and empty-string partition values to the same folder; `keys_never_null` treats it as empty.
    Rows within each file are sorted by `sorted_by`, so filters on those columns benefit from data skipping.
    """

    name: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    format: str = "parquet"
    comment: str = ""
    options: Mapping[str, str] = field(default_factory=dict)
    keys_never_null: bool = False
    sorted_by: tuple[str, ...] = ()

    @property
    def file_schema(self) -> StructType:
        """The schema of the non-partition columns, which are stored in the data files."""
        return StructType(
            [column for column in self.schema if column.name not in self.partition_by]
        )

    @property
    def folder_schema(self) -> StructType:
        """The schema of the partition columns, which are encoded in `key=value` folder names."""
        return StructType([self.schema[name] for name in self.partition_by])

    def with_file_schema(self, file_schema: StructType) -> TableSpec:
        return replace(self, schema=StructType([*file_schema, *self.folder_schema]))

    def to_json(self) -> dict:
        list_fields = {
            "partition_by": list(self.partition_by),
            "sorted_by": list(self.sorted_by),
        }
        return (
            vars(self)
            | list_fields
            | {"schema": self.schema.jsonValue(), "options": dict(self.options)}
        )

    @classmethod
    def from_json(cls, data: dict) -> TableSpec:
        tuple_fields = {
            "partition_by": tuple(data["partition_by"]),
            "sorted_by": tuple(data["sorted_by"]),
        }
        return cls(
            **data | tuple_fields | {"schema": StructType.fromJson(data["schema"])}
        )


SENSOR_VALUES = columns(**dict.fromkeys(SENSORS, DOUBLE))

USAGE = columns(loc_id=TEXT, ts=LONG, data=SENSOR_VALUES, dt=DATE)

LOCATIONS = columns(
    lon=DOUBLE,
    lat=DOUBLE,
    number=TEXT,
    street=TEXT,
    unit=TEXT,
    city=TEXT,
    district=TEXT,
    region=TEXT,
    postcode=INT,
    id=TEXT,
    hash=TEXT,
    tz=TEXT,
    state=TEXT,
)

MAPPINGS = columns(
    loc_id=TEXT,
    id=TEXT,
    description=TEXT,
    location=TEXT,
    watts=INT,
    last_modified=INT,
    state=TEXT,
)

RATES = columns(
    from_time=TEXT,
    to_time=TEXT,
    type=TEXT,
    rate=DOUBLE,
    year=INT,
    month=INT,
    state=TEXT,
)

# Tariff files use `from` and `to` for the start and end of each hour.
XML_RATES = (
    StructType()
    .add("from", TEXT)
    .add("month", INT)
    .add("rate", DOUBLE)
    .add("state", TEXT)
    .add("to", TEXT)
    .add("type", TEXT)
    .add("year", INT)
)

REQUESTS = columns(
    request_id=LONG, loc_id=TEXT, date_from=TEXT, date_to=TEXT, requested_at=LONG
)

COSTS = columns(
    ts=TEXT,
    device=TEXT,
    location=TEXT,
    type=TEXT,
    kwh=DOUBLE,
    cents_per_kwh=DOUBLE,
    cost=DOUBLE,
    state=TEXT,
    loc_id=TEXT,
)

# Inside a quoted CSV field, quotes are escaped by doubling and backslashes are literal.
CSV_DIALECT = {"quote": '"', "escape": '"'}

RAW_USAGE = TableSpec("usage", USAGE, ("dt",), "json", "Hub readings as delivered")
RAW_MAPPINGS = TableSpec(
    "mappings", MAPPINGS, ("state",), "json", "Sensor mappings as delivered"
)
RAW_LOCATIONS = TableSpec(
    "locations",
    LOCATIONS,
    ("state",),
    "csv",
    "Hub addresses as delivered",
    {"header": "true", **CSV_DIALECT},
)
RAW_RATES = TableSpec(
    "rates", XML_RATES, (), "xml", "Hourly tariffs as delivered", {"rowTag": "row"}
)

USAGE_TABLE = TableSpec("usage_parquet", USAGE, ("dt",), comment="Hub readings")
MAPPINGS_TABLE = TableSpec(
    "mappings_parquet", MAPPINGS, ("state",), comment="Sensor mappings"
)
LOCATIONS_TABLE = TableSpec(
    "locations_parquet", LOCATIONS, ("state",), comment="Hub addresses"
)
RATES_TABLE = TableSpec("rates_parquet", RATES, ("state",), comment="Hourly tariffs")

STAGED_COSTS = TableSpec(
    "staged_costs",
    COSTS,
    ("loc_id",),
    comment="Costs, appended per run",
    keys_never_null=True,
)
FINAL_COSTS = TableSpec(
    "costs", COSTS, ("loc_id",), comment="Costs, compacted", keys_never_null=True
)
