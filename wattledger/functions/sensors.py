"""Expressions over a reading's ten sensor columns, `s_01` to `s_10`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, get, lit, nullif

from wattledger.functions.clock import HOUR
from wattledger.schemas import SENSORS

# No household appliance uses more than this between two readings; hubs send larger values as error codes.
MAX_KWH = 100.0

# A reading's energy is attributed to the interval since the previous reading only if the gap is within these bounds.
MIN_INTERVAL_SECONDS = 60
MAX_INTERVAL_SECONDS = 2 * HOUR

_VALID_KWH_EXPRS = [
    f"CASE WHEN {sensor} BETWEEN 0 AND {MAX_KWH} THEN {sensor} END"
    for sensor in SENSORS
]


def is_valid_kwh(kwh: Column) -> Column:
    """Check whether a value is between 0 and `MAX_KWH` inclusive. Null input returns null."""
    return kwh.between(0.0, MAX_KWH)


def valid_sensor_values() -> Column:
    """Return the ten sensor values as an array, replacing invalid values with null."""
    return F.expr(f"array({', '.join(_VALID_KWH_EXPRS)})")


def sum_valid_kwh() -> Column:
    """Return the sum of a reading's valid sensor values, or 0 if there are none."""
    return F.expr(" + ".join(f"coalesce({expr}, 0D)" for expr in _VALID_KWH_EXPRS))


def has_valid_value() -> Column:
    return F.expr(f"coalesce({', '.join(_VALID_KWH_EXPRS)}) IS NOT NULL")


def slot_to_sensor_id(slot: Column) -> Column:
    """Return the sensor ID for a zero-based slot index."""
    return get(lit(list(SENSORS)), slot)


def sensor_id_to_slot(sensor_id: Column) -> Column:
    """Return the zero-based slot index for a sensor ID, or null if the ID is unknown."""
    return nullif(array_position(lit(list(SENSORS)), sensor_id), lit(0)).cast("int") - 1


def kwh_to_watts(kwh: Column, seconds: Column) -> Column:
    """Return the average power in watts for `kwh` consumed over `seconds`."""
    return kwh * 3_600_000 / seconds
