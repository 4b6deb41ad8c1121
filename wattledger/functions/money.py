"""Cost expressions and sums that are deterministic regardless of partitioning.

Costs are doubles in cents, rounded to four decimal places. Sums use integer units of 0.0001 cent,
which is exact and much cheaper than per-row decimal arithmetic.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, rint, signum, when
from pyspark.sql.types import DecimalType

CENTS_TYPE = DecimalType(20, 4)

_UNITS_PER_CENT = 10_000.0
_MAX_EXACT_INTEGER = float(2**53)


def compute_cost(kwh: Column, cents_per_kwh: Column) -> Column:
    """Return energy times rate in cents, rounded half away from zero to four decimal places."""
    unrounded_cost = kwh * cents_per_kwh
    scaled = F.abs(unrounded_cost) * _UNITS_PER_CENT + 0.5
    # Spark's floor returns a bigint, which would clamp very large values and turn NaN into 0.
    units = when(scaled < _MAX_EXACT_INTEGER, floor(scaled)).otherwise(scaled)
    return signum(unrounded_cost) * units / _UNITS_PER_CENT


def cost_to_units(cost: Column) -> Column:
    """Convert a cost to integer units of 0.0001 cent, or null if it is NaN, infinite or overflows a bigint."""
    return rint(cost * _UNITS_PER_CENT).try_cast("bigint")


def units_to_cents(units: Column) -> Column:
    return (units.cast("decimal(20,0)") * lit(Decimal("0.0001"))).cast(CENTS_TYPE)


def sum_cents(cost: Column) -> Column:
    """Aggregate non-null costs into an exact sum, or null if there are none."""
    return units_to_cents(F.sum(cost_to_units(cost)))


def coalesce_zero(cents: Column) -> Column:
    return coalesce(cents, lit(0).cast(CENTS_TYPE))


def to_dollars(cents: Column) -> Column:
    """Convert exact cents to dollars, rounded half away from zero to two decimal places."""
    return F.round(cents / 100, 2).cast("decimal(18,2)")
