"""Date and time expressions that do not depend on the session time zone.

Spark has no timestamp type with a per-row time zone, so UTC timestamps are represented as epoch seconds
and local times as epoch seconds plus the zone's UTC offset. `day_of`, `hour_of_day` and
`format_timestamp` accept either representation.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    substring,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    weekday,
)

HOUR = 3_600
DAY = 86_400
WEEK = 7 * DAY

# 2000-01-01 and 2100-01-01 UTC. Out-of-range values indicate an unset clock or epoch milliseconds.
MIN_VALID_TS = 946_684_800
MAX_VALID_TS_EXCLUSIVE = 4_102_444_800

# IANA names that the JVM accepts only as aliases and omits from its available zone IDs.
_ALIASED_ZONES = ("EST", "HST", "MST")


def is_valid_timestamp(ts: Column) -> Column:
    """Check whether a timestamp is in the years 2000 to 2099 (UTC). Null input returns null."""
    return (ts >= MIN_VALID_TS) & (ts < MAX_VALID_TS_EXCLUSIVE)


@cache
def _timezone_names_sql() -> str:
    java = SparkSession.active()._jvm.java
    zone_ids = java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds()).split(
        ","
    )
    names = {name for name in zone_ids if not name.startswith("SystemV/")}.union(
        _ALIASED_ZONES
    )
    return ", ".join(f"'{name}'" for name in sorted(names))


def is_valid_timezone(column_name: str) -> Column:
    """Check whether the column contains an IANA time zone name. Null input returns null."""
    return expr(f"`{column_name}` IN ({_timezone_names_sql()})")


def to_local_seconds(ts: Column, timezone: Column) -> Column:
    """Convert valid epoch seconds to local seconds in `timezone`, which must be an IANA name or null."""
    return unix_seconds(from_utc_timestamp(timestamp_seconds(ts), timezone))


def period_index(seconds: Column, length: int) -> Column:
    """Return the index of the `length`-second period containing a timestamp, counted from the Unix epoch."""
    return floor(seconds / length)


def day_of(seconds: Column) -> Column:
    return date_from_unix_date(period_index(seconds, DAY).cast("int"))


def day_start(day: Column) -> Column:
    """Return the start of a date in epoch seconds."""
    return unix_date(day).cast("long") * DAY


def hour_of_day(seconds: Column) -> Column:
    return pmod(period_index(seconds, HOUR), lit(24)).cast("int")


def hour_start(seconds: Column) -> Column:
    return period_index(seconds, HOUR) * HOUR


def is_weekend(day: Column) -> Column:
    return weekday(day) >= 5


def format_timestamp(seconds: Column) -> Column:
    """Format epoch seconds as `yyyy-MM-dd HH:mm:ss`."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (epoch + seconds * expr("INTERVAL '1' SECOND")).cast("string")


def format_month(day: Column) -> Column:
    """Format a date as `yyyy-MM`."""
    return substring(day.cast("string"), 1, 7)
