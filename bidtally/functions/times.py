"""Column expressions for hours, days and batch tags.

Timestamps are ``TIMESTAMP_NTZ`` values in UTC. This module avoids Spark's ``date_trunc``, ``date_format`` and
``timestamp_diff`` because they convert through the session time zone and give wrong results around DST transitions.

A batch tag is an hour as a fixed-width string, such as ``2024-04-01T02:00:00``, so tags sort chronologically.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from bidtally.hours import HOURS_PER_DAY

# Group 1 captures the date and optional time. A UTC offset is allowed only after a time.
ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d\d-\d\d(?:\z|[T ]\d\d(?::\d\d(?::\d\d(?:\.\d+)?)?)?))"
    r"(?:Z|[-+](?:[01]\d|2[0-3])(?::?[0-5]\d)?)?\z"
)

# IANA time zones that Spark resolves but Java's ZoneId.getAvailableZoneIds() omits.
LEGACY_TIME_ZONES = ("EST", "HST", "MST")


def timestamp_literal(moment: datetime) -> Column:
    """Create a ``TIMESTAMP_NTZ`` literal. ``F.lit`` would interpret the value in the Python process's time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{moment}'")


def day_start(moment: Column | str) -> Column:
    """Truncate a date or timestamp to midnight."""
    return F.to_date(moment).cast("timestamp_ntz")


def add_hours(moment: Column | str, hours: Column | int) -> Column:
    """Add a number of hours to a timestamp."""
    return F.timestamp_add("HOUR", F.lit(hours), moment)


def batch_hour(moment: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return add_hours(day_start(moment), F.hour(moment))


def day_end(moment: Column | str) -> Column:
    """Return 23:00 on the day of the given date or timestamp."""
    return add_hours(day_start(moment), HOURS_PER_DAY - 1)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Count the hour boundaries crossed from ``start`` to ``end``. For example, 00:59 to 01:01 returns 1."""
    return (
        F.date_diff(end, start).cast("bigint") * HOURS_PER_DAY
        + F.hour(end)
        - F.hour(start)
    )


def batch_tag(moment: Column | str) -> Column:
    """Truncate a timestamp to the hour and format it as a batch tag."""
    return F.replace(batch_hour(moment).cast("string"), F.lit(" "), F.lit("T"))


def batch_tag_to_hour(tag: Column | str) -> Column:
    """Parse a batch tag into a timestamp."""
    return F.to_timestamp_ntz(tag)


def try_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string as a timestamp, ignoring any UTC offset. Returns null for invalid input."""
    return F.regexp_extract(text, ISO_TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def to_utc(local_time: Column | str, zone_col: str) -> Column:
    """Convert a local time to UTC using the IANA time zone in column ``zone_col``. Returns null for unknown zones.

    Times in a DST gap or overlap use the offset in effect before the transition.
    """
    java = SparkSession.active()._jvm.java
    zone_ids = java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds()).split(
        ","
    )
    zones_sql = ", ".join(
        f"'{zone_id}'" for zone_id in sorted([*zone_ids, *LEGACY_TIME_ZONES])
    )
    return F.convert_timezone(
        F.expr(f"CASE WHEN {zone_col} IN ({zones_sql}) THEN {zone_col} END"),
        F.lit("UTC"),
        local_time,
    )
