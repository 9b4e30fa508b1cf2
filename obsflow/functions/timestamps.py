"""ISO 8601 date-time text to UTC timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, 'T' or one space, time, optional 1-9 fraction digits, optional zone.
_ISO = r"\A\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?(?:Z|[+-]\d{2}:\d{2})?\z"


def parse_iso_timestamp(text: Column) -> Column:
    """Parse ``YYYY-MM-DD[T ]HH:MM:SS[.f{1,9}][Z|±hh:mm]`` into a timestamp.

    Fractions are truncated to microseconds, an offset converts to UTC and
    zoneless text is taken as UTC.  Any other shape, an impossible date or
    time, and null give null; a bare ``2026`` does not parse.
    """
    shaped = F.coalesce(text.rlike(_ISO), F.lit(False))
    zoned = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    return F.when(shaped, F.when(zoned, text).otherwise(F.concat(text, F.lit("Z"))).try_cast("timestamp"))


DAY_US = 86_400_000_000
HOUR_US = 3_600_000_000


def utc_start(time: Column, step_us: int) -> Column:
    """Microseconds since 1970 of the last whole ``step_us`` at or before a timestamp."""
    micros = F.unix_micros(time)
    return micros - F.pmod(micros, F.lit(step_us))


def utc_day(time: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date((utc_start(time, DAY_US) / DAY_US).cast("int"))


def utc_hour(time: Column) -> Column:
    """The start of the UTC hour of a timestamp, whatever the session's time zone."""
    return F.timestamp_micros(utc_start(time, HOUR_US))
