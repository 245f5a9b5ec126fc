"""Arithmetic on ``timestamp_ntz`` values that represent UTC.

``date_trunc``, ``timestampdiff`` and ``unix_micros`` interpret these values in the session time zone,
which shifts results around daylight-saving transitions. These helpers are independent of that time zone.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
_TIME_PATTERN = r"\d\d:[0-5]\d:[0-5]\d"
_YEAR_PATTERN = r"(?!0000)\d{4}"
_CREATED_AT_PATTERN = rf"\A[A-Za-z]{{3}} (?:{_MONTHS}) \d\d {_TIME_PATTERN} [+-]\d\d[0-5]\d {_YEAR_PATTERN}\z"
_ISO_TIMESTAMP_PATTERN = rf"\A{_YEAR_PATTERN}-\d\d-\d\dT{_TIME_PATTERN}\z"


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to an exact number of microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in microseconds."""
    return ((end - start).cast("decimal(19,6)") * MICROS_PER_SECOND).cast("bigint")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(_epoch(), timestamp)


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp; the inverse of :func:`epoch_micros`."""
    return _epoch() + F.expr("INTERVAL '0.000001' SECOND") * micros


def utc_now() -> Column:
    """Return the UTC timestamp at the start of query execution."""
    return from_epoch_micros(F.unix_micros(F.current_timestamp()))


def at_hour(date: Column, hour: Column) -> Column:
    """Return the timestamp at the start of ``hour`` (0 to 23) on ``date``."""
    return date.cast("timestamp_ntz") + F.expr("INTERVAL '1' HOUR") * hour


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return at_hour(timestamp.cast("date"), F.hour(timestamp))


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round an integer down to a multiple of ``step``, toward negative infinity."""
    return value - F.pmod(value, F.lit(step))


def creation_time(created_at: Column) -> Column:
    """Read a time like ``Mon Mar 04 10:00:00 +0000 2024`` as UTC; null for other forms and impossible dates.

    The weekday is not compared with the date.
    """

    def parse_int(position: int, length: int = 2) -> Column:
        return F.substring(created_at, position, length).try_cast("int")

    month = F.find_in_set(
        F.substring(created_at, 5, 3), F.lit(_MONTHS.replace("|", ","))
    )
    local_time = F.try_make_timestamp_ntz(
        parse_int(27, 4),
        month,
        parse_int(9),
        parse_int(12),
        parse_int(15),
        parse_int(18),
    )
    sign = F.when(F.substring(created_at, 21, 1) == "-", -1).otherwise(1)
    utc_offset = F.expr("INTERVAL '1' MINUTE") * (
        sign * (parse_int(22) * 60 + parse_int(24))
    )
    return F.when(created_at.rlike(_CREATED_AT_PATTERN), local_time - utc_offset)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse a timestamp like ``2024-03-04T10:00:00``; null for other formats and invalid dates."""
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
