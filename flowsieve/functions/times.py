"""Capture time parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsieve.schema import TIMESTAMP_FORMAT

# DD/MM/YYYY HH:MM:SS, the exporter's timestamp text.
_TIME_PATTERN = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2})$"


def parse_capture_time(col: Column) -> Column:
    """Parse exporter time text (DD/MM/YYYY HH:MM:SS) into a timestamp without time zone.

    Text that does not match the format, or names an impossible date or time,
    gives null instead of failing the job.
    """
    parsed = F.try_to_timestamp(col, F.lit(TIMESTAMP_FORMAT)).cast("timestamp_ntz")
    # try_to_timestamp reads in the session time zone; re-derive the wall-clock
    # fields so the result never depends on it (no daylight-saving gaps).
    parts = [F.regexp_extract(col, _TIME_PATTERN, i).cast("int") for i in range(1, 7)]
    wall = F.make_timestamp_ntz(parts[2], parts[1], parts[0], parts[3], parts[4], parts[5])
    return F.when(col.rlike(_TIME_PATTERN) & parsed.isNotNull(), wall)


_EPOCH_NTZ = "1970-01-01 00:00:00"


def wall_to_event_time(wall: Column) -> Column:
    """A wall-clock ``timestamp_ntz`` as the UTC instant with the same clock reading.

    Streaming watermarks need instants; reading the wall clock as UTC keeps window
    boundaries on the capture's own clock whatever the session time zone.
    """
    parts = [F.date_part(F.lit(p), wall) for p in ("YEAR", "MONTH", "DAY", "HOUR", "MINUTE", "SECOND")]
    return F.make_timestamp(*parts, timezone=F.lit("UTC"))


def event_time_to_wall(instant: Column) -> Column:
    """Inverse of :func:`wall_to_event_time`: a UTC instant back to its wall clock."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))


def wall_micros(wall: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a wall-clock time (any time zone setting)."""
    return F.unix_micros(wall_to_event_time(wall.cast("timestamp_ntz")))
