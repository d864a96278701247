"""Time parsing and calendar keys.

Flow start times are written as ``yyyy/MM/dd HH:mm:ss`` with an optional
fraction of up to six digits and no zone.  They are parsed into zone-less
``TIMESTAMP_NTZ`` values from their fixed-width parts, so the result never
depends on the session time zone.  Anything that is not such a time
(impossible dates included) becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a start time: fixed-width date and time, optional 1-6 digit fraction.
START_TIME_PATTERN = r"^\d{4}/\d{2}/\d{2} \d{2}:[0-5]\d:[0-5]\d(\.\d{1,6})?$"

# Shape of the hour stamp in a capture file name: <sensor>/<yyyy.MM.dd.HH>.binetflow
FILE_HOUR_PATTERN = r"(\d{4})\.(\d{2})\.(\d{2})\.(\d{2})\.binetflow$"
FILE_DAY_PATTERN = r"(\d{4})\.(\d{2})\.(\d{2})"


def _int(text: Column) -> Column:
    return text.try_cast("int")


def parse_start_time(text: Column) -> Column:
    """Parse a start time to TIMESTAMP_NTZ with microseconds; NULL if invalid."""
    shaped = text.rlike(START_TIME_PATTERN)
    seconds = F.substring(text, 18, 9).try_cast("decimal(8,6)")
    ts = F.try_make_timestamp_ntz(
        _int(F.substring(text, 1, 4)),
        _int(F.substring(text, 6, 2)),
        _int(F.substring(text, 9, 2)),
        _int(F.substring(text, 12, 2)),
        _int(F.substring(text, 15, 2)),
        seconds,
    )
    return F.when(shaped, ts)


def _ntz(y: Column, mo: Column, d: Column, h: Column, mi: Column, s: Column) -> Column:
    return F.try_make_timestamp_ntz(y, mo, d, h, mi, s.cast("decimal(8,6)"))


def start_part(text: Column, part: str) -> Column:
    """One calendar field of a start time, read from its fixed position.

    Only meaningful where :func:`parse_start_time` is not NULL; jobs filter on
    that first, so the time is parsed once and the fields are plain substrings
    (taking ``year()`` etc. of the parsed value would repeat the parse per field).
    """
    pos = {"year": (1, 4), "month": (6, 2), "day": (9, 2), "hour": (12, 2), "minute": (15, 2), "second": (18, 2)}
    start, length = pos[part]
    return _int(F.substring(text, start, length))


def parse_start_second(text: Column) -> Column:
    """As :func:`parse_start_time`, with the fraction dropped (whole seconds)."""
    parts = [start_part(text, p) for p in ("year", "month", "day", "hour", "minute", "second")]
    return F.when(text.rlike(START_TIME_PATTERN), _ntz(*parts))


def start_hour(text: Column) -> Column:
    """The hour a start time falls in (TIMESTAMP_NTZ); NULL when the time is invalid.

    Minutes and seconds are range-checked by the shape pattern, so the time is
    valid exactly when its date and hour are.
    """
    parts = [start_part(text, p) for p in ("year", "month", "day", "hour")]
    return F.when(text.rlike(START_TIME_PATTERN), _ntz(*parts, F.lit(0), F.lit(0)))


def hour_of(ts: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ to its hour from its calendar fields (no time zone involved)."""
    return _ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def file_hour(source_file: Column) -> Column:
    """The hour stamped in a capture file's name, as TIMESTAMP_NTZ."""
    return F.try_make_timestamp_ntz(
        _int(F.regexp_extract(source_file, FILE_HOUR_PATTERN, 1)),
        _int(F.regexp_extract(source_file, FILE_HOUR_PATTERN, 2)),
        _int(F.regexp_extract(source_file, FILE_HOUR_PATTERN, 3)),
        _int(F.regexp_extract(source_file, FILE_HOUR_PATTERN, 4)),
        F.lit(0),
        F.lit(0).cast("decimal(8,6)"),
    )


def file_day(source_file: Column) -> Column:
    """The calendar day stamped in a capture file's name (hourly or daily files)."""
    name = F.regexp_extract(source_file, r"([^/]*)$", 1)
    return F.try_to_date(F.regexp_extract(name, FILE_DAY_PATTERN, 0), "yyyy.MM.dd")


def sensor_of(source_file: Column) -> Column:
    """The directory part of a capture file's name (the sensor)."""
    return F.substring_index(source_file, "/", 1)


def day_key(ts: Column) -> Column:
    """Unpadded text day key of the legacy layout, e.g. ``2026-2-9``."""
    return F.date_format(ts, "yyyy-M-d")


def hour_label(ts: Column) -> Column:
    """Hour label with an unpadded hour, e.g. ``2026-02-09 5``."""
    return F.date_format(ts, "yyyy-MM-dd H")


def parse_day_arg(text: Column) -> Column:
    """A search bound typed as ``y/M/d`` with a four-digit year; NULL if invalid."""
    m = r"^(\d{4})/(\d{1,2})/(\d{1,2})$"
    return F.when(
        text.rlike(m),
        F.try_to_date(text, "yyyy/M/d"),
    )
