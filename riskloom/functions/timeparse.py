"""Encounter start times: ISO 8601 text to a UTC timestamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, 'T' or a space, time with optional fraction, optional zone
# ('Z' or +HH:MM / -HH:MM).  Anything else (US dates, free text) is not read.
ISO_START = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})$"


def is_iso_start(col: Column | str) -> Column:
    """True when the text has the accepted ISO 8601 shape (null for null)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(ISO_START)


def parse_start(col: Column | str = "START", formats: list[str] | None = None) -> Column:
    """START text to a UTC ``TIMESTAMP``.

    Offsets are converted to UTC and text without a zone is read as UTC,
    independently of the session time zone.  Text of another shape, and
    impossible dates such as February 30, give null -- unless it matches
    one of the extra ``formats`` (Spark datetime patterns without a zone,
    for example ``"MM/dd/yyyy"``), which are read as UTC in the order given.
    """
    c = F.col(col) if isinstance(col, str) else col
    iso = F.regexp_replace(c, " ", "T")
    zoned = F.when(iso.rlike(_HAS_ZONE), iso).otherwise(F.concat(iso, F.lit("Z")))
    parsed = F.when(is_iso_start(c), F.try_to_timestamp(zoned))
    for fmt in formats or []:
        # Parsed in the session zone, then its wall clock re-read as UTC.
        local = F.try_to_timestamp(c, F.lit(fmt))
        wall = F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        parsed = F.coalesce(parsed, F.try_to_timestamp(F.concat(wall, F.lit("Z"))))
    return parsed


SLASH_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"


def slash_date(col: Column | str, month_first: bool) -> Column:
    """A date like ``3/14/2020`` read month first or day first; null if it is
    no valid date that way, or text of another shape."""
    c = F.col(col) if isinstance(col, str) else col
    month, day = (1, 2) if month_first else (2, 1)
    parts = [F.regexp_extract(c, SLASH_DATE, 3), *(F.lpad(F.regexp_extract(c, SLASH_DATE, n), 2, "0") for n in (month, day))]
    return F.when(c.rlike(SLASH_DATE), F.concat_ws("-", *parts).try_cast("date"))


def utc_midnight(date: Column) -> Column:
    """The first moment of a date in UTC, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * 86400)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))
