"""Reading and writing the ISO-8601 date and time strings the producers send.

Landed timestamps are strings without a zone. They are read as wall-clock
time: ``yyyy-MM-dd``, ``T`` or one space, ``HH:mm:ss``, an optional fraction
of one to six digits and an optional trailing ``Z``. Anything else, impossible
dates included, reads as null rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions._cols import as_col

WALLCLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?\z"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def parse_wallclock(c: Column | str) -> Column:
    """ISO timestamp string to ``timestamp_ntz``; null when not of the form."""
    c = as_col(c)
    body = F.regexp_replace(c, r"Z\z", "")
    return F.when(c.rlike(WALLCLOCK_PATTERN), body.try_cast("timestamp_ntz"))


def parse_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` to a date; null when not of the form or impossible."""
    c = as_col(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def format_timestamp(c: Column | str) -> Column:
    """Timestamp to ISO text with six fractional digits, as producers send it."""
    return F.date_format(as_col(c), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def format_date(c: Column | str) -> Column:
    """Date to ``yyyy-MM-dd`` text."""
    return F.date_format(as_col(c), "yyyy-MM-dd")


def micros(c: Column | str) -> Column:
    """Wall-clock time as microseconds since 1970, whatever the session's time zone."""
    since = as_col(c) - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (since.cast("interval second").cast("decimal(20,6)") * 1_000_000).cast("bigint")
