"""Packed digit times (``yyyyMMddHHmmss`` and ``yyyyMMddHHmmssSSS``) and UTC calendar helpers.

Everything here is independent of the session time zone: packed times are read as UTC and days
and hours are cut on UTC boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _digits(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).try_cast("int")


def packed_time(text: Column, millis: bool = False) -> Column:
    """The UTC instant written as packed digits, or null unless the text is exactly 14 (17 with
    ``millis``) ASCII digits forming a real calendar time. Second 60 is rejected."""
    width = 17 if millis else 14
    seconds = _digits(text, 13, 2)
    secs = seconds.cast("decimal(8,6)")
    if millis:
        secs = (seconds * 1000 + _digits(text, 15, 3)).cast("decimal(12,3)") / 1000
        secs = secs.cast("decimal(8,6)")
    stamp = F.try_make_timestamp(_digits(text, 1, 4), _digits(text, 5, 2), _digits(text, 7, 2),
                                 _digits(text, 9, 2), _digits(text, 11, 2), secs, F.lit("UTC"))
    ok = text.rlike(r"^[0-9]{%d}\z" % width) & (seconds < 60)
    return F.when(ok, stamp)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)
