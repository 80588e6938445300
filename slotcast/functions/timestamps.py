"""Compact ``yyyyMMddHHmmss`` text stamps.

Slot stamps are text and most rules compare them as text. Where a rule needs a real instant, a
value counts only when it is exactly 14 digits forming a valid calendar date-time. Seconds are
computed from the calendar fields, so the session time zone and daylight-saving gaps play no part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPACT_14 = r"\A[0-9]{14}\z"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_compact_datetime(col) -> Column:
    """True when the text is 14 digits forming a valid date-time; False (never NULL) otherwise."""
    c = _c(col)
    hh = F.substring(c, 9, 2).try_cast("int")
    mi = F.substring(c, 11, 2).try_cast("int")
    ss = F.substring(c, 13, 2).try_cast("int")
    ok = (
        c.rlike(COMPACT_14)
        & F.try_to_date(F.substring(c, 1, 8), "yyyyMMdd").isNotNull()
        & (hh <= 23) & (mi <= 59) & (ss <= 59)
    )
    return F.coalesce(ok, F.lit(False))


def compact_seconds(col) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a valid compact stamp read as wall-clock time, else NULL."""
    c = _c(col)
    secs = (
        F.unix_date(F.try_to_date(F.substring(c, 1, 8), "yyyyMMdd")).cast("bigint") * 86400
        + F.substring(c, 9, 2).try_cast("bigint") * 3600
        + F.substring(c, 11, 2).try_cast("bigint") * 60
        + F.substring(c, 13, 2).try_cast("bigint")
    )
    return F.when(is_compact_datetime(c), secs)


def seconds_to_compact(col) -> Column:
    """Inverse of ``compact_seconds``: wall-clock seconds back to ``yyyyMMddHHmmss`` text."""
    c = _c(col)
    days = F.floor(c / 86400).try_cast("int")
    rem = c - days.cast("bigint") * 86400
    return F.concat(
        F.date_format(F.date_from_unix_date(days), "yyyyMMdd"),
        F.lpad(F.floor(rem / 3600).cast("string"), 2, "0"),
        F.lpad(F.floor((rem % 3600) / 60).cast("string"), 2, "0"),
        F.lpad((rem % 60).cast("string"), 2, "0"),
    )
