"""Date and time parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extended ISO-8601: date, optional time (T or one space) with optional seconds and
# 1-6 fraction digits, then optional Z or a +hh:mm / -hh:mm offset.
ISO_DATETIME = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)
ISO_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _part(text: Column, idx: int) -> Column:
    return F.nullif(F.regexp_extract(text, ISO_DATETIME, idx), F.lit(""))


def parse_timestamp(c: Column | str) -> Column:
    """Parse extended ISO-8601 text into a UTC ``timestamp_ntz``; anything else is NULL.

    With an offset the wall time is shifted to UTC; with Z or no zone it is kept.
    """
    text = F.col(c) if isinstance(c, str) else c
    ok = text.rlike(ISO_DATETIME)
    year, month, day = (_part(text, i).cast("int") for i in (1, 2, 3))
    hour = F.coalesce(_part(text, 4).cast("int"), F.lit(0))
    minute = F.coalesce(_part(text, 5).cast("int"), F.lit(0))
    sec = F.coalesce(_part(text, 6), F.lit("0"))
    frac = F.coalesce(_part(text, 7), F.lit("0"))
    seconds = F.concat(sec, F.lit("."), frac).cast("decimal(8,6)")
    local = F.try_make_timestamp_ntz(year, month, day, hour, minute, seconds)
    zone = _part(text, 8)
    off_h = F.substring(zone, 2, 2).cast("int")
    off_m = F.substring(zone, 5, 2).cast("int")
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_ok = zone.isNull() | (zone == "Z") | ((off_h < 24) & (off_m < 60))
    offset_secs = F.when(zone.isNull() | (zone == "Z"), F.lit(0)).otherwise(
        sign * (off_h * 3600 + off_m * 60)
    )
    utc = F.timestamp_add("SECOND", -offset_secs, local)
    return F.when(ok & offset_ok & (seconds < 60), utc)


def posting_date(c: Column | str) -> Column:
    """Date written in the first ten characters when they are a valid YYYY-MM-DD, else NULL."""
    text = F.col(c) if isinstance(c, str) else c
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(ISO_DATE_PREFIX), head.try_cast("date"))


def iso_datetime_text(c: Column | str) -> Column:
    """ISO-8601 text of a timestamp, with microseconds only when they are not zero."""
    ts = F.col(c) if isinstance(c, str) else c
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    fine = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.when(F.date_format(ts, "SSSSSS") == "000000", whole).otherwise(fine)
