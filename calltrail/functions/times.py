"""Time expressions over zone-less wall-clock text.

Call times arrive as text such as ``2019-01-05T10:00:00.000``.  A value is a
time only when it is a real calendar date ``yyyy-MM-dd``, then ``T`` or a
space, then ``HH:mm:ss`` with an optional fraction and no zone; anything else
(``soon``, ``00:00:00``, the empty string, ``2023-02-30 ...``) is NULL.  All
arithmetic is on wall-clock values (``TIMESTAMP_NTZ``), so results never
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an accepted time text; the calendar check is done by the cast.
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c) -> Column:
    """Text to ``TIMESTAMP_NTZ``; NULL for anything that is not a valid time."""
    c = _col(c)
    return F.when(c.rlike(TIME_TEXT_PATTERN), c.try_cast("timestamp_ntz"))


def epoch_seconds(ts) -> Column:
    """Whole wall-clock seconds since 1970-01-01 00:00:00 (fraction cut off)."""
    ts = _col(ts)
    return (
        F.unix_date(F.to_date(ts)).cast("long") * F.lit(86400)
        + F.hour(ts) * F.lit(3600)
        + F.minute(ts) * F.lit(60)
        + F.second(ts)
    )


def day_of(ts) -> Column:
    return F.to_date(_col(ts))


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    secs = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))


_PART_FUNCS = {
    "year": F.year,
    "month": F.month,
    "day": F.dayofmonth,
    "hour": F.hour,
    "minute": F.minute,
}


def time_part(ts, part: str) -> Column:
    return _PART_FUNCS[part](_col(ts)).cast("int")


def year_month_label(year, month) -> Column:
    """``'<year>-<month>'`` with the month not padded; NULL if either is NULL."""
    return F.concat(_col(year).cast("string"), F.lit("-"), _col(month).cast("string"))


def month_start(label) -> Column:
    """An unpadded ``yyyy-M`` label back to midnight on the first of the month."""
    label = _col(label)
    parts = F.split(label, "-", 2)
    year = F.try_element_at(parts, F.lit(1)).try_cast("int")
    month = F.try_element_at(parts, F.lit(2)).try_cast("int")
    ok = label.rlike(r"^[0-9]{1,4}-[0-9]{1,2}$") & month.between(1, 12)
    return F.when(ok, F.make_timestamp_ntz(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0)))


def in_day_range(ts, start: str, end: str) -> Column:
    """``start 00:00 <= ts < end + 1 day``: half-open, so no second is lost."""
    ts = _col(ts)
    lo = F.lit(start).cast("date").cast("timestamp_ntz")
    hi = F.date_add(F.lit(end).cast("date"), 1).cast("timestamp_ntz")
    return (ts >= lo) & (ts < hi)
