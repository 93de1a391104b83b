"""The missing-value rule shared by every report.

A time field is missing only when NULL.  Any other field is missing when it
is NULL, when its text reads as the number NaN (any case, surrounding
spaces ignored, optional sign), or when it contains ``N/A`` (case-sensitive).
So ``N/A`` and ``EAST - N/A`` are missing, while ``n/a``, ``NA`` and the
empty string are not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAN_TEXT_PATTERN = r"(?i)^\s*[+-]?nan\s*$"


def is_missing(c, time_like: bool = False) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    if time_like:
        return col.isNull()
    text = col.cast("string")
    return col.isNull() | text.rlike(NAN_TEXT_PATTERN) | text.contains("N/A")


def is_time_column(name: str) -> bool:
    """Columns whose name contains ``time`` follow the NULL-only rule."""
    return "time" in name
