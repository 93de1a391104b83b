"""Addresses that differ only in case and spacing."""

from __future__ import annotations

from pyspark.sql import functions as F


def normal_address(c) -> F.Column:
    """Trimmed, inner white space collapsed to one space, upper-cased."""
    col = F.col(c) if isinstance(c, str) else c
    collapsed = F.regexp_replace(col, r"(?U)\s+", " ")
    trimmed = F.regexp_replace(collapsed, r"^ | $", "")
    return F.upper(trimmed)
