"""Exact decimal rounding done in integers, half away from zero.

Means of whole seconds divided by 60 land on ties such as ``x.x5`` often;
rounding the floating-point mean would make ties depend on float error.
These helpers round from the integer numerator and denominator instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(a, b) -> Column:
    """Integral division of two integer columns (SQL ``a div b``)."""
    return F.call_function("div", _col(a).cast("long"), _col(b).cast("long"))


def mean_minutes_tenths(total_seconds, n) -> Column:
    """Mean of ``total_seconds / 60 / n`` rounded to one decimal, half away from zero.

    ``sign(S) * floor((|S| + 3n) / (6n)) / 10``; NULL when ``n`` is 0.
    """
    s = _col(total_seconds).cast("long")
    n = _col(n).cast("long")
    q = int_div(F.abs(s) + n * 3, n * 6)
    sign = F.signum(s).cast("long")
    return F.when(n > 0, (sign * q).cast("double") / F.lit(10.0))


def ratio_rounded(num, den, digits: int, scale: int = 1) -> Column:
    """``round(scale * num / den, digits)`` half away from zero, in integers.

    Both counts are non-negative; NULL when ``den`` is 0.
    """
    num = _col(num).cast("long")
    den = _col(den).cast("long")
    factor = scale * 10 ** digits
    q = int_div(num * (2 * factor) + den, den * 2)
    return F.when(den > 0, q.cast("double") / F.lit(float(10 ** digits)))
