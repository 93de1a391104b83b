"""Month-sized fetch windows and tagging rows with their window.

A fetch for ``[start, run_date]`` takes the last days ``e1 < ... < ek`` of
the months between the two dates (inclusive).  With fewer than two there is
one window ``[start, run_date]``.  Otherwise ``e1`` becomes ``start`` and
``ek`` becomes ``run_date``; the windows are the consecutive pairs, each
after the first starting one day after the previous end.  So the first
window covers two months, the last up to two, and together they cover every
day once.  All of it is array arithmetic inside one projection per run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _month_ends(start: Column, run_date: Column) -> Column:
    months = F.sequence(F.trunc(start, "month"), F.trunc(run_date, "month"), F.expr("INTERVAL 1 MONTH"))
    ends = F.transform(months, lambda m: F.last_day(m))
    return F.filter(ends, lambda e: (e >= start) & (e <= run_date))


def plan_windows(runs: DataFrame, start: str, run_date_col: str = "run_date",
                 keys: list[str] | None = None) -> DataFrame:
    """One row per run and window: ``keys``, ``window_no`` (from 1),
    ``window_start`` and ``window_end`` as dates."""
    keys = keys or ["fetch_run"]
    s = F.lit(start).cast("date")
    rd = F.col(run_date_col).try_cast("date")
    with_ends = runs.select(*keys, s.alias("__start"), rd.alias("__run"), _month_ends(s, rd).alias("__ends"))
    k = F.size("__ends")
    idx = F.sequence(F.lit(1), F.greatest(k - 1, F.lit(1)))
    windows = F.transform(
        idx,
        lambda i: F.struct(
            i.alias("window_no"),
            F.when((k < 2) | (i == 1), F.col("__start"))
             .otherwise(F.date_add(F.try_element_at(F.col("__ends"), i), 1)).alias("window_start"),
            F.when((k < 2) | (i + 1 == k), F.col("__run"))
             .otherwise(F.try_element_at(F.col("__ends"), i + 1)).alias("window_end"),
        ),
    )
    return with_ends.where(F.col("__run").isNotNull()).select(*keys, F.inline(windows)).select(
        *keys, F.col("window_no").cast("int"), "window_start", "window_end")


def window_months(windows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Each window once per calendar month it touches (``__month``), for an
    equi-join on the month instead of a range join."""
    keys = keys or []
    months = F.sequence(F.trunc("window_start", "month"), F.trunc("window_end", "month"),
                        F.expr("INTERVAL 1 MONTH"))
    return windows.select(*keys, "window_start", "window_end", F.explode(months).alias("__month"))


def tag_with_windows(df: DataFrame, ts: Column, windows: DataFrame) -> DataFrame:
    """Add ``window_start``/``window_end`` of the window holding ``ts``.

    ``window_start <= ts < window_end + 1 day``; rows outside every window or
    with a NULL ``ts`` get NULLs.  ``windows`` holds one run's windows: one
    row per month of history, so it is broadcast (its size is bounded by
    the months between the start and the run date, not by the data).
    """
    months = window_months(windows)
    keyed = df.withColumn("__ts", ts).withColumn("__month", F.trunc(F.to_date("__ts"), "month"))
    cond = (
        (keyed["__month"] == months["__month"])
        & (keyed["__ts"] >= months["window_start"].cast("timestamp_ntz"))
        & (keyed["__ts"] < F.date_add(months["window_end"], 1).cast("timestamp_ntz"))
    )
    joined = keyed.join(F.broadcast(months), cond, "left")
    return joined.drop(keyed["__month"]).drop(months["__month"]).drop("__ts")
