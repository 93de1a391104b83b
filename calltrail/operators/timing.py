"""Per-address time-ordered analyses that stay skew-safe.

A single address can hold a large share of all calls, so nothing here
partitions by the address alone.  Look-backs of a fixed length are cut into
day buckets (each call also visits the next day's bucket), and bursts are
built day by day and then joined across midnight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def epoch_micros(ts: Column | str) -> Column:
    """Wall-clock microseconds since 1970-01-01 of a ``TIMESTAMP_NTZ``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    seconds = F.date_part(F.lit("SECOND"), col)  # seconds with fraction, decimal(8,6)
    return (
        F.unix_date(F.to_date(col)).cast("long") * F.lit(MICROS_PER_DAY)
        + F.hour(col).cast("long") * F.lit(3_600_000_000)
        + F.minute(col).cast("long") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("long")
    )


def repeats_within(df: DataFrame, key: str, micros: str, lookback_micros: int) -> DataFrame:
    """Flag rows that have another row of the same ``key`` in
    ``[t - lookback, t)`` (same-instant rows do not count).

    Rows are bucketed by day of ``t``; each row also joins the bucket of the
    following day as a look-back-only copy, so every window partition holds
    at most two days of one key.  ``lookback_micros`` must not exceed a day.
    """
    if lookback_micros > MICROS_PER_DAY:
        raise ValueError("look-back longer than one day bucket")
    day = F.floor(F.col(micros) / F.lit(MICROS_PER_DAY))
    home = df.withColumn("__bucket", day).withColumn("__home", F.lit(True))
    carry = df.withColumn("__bucket", day + 1).withColumn("__home", F.lit(False))
    both = home.unionByName(carry)
    # The latest earlier row decides; a frame that only grows is computed in one pass.
    window = (Window.partitionBy(key, "__bucket").orderBy(F.col(micros))
              .rangeBetween(Window.unboundedPreceding, -1))
    timed = both.withColumn("__prior", F.max(micros).over(window))
    near = F.coalesce(F.col(micros) - F.col("__prior") <= lookback_micros, F.lit(False))
    return timed.where("__home").withColumn("is_repeat", near).drop(
        "__bucket", "__home", "__prior")


def bursts(df: DataFrame, key: str, ts: str, gap_minutes: int) -> DataFrame:
    """Runs of rows per ``key`` where each row is at most ``gap_minutes``
    after the previous one: ``key``, ``burst_start``, ``burst_end``, ``calls``.

    A session window closes when the next row is strictly later than
    ``previous + gap``; one extra microsecond makes a gap of exactly
    ``gap_minutes`` stay inside the burst.
    """
    session = F.session_window(F.col(ts), f"{gap_minutes} minutes 1 microsecond")
    pieces = df.groupBy(key, F.to_date(ts).alias("__day"), session).agg(
        F.min(ts).alias("burst_start"), F.max(ts).alias("burst_end"), F.count(F.lit(1)).alias("calls"))
    # Pieces of a day lie further apart than the gap, so their number depends on the days, not on the rows.
    order = Window.partitionBy(key).orderBy("burst_start")
    apart = F.coalesce(F.col("burst_start") > F.lag("burst_end").over(order) + F.expr(f"interval {gap_minutes} minutes"), F.lit(True))
    numbered = pieces.withColumn("__new", apart.cast("int")).withColumn("__burst", F.sum("__new").over(order))
    return numbered.groupBy(key, "__burst").agg(
        F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"), F.sum("calls").alias("calls")).drop("__burst")
