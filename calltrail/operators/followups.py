"""Which kinds of events follow which others at the same place within a fixed time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def followed_kinds(events: DataFrame, place: str, kind: str, time: str, span: int) -> DataFrame:
    """``first``, ``next``, ``followed``: events of a kind after which, at their place, another kind comes within ``span``.

    Later means a greater time, by at most ``span``; each event counts once for each kind that follows it.  Time is cut into
    pieces as long as the span.  What follows an event then lies in its own piece or the next, and of each
    kind only the last time in the one and the first in the other matter.  So events meet kinds, never other events.
    """
    piece = F.floor(F.col(time) / span)
    counts = events.groupBy(F.col(place).alias("place"), F.col(kind).alias("first"), F.col(time).alias("t")).agg(
        F.count("*").alias("n")).withColumn("piece", F.floor(F.col("t") / span))
    times = events.groupBy(F.col(place).alias("place"), piece.alias("piece"), F.col(kind).alias("next")).agg(
        F.min(time).alias("soonest"), F.max(time).alias("last"))
    follows = times.select("place", "next", F.inline(F.array(
        F.struct(F.col("piece"), F.col("last"), F.lit(None).cast("long").alias("soonest")),
        F.struct((F.col("piece") - 1).alias("piece"), F.lit(None).cast("long").alias("last"), F.col("soonest"))))).groupBy(
        "place", "piece", "next").agg(F.max("last").alias("last"), F.min("soonest").alias("soonest"))
    met = counts.join(follows, ["place", "piece"]).where(f"last > t or soonest - t <= {span}")
    return met.groupBy("first", "next").agg(F.sum("n").alias("followed"))
