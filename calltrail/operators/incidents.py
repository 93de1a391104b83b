"""Calls that report the same incident: close in place and time, or versions of one event.

Calls of one type are put into cells of space and time that are as wide as the greatest distance, so calls of one cell are
always linked and one link for each of them is enough.  Between neighbouring cells only one link matters too.  It is
looked for among the distinct positions of a cell, each with its first and last time, so the pairs grow with the places in
a cell and not with its calls.  Positions meet in blocks of several cells each way: only those at the edge of a block are also
sent to the next one, where a copy for each neighbouring cell would be many times the calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltrail import schema as S
from calltrail.functions.times import parse_time
from calltrail.operators.components import connected_groups
from calltrail.operators.timing import epoch_micros
from calltrail.session import run_dir
from calltrail.sinks.files import stage_table

#: Linked calls are at most one part of a degree and so many minutes apart.
PARTS_OF_DEGREE, MINUTES = 200, 30

#: A block is as many cells wide as this power of two, in each direction of space and in time.
BLOCK_BITS = 2

DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _coordinate(name: str) -> Column:
    """A coordinate as an exact decimal; NULL when it is zero or no decimal number."""
    value = F.when(F.col(name).rlike(DECIMAL_TEXT), F.col(name).try_cast("decimal(28,18)"))
    return F.when(value != 0, value)


def _blocks(cell: str, before: int, after: int) -> Column:
    """The blocks, along one direction, that hold a cell or one of its neighbours so many cells before and after it."""
    return F.explode(F.sequence(F.shiftright(F.col(cell) - before, BLOCK_BITS), F.shiftright(F.col(cell) + after, BLOCK_BITS)))


def _links(calls: DataFrame, parts: int, minutes: int) -> DataFrame:
    """Enough links between the event numbers of positioned calls to connect all that belong together: ``a``, ``b``.

    ``calls`` has ``type``, ``x``, ``y`` and the time ``t`` in microseconds; a call that lacks one of them has no links.
    """
    span = minutes * 60_000_000
    # Distances are compared in parts of a degree: products of these decimals are exact.
    scale = F.lit(parts).cast("decimal(9,0)")
    placed = calls.dropna().select(
        "*", F.floor(F.col("x") * scale).cast("long").alias("i"), F.floor(F.col("y") * scale).cast("long").alias("j"),
        F.expr(f"t div {span} - if(t % {span} < 0, 1, 0)").alias("k"))
    cell = ["type", "i", "j", "k"]
    heads = placed.groupBy(*cell).agg(F.min(S.KEY).alias("head"))
    inside = placed.select(S.KEY, *cell).join(heads, cell).select(F.col(S.KEY).alias("a"), F.col("head").alias("b"))

    places = placed.groupBy(*cell, "x", "y").agg(F.min("t").alias("first"), F.max("t").alias("last")).join(heads, cell)
    block = ["type", "bi", "bj", "bk"]
    met = places.select("type", *(F.shiftright(c, BLOCK_BITS).alias(f"b{c}") for c in ("i", "j", "k")), "x", "y", "first", "last", "head")
    # Of two cells, the one that is not later looks for the other.
    seeking = places.select("*", _blocks("i", 1, 1).alias("bi")).select("*", _blocks("j", 1, 1).alias("bj")).select(
        "*", _blocks("k", 0, 1).alias("bk")).select(*block, *(F.col(c).alias(f"__{c}") for c in ("x", "y", "first", "last", "head")))
    near = ((F.abs(F.col("x") - F.col("__x")) * scale <= 1) & (F.abs(F.col("y") - F.col("__y")) * scale <= 1)
            & (F.col("first") - F.col("__last") <= span) & (F.col("__first") - F.col("last") <= span) & (F.col("head") != F.col("__head")))
    between = seeking.join(met, block).where(near).select(F.col("__head").alias("a"), F.col("head").alias("b")).distinct()
    return inside.union(between)


def link_incidents(calls: DataFrame, parts: int = PARTS_OF_DEGREE, minutes: int = MINUTES) -> DataFrame:
    """The incident of every event number: the smallest event number that is linked with it, and how many are.

    Calls of one type are linked when their create times lie at most ``minutes`` apart and both coordinates at most
    a degree divided by ``parts``, exactly; links chain.  A call without a valid time, type or position is linked by its event number only.
    Calls without an event number are left out.
    """
    # Stored as parsed: several steps read the positions and times.
    calls = stage_table(calls.where(F.col(S.KEY).isNotNull()).select(
        S.KEY, F.col("incident_type_id").alias("type"), _coordinate(S.LONGITUDE).alias("x"), _coordinate(S.LATITUDE).alias("y"),
        epoch_micros(parse_time(S.CREATE)).alias("t")), f"{run_dir(calls.sparkSession, 'linked_incidents')}/calls")
    groups = connected_groups(_links(calls, parts, minutes)).select(F.col("node").alias(S.KEY), "group")
    incidents = calls.select(S.KEY).distinct().join(groups, S.KEY, "left").select(S.KEY, F.coalesce("group", S.KEY).alias("incident"))
    sizes = incidents.groupBy("incident").agg(F.count("*").alias("reports"))
    return incidents.join(sizes, "incident").select(S.KEY, "incident", "reports")
