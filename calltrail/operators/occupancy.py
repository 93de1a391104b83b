"""How many intervals are open at once, hour by hour.

Every interval adds one at its start and takes one away at its end.  Changes are added up by second first, then
swept within each hour of a group.  What is open at an hour's start is the sum of the changes before it, carried
over hourly totals; hours without any change are filled in from there.  So no step gathers the intervals of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_HOUR = 3600


def open_by_hour(intervals: DataFrame, group: str, start: str, end: str) -> DataFrame:
    """One row per group and hour in which an interval is open: ``hour`` (its first second), ``peak_open``, ``open_seconds``.

    ``start`` and ``end`` are whole seconds and ``end`` is not part of the interval, which must not be empty.  A NULL group is a group.
    """
    ends = F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias("change")), F.struct(F.col(end).alias("at"), F.lit(-1).alias("change")))
    changes = intervals.select(group, F.inline(ends)).groupBy(group, "at").agg(F.sum("change").alias("change"))
    timed = changes.withColumn("hour", F.expr(f"at - pmod(at, {_HOUR})"))
    sweep = Window.partitionBy(group, "hour").orderBy("at")
    swept = timed.withColumn("level", F.sum("change").over(sweep))
    at_start = F.max(F.when(F.col("at") == F.col("hour"), F.lit(True)))
    hours = swept.groupBy(group, "hour").agg(
        F.sum("change").alias("total"), F.max("level").alias("top"), at_start.alias("at_start"),
        F.sum(F.col("change") * (F.col("hour") + _HOUR - F.col("at"))).alias("seconds"))
    # Unless the first change falls on the full hour, the hour begins with what was open before.
    top = F.when(F.col("at_start"), F.col("top")).otherwise(F.greatest(F.col("top"), F.lit(0)))
    order = Window.partitionBy(group).orderBy("hour")
    carried = hours.select(group, "hour", "total", top.alias("top"), "seconds", F.lead("hour").over(order).alias("next"),
                           F.coalesce(F.sum("total").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    changed = carried.select(group, "hour", (F.col("before") + F.col("top")).alias("peak_open"),
                             (F.col("before") * _HOUR + F.col("seconds")).alias("open_seconds"))
    still = carried.where(f"before + total > 0 and next > hour + {_HOUR}").select(
        group, F.explode(F.expr(f"sequence(hour + {_HOUR}, next - {_HOUR}, {_HOUR})")).alias("hour"),
        (F.col("before") + F.col("total")).alias("peak_open"), ((F.col("before") + F.col("total")) * _HOUR).alias("open_seconds"))
    return changed.where("open_seconds > 0").union(still)
