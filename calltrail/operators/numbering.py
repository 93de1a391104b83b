"""Dense, partition-independent row numbering without a single-task window.

``row_number()`` over an empty ``partitionBy`` moves every row into one
task.  Here the rows are range-sorted across many tasks instead, stored
once in the shared folder together with their partition and their index in
it (so the boundaries chosen by the sort cannot move between the two
passes below), counted per partition, and numbered as
``rows in earlier partitions + index within the partition``.  Only one
count per partition is aggregated; the offsets are joined back by broadcast
(their size is the partition count).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calltrail.session import run_dir
from calltrail.sinks.files import stage_table

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name``: 1-based position of each row in the total order ``order``.

    The order must be total (ties would make positions depend on the
    partitioning).  Positions are dense and unique.
    """
    low_bits = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    indexed = stage_table(df.orderBy(*order).select("*", F.spark_partition_id().alias("__pid"), low_bits.alias("__index")),
                          f"{run_dir(df.sparkSession, 'positions')}/rows")
    counts = indexed.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: a tiny frame, so the running sum stays cheap.
    running = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select("__pid", (F.sum("__n").over(running) - F.col("__n")).alias("__offset"))
    numbered = indexed.join(F.broadcast(offsets), "__pid")
    return numbered.withColumn(name, F.col("__offset") + F.col("__index") + F.lit(1)).drop("__pid", "__index", "__offset")


def number_within(df: DataFrame, group: str, order: Sequence[Column], name: str,
                  start: int = 1) -> DataFrame:
    """Number rows from ``start`` within each ``group`` value, in ``order``.

    Uses one global numbering sorted by ``group`` first, then subtracts each
    group's first position, so a large group is still numbered by many tasks.
    """
    positioned = with_positions(df, [F.col(group).asc_nulls_last(), *order], "__pos")
    firsts = positioned.groupBy(group).agg(F.min("__pos").alias("__first"))
    # One row per group; AQE broadcasts it when its measured size is small.
    joined = positioned.join(firsts, positioned[group].eqNullSafe(firsts[group])).drop(firsts[group])
    return joined.withColumn(name, (F.col("__pos") - F.col("__first") + F.lit(start)).cast("int")).drop(
        "__pos", "__first")
