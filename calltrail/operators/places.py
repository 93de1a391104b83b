"""Fill missing places of calls from other calls at the same address."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltrail.functions.addresses import normal_address
from calltrail.functions.missing import is_missing


def fill_by_address(calls: DataFrame, columns: Sequence[str], address: str = "address_x") -> DataFrame:
    """Give missing values of the columns the value that most calls at the address have; of equally frequent ones the smallest.

    Addresses are compared without case and extra spaces; a missing or blank one fills nothing.  Adds ``filled``, the number of
    replaced values.  Values are counted by partial aggregates and each address ends as one row, so an address
    with very many calls costs no more than others.
    """
    place = F.when(~is_missing(address), normal_address(address))
    placed = calls.withColumn("__place", F.when(place != "", place))
    values = F.array(*(F.struct(F.lit(c).alias("column"), F.when(~is_missing(c), F.col(c)).alias("value")) for c in columns))
    counts = placed.where("__place is not null").select("__place", F.inline(values)).where("value is not null").groupBy(
        "__place", "column", "value").agg(F.count("*").alias("calls"))
    usual = counts.groupBy(F.col("__place").alias("__at")).agg(
        *(F.min(F.when(F.col("column") == c, F.struct(-F.col("calls"), "value")))["value"].alias(f"__{c}") for c in columns))
    joined = placed.join(usual, F.col("__place") == F.col("__at"), "left")
    replaced = {c: is_missing(c) & F.col(f"__{c}").isNotNull() for c in columns}
    kept = [F.when(replaced[c], F.col(f"__{c}")).otherwise(F.col(c)).alias(c) if c in replaced else F.col(c) for c in calls.columns]
    return joined.select(*kept, sum((r.cast("int") for r in replaced.values()), F.lit(0)).alias("filled"))
