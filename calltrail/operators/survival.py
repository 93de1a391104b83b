"""How long things wait, when some leave before they are served."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Waits are summed within blocks of this length first, so a group with very many different waits is spread over tasks.
_BLOCK = 3600


def waiting_curve(waits: DataFrame, group: str, wait: str, served: str) -> DataFrame:
    """The Kaplan-Meier estimate per group: ``at_risk``, ``arrived`` and ``still_waiting`` for each wait that ended in service.

    ``wait`` is a whole number of at least 0; ``served`` tells whether it ended in service or was given up.  Whoever gives up
    counts as waiting up to then.  NULL is a group.
    """
    block = F.floor(F.col(wait) / _BLOCK)
    counts = waits.groupBy(group, wait).agg(F.count_if(served).alias("arrived"), F.count("*").alias("__n")).withColumn("__block", block)
    blocks = counts.groupBy(F.col(group).alias("__group"), F.col("__block").alias("__of")).agg(F.sum("__n").alias("__n_block"))
    later = Window.partitionBy("__group").orderBy(F.col("__of").desc()).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("__group", "__of", F.coalesce(F.sum("__n_block").over(later), F.lit(0)).alias("__later"))

    def with_block(rows: DataFrame, of: DataFrame) -> DataFrame:
        return rows.join(of, rows[group].eqNullSafe(of["__group"]) & (rows["__block"] == of["__of"])).drop("__group", "__of")

    within = Window.partitionBy(group, "__block")
    down = within.orderBy(F.col(wait).desc()).rowsBetween(Window.unboundedPreceding, 0)
    rows = with_block(counts, blocks).withColumn("at_risk", F.col("__later") + F.sum("__n").over(down)).where("arrived > 0")
    # Shares are multiplied as sums of logarithms.  Only a group's last wait can end with nobody left.
    nobody = F.col("arrived") == F.col("at_risk")
    rows = rows.withColumn("__log", F.when(nobody, 0.0).otherwise(F.log1p(-F.col("arrived") / F.col("at_risk"))))
    rows = rows.withColumn("__log", F.sum("__log").over(within.orderBy(wait).rowsBetween(Window.unboundedPreceding, 0)))
    earlier = Window.partitionBy("__group").orderBy("__of").rowsBetween(Window.unboundedPreceding, -1)
    logs = rows.groupBy(F.col(group).alias("__group"), F.col("__block").alias("__of")).agg(F.min("__log").alias("__sum"))
    logs = logs.select("__group", "__of", F.coalesce(F.sum("__sum").over(earlier), F.lit(0.0)).alias("__before"))
    still = F.when(nobody, 0.0).otherwise(F.exp(F.col("__before") + F.col("__log")))
    return with_block(rows, logs).select(group, wait, "at_risk", "arrived", still.alias("still_waiting"))
