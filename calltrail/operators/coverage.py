"""Choose places one by one so that each covers the most of what is not covered yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltrail.session import ensure_checkpoint_dir


def _around(cells: DataFrame, reach: int) -> DataFrame:
    """``covered`` for every cell (x, y): the sum of ``n`` over the cells at most ``reach`` away in either direction.

    Rows are summed along one direction and then along the other, so a cell is copied twice a row's width, not a square's area.
    """
    def spread(c: str):
        return F.explode(F.sequence(F.col(c) - reach, F.col(c) + reach)).alias(c)

    rows = cells.select(spread("x"), "y", "n").groupBy("x", "y").agg(F.sum("n").alias("n"))
    return rows.select("x", spread("y"), "n").groupBy("x", "y").agg(F.sum("n").alias("covered"))


def choose_posts(cells: DataFrame, posts: int, reach: int) -> list[tuple[int, int, int]]:
    """Up to ``posts`` cells, as (x, y, newly covered), from distinct cells ``x``, ``y`` with ``n`` things each.

    Each post is the cell that covers the most things that no earlier one covers; of equals, the smallest x, then y.
    It ends when everything is covered.  Coverage is summed once; a post then only changes the cells near it.
    """
    ensure_checkpoint_dir(cells.sparkSession)
    left = cells.checkpoint()
    cover = left.select("x", "y").join(_around(left, reach), ["x", "y"]).checkpoint()
    chosen: list[tuple[int, int, int]] = []
    while len(chosen) < posts:
        best = cover.orderBy(F.col("covered").desc(), "x", "y").first()
        if best is None or not best.covered:
            break
        chosen.append((best.x, best.y, best.covered))
        inside = (F.abs(F.col("x") - best.x) <= reach) & (F.abs(F.col("y") - best.y) <= reach)
        gone = _around(left.where(inside), reach).withColumnRenamed("covered", "gone")
        left = left.where(~inside)
        cover = cover.join(gone, ["x", "y"], "left").select(
            "x", "y", (F.col("covered") - F.coalesce("gone", F.lit(0))).alias("covered")).checkpoint()
    return chosen
