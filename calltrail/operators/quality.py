"""Data-quality profiles: shapes, statistics, missing-value reports.

Every profile is one aggregate over its input; wide results are turned
into long form with ``unpivot`` on the single aggregated row, never by a
scan per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltrail.functions.exact import ratio_rounded
from calltrail.functions.missing import is_missing, is_time_column


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``row_count`` (repeats included) and ``column_count``."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(df.columns)).cast("int").alias("column_count"))


def _finite_number(c: str) -> Column:
    value = F.col(c).try_cast("double")
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def describe_text_numbers(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample stddev, min and max text of numeric-text columns.

    ``n`` counts non-NULL values; mean and stddev use only values that read
    as finite numbers; min and max compare the raw text in binary order.
    """
    aggs = []
    for c in cols:
        num = _finite_number(c)
        aggs += [
            F.count(c).alias(f"{c}__n"),
            F.avg(num).alias(f"{c}__mean"),
            F.stddev_samp(num).alias(f"{c}__stddev"),
            F.min(c).alias(f"{c}__min"),
            F.max(c).alias(f"{c}__max"),
        ]
    row = df.agg(*aggs)
    per_col = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__n").alias("n"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__stddev").alias("stddev"),
            F.col(f"{c}__min").alias("min_text"),
            F.col(f"{c}__max").alias("max_text"),
        )
        for c in cols
    ]
    return row.select(F.inline(F.array(*per_col)))


def missing_flag(c: str) -> Column:
    """The shared missing rule for column ``c`` (NULL-only for time columns)."""
    return is_missing(c, time_like=is_time_column(c))


def missing_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, missing_fraction)`` for each column, in one pass."""
    row = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(missing_flag(c)).alias(c) for c in cols],
    )
    long = row.unpivot("__rows", list(cols), "column_name", "missing")
    return long.select(
        "column_name",
        F.when(F.col("__rows") > 0, F.col("missing") / F.col("__rows")).alias("missing_fraction"),
    )


def missing_above(profile: DataFrame, threshold: float | None = None) -> DataFrame:
    """Profile rows at or above ``threshold`` (all rows when it is None),
    flagged by whether the column follows the time rule."""
    out = profile if threshold is None else profile.where(F.col("missing_fraction") >= F.lit(threshold))
    return out.select("column_name", "missing_fraction",
                      F.col("column_name").contains("time").alias("is_time"))


def missing_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is missing by the shared rule."""
    return df.where(missing_flag(column))


def with_scalar(df: DataFrame, scalar: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame to every row of ``df``.

    An equi-join on a constant key with the one-row side broadcast: its size
    is one row by construction, so no shuffle of ``df`` is needed.
    """
    left = df.withColumn("__one", F.lit(1))
    right = scalar.withColumn("__one", F.lit(1))
    return left.join(F.broadcast(right), "__one").drop("__one")


def share_of_total(df: DataFrame, keys: Sequence[str], count_col: str,
                   digits: int, scale: int = 1, name: str = "share") -> DataFrame:
    """Per group of ``keys``: ``scale * count(count_col) / all rows``, rounded
    exactly to ``digits`` decimals, half away from zero.

    Rows with a NULL ``count_col`` count only in the denominator.
    """
    grouped = df.groupBy(*keys).agg(F.count(count_col).alias("__hits"), F.count(F.lit(1)).alias("__rows"))
    total = grouped.agg(F.sum("__rows").alias("__total"))
    joined = with_scalar(grouped, total)
    return joined.select(*keys, ratio_rounded("__hits", "__total", digits, scale).alias(name))


def missing_pivot(missing: DataFrame, keys: Sequence[str], pivot_col: str,
                  pivot_values: Sequence, count_col: str) -> DataFrame:
    """One row per key combination, one ``count(count_col)`` column per pivot value.

    Pivot values are passed explicitly (they come from a wider table than
    ``missing``).  A cell without rows is NULL; a cell whose rows all have a
    NULL ``count_col`` is 0.
    """
    return missing.groupBy(*keys).pivot(pivot_col, list(pivot_values)).agg(F.count(count_col))


def missing_trend(df: DataFrame, label: str, cols: Sequence[str]) -> DataFrame:
    """Per label value and column: rows, missing rows and their fraction."""
    grouped = df.groupBy(label).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(missing_flag(c)).alias(c) for c in cols],
    )
    long = grouped.unpivot([label, "rows"], list(cols), "column_name", "missing")
    return long.select(label, "column_name", "rows", "missing",
                       (F.col("missing") / F.col("rows")).alias("missing_fraction"))
