"""Column selection and reshaping helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_by_role(df: DataFrame, role: str, measure_marker: str = "timedelta",
                   count_column: str = "num_incidents") -> DataFrame:
    """Durations are columns whose name contains ``measure_marker``;
    dimensions are all other columns except the count."""
    if role == "measures":
        cols = [c for c in df.columns if measure_marker in c]
    elif role == "dimensions":
        cols = [c for c in df.columns if measure_marker not in c and c != count_column]
    else:
        raise ValueError(f"unknown role {role!r}")
    return df.select(*cols)


def arrange_columns(df: DataFrame, first: Sequence[str] = (), drop: Sequence[str] = ()) -> DataFrame:
    """Drop helper columns and move ``first`` to the front, keeping the rest in order."""
    kept = [c for c in df.columns if c not in set(drop)]
    head = [c for c in first if c in kept]
    return df.select(*head, *[c for c in kept if c not in set(head)])


def stringify_columns(df: DataFrame) -> DataFrame:
    """Every column as text; NULL stays NULL."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def union_batches(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by column name; columns missing from a frame become NULL."""
    if not frames:
        raise ValueError("no frames to union")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out
