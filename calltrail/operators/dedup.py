"""Record de-duplication and latest-version selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_records(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """One row per distinct combination of ``fields`` (NULL equals NULL).

    The aggregate is partial per map task, so exact copies of a hot record
    collapse before the shuffle.
    """
    return df.select(*fields).dropDuplicates(list(fields))


VERSION = "__version"


def _newest(df: DataFrame, key: str, order: str) -> DataFrame:
    """The rows with the greatest ``order`` of their ``key``, both held by the column ``__version``.

    A partial aggregate gives one ``max`` per key.  Rows meet it by key and order value together, so a key with a
    large share of all rows spreads over its order values.  Structs with NULL in the same field are equal.
    """
    latest = df.groupBy(key).agg(F.max(order).alias(order)).select(F.struct(key, order).alias(VERSION))
    return df.withColumn(VERSION, F.struct(key, order)).drop(key, order).join(latest, VERSION, "left_semi")


def _unpacked(rows: DataFrame, columns: Sequence[str], key: str, order: str) -> DataFrame:
    return rows.select(*(F.col(VERSION)[c].alias(c) if c in (key, order) else F.col(c) for c in columns))


def latest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """Keep every row whose ``order`` value is the greatest of its ``key``.

    Ties all survive.  NULL keys form one group; NULL order values rank
    lowest, so they survive only in a group without any non-NULL value.
    Values compare as stored (binary order for text).
    """
    return _unpacked(_newest(df, key, order), df.columns, key, order)


def latest_records(df: DataFrame, fields: Sequence[str], key: str, order: str) -> DataFrame:
    """The distinct combinations of ``fields`` among the rows that ``latest_per_key`` keeps.

    Equal records have the same version, so they lie together after the choice
    of the newest one, and whole rows are shuffled only once.
    """
    newest = _newest(df.select(*fields), key, order)
    return _unpacked(newest.dropDuplicates([VERSION, *(c for c in fields if c not in (key, order))]), fields, key, order)
