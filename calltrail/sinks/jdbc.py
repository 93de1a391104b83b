"""Dictionaries into a relational database through Spark's JDBC writer.

Each dimension's dictionary goes to a table named after the dimension with
columns ``id`` and the dimension name as text; a rerun replaces each
table's rows (``truncate`` keeps the table definition).  Rows are inserted
from executors in batches.  This needs a reachable database and its JDBC
driver on the classpath.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_dictionary_tables(dictionaries: DataFrame, url: str, dims: Sequence[str],
                            properties: dict | None = None, batch_size: int = 10000) -> None:
    """Write ``(column_name, id, value)`` dictionaries as one table per dimension."""
    for dim in dims:
        table = dictionaries.where(F.col("column_name") == dim).select(
            F.col("id").cast("int").alias("id"), F.col("value").alias(dim))
        (table.write.mode("overwrite")
         .option("truncate", "true")
         .option("batchsize", str(batch_size))
         .option("createTableColumnTypes", f"id INTEGER, {dim} VARCHAR(1024)")
         .jdbc(url, dim, properties=properties or {}))
