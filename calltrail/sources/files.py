"""File readers with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "corrupt_record"


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON Lines part files with a declared schema.

    Marker (``_*``) and hidden (``.*``, checksum) files are skipped by Spark's
    file listing; a line that does not parse keeps its text in
    ``corrupt_record`` instead of failing or vanishing.
    """
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
    return (spark.read.schema(with_corrupt)
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
            .option("allowSingleQuotes", "false").json(path))


def read_json_arrays(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Files holding one JSON array each, rows in file-name order.

    ``file_name`` is kept so that the order of the staged files can be
    restored; the global sort is a range shuffle, not a single task.
    """
    rows = (spark.read.schema(schema).option("multiLine", "true").option("mode", "FAILFAST")
            .option("allowSingleQuotes", "false").json(path)
            .withColumn("file_name", F.col("_metadata.file_name")))
    return rows.orderBy("file_name")
