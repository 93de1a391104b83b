"""A Parquet table whose partitions are replaced one by one.

Incremental jobs rewrite only the partitions a batch touches, with Spark's
dynamic partition overwrite.  A partition that becomes empty cannot be
cleared by writing rows, so it is replaced by a single tombstone row
(``__tombstone = true``) that readers skip.  Every replacement is written
from a staged copy in the shared folder, never straight from a plan that
reads the table being overwritten; the copy is removed afterwards.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from calltrail.sinks.files import staged_rows

TOMBSTONE = "__tombstone"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


@dataclass
class PartitionedTable:
    path: str
    partition_col: str
    schema: T.StructType  # data columns, partition column included

    def _full_schema(self) -> T.StructType:
        return T.StructType(self.schema.fields + [T.StructField(TOMBSTONE, T.BooleanType(), False)])

    def read_all(self, spark: SparkSession) -> DataFrame:
        """Rows and tombstones; empty frame when the table does not exist yet."""
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], self._full_schema())
        return spark.read.schema(self._full_schema()).parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Live rows only."""
        return self.read_all(spark).where(~F.col(TOMBSTONE)).drop(TOMBSTONE)

    def read_partitions(self, spark: SparkSession, values: DataFrame) -> DataFrame:
        """Live rows of the partitions listed in ``values`` (one column named
        like the partition column).  The list is short, one entry per partition, and
        becomes a filter, so only these partitions are read."""
        listed = [r[0] for r in values.select(self.partition_col).distinct().collect()]
        column = F.col(self.partition_col)
        wanted = column.isin([v for v in listed if v is not None])
        return self.read(spark).where(wanted | column.isNull() if None in listed else wanted)

    def replace_partitions(self, new_rows: DataFrame, touched: DataFrame) -> None:
        """Replace every partition in ``touched`` by its rows in ``new_rows``.

        Touched partitions without new rows get a tombstone.  ``new_rows``
        must only hold rows of touched partitions.
        """
        part = self.partition_col
        live = new_rows.select(*[F.col(f.name) for f in self.schema.fields]).withColumn(TOMBSTONE, F.lit(False))
        touched_keys = touched.select(part).distinct()
        with staged_rows(live, "partition_rows") as rows, staged_rows(touched_keys, "partition_keys") as keys:
            filled = rows.select(part).distinct()
            empty = keys.join(filled, keys[part].eqNullSafe(filled[part]), "left_anti")
            stones = empty.select(
                *[(F.col(part) if f.name == part else F.lit(None).cast(f.dataType)).alias(f.name)
                  for f in self.schema.fields],
                F.lit(True).alias(TOMBSTONE))
            (rows.unionByName(stones).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic")
             .partitionBy(part).parquet(self.path))
