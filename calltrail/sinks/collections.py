"""Named collections of documents, written and read through a Spark source.

A store is a root location plus a Spark data source format.  The default
keeps each collection as a Parquet folder ``<root>/collection=<name>``; a
document-database connector can be plugged in through ``fmt`` and
``options`` (the connector's format name and its connection options),
in which case the collection name is passed as the ``collection`` option.
All writes run on executors.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from calltrail.sinks.files import PARQUET_CODEC, staged_rows

_FILE_FORMATS = {"parquet", "json", "orc", "csv"}


@dataclass
class DocumentStore:
    root: str
    fmt: str = "parquet"
    options: dict = field(default_factory=dict)

    @property
    def file_based(self) -> bool:
        return self.fmt in _FILE_FORMATS

    @property
    def _write_options(self) -> dict:
        return ({"compression": PARQUET_CODEC} if self.fmt == "parquet" else {}) | self.options

    def location(self, collection: str) -> str:
        return f"{self.root.rstrip('/')}/collection={collection}"

    def _writer(self, df: DataFrame, collection: str, mode: str):
        writer = df.write.format(self.fmt).mode(mode).options(**self._write_options)
        if not self.file_based:
            writer = writer.option("collection", collection)
        return writer

    def _save(self, writer, collection: str) -> None:
        if self.file_based:
            writer.save(self.location(collection))
        else:
            writer.save()

    def exists(self, spark: SparkSession, collection: str) -> bool:
        if not self.file_based:
            return True
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.location(collection))
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(path)

    def read(self, spark: SparkSession, collection: str, schema: T.StructType | None = None) -> DataFrame:
        """All documents of a collection; a missing or empty collection gives no rows."""
        if not self.exists(spark, collection):
            if schema is None:
                raise FileNotFoundError(self.location(collection))
            return spark.createDataFrame([], schema)
        reader = spark.read.format(self.fmt).options(**self.options)
        if schema is not None:
            reader = reader.schema(schema)
        if self.file_based:
            return reader.load(self.location(collection))
        return reader.option("collection", collection).load()

    def replace(self, df: DataFrame, collection: str, partition_by: list[str] | None = None) -> None:
        """Replace the whole collection (stale documents and partitions go)."""
        writer = self._writer(df, collection, "overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        self._save(writer, collection)

    def replace_all(self, df: DataFrame, name: F.Column) -> None:
        """Replace the whole store: each value of ``name`` becomes the name of a collection.

        Files of all collections are written in one job, and collections that no longer exist go with it.
        """
        if self.file_based:
            df.withColumn("collection", name).write.format(self.fmt).mode("overwrite").options(**self._write_options).partitionBy("collection").save(self.root)
            return
        for (collection,) in df.select(name).distinct().collect():
            self.replace(df.where(name == collection), collection)

    def read_all(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """The documents of all collections of a file store; an empty store gives no rows."""
        return spark.read.format(self.fmt).options(**self.options).schema(schema).load(self.root).select(*schema.names)

    def collections(self, spark: SparkSession) -> list[str]:
        """The names of all collections that a file store holds."""
        jvm = spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        names = [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []
        return sorted(unquote(name.removeprefix("collection=")) for name in names if name.startswith("collection="))

    def count_documents(self, spark: SparkSession) -> DataFrame:
        """``collection`` and ``documents`` for each collection of a file store, all read by their names in one job."""
        names = self.collections(spark)
        if not names:
            return spark.createDataFrame([], "collection string, documents long")
        rows = spark.read.format(self.fmt).options(**self.options).option("basePath", self.root).load([self.location(name) for name in names])
        return rows.groupBy(F.col("collection").cast("string").alias("collection")).agg(F.count("*").alias("documents"))

    def append_new(self, df: DataFrame, collection: str, key: str) -> None:
        """Append documents whose ``key`` is not stored yet.

        Publishing the same documents again, or retrying a failed publish,
        adds nothing: keys already present are removed by an anti-join
        before the append.  Empty input writes nothing.  What is new is stored
        first, so that looking whether there is any does not build it twice.
        """
        spark = df.sparkSession
        if self.exists(spark, collection):
            stored = self.read(spark, collection, df.schema).select(key)
            df = df.join(stored, key, "left_anti")
        with staged_rows(df, "new_documents") as new:
            if not new.isEmpty():
                self._save(self._writer(new, collection, "append"), collection)


def text_of_double(c) -> F.Column:
    """Shortest decimal text of a double, with at least one digit after the point.

    Spark prints large and tiny doubles in scientific form (``1.0E7``); those
    are re-printed as plain decimals.
    """
    col = F.col(c) if isinstance(c, str) else c
    plain = col.cast("string")
    expanded = F.regexp_replace(col.cast("decimal(38,10)").cast("string"), "0+$", "")
    decimal = F.when(plain.contains("E"), expanded).otherwise(plain)
    return F.when(decimal.endswith("."), F.concat(decimal, F.lit("0"))).when(
        decimal.rlike(r"^-?[0-9]+$"), F.concat(decimal, F.lit(".0"))).otherwise(decimal)
