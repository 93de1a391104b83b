"""File sinks.  Every write replaces its target folder."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from calltrail.session import run_dir


#: Stored tables are packed tighter than by default, at about the same speed.
PARQUET_CODEC = "zstd"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Overwrite a Parquet dataset at ``path`` and return the path."""
    writer = df.write.mode("overwrite").option("compression", PARQUET_CODEC)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_json_lines(df: DataFrame, path: str, max_records: int = 0, codec: str = "none") -> str:
    """Overwrite a JSON Lines folder, with at most ``max_records`` in a file if given; NULL fields are omitted from objects."""
    df.write.mode("overwrite").option("ignoreNullFields", "true").option("maxRecordsPerFile", max_records).option("compression", codec).json(path)
    return path


CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "emptyValue": '""',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


CSV_RECORDS = 250_000


def write_csv(df: DataFrame, path: str, max_records: int = CSV_RECORDS) -> str:
    """Overwrite a CSV folder with a header line, losing nothing.

    NULL is written as an empty field and the empty string as ``""``, so the
    two stay apart; spaces are kept; quotes are doubled; timestamps keep
    microseconds and their offset.  Records may hold line breaks, so a file is
    always read by one task; ``max_records`` bounds what a file holds.
    """
    writer = df.write.mode("overwrite").option("maxRecordsPerFile", max_records)
    for key, value in CSV_OPTIONS.items():
        if key != "multiLine":
            writer = writer.option(key, value)
    writer.csv(path)
    return path


def read_csv(spark, path: str, schema) -> DataFrame:
    """Read CSV written by ``write_csv`` with a declared schema (no inference)."""
    reader = spark.read.schema(schema).option("mode", "FAILFAST")
    for key, value in CSV_OPTIONS.items():
        reader = reader.option(key, value)
    # Reading: a quoted empty field is the empty string; an unquoted empty
    # field comes back from the parser as a NUL marker, which maps to NULL.
    reader = reader.option("emptyValue", "").option("nullValue", "\u0000")
    return reader.csv(path)


def stage_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored table.

    Used to cut lineage before a result feeds several consumers: the stored
    table lives in the shared folder, so losing an executor later costs a
    re-read, not a recomputation of the whole plan.
    """
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def staged_rows(df: DataFrame, job: str) -> Iterator[DataFrame]:
    """``df`` stored in a new folder of its own, which is removed again on leaving the block."""
    spark = df.sparkSession
    folder = run_dir(spark, job)
    try:
        yield stage_table(df, folder)
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def qualified_path(target: str, root: str, working_dir: str) -> str:
    """``target`` with its file system, found as Spark's reader does: a path without a scheme lies on the default one."""
    if re.match("[A-Za-z][A-Za-z0-9+.-]*:", target):
        return target
    return root.rstrip("/") + target if target.startswith("/") else f"{working_dir.rstrip('/')}/{target}"


def write_named_files(df: DataFrame, path_col: str, text_col: str) -> DataFrame:
    """Write each row's ``text_col`` to the file named by ``path_col``.

    For outputs whose file names are fixed by an upstream convention (one
    file per input part, same name), which Spark's writers cannot choose.
    Each task writes its own rows through ``pyarrow.fs`` to the file system on
    which Spark would read the path, first to a hidden temporary name, then moved
    into place, so a retried task simply rewrites the same file.  Returns
    ``(path, bytes)`` per file written.
    """
    import pandas as pd

    from calltrail.session import ship_package

    ship_package(df.sparkSession)
    context = df.sparkSession.sparkContext
    default = context._jvm.org.apache.hadoop.fs.FileSystem.get(context._jsc.hadoopConfiguration())
    root, working_dir = default.getUri().toString(), default.getWorkingDirectory().toString()

    def write(batches):
        import uuid

        from pyarrow import fs as pafs

        for pdf in batches:
            sizes = []
            for target, text in zip(pdf[path_col], pdf[text_col]):
                full = qualified_path(target, root, working_dir)
                if full.startswith("file:"):
                    filesystem, path = pafs.LocalFileSystem(), "/" + full.removeprefix("file:").lstrip("/")
                else:
                    filesystem, path = pafs.FileSystem.from_uri(full)
                parent, _, name = path.rpartition("/")
                filesystem.create_dir(parent, recursive=True)
                tmp = f"{parent}/.{name}.{uuid.uuid4().hex}.tmp"
                data = (text or "").encode("utf-8")
                with filesystem.open_output_stream(tmp) as out:
                    out.write(data)
                filesystem.move(tmp, path)
                sizes.append(len(data))
            yield pd.DataFrame({"path": pdf[path_col].astype(str), "bytes": pd.Series(sizes, dtype="int64")})

    return df.select(path_col, text_col).mapInPandas(write, "path string, bytes long")
