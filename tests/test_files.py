"""Round trips through CSV, JSON Lines and JSON array files keep every value."""

import datetime as dt
import json
import os
import tempfile

import pandas as pd

from calltrail import schema as S
from calltrail.sinks.files import read_csv, write_csv, write_named_files


def _odd_rows():
    # Made-up values with the awkward characters landed data can hold.
    texts = [None, "", " padded ", 'quote " inside', "comma, here", "brace {}{", "slash \\ /", "Ünïcødé ñ",
             "x" * 700, "line\nbreak", '""', "\\N", "null"]
    rows = []
    for i, t in enumerate(texts):
        fields = [t if j % 2 == i % 2 else f"v{i}" for j in range(len(S.CALL_FIELDS))]
        rows.append(tuple(fields) + (i, dt.datetime(2024, 1, 2, 3, 4, 5, 123456 + i)))
    return rows


def test_csv_round_trip_keeps_everything(spark):
    df = spark.createDataFrame(_odd_rows(), S.LANDED_SCHEMA)
    out = tempfile.mkdtemp(prefix="csv-") + "/calls"
    write_csv(df, out)
    back = read_csv(spark, out, S.LANDED_SCHEMA)
    assert back.exceptAll(df).count() == 0
    assert df.exceptAll(back).count() == 0


def test_named_files_written(spark):
    root = tempfile.mkdtemp(prefix="named-")
    df = spark.createDataFrame([(f"{root}/a/x.json", "[1]"), (f"{root}/b/y.json", "")], "p string, t string")
    sizes = {r["path"]: r["bytes"] for r in write_named_files(df, "p", "t").collect()}
    assert sizes == {f"{root}/a/x.json": 3, f"{root}/b/y.json": 0}
    assert open(f"{root}/a/x.json").read() == "[1]"
    assert sorted(os.listdir(f"{root}/a")) == ["x.json"]


def _files_frame(spark, files):
    rows = [(i, folder, name, content, len(content.encode()), dt.datetime(2026, 1, 1))
            for i, (folder, name, content) in enumerate(files)]
    return spark.createDataFrame(rows, S.LANDED_FILES_SCHEMA)


def test_csv_files_are_bounded(spark):
    from calltrail.sinks.files import read_csv, write_csv

    out = tempfile.mkdtemp(prefix="csv-") + "/rows"
    df = spark.range(7).coalesce(1).selectExpr("id", "concat('line\n', id) AS text")
    write_csv(df, out, max_records=3)
    assert len([name for name in os.listdir(out) if name.endswith(".csv")]) == 3
    assert sorted(map(tuple, read_csv(spark, out, df.schema).collect())) == [(n, f"line\n{n}") for n in range(7)]


def test_new_documents_are_built_once(spark):
    from pyspark.sql import functions as F

    from calltrail.sinks.collections import DocumentStore

    built = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def key(number):
        built.add(1)
        return f"key {number}"

    store = DocumentStore(tempfile.mkdtemp(prefix="documents-"))
    store.append_new(spark.range(0, 5, 1, 1).select(key("id").alias("key")), "made_up", "key")
    assert store.read(spark, "made_up").count() == built.value == 5
