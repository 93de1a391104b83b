"""The windowed API source, file readers and column helpers.

API pages and JSON files here are made up for the test.
"""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from calltrail import schema as S
from calltrail.operators.columns import arrange_columns, select_by_role, stringify_columns, union_batches
from calltrail.sources.files import read_json_arrays, read_json_lines
from calltrail.sources.http import month_windows, register


def test_month_windows_example():
    got = month_windows(dt.date(2019, 1, 1), dt.date(2019, 6, 15))
    assert [(a.isoformat(), b.isoformat()) for a, b in got] == [
        ("2019-01-01", "2019-02-28"), ("2019-03-01", "2019-03-31"),
        ("2019-04-01", "2019-04-30"), ("2019-05-01", "2019-06-15")]


def _pages(folder, pages):
    for name, content in pages.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(content)


def test_api_source_reads_pages_per_window(spark):
    folder = tempfile.mkdtemp(prefix="pages-")
    _pages(folder, {
        "2019-01-01_2019-02-28_0.json": json.dumps([{"event_number": "E1", "priority": 1},
                                                    {"event_number": "E2", "extra": "x"}]),
        "2019-01-01_2019-02-28_2.json": "[]", "2019-03-01_2019-04-15_3.json": "[]",
        "2019-03-01_2019-04-15_0.json": json.dumps([{"event_number": "E3", "district": "N/A"},
                                                    {"event_number": "E4"}]),
        "2019-03-01_2019-04-15_2.json": json.dumps([{"event_number": "E5", "closed_time_incident": "soon"}]),
    })
    register(spark)
    df = (spark.read.format("callapi").option("url", f"file://{folder}")
          .option("start", "2019-01-01").option("end", "2019-04-15").option("page_size", "2").load())
    rows = sorted((r["event_number"], r["priority"], r["district"], r["window_start"]) for r in df.collect())
    assert rows == [("E1", "1", None, "2019-01-01"), ("E2", None, None, "2019-01-01"),
                    ("E3", None, "N/A", "2019-03-01"), ("E4", None, None, "2019-03-01"),
                    ("E5", None, None, "2019-03-01")]


def test_api_source_single_window_sample(spark):
    folder = tempfile.mkdtemp(prefix="pages-")
    _pages(folder, {"2024-01-01_2024-12-31_0.json": json.dumps([{"event_number": f"E{i}"} for i in range(3)]),
                    "2024-01-01_2024-12-31_3.json": json.dumps([{"event_number": "E9"}])})
    register(spark)
    df = (spark.read.format("callapi").option("url", f"file://{folder}").option("single_window", "true")
          .option("start", "2024-01-01").option("end", "2024-12-31").option("limit", "2").load())
    assert sorted(r["event_number"] for r in df.collect()) == ["E0", "E1"]


def test_api_source_prunes_windows_by_filter(spark):
    folder = tempfile.mkdtemp(prefix="pages-")
    # The first window answers with a made-up error: fetching it would fail the job.
    _pages(folder, {"2019-01-01_2019-02-28_0.json": '{"error": true}',
                    "2019-03-01_2019-04-15_0.json": json.dumps([{"event_number": "E3",
                                                                 "create_time_incident": "2019-03-05T01:00:00.000"}]),
                    "2019-03-01_2019-04-15_1.json": "[]"})
    register(spark)
    df = (spark.read.format("callapi").option("url", f"file://{folder}")
          .option("start", "2019-01-01").option("end", "2019-04-15").load())
    assert [r["event_number"] for r in df.where(F.col("window_start") >= "2019-03-01").collect()] == ["E3"]
    late = df.where(F.col("create_time_incident") >= "2019-03-02")
    assert [r["event_number"] for r in late.collect()] == ["E3"]


def test_api_source_fails_on_error_object(spark):
    folder = tempfile.mkdtemp(prefix="pages-")
    _pages(folder, {"2019-01-01_2019-01-20_0.json": '{"error": true, "message": "made up"}'})
    register(spark)
    df = (spark.read.format("callapi").option("url", f"file://{folder}")
          .option("start", "2019-01-01").option("end", "2019-01-20").load())
    with pytest.raises(Exception):
        df.collect()


@pytest.fixture
def history():
    """Made-up pages of one window: of different sizes, some after an error or a body that was cut short."""
    folder = tempfile.mkdtemp(prefix="pages-")
    record = lambda i, created: {"event_number": f"E{i}", "create_time_incident": created}
    _pages(folder, {
        "2019-01-01_2019-01-20_0.json": json.dumps([record(1, "2019-01-01T00:00:00.000"), record(2, "2019-01-20 23:59:59"), record(2, "2019-01-20 23:59:59")]),
        "2019-01-01_2019-01-20_0.0.json": '{"error": true}', "2019-01-01_2019-01-20_0.1.json": '[{"event_number": "E1"',
        "2019-01-01_2019-01-20_3.json": json.dumps([record(3, "2019-01-21T00:00:00.000"), record(4, "soon"), record(5, "2019-01-20T23:59:59.999")]),
        "2019-01-01_2019-01-20_6.0.json": "[", "2019-01-01_2019-01-20_6.json": "[]"})
    return folder


def test_json_lines_and_arrays(spark):
    folder = tempfile.mkdtemp(prefix="json-")
    os.makedirs(f"{folder}/lines")
    os.makedirs(f"{folder}/arrays")
    _pages(f"{folder}/lines", {"part-0.json": '{"priority":"01","num_incidents":3}\n{"priority": \n',
                               "part-1.json": "", "_SUCCESS": "", ".part-0.json.crc": "x"})
    _pages(f"{folder}/arrays", {"b.json": json.dumps([{"priority": "01"}, {"beat": "2"}], indent=6),
                                "a.json": json.dumps([{"district": "5"}]), "_SUCCESS": ""})
    lines = read_json_lines(spark, f"{folder}/lines", S.SUMMARY_SCHEMA).collect()
    assert len(lines) == 2
    good = [r for r in lines if r["corrupt_record"] is None]
    assert good[0]["priority"] == "01" and good[0]["num_incidents"] == 3
    arrays = read_json_arrays(spark, f"{folder}/arrays", S.SUMMARY_SCHEMA).collect()
    assert [(r["file_name"], r["district"], r["priority"], r["beat"]) for r in arrays][0] == ("a.json", "5", None, None)
    assert len(arrays) == 3


def test_column_helpers(spark):
    df = spark.createDataFrame([(1, "a", 2.5, 3)], "num_incidents long, beat string, x_timedelta double, h int")
    assert select_by_role(df, "measures").columns == ["x_timedelta"]
    assert select_by_role(df, "dimensions").columns == ["beat", "h"]
    assert arrange_columns(df, ["beat"], ["h"]).columns == ["beat", "num_incidents", "x_timedelta"]
    assert stringify_columns(df).first()["x_timedelta"] == "2.5"
    other = spark.createDataFrame([("b", 7)], "beat string, extra int")
    merged = union_batches([df, other]).orderBy("beat").collect()
    assert merged[1]["extra"] == 7 and merged[1]["num_incidents"] is None
