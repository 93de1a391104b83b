"""Fetch windows cover every day from the start to the run date exactly once."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from calltrail.operators.windows import plan_windows, tag_with_windows


def _plan(spark, run_dates):
    runs = spark.createDataFrame([(i, d) for i, d in enumerate(run_dates)], "fetch_run long, run_date string")
    return plan_windows(runs, "2019-01-01").orderBy("fetch_run", "window_no").collect()


def test_documented_example(spark):
    got = [(str(r["window_start"]), str(r["window_end"])) for r in _plan(spark, ["2019-06-15"])]
    assert got == [("2019-01-01", "2019-02-28"), ("2019-03-01", "2019-03-31"),
                   ("2019-04-01", "2019-04-30"), ("2019-05-01", "2019-06-15")]


def test_short_range_single_window(spark):
    got = [(str(r["window_start"]), str(r["window_end"])) for r in _plan(spark, ["2019-01-20", "2019-01-31"])]
    assert got == [("2019-01-01", "2019-01-20"), ("2019-01-01", "2019-01-31")]


@settings(max_examples=25, deadline=None)
@given(st.dates(min_value=dt.date(2019, 1, 1), max_value=dt.date(2027, 12, 31)))
def test_cover_each_day_once(spark, run_date):
    rows = _plan(spark, [run_date.isoformat()])
    day = dt.date(2019, 1, 1)
    for r in rows:
        assert r["window_start"] == day
        assert r["window_end"] >= r["window_start"]
        day = r["window_end"] + dt.timedelta(days=1)
    assert day == run_date + dt.timedelta(days=1)


def test_tagging_is_half_open(spark):
    runs = spark.createDataFrame([(0, "2019-06-15")], "fetch_run long, run_date string")
    windows = plan_windows(runs, "2019-01-01").select("window_start", "window_end")
    rows = spark.createDataFrame(
        [("2019-02-28 23:59:59.5",), ("2019-03-01 00:00:00",), ("2018-12-31 23:00:00",), (None,),
         ("2019-06-16 00:00:00",)], "t string")
    tagged = tag_with_windows(rows, F.col("t").cast("timestamp_ntz"), windows).collect()
    got = {r["t"]: (str(r["window_start"]), str(r["window_end"])) for r in tagged}
    assert got["2019-02-28 23:59:59.5"] == ("2019-01-01", "2019-02-28")
    assert got["2019-03-01 00:00:00"] == ("2019-03-01", "2019-03-31")
    assert got["2018-12-31 23:00:00"] == ("None", "None")
    assert got[None] == ("None", "None")
    assert got["2019-06-16 00:00:00"] == ("None", "None")
