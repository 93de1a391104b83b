"""Nothing is lost: split extracts, stopped refreshes, odd arrays, long histories, busy addresses."""

import tempfile

import pytest
from pyspark.sql import functions as F

from calltrail import schema as S
from calltrail.operators.timing import bursts, repeats_within
from calltrail.plans.models import linear_forecast
from calltrail.plans.publish import CHUNK_SCHEMA, publish_chunks, publish_dictionaries
from calltrail.sinks.collections import DocumentStore
from calltrail.streaming.incremental import IncrementalSummaryJob
from calltrail.streaming.landing import FirstLandingJob


def calls(spark, *rows):
    """Landed rows (event, create time, district, extract), made up for the test."""
    table = spark.createDataFrame([r for r in rows], f"{S.KEY} string, {S.CREATE} string, district string, load_batch long")
    missing = [F.lit(None).cast("string").alias(c) for c in S.CALL_FIELDS if c not in table.columns]
    return table.select("*", *missing, F.timestamp_seconds("load_batch").alias("loaded_at")).select(*S.CALL_FIELDS, "load_batch", "loaded_at")


def test_an_extract_spread_over_micro_batches_loses_no_record(spark):
    landing, work = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="landed-")
    job = FirstLandingJob(work)
    for event in ("a", "b", "a", "c"):
        calls(spark, (event, "2024-01-01T00:00:00.000", "1", 1)).coalesce(1).write.mode("append").parquet(landing)
        job.run(spark, landing, files_per_trigger=1)
    assert sorted(r[S.KEY] for r in job.result(spark).collect()) == ["a", "b", "c"]


def test_a_refresh_stopped_after_the_merge_is_right_after_a_replay(spark):
    job = IncrementalSummaryJob(tempfile.mkdtemp(prefix="refresh-"), republish=False)
    job._apply(calls(spark, ("a", "2024-10-01T00:00:00.000", "1", 1), ("b", "2024-10-02T00:00:00.000", "1", 1)), 0)
    moved = calls(spark, ("a", "2024-11-01T00:00:00.000", "1", 2))
    whole, job.summary.refresh_months = job.summary.refresh_months, lambda *_: (_ for _ in ()).throw(RuntimeError("stopped"))
    with pytest.raises(RuntimeError):
        job._apply(moved, 1)
    job.summary.refresh_months = whole
    job._apply(moved, 1)
    found = {r[S.YEAR_MONTH]: r.n for r in job.result(spark).groupBy(S.YEAR_MONTH).agg(F.sum(S.COUNT_MEASURE).alias("n")).collect()}
    assert found == {"2024-10": 1, "2024-11": 1}


def test_forecast_continues_a_known_trend_for_all_districts(spark):
    rows = [("up", 100 + m, 10 + 2 * m) for m in range(60)] + [("gone", 100, 8), ("gone", 101, 8)]
    found = linear_forecast(spark.createDataFrame(rows, "district string, month_idx int, incidents long"), 3).collect()
    assert [round(r.forecast_incidents, 6) for r in found if r.district == "up"] == [130, 132, 134]
    assert len(found) == 6 and len({r.month_start for r in found}) == 3
    assert all(r.forecast_incidents == 0 for r in found if r.district == "gone")


def test_busy_addresses(spark):
    rows = spark.range(80_000).select(F.lit("x").alias("k"), F.col("id").alias("t"))
    assert repeats_within(rows, "k", "t", 1000).where("is_repeat").count() == 79_999
    times = ["2024-01-01 23:40:00", "2024-01-01 23:59:00", "2024-01-02 00:29:00", "2024-01-02 01:00:00"]
    found = bursts(spark.createDataFrame([("x", t) for t in times], "k string, t string").withColumn(
        "t", F.col("t").cast("timestamp_ntz")), "k", "t", 30).orderBy("burst_start").collect()
    assert [(str(r.burst_end), r.calls) for r in found] == [(times[2], 3), (times[3], 1)]


def test_each_chunk_and_dimension_is_a_collection(spark):
    store = DocumentStore(tempfile.mkdtemp(prefix="store-"))
    rows = spark.range(3).select(F.col("id").cast("int").alias("chunk_id"), *(
        F.lit(None).cast(f.dataType).alias(f.name) for f in S.SUMMARY_SCHEMA.fields))
    assert publish_chunks(rows, store).count() == 3 and store.read(spark, "chunk_2").count() == 1
    assert publish_chunks(rows.limit(1), store).count() == 1 and not store.exists(spark, "chunk_2")
    assert publish_chunks(rows.limit(0), store).schema.names == CHUNK_SCHEMA.names
    publish_dictionaries(spark.createDataFrame([("beat", 0, "1")], "column_name string, id int, value string"), store)
    assert store.read(spark, "beat").count() == 1
