"""Streaming jobs: a stop and restart gives the same result as one run.

The landed rows are made up for the test.
"""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from calltrail import schema as S
from calltrail.streaming.incremental import IncrementalSummaryJob
from calltrail.streaming.landing import CorrectionAlertJob, DailyCountsJob, FirstLandingJob


def _row(ev, create, district, batch, minute=0):
    rec = dict.fromkeys(S.CALL_FIELDS, "X")
    rec.update(event_number=ev, create_time_incident=create, district=district,
               dispatch_time_primary_unit=None, arrival_time_primary_unit=None, closed_time_incident=None)
    rec["load_batch"] = batch
    rec["loaded_at"] = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=batch, minutes=minute)
    return rec


# Batches of made-up extracts: a correction moves E1 to another month, then
# E2's newest version loses its district, and a copy of E3 lands again.
BATCHES = [
    [_row("E1", "2019-10-01T09:00:00.000", "1", 1), _row("E2", "2019-10-05T09:00:00.000", "2", 1),
     _row("E3", "2019-11-01T00:00:00.000", "3", 1), _row("E3", "2019-11-01T00:00:00.000", "3", 1, 5)],
    [_row("E1", "2019-12-01T09:00:00.000", "1", 2), _row(None, "2019-12-02T00:00:00.000", "4", 2)],
    [_row("E2", "2019-10-06T09:00:00.000", None, 3), _row("E3", "2019-11-01T00:00:00.000", "3", 3)],
]


def _land(folder, batch_no, rows):
    table = pa.Table.from_pylist(rows, schema=pa.schema(
        [(c, pa.string()) for c in S.CALL_FIELDS] + [("load_batch", pa.int64()),
                                                      ("loaded_at", pa.timestamp("us", tz="UTC"))]))
    path = os.path.join(folder, f"extract-{batch_no:05d}.parquet")
    pq.write_table(table, path)
    os.utime(path, (1_600_000_000 + batch_no, 1_600_000_000 + batch_no))


@pytest.fixture()
def landing():
    return tempfile.mkdtemp(prefix="landing-")


def test_incremental_summary_moves_and_removes_months(spark, landing):
    work = tempfile.mkdtemp(prefix="incremental-")
    job = IncrementalSummaryJob(work, republish=False)
    _land(landing, 1, BATCHES[0])
    job.run(spark, landing, files_per_trigger=1)
    months = sorted(r[0] for r in job.result(spark).select(S.YEAR_MONTH).collect())
    assert months == ["2019-10", "2019-10", "2019-11"]
    _land(landing, 2, BATCHES[1])
    _land(landing, 3, BATCHES[2])
    job.run(spark, landing, files_per_trigger=1)
    job.run(spark, landing, files_per_trigger=1)  # nothing new: a no-op
    got = sorted((r[S.YEAR_MONTH], r["district"], r["num_incidents"]) for r in job.result(spark).collect())
    assert got == [("2019-11", "3", 1), ("2019-12", "1", 1), ("2019-12", "4", 0)]


def test_first_landing_and_alerts_survive_restart(spark, landing):
    work = tempfile.mkdtemp(prefix="dedup-")
    job = FirstLandingJob(work)
    alerts = CorrectionAlertJob(work)
    counts = DailyCountsJob(work)
    _land(landing, 1, BATCHES[0])
    _land(landing, 2, BATCHES[1])
    for j in (job, alerts, counts):
        j.run(spark, landing, files_per_trigger=1)
    _land(landing, 3, BATCHES[2])
    for j in (job, alerts, counts):
        j.run(spark, landing, files_per_trigger=1)
    records = job.result(spark).collect()
    assert len(records) == 6
    e3 = [r for r in records if r[S.KEY] == "E3"]
    assert len(e3) == 1 and e3[0]["first_load_batch"] == 1
    assert e3[0]["first_loaded_at"] == dt.datetime(2020, 1, 2)
    got = sorted((r[S.KEY], r["load_batch"], r["first_seen_batch"]) for r in alerts.result(spark).collect())
    assert got == [("E1", 2, 1), ("E2", 3, 1)]
    days = {str(r["day"]): (r["records"], r["events"]) for r in counts.result(spark).collect()}
    assert days == {"2019-10-01": (1, 1), "2019-10-05": (1, 1), "2019-11-01": (1, 1), "2019-12-01": (1, 1),
                    "2019-12-02": (1, 0), "2019-10-06": (1, 1)}


def test_daily_counts_read_the_extracts_once(spark, landing):
    """One stream finds new records and events, and stores nothing but numbers per day."""
    work = tempfile.mkdtemp(prefix="counts-")
    job = DailyCountsJob(work)
    assert job.result(spark).isEmpty()
    _land(landing, 1, BATCHES[0])
    job.run(spark, landing)
    assert len([name for name in os.listdir(work) if name.startswith("_checkpoint")]) == 1
    stored = [spark.read.parquet(f"{work}/{name}").columns for name in os.listdir(work) if not name.startswith("_checkpoint")]
    assert stored == [["day", "records", "events", "__tombstone", "micro_batch"]]


def test_first_landing_of_an_extract_in_two_files(spark, landing):
    """The second file of an extract, read in a later micro-batch, has the earlier landing time of one record."""
    job = FirstLandingJob(tempfile.mkdtemp(prefix="dedup-"))
    _land(landing, 1, [_row("E1", "2019-10-01T10:00:00.000", "1", 1, minute=9), _row("E2", "2019-10-01T10:00:00.000", "1", 1, minute=2)])
    _land(landing, 2, [_row("E1", "2019-10-01T10:00:00.000", "1", 1, minute=4), _row("E2", "2019-10-01T10:00:00.000", "1", 1, minute=7)])
    _land(landing, 3, [_row("E1", "2019-10-01T10:00:00.000", "1", 2)])
    job.run(spark, landing, files_per_trigger=1)
    found = {r[S.KEY]: (r["first_load_batch"], r["first_loaded_at"].minute) for r in job.result(spark).collect()}
    assert found == {"E1": (1, 4), "E2": (1, 2)} and job.result(spark).count() == 2


def _responses(folder, part, rows):
    schema = pa.schema([("response_id", pa.int64()), ("fetch_run", pa.int64()), ("run_date", pa.string()),
                        ("window_start", pa.string()), ("window_end", pa.string()), ("request_query", pa.string()),
                        ("attempt", pa.int32()), ("status_code", pa.int32()),
                        ("received_at", pa.timestamp("us", tz="UTC")), ("body", pa.string())])
    path = os.path.join(folder, f"responses-{part:03d}.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
    os.utime(path, (1_600_000_000 + part, 1_600_000_000 + part))


def _attempt(rid, attempt, status, body, minute):
    return {"response_id": rid, "fetch_run": 7, "run_date": "2019-02-10", "window_start": "2019-01-01",
            "window_end": "2019-02-10", "request_query": "made-up", "attempt": attempt, "status_code": status,
            "received_at": dt.datetime(2019, 2, 10, 1, minute, tzinfo=dt.timezone.utc), "body": body}


def test_fetch_ingest_replaces_a_window_with_its_newest_good_attempt(spark, landing):
    from calltrail.streaming.fetch import FetchIngestJob

    work = tempfile.mkdtemp(prefix="fetch-")
    job = FetchIngestJob(work)
    # Made-up responses: an error, a good attempt, a cut-short body, then a newer good attempt.
    _responses(landing, 1, [_attempt(1, 1, 500, '{"error": true}', 0),
                            _attempt(2, 2, 200, '[{"event_number": "E1"}, {"event_number": "E2"}]', 1)])
    job.run(spark, landing, files_per_trigger=1)
    assert sorted(r[S.KEY] for r in job.result(spark).collect()) == ["E1", "E2"]
    _responses(landing, 2, [_attempt(3, 3, 200, '[{"event_number": "E1"', 2)])
    _responses(landing, 3, [_attempt(4, 4, 200, '[{"event_number": "E3", "priority": 2}]', 3)])
    job.run(spark, landing, files_per_trigger=1)
    got = [(r[S.KEY], r["priority"], r["fetch_run"]) for r in job.result(spark).collect()]
    assert got == [("E3", "2", 7)]
    rejected = sorted(r["response_id"] for r in job.rejected.read(spark).collect())
    assert rejected == [1, 3]


def test_fetch_ingest_stores_many_runs_in_few_partitions(spark, landing):
    from calltrail.streaming.fetch import FetchIngestJob

    work = tempfile.mkdtemp(prefix="fetch-")
    job = FetchIngestJob(work)
    # Made-up responses: one call for each of 200 fetch runs, and a newer attempt for one run.
    _responses(landing, 1, [_attempt(n, 1, 200, f'[{{"event_number": "E{n}"}}]', 0) | {"fetch_run": n} for n in range(200)])
    _responses(landing, 2, [_attempt(900, 2, 200, '[{"event_number": "N"}]', 1) | {"fetch_run": 70}])
    job.run(spark, landing, files_per_trigger=1)
    got = {r["fetch_run"]: r[S.KEY] for r in job.result(spark).collect()}
    assert got == {n: f"E{n}" for n in range(200)} | {70: "N"} and job.result(spark).count() == 200
    folders = [path for path, _, files in os.walk(f"{work}/raw_extract") if any(f.endswith(".parquet") for f in files)]
    assert len(folders) <= 8


def test_incremental_summary_equals_full_refresh(spark, data_root):
    from calltrail.plans.calls import raw_calls, summary_frame

    d = f"{data_root}/sf0.001"
    staged = tempfile.mkdtemp(prefix="staged-") + "/files"
    raw_calls(spark, d).repartitionByRange(6, "load_batch").sortWithinPartitions("load_batch") \
        .write.mode("overwrite").parquet(staged)
    parts = sorted(f for f in os.listdir(staged) if f.startswith("part-") and f.endswith(".parquet"))
    landing = tempfile.mkdtemp(prefix="landing-")
    job = IncrementalSummaryJob(tempfile.mkdtemp(prefix="incremental-"), republish=False)
    for i, name in enumerate(parts):
        os.link(os.path.join(staged, name), os.path.join(landing, name))
        os.utime(os.path.join(landing, name), (1_600_000_000 + i, 1_600_000_000 + i))
        if i in (2, len(parts) - 1):  # stop after three extracts, then restart
            job.run(spark, landing, files_per_trigger=2)
    incremental = job.result(spark)
    full = summary_frame(spark, d)
    assert incremental.exceptAll(full).count() == 0
    assert full.exceptAll(incremental).count() == 0
