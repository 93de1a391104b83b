"""Jobs over the landed extracts as landed: repeats, versions, validation, lateness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calltrail import schema as S
from calltrail.functions.addresses import normal_address
from calltrail.functions.times import in_day_range, parse_time, utc_date, year_month_label
from calltrail.operators.windows import plan_windows, tag_with_windows
from calltrail.plans.calls import raw_calls
from calltrail.session import run_dir
from calltrail.sinks.files import read_csv, write_csv, write_parquet

DATE_RANGE = ("2024-01-01", "2024-03-31")
FETCH_START = "2019-01-01"
TAG_RUN_DATE = "2027-01-08"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def calls_in_date_range(spark: SparkSession, data_dir: str, day_range: tuple[str, str] = DATE_RANGE) -> DataFrame:
    """Landed rows whose create time lies in ``[start, end + 1 day)``.

    Valid times sort as text, so plain text bounds let the scan skip row groups.
    """
    after = (dt.date.fromisoformat(day_range[1]) + dt.timedelta(days=1)).isoformat()
    raw = raw_calls(spark, data_dir).where((F.col(S.CREATE) >= day_range[0]) & (F.col(S.CREATE) < after))
    return raw.where(in_day_range(parse_time(S.CREATE), *day_range))


def tag_fetch_windows(spark: SparkSession, data_dir: str, start: str = FETCH_START,
                      run_date: str = TAG_RUN_DATE) -> DataFrame:
    """Each landed row with the fetch window its create time falls in."""
    runs = spark.range(1).select(F.lit(0).alias("fetch_run"), F.lit(run_date).alias("run_date"))
    windows = plan_windows(runs, start).select("window_start", "window_end")
    raw = raw_calls(spark, data_dir).select(S.KEY, S.CREATE, "load_batch")
    tagged = tag_with_windows(raw, parse_time(S.CREATE), windows)
    return tagged.select(S.KEY, S.CREATE, "load_batch", "window_start", "window_end")


def code_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label counts per call-type code and per priority."""
    raw = raw_calls(spark, data_dir)
    pairs = raw.select(F.inline(F.array(
        F.struct(F.lit("incident_type").alias("kind"), F.col("incident_type_id").alias("code"),
                 F.col("incident_type_desc").alias("label")),
        F.struct(F.lit("priority").alias("kind"), F.col("priority").alias("code"),
                 F.col("priority_color").alias("label")),
    )))
    return pairs.where(F.col("code").isNotNull()).groupBy("kind", "code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("label").alias("labels"),
        F.count_if(F.col("label").isNull()).alias("null_labels"),
    )


def address_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses written in several forms differing only in case or spacing."""
    raw = raw_calls(spark, data_dir).where(F.col("address_x").isNotNull())
    forms = raw.groupBy("address_x").agg(F.count(F.lit(1)).alias("__rows"))
    grouped = forms.groupBy(normal_address("address_x").alias("normal_address")).agg(
        F.count(F.lit(1)).alias("variants"), F.sum("__rows").alias("rows"))
    return grouped.where(F.col("variants") >= 2)


def call_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event number: versions, create range, ties at the newest, district, batches."""
    raw = raw_calls(spark, data_dir).where(F.col(S.KEY).isNotNull())
    recs = raw.groupBy(*S.CALL_FIELDS).agg(
        F.min("load_batch").alias("__fb"), F.max("load_batch").alias("__lb"))
    per_event = recs.groupBy(S.KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(S.CREATE).alias("first_create"),
        F.max(S.CREATE).alias("last_create"),
        F.min("__fb").alias("first_batch"),
        F.max("__lb").alias("last_batch"),
    )
    newest = recs.join(per_event.select(S.KEY, "last_create"), S.KEY).where(
        F.col(S.CREATE) == F.col("last_create"))
    ties = newest.groupBy(S.KEY).agg(
        F.count(F.lit(1)).alias("latest_ties"),
        F.bool_or(F.col("district").isNotNull()).alias("latest_has_district"))
    joined = per_event.join(ties, S.KEY, "left")
    return joined.select(
        S.KEY, "versions", "first_create", "last_create",
        F.coalesce("latest_ties", F.lit(0).cast("long")).alias("latest_ties"),
        F.coalesce("latest_has_district", F.lit(False)).alias("latest_has_district"),
        "first_batch", "last_batch")


def extract_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract: rows, exact repeats inside it, rows already landed earlier.

    Rows are first reduced to one row per (record, extract) with a count, so
    a record copied many times is one row per extract before the window
    that finds its first extract (bounded by the number of extracts).
    """
    raw = raw_calls(spark, data_dir)
    per_batch = raw.groupBy(*S.CALL_FIELDS, "load_batch").agg(F.count(F.lit(1)).alias("__n"))
    first = F.min("load_batch").over(Window.partitionBy(*S.CALL_FIELDS))
    flagged = per_batch.withColumn("__first", first)
    return flagged.groupBy("load_batch").agg(
        F.sum("__n").alias("rows"),
        (F.sum("__n") - F.count(F.lit(1))).alias("exact_repeats"),
        F.coalesce(F.sum(F.when(F.col("load_batch") > F.col("__first"), F.col("__n"))),
                   F.lit(0).cast("long")).alias("relanded"),
    )


def _is_decimal(c: str) -> F.Column:
    return F.col(c).rlike(DECIMAL_TEXT)


def validation_reasons(df: DataFrame) -> F.Column:
    """Array of failed check names for a landed row (empty when it passes)."""
    create, dispatch, arrival, closed = (parse_time(c) for c in S.TIME_FIELDS)

    def bad_coordinate(c: str) -> F.Column:
        return F.col(c).isNotNull() & (
            ~_is_decimal(c) | ~F.col(c).rlike("[1-9]"))

    checks = [
        ("null_event_number", F.col(S.KEY).isNull()),
        ("bad_create_time", create.isNull()),
        ("bad_dispatch_time", F.col(S.DISPATCH).isNotNull() & dispatch.isNull()),
        ("bad_arrival_time", F.col(S.ARRIVAL).isNotNull() & arrival.isNull()),
        ("bad_closed_time", F.col(S.CLOSED).isNotNull() & closed.isNull()),
        ("arrival_before_dispatch", F.coalesce(arrival < dispatch, F.lit(False))),
        ("bad_coordinates", bad_coordinate(S.LONGITUDE) | bad_coordinate(S.LATITUDE)),
        ("missing_district", F.col("district").isNull()),
    ]
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.filter(flags, lambda x: x.isNotNull())


def raw_call_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split landed rows into accepted and quarantined; count failures per extract and reason.

    The checked rows are stored once; the validated table, the quarantine
    (with all reasons) and the counts are all read from that copy.
    """
    out_dir = out_dir or run_dir(spark, "validation")
    raw = raw_calls(spark, data_dir)
    checked_path = write_parquet(raw.withColumn("reasons", validation_reasons(raw)), f"{out_dir}/checked")
    checked = spark.read.parquet(checked_path)
    write_parquet(checked.where(F.size("reasons") == 0).drop("reasons"), f"{out_dir}/validated")
    write_parquet(checked.where(F.size("reasons") > 0), f"{out_dir}/quarantine")
    reasons = checked.select("load_batch", F.explode("reasons").alias("reason"))
    return reasons.groupBy("load_batch", "reason").agg(F.count(F.lit(1)).alias("rows"))


def late_landing_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing lag in days per create month: rows, rows over a day late, worst lag."""
    raw = raw_calls(spark, data_dir)
    created = parse_time(S.CREATE)
    dated = raw.where(created.isNotNull()).select(
        year_month_label(F.year(created), F.month(created)).alias(S.YEAR_MONTH),
        F.datediff(utc_date("loaded_at"), F.to_date(created)).alias("lag_days"))
    return dated.groupBy(S.YEAR_MONTH).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag_days") > 1).alias("late_rows"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
    )


def raw_calls_csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the raw extract as CSV with a header and read it back, schema declared."""
    out_dir = out_dir or f"{run_dir(spark, 'csv_export')}/raw_calls"
    write_csv(raw_calls(spark, data_dir), out_dir)
    return read_csv(spark, out_dir, S.LANDED_SCHEMA)
