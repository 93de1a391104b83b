"""Operational analytics over clean calls: response times, workload, hotspots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calltrail import schema as S
from calltrail.functions.times import parse_time
from calltrail.operators.summary import with_year_month
from calltrail.operators.timing import bursts, epoch_micros, repeats_within
from calltrail.plans.calls import clean_call_frame
from calltrail.session import run_dir
from calltrail.sinks.files import stage_table

ARRIVAL = "create_arrival_timedelta"
TOP_K = 10
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20190101
BROADCAST_ROWS = 100_000
DECIMAL_TEXT = r"^([+-]?)([0-9]*)(?:\.([0-9]*))?$"


def _with_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_call_frame(spark, data_dir).where(F.col(ARRIVAL).isNotNull())


def response_time_quantiles_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of call-to-arrival minutes per priority and year.

    ``percentile_approx`` keeps a mergeable sketch per task (rank error
    about n/10000), so a large group never has to be sorted in one place.
    """
    calls = _with_arrival(spark, data_dir)
    grouped = calls.groupBy("priority", S.CREATE_YEAR).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(ARRIVAL, [0.5, 0.9], 10000).alias("__q"))
    return grouped.select("priority", S.CREATE_YEAR, "n",
                          F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"))


def approx_distinct_addresses_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean calls and an estimate of distinct addresses per month label (HyperLogLog++)."""
    calls = with_year_month(clean_call_frame(spark, data_dir))
    return calls.groupBy(S.YEAR_MONTH).agg(
        F.count(F.lit(1)).alias("calls"),
        F.approx_count_distinct("address_x", 0.01).alias("approx_addresses"))


def hourly_call_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls and mean call-to-arrival minutes by day of week (1 = Sunday) and hour."""
    created = parse_time(S.CREATE)
    calls = clean_call_frame(spark, data_dir).where(created.isNotNull())
    return calls.groupBy(F.dayofweek(created).alias("day_of_week"), F.hour(created).alias("hour")).agg(
        F.count(F.lit(1)).alias("calls"), F.avg(ARRIVAL).alias("avg_create_arrival"))


def decimal_cell(text: Column | str, scale_digits: int = 2) -> Column:
    """``floor(value * 10^scale_digits)`` of decimal text, computed on the digits.

    Exact for any number of decimals: the point is shifted in the text, and
    a negative value with further non-zero digits steps one cell down.
    """
    col = F.col(text) if isinstance(text, str) else text
    sign = F.regexp_extract(col, DECIMAL_TEXT, 1)
    whole = F.regexp_extract(col, DECIMAL_TEXT, 2)
    frac = F.regexp_extract(col, DECIMAL_TEXT, 3)
    shifted = F.concat(F.when(whole == "", F.lit("0")).otherwise(whole),
                       F.rpad(F.substring(frac, 1, scale_digits), scale_digits, "0"))
    base = shifted.try_cast("decimal(38,0)")
    rest_nonzero = frac.rlike(f"^[0-9]{{{scale_digits}}}[0-9]*[1-9]")
    value = F.when(sign == "-", -base - F.when(rest_nonzero, 1).otherwise(0)).otherwise(base)
    return value.cast("long")


def is_nonzero_decimal(c: str) -> Column:
    col = F.col(c)
    return col.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$") & col.rlike("[1-9]")


def geo_grid_call_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean calls per 0.01-degree cell and create year."""
    calls = clean_call_frame(spark, data_dir).where(
        parse_time(S.CREATE).isNotNull() & is_nonzero_decimal(S.LONGITUDE) & is_nonzero_decimal(S.LATITUDE))
    return calls.groupBy(S.CREATE_YEAR, decimal_cell(S.LONGITUDE).alias("lon_cell"),
                         decimal_cell(S.LATITUDE).alias("lat_cell")).agg(F.count(F.lit(1)).alias("calls"))


def top_addresses_by_district(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` addresses with most clean calls per district.

    ``row_number() <= k`` lets Spark keep only each task's best ``k`` rows
    per district before the shuffle (a window group limit).
    """
    calls = clean_call_frame(spark, data_dir).where(F.col("address_x").isNotNull())
    counts = calls.groupBy("district", "address_x").agg(F.count(F.lit(1)).alias("calls"))
    order = Window.partitionBy("district").orderBy(F.col("calls").desc(), F.col("address_x").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("district", F.col("rank").cast("int"), "address_x", "calls")


def disposition_mix_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean calls per call type and disposition, with the share of the type's calls."""
    calls = clean_call_frame(spark, data_dir)
    counts = calls.groupBy("incident_type_id", "disposition_text").agg(F.count(F.lit(1)).alias("calls"))
    total = F.sum("calls").over(Window.partitionBy("incident_type_id"))
    return counts.withColumn("share", F.col("calls") / total)


def calls_per_beat_rolling_28d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily clean calls per beat with a trailing 28-day total (calendar days)."""
    created = parse_time(S.CREATE)
    calls = clean_call_frame(spark, data_dir).where(F.col("beat").isNotNull() & created.isNotNull())
    daily = calls.groupBy("beat", F.to_date(created).alias("day")).agg(F.count(F.lit(1)).alias("calls_day"))
    trailing = (Window.partitionBy("beat").orderBy(F.unix_date("day")).rangeBetween(-27, 0))
    return daily.withColumn("calls_28d", F.sum("calls_day").over(trailing))


def repeat_calls_same_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per address: clean calls and those following another call there within 24 hours."""
    created = parse_time(S.CREATE)
    calls = clean_call_frame(spark, data_dir).where(F.col("address_x").isNotNull() & created.isNotNull())
    timed = calls.select("address_x", epoch_micros(created).alias("__t"))
    flagged = repeats_within(timed, "address_x", "__t", 24 * 3600 * 1_000_000)
    return flagged.groupBy("address_x").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if("is_repeat").alias("repeat_calls"))


def incident_bursts_by_address(spark: SparkSession, data_dir: str, gap_minutes: int = 30,
                               min_calls: int = 3) -> DataFrame:
    """Bursts of at least ``min_calls`` calls at one address, each within the gap of the previous."""
    created = parse_time(S.CREATE)
    calls = clean_call_frame(spark, data_dir).where(F.col("address_x").isNotNull() & created.isNotNull())
    found = bursts(calls.select("address_x", created.alias("__t")), "address_x", "__t", gap_minutes)
    return found.where(F.col("calls") >= min_calls).select("address_x", "burst_start", "burst_end", "calls")


def district_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents and mean call-to-arrival per district and month, per district, and overall."""
    calls = with_year_month(clean_call_frame(spark, data_dir))
    rolled = calls.rollup("district", S.YEAR_MONTH).agg(
        F.grouping_id().alias("__g"),
        F.count(S.KEY).alias("incidents"),
        F.avg(ARRIVAL).alias("avg_create_arrival"))
    level = (F.when(F.col("__g") == 0, F.lit("district_month"))
             .when(F.col("__g") == 1, F.lit("district")).otherwise(F.lit("all")))
    return rolled.select(level.alias("level"), "district", S.YEAR_MONTH, "incidents", "avg_create_arrival")


def stratified_call_sample(spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION,
                           seed: int = SAMPLE_SEED) -> DataFrame:
    """A reproducible Bernoulli sample of clean calls, independent per row within every district.

    Each row is kept when a seeded hash of its record falls below
    ``fraction``; the decision depends only on the row and the seed, not on
    partitioning or row order.
    """
    calls = clean_call_frame(spark, data_dir)
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in S.CALL_FIELDS]), F.lit(1_000_000))
    kept = calls.where(draw < F.lit(int(round(fraction * 1_000_000))))
    return kept.select(S.KEY, S.CREATE, "district", "address_x", "incident_type_id")


def response_time_outliers(spark: SparkSession, data_dir: str, q: float = 0.99) -> DataFrame:
    """Clean calls slower than the approximate ``q`` quantile of their priority.

    Thresholds come from a mergeable quantile sketch per priority.  The few
    priorities are sent to the calls; should there ever be more than
    ``BROADCAST_ROWS``, Spark chooses the join.  The cleaned columns are stored once for both uses.
    """
    folder = run_dir(spark, "response_time_outliers")
    calls = stage_table(_with_arrival(spark, data_dir).select("priority", S.KEY, S.CREATE, ARRIVAL), f"{folder}/calls")
    thresholds = stage_table(calls.groupBy(F.col("priority").alias("__priority")).agg(
        F.percentile_approx(ARRIVAL, q, 10000).alias("threshold")), f"{folder}/thresholds")
    if thresholds.count() <= BROADCAST_ROWS:
        thresholds = F.broadcast(thresholds)
    slow = F.col("priority").eqNullSafe(F.col("__priority")) & (F.col(ARRIVAL) > F.col("threshold"))
    return calls.join(thresholds, slow).select("priority", "threshold", S.KEY, S.CREATE, ARRIVAL)


ARRIVAL_TARGET_MINUTES = 10.0


def arrival_within_target_by_district(spark: SparkSession, data_dir: str,
                                      target_minutes: float = ARRIVAL_TARGET_MINUTES) -> DataFrame:
    """Per district and month label: calls with a call-to-arrival time, those at or
    under ``target_minutes``, and their share — a service-level compliance report."""
    calls = with_year_month(_with_arrival(spark, data_dir))
    grouped = calls.groupBy("district", S.YEAR_MONTH).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col(ARRIVAL) <= F.lit(target_minutes)).alias("within_target"))
    return grouped.withColumn("share", F.col("within_target") / F.col("calls"))
