"""Watching the calls: incidents with many callers, open calls, unusual days, places filled in, new fields of the API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltrail import schema as S
from calltrail.functions.times import epoch_seconds, parse_time
from calltrail.operators.calls import clean_call_values
from calltrail.operators.incidents import link_incidents
from calltrail.operators.occupancy import open_by_hour
from calltrail.operators.places import fill_by_address
from calltrail.plans.calls import clean_call_frame, raw_calls
from calltrail.session import run_dir
from calltrail.sinks.files import stage_table
from calltrail.sources.api import field_inventory
from calltrail.sources.tables import read_table

PLACES = ["beat", "district", "cpd_neighborhood", "community_council_neighborhood"]
BASELINE_WEEKS, LEAST_CALLS, DEVIATIONS = 8, 3, 3


def linked_incident_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incident that each event belongs to, so that one with many callers counts once."""
    return link_incidents(clean_call_values(raw_calls(spark, data_dir), [S.KEY, S.CREATE, "incident_type_id", S.LONGITUDE, S.LATITUDE]))


def concurrent_open_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district and hour, the most calls open at once and the seconds that calls were open."""
    created, closed = epoch_seconds(parse_time(S.CREATE)), epoch_seconds(parse_time(S.CLOSED))
    calls = clean_call_frame(spark, data_dir).select("district", created.alias("opened"), closed.alias("closed")).where("closed > opened")
    hours = open_by_hour(calls, "district", "opened", "closed")
    start = F.expr("timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, hour)")
    return hours.select("district", start.alias("hour"), "peak_open", "open_seconds")


def call_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with far more calls of a type in a district than on that weekday in the eight weeks before.

    Every daily count is sent to the days whose baseline it belongs to, so days without calls need no rows.
    """
    group = ["district", "incident_type_id"]
    daily = clean_call_frame(spark, data_dir).select(*group, F.to_date(parse_time(S.CREATE)).alias("day")).where(
        "day is not null").groupBy(*group, "day").agg(F.count("*").alias("n"))
    daily = stage_table(daily, f"{run_dir(spark, 'volume_alerts')}/daily")
    weeks = daily.select(*group, "n", F.col("day").alias("__day"), F.explode(F.sequence(F.lit(0), F.lit(BASELINE_WEEKS))).alias("week"))
    before = F.col("week") > 0
    days = weeks.groupBy(*group, F.expr("date_add(__day, 7 * week)").alias("day")).agg(
        F.sum(F.when(~before, F.col("n"))).alias("calls"), F.coalesce(F.sum(F.when(before, F.col("n"))), F.lit(0)).alias("s"),
        F.coalesce(F.sum(F.when(before, F.col("n") * F.col("n"))), F.lit(0)).alias("q")).where(F.col("calls") >= LEAST_CALLS)
    first = daily.agg(F.date_add(F.min("day"), 7 * BASELINE_WEEKS).alias("__first"))
    excess = BASELINE_WEEKS * F.col("calls") - F.col("s")
    unusual = (excess > 0) & (excess * excess > DEVIATIONS**2 * (BASELINE_WEEKS * F.col("q") - F.col("s") * F.col("s")))
    return days.where(unusual).join(F.broadcast(first), F.col("day") >= F.col("__first")).select(
        *group, "day", "calls", (F.col("s") / BASELINE_WEEKS).alias("usual"))


def fill_missing_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean calls with missing beats, districts and neighbourhoods taken from other calls at their address."""
    calls = clean_call_frame(spark, data_dir).select(S.KEY, S.CREATE, "address_x", *PLACES)
    return fill_by_address(stage_table(calls, f"{run_dir(spark, 'filled_places')}/calls"), PLACES)


def api_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field that the API returned, with its JSON types, and whether the call records declare it."""
    good = read_table(spark, data_dir, "api_responses").where("status_code = 200").select("run_date", "body")
    found = field_inventory(good)
    return found.select("field", "json_type", "records", F.col("first").alias("first_run_date"), F.col("last").alias("last_run_date"),
                        F.col("field").isin(S.CALL_FIELDS).alias("declared"))
