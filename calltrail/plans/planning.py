"""Planning from past calls: how long callers wait, which calls follow which, and where to post units."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltrail import schema as S
from calltrail.functions.addresses import normal_address
from calltrail.functions.missing import is_missing
from calltrail.functions.times import epoch_seconds, parse_time
from calltrail.operators.coverage import choose_posts
from calltrail.operators.followups import followed_kinds
from calltrail.operators.survival import waiting_curve
from calltrail.plans.analytics import is_nonzero_decimal, decimal_cell
from calltrail.plans.calls import clean_call_frame
from calltrail.session import run_dir
from calltrail.sinks.files import stage_table

FOLLOWUP_SECONDS = 7 * 86_400
POSTS, REACH = 10, 10


def waiting_time_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per priority, the share of callers still waiting for a unit after each length of time.

    Calls closed before a unit arrived count as waiting until then, so they don't make the service look faster than it is.
    """
    created, arrived, closed = (epoch_seconds(parse_time(c)) for c in (S.CREATE, S.ARRIVAL, S.CLOSED))
    waits = clean_call_frame(spark, data_dir).select(
        "priority", (F.coalesce(arrived, closed) - created).alias("waited_seconds"), arrived.isNotNull().alias("served"))
    curve = waiting_curve(waits.where("waited_seconds >= 0"), "priority", "waited_seconds", "served")
    return curve.select("priority", "waited_seconds", "at_risk", "arrived", "still_waiting")


def followup_call_patterns(spark: SparkSession, data_dir: str, within: int = FOLLOWUP_SECONDS) -> DataFrame:
    """Pairs of call types where the second follows the first at the same address, and how much more often than after any call."""
    place = F.when(~is_missing(normal_address("address_x")), normal_address("address_x"))
    calls = clean_call_frame(spark, data_dir).select(
        place.alias("place"), F.col("incident_type_id").alias("type"), epoch_seconds(parse_time(S.CREATE)).alias("t")).dropna().where("place <> ''")
    calls = stage_table(calls, f"{run_dir(spark, 'followup_calls')}/calls")
    pairs = stage_table(followed_kinds(calls, "place", "type", "t", within), f"{run_dir(spark, 'followup_calls')}/pairs")
    firsts = calls.groupBy(F.col("type").alias("first")).agg(F.count("*").alias("calls"))
    usual = pairs.groupBy("next").agg((F.sum("followed") / calls.count()).alias("usual"))
    return pairs.join(firsts, "first").join(usual, "next").select(
        F.col("first").alias("first_type"), F.col("next").alias("next_type"), "calls", "followed", "usual",
        (F.col("followed") / F.col("calls") / F.col("usual")).alias("lift"))


def unit_post_locations(spark: SparkSession, data_dir: str, posts: int = POSTS, reach: int = REACH) -> DataFrame:
    """Cells of a thousandth of a degree to post units in, chosen so that each covers the most calls not yet near a post."""
    positioned = is_nonzero_decimal(S.LONGITUDE) & is_nonzero_decimal(S.LATITUDE)
    on_earth = (F.abs(F.col(S.LONGITUDE).try_cast("decimal(38,18)")) <= 180) & (F.abs(F.col(S.LATITUDE).try_cast("decimal(38,18)")) <= 90)
    cells = clean_call_frame(spark, data_dir).where(positioned & on_earth).groupBy(
        decimal_cell(S.LONGITUDE, 3).alias("x"), decimal_cell(S.LATITUDE, 3).alias("y")).agg(F.count("*").alias("n"))
    cells = stage_table(cells, f"{run_dir(spark, 'unit_posts')}/cells")
    total, covered, rows = cells.agg(F.sum("n")).first()[0], 0, []
    for number, (x, y, new) in enumerate(choose_posts(cells, posts, reach), 1):
        covered += new
        rows.append((number, x, y, new, covered / total))
    return spark.createDataFrame(rows, "post int, lon_cell long, lat_cell long, covered long, covered_share double")
