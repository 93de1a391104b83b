"""Data-quality jobs: table shape, coordinate statistics, missing-value reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltrail import schema as S
from calltrail.operators import quality as Q
from calltrail.operators.summary import with_year_month
from calltrail.plans.calls import clean_call_frame, raw_calls
from calltrail.session import run_dir
from calltrail.sinks.files import stage_table, write_parquet

NEIGHBORHOOD = "cpd_neighborhood"
MISSING_THRESHOLD = 0.02
PLACE_COLUMNS = ["address_x", "beat", "cpd_neighborhood", "community_council_neighborhood",
                 "longitude_x", "latitude_x"]


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column count of the raw extract."""
    return Q.table_shape(raw_calls(spark, data_dir))


def describe_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of the raw longitude and latitude text."""
    return Q.describe_text_numbers(raw_calls(spark, data_dir), [S.LONGITUDE, S.LATITUDE])


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing fraction of each raw call field, in one pass over the table."""
    return Q.missing_profile(raw_calls(spark, data_dir), S.CALL_FIELDS)


def missing_columns_above_threshold(spark: SparkSession, data_dir: str,
                                    threshold: float | None = MISSING_THRESHOLD) -> DataFrame:
    """Fields whose missing fraction reaches ``threshold``: the chart's data."""
    return Q.missing_above(missing_value_report(spark, data_dir), threshold)


def missing_rows_of_column(spark: SparkSession, data_dir: str, column: str = NEIGHBORHOOD) -> DataFrame:
    """Clean calls whose ``column`` is missing, with the fields needed to inspect them."""
    rows = Q.missing_rows(clean_call_frame(spark, data_dir), column)
    return rows.select(S.KEY, S.CREATE, "district", "beat", column, S.CREATE_YEAR)


def _year_columns(clean: DataFrame) -> list:
    """Distinct create years of all clean calls, ascending, NULL last.

    A bounded list (one entry per year) is all that reaches the Spark driver.
    """
    years = [r[0] for r in clean.select(S.CREATE_YEAR).distinct().collect()]
    return sorted(y for y in years if y is not None) + ([None] if None in years else [])


def _staged_clean(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """Clean calls stored once, so the year list and the report share one computation."""
    cols = [S.KEY, "district", "beat", NEIGHBORHOOD, S.CREATE_YEAR]
    return stage_table(clean_call_frame(spark, data_dir).select(*cols), f"{run_dir(spark, job)}/clean")


def _pivot(clean: DataFrame, keys: list[str], column: str = NEIGHBORHOOD) -> DataFrame:
    years = _year_columns(clean)
    return Q.missing_pivot(Q.missing_rows(clean, column), keys, S.CREATE_YEAR, years, S.KEY)


def missing_pivot_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-neighbourhood clean calls by district, one count column per create year."""
    return _pivot(_staged_clean(spark, data_dir, "missing_pivot"), ["district"])


def missing_pivot_by_district_beat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-neighbourhood clean calls by district and beat, one column per create year."""
    return _pivot(_staged_clean(spark, data_dir, "missing_pivot"), ["district", "beat"])


def missing_share_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing-neighbourhood clean calls per district, beat and year (3 decimals)."""
    missing = Q.missing_rows(clean_call_frame(spark, data_dir), NEIGHBORHOOD)
    return Q.share_of_total(missing, ["district", "beat", S.CREATE_YEAR], S.KEY, 3)


def missing_by_year_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Share of missing-neighbourhood rows per create year, plus the district pivot.

    Writes ``<column>_district_year_wise_nan_analysis`` (the share table) and
    ``<column>_district_year_wise_pivot_analysis`` (the pivot) under
    ``out_dir``, replacing both, and returns the share table as stored.
    """
    out_dir = out_dir or run_dir(spark, "missing_by_year")
    clean = _staged_clean(spark, data_dir, "missing_by_year")
    missing = Q.missing_rows(clean, NEIGHBORHOOD)
    share = Q.share_of_total(missing, [S.CREATE_YEAR], S.KEY, 2, scale=100, name="pct")
    share_path = write_parquet(share, f"{out_dir}/{NEIGHBORHOOD}_district_year_wise_nan_analysis.parquet")
    write_parquet(_pivot(clean, ["district"]), f"{out_dir}/{NEIGHBORHOOD}_district_year_wise_pivot_analysis.parquet")
    return spark.read.parquet(share_path)


def monthly_missing_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month label and place column: rows, missing rows, missing fraction."""
    clean = with_year_month(clean_call_frame(spark, data_dir))
    return Q.missing_trend(clean, S.YEAR_MONTH, PLACE_COLUMNS)


def negative_duration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean calls with negative durations per district and month label."""
    clean = with_year_month(clean_call_frame(spark, data_dir))
    any_negative = F.lit(False)
    for name in S.DURATIONS:
        any_negative = any_negative | F.coalesce(F.col(name) < 0, F.lit(False))
    return clean.groupBy("district", S.YEAR_MONTH).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("dispatch_arrival_timedelta") < 0).alias("negative_dispatch_arrival"),
        F.count_if(any_negative).alias("negative_any"),
    )
