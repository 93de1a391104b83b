"""Jobs over the landed call extracts: clean calls and the monthly summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from calltrail import schema as S
from calltrail.operators.calls import clean_calls, latest_versions
from calltrail.operators.summary import monthly_summary
from calltrail.session import run_dir
from calltrail.sinks.files import write_parquet
from calltrail.sources.tables import read_parquet, read_table


def raw_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed call rows with the declared raw schema."""
    return read_table(spark, data_dir, "call_events")


def clean_call_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean calls as a lazy plan (not stored)."""
    return clean_calls(raw_calls(spark, data_dir))


def summary_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly summary as a lazy plan (not stored)."""
    return monthly_summary(clean_call_frame(spark, data_dir))


def build_clean_table(spark: SparkSession, events_path_dir: str, out_path: str) -> str:
    """Overwrite the clean-call table at ``out_path`` from the landed calls."""
    return write_parquet(clean_call_frame(spark, events_path_dir), out_path)


def latest_call_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version of every event number, all ties kept, no other filter."""
    return latest_versions(raw_calls(spark, data_dir))


def clean_call_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the clean-call table; return it as stored."""
    out = build_clean_table(spark, data_dir, f"{run_dir(spark, 'clean_calls')}/table")
    return read_parquet(spark, out)


def monthly_call_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the monthly summary; return it as stored.

    The summary is aggregated straight from the clean-call plan, so the
    clean table is not materialised twice; the result goes to its own path.
    """
    out = write_parquet(summary_frame(spark, data_dir), f"{run_dir(spark, 'monthly_summary')}/table")
    return read_parquet(spark, out, S.SUMMARY_SCHEMA)
