"""Streaming readers of landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from calltrail.schema import API_RESPONSE_SCHEMA, LANDED_SCHEMA


def landed_stream(spark: SparkSession, landing_dir: str, schema: T.StructType = LANDED_SCHEMA,
                  files_per_trigger: int = 8) -> DataFrame:
    """Parquet files of a landing folder as a stream, oldest file first."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_trigger)
            .option("latestFirst", "false")
            .parquet(landing_dir))


def response_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 8) -> DataFrame:
    return landed_stream(spark, landing_dir, API_RESPONSE_SCHEMA, files_per_trigger)


def run_until_done(writer, checkpoint: str, timeout_s: float | None = None) -> None:
    """Process everything available now, then stop (one run of a scheduled job)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
