"""Ingest API responses as they arrive.

Responses are stored by groups of fetch runs with neighbouring numbers, so the
tables have few partitions however many runs there are, and each body is
checked once.  For every group touched by a micro-batch the extract is rebuilt
from all its stored responses (the highest good attempt of each window wins),
replacing the group's rows, so a later good attempt replaces the rows of an
earlier one and nothing appears twice.  Windows still without a good attempt
give no rows yet; rejected attempts are recorded too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from calltrail import schema as S
from calltrail.functions.exact import int_div
from calltrail.plans.fetch import window_extract
from calltrail.sinks.switched import SwitchedTable
from calltrail.sources import api
from calltrail.streaming.sources import response_stream, run_until_done

EXTRACT_SCHEMA = T.StructType(
    [T.StructField("fetch_run", T.LongType(), False), T.StructField("window_start", T.StringType())]
    + S.CALL_SCHEMA.fields)
REJECTED_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("fetch_run", T.LongType(), False),
    T.StructField("window_start", T.StringType()), T.StructField("window_end", T.StringType()),
    T.StructField("attempt", T.IntegerType()), T.StructField("status_code", T.IntegerType()),
    T.StructField("reason", T.StringType())])

RUN_GROUP, RUNS_IN_GROUP = "run_group", 64
_GROUP_FIELD = T.StructField(RUN_GROUP, T.LongType())


def _grouped(rows: DataFrame) -> DataFrame:
    return rows.withColumn(RUN_GROUP, int_div("fetch_run", F.lit(RUNS_IN_GROUP)))


class FetchIngestJob:
    def __init__(self, work_dir: str):
        work_dir = work_dir.rstrip("/")
        self.checkpoint = f"{work_dir}/_checkpoint"
        self.responses = self._table(f"{work_dir}/responses", [*S.API_RESPONSE_SCHEMA, T.StructField("ok", T.BooleanType())])
        self.extract = self._table(f"{work_dir}/raw_extract", EXTRACT_SCHEMA.fields)
        self.rejected = self._table(f"{work_dir}/rejected", REJECTED_SCHEMA.fields)

    @staticmethod
    def _table(path: str, fields: list[T.StructField]) -> SwitchedTable:
        return SwitchedTable(path, RUN_GROUP, T.StructType([*fields, _GROUP_FIELD]))

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = _grouped(batch)
        groups = spark.createDataFrame(batch.select(RUN_GROUP).distinct().collect(), T.StructType([_GROUP_FIELD]))
        stored = self.responses.read_partitions(spark, groups)
        merged = stored.unionByName(api.with_validity(batch)).dropDuplicates(["response_id"])
        self.responses.replace_partitions(merged, groups)
        current = self.responses.read_partitions(spark, groups)
        rows, _ = window_extract(current, check=False)
        self.extract.replace_partitions(_grouped(rows), groups)
        self.rejected.replace_partitions(_grouped(api.rejected_responses(current)), groups)

    def run(self, spark: SparkSession, landing_dir: str, files_per_trigger: int = 8) -> None:
        stream = response_stream(spark, landing_dir, files_per_trigger)
        run_until_done(stream.writeStream.foreachBatch(self._apply), self.checkpoint)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.extract.read(spark).select(*EXTRACT_SCHEMA.names)
