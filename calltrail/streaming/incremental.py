"""Keep the monthly summary current from a stream of landed extracts.

Each micro-batch:

1. stores its raw rows under its micro-batch id (all versions are kept, so
   any correction can be re-ranked later);
2. merges them into the newest-version state, which rewrites only the
   months holding a touched event or receiving new rows;
3. recomputes the summary of exactly those months (a month left without
   clean calls becomes empty);
4. rebuilds the dictionaries and the chunked publication from the summary.

Every step replaces whole partitions and the merge is idempotent, so a
micro-batch replayed after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from calltrail.operators.merge import LatestVersionState, SummaryState
from calltrail.plans.publish import assign_chunks, publish_chunks, publish_dictionaries, published_dictionaries
from calltrail.sinks.collections import DocumentStore
from calltrail.streaming.sources import landed_stream, run_until_done


class IncrementalSummaryJob:
    def __init__(self, work_dir: str, republish: bool = True):
        work_dir = work_dir.rstrip("/")
        self.work_dir = work_dir
        self.checkpoint = f"{work_dir}/_checkpoint"
        self.raw_path = f"{work_dir}/raw_versions"
        self.versions = LatestVersionState(f"{work_dir}/newest_versions")
        self.summary = SummaryState(f"{work_dir}/monthly_summary")
        self.published = DocumentStore(f"{work_dir}/published")
        self.dictionaries = DocumentStore(f"{work_dir}/dictionaries")
        self.republish = republish

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Raw rows are kept per micro-batch (rewritten whole if the batch is replayed).
        batch.write.mode("overwrite").parquet(f"{self.raw_path}/micro_batch={batch_id}")
        raw = spark.read.parquet(f"{self.raw_path}/micro_batch={batch_id}")
        # Listed before the state changes, and reused if this micro-batch is replayed after a stop.
        touched = self.versions.touched_months(raw, f"{self.work_dir}/touched_months/micro_batch={batch_id}")
        self.versions.merge(raw, touched)
        self.summary.refresh_months(self.versions, touched)
        if self.republish:
            summary = self.summary.read(spark)
            publish_chunks(assign_chunks(summary), self.published)
            publish_dictionaries(published_dictionaries(summary), self.dictionaries)

    def run(self, spark: SparkSession, landing_dir: str, files_per_trigger: int = 8) -> None:
        stream = landed_stream(spark, landing_dir, files_per_trigger=files_per_trigger)
        run_until_done(stream.writeStream.foreachBatch(self._apply), self.checkpoint)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.summary.read(spark)
