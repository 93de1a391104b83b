"""First-landing de-duplication, correction alerts and daily counts.

``FirstSeenJob`` is one stateful streaming aggregation keeping, per key, the
smallest ``(load_batch, loaded_at)`` and the times of the first and the latest
micro-batch that held it.  In update mode each micro-batch reports the keys it
touched; a key is new when both times are the same.  An extract may thus be
spread over any number of files and micro-batches.  New keys are written once per
micro-batch (keyed by the micro-batch id, so a replay rewrites the same
partition).

* First landing: keys are the 17 call fields.  The aggregate also tells in which micro-batch the smallest pair came, so
  an earlier landing found later is noticed.
* Daily counts: keys are hashes of records and, beside them, their events, both with their day.  Only the number of
  new keys per day is written, and summed when read.
* Correction alerts: keys are records and, beside them, their events, so a
  micro-batch with a new record also reports the event's first extract; an
  earlier one makes the record an alert.

All keyed state lives in the state store (RocksDB), never in scans of the
stored outputs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from calltrail import schema as S
from calltrail.functions.times import parse_time
from calltrail.sinks.files import staged_rows
from calltrail.sinks.partitioned import TOMBSTONE, PartitionedTable
from calltrail.streaming.sources import landed_stream, run_until_done

BATCH = "micro_batch"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

INCREMENT_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("records", T.LongType()), T.StructField("events", T.LongType()),
    T.StructField(BATCH, T.LongType(), False)])


def use_rocksdb_state(spark: SparkSession) -> None:
    """Large keyed state lives in RocksDB on executor disks, not on the JVM heap."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) in (None, "", "org.apache.spark.sql.execution.streaming.state."
                                                 "HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def record_hash() -> F.Column:
    """SHA-256 of the 17 call fields (NULL distinct from any text)."""
    return F.sha2(F.to_json(F.array(*[F.col(c) for c in S.CALL_FIELDS])), 256)


class FirstSeenJob:
    """Streaming job writing each distinct key once, in the micro-batch of its first extract."""

    def __init__(self, work_dir: str, keys: Sequence[str], name: str,
                 prepare: Callable[[DataFrame], DataFrame] | None = None):
        work_dir = work_dir.rstrip("/")
        self.keys = list(keys)
        self.prepare = prepare or (lambda df: df)
        self.checkpoint = f"{work_dir}/_checkpoint_{name}"
        self.table: PartitionedTable | None = None
        self.path = f"{work_dir}/{name}"
        #: What the state keeps of a key beside the times of its first and latest micro-batch.
        self.remembered = [F.min(F.struct("load_batch", "loaded_at", F.col("__time").alias("seen"))).alias("__first")]

    def _emit(self, touched: DataFrame, batch_id: int) -> None:
        first = F.col("__first")
        self._store(touched.where(F.col("__since") == F.col("__now")).select(
            *self.keys, first["load_batch"].alias("first_load_batch"),
            first["loaded_at"].alias("first_loaded_at")), batch_id)

    def _store(self, new: DataFrame, batch_id: int) -> None:
        spark = new.sparkSession
        new = new.withColumn(BATCH, F.lit(batch_id).cast("long"))
        if self.table is None:
            self.table = PartitionedTable(self.path, BATCH, new.schema)
        marker = spark.createDataFrame([(batch_id,)], f"{BATCH} long")
        self.table.replace_partitions(new, marker)

    def run(self, spark: SparkSession, landing_dir: str, files_per_trigger: int = 8) -> None:
        use_rocksdb_state(spark)
        stream = self.prepare(landed_stream(spark, landing_dir, files_per_trigger=files_per_trigger))
        # Within a micro-batch the current time is one value, and a replay sees the same one again.
        firsts = stream.withColumn("__time", F.current_timestamp()).groupBy(*self.keys).agg(
            *self.remembered, F.min("__time").alias("__since"), F.max("__time").alias("__now"))
        writer = firsts.writeStream.outputMode("update").foreachBatch(self._emit)
        run_until_done(writer, self.checkpoint)

    def result(self, spark: SparkSession) -> DataFrame:
        if self.table is None:
            self.table = PartitionedTable(self.path, BATCH, spark.read.parquet(self.path).drop(TOMBSTONE).schema)
        return self.table.read(spark).drop(BATCH)


class FirstLandingJob(FirstSeenJob):
    """Each distinct call record once, with its first extract and landing time.

    If a later file brings an earlier landing of a known record, one more row is appended for it, and the earliest holds.
    """

    def __init__(self, work_dir: str):
        super().__init__(work_dir, S.CALL_FIELDS, "first_landing")

    def _emit(self, touched: DataFrame, batch_id: int) -> None:
        first = F.col("__first")
        self._store(touched.where(first["seen"] == F.col("__now")).select(
            *self.keys, first["load_batch"].alias("first_load_batch"), first["loaded_at"].alias("first_loaded_at"),
            (F.col("__since") < F.col("__now")).alias("again")), batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        rows = super().result(spark)
        if rows.where("again").isEmpty():
            return rows.drop("again")
        first = F.min(F.struct("first_load_batch", "first_loaded_at")).alias("__first")
        return rows.groupBy(*self.keys).agg(first).select(*self.keys, "__first.*")


class CorrectionAlertJob(FirstSeenJob):
    """Alerts on landed records that change an event landed by an earlier extract."""

    def __init__(self, work_dir: str):
        super().__init__(work_dir, [S.KEY, S.CREATE, "district", "record"], "correction_alerts", self._records_and_events)

    @staticmethod
    def _records_and_events(stream: DataFrame) -> DataFrame:
        """Each row once for its record and once, with nothing but the event number, for its event."""
        record = F.struct(S.CREATE, "district", record_hash().alias("record"))
        doubled = stream.where(F.col(S.KEY).isNotNull()).select(
            S.KEY, "load_batch", "loaded_at", F.explode(F.array(record, F.lit(None))).alias("__of"))
        return doubled.select(S.KEY, "__of.*", "load_batch", "loaded_at")

    def _emit(self, touched: DataFrame, batch_id: int) -> None:
        with staged_rows(touched, "touched_records") as rows:
            landed = F.col("__first.load_batch")
            events = rows.where(F.col("record").isNull()).select(S.KEY, landed.alias("first_seen_batch"))
            new = rows.where(F.col("record").isNotNull() & (F.col("__since") == F.col("__now")))
            alerts = new.join(events, S.KEY).where(landed > F.col("first_seen_batch"))
            self._store(alerts.select(S.KEY, S.CREATE, "district", landed.alias("load_batch"), "first_seen_batch"), batch_id)


class DailyCountsJob(FirstSeenJob):
    """Distinct records and distinct events per create day, updated as extracts land."""

    def __init__(self, work_dir: str):
        super().__init__(work_dir, ["day", S.KEY, "record"], "daily_increments", self._records_and_events)
        self.remembered = []
        self.table = PartitionedTable(self.path, BATCH, INCREMENT_SCHEMA)

    @staticmethod
    def _records_and_events(stream: DataFrame) -> DataFrame:
        """Each row of a valid day once for its record and once, with nothing but the event number, for its event."""
        dated = stream.select(F.to_date(parse_time(S.CREATE)).alias("day"), S.KEY, F.unhex(record_hash()).alias("record")).where("day is not null")
        doubled = dated.select("day", S.KEY, F.explode(F.array("record", F.lit(None))).alias("record"))
        return doubled.where(F.col("record").isNotNull() | F.col(S.KEY).isNotNull())

    def _emit(self, touched: DataFrame, batch_id: int) -> None:
        new = touched.where(F.col("__since") == F.col("__now"))
        self._store(new.groupBy("day").agg(F.count("record").alias("records"), F.count_if(F.col("record").isNull()).alias("events")), batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        return super().result(spark).groupBy("day").agg(F.sum("records").alias("records"), F.sum("events").alias("events"))
