"""Dictionaries, encoding, chunking and publishing of the monthly summary."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from calltrail import schema as S
from calltrail.functions.exact import int_div
from calltrail.functions.times import month_start
from calltrail.operators import dictionary as D
from calltrail.operators.numbering import with_positions
from calltrail.operators.summary import monthly_summary, publishing_order, with_year_month
from calltrail.plans.calls import clean_call_frame, summary_frame
from calltrail.session import run_dir, ship_package
from calltrail.sinks.collections import DocumentStore, text_of_double
from calltrail.sinks.files import stage_table

CHUNK_SIZE = 50000
MAPPING_BUCKET = 10000
PREVIEW_ROWS = 5
HANDLER_BATCH = 10


def staged_summary(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """The monthly summary stored once in the shared folder for several consumers."""
    return stage_table(summary_frame(spark, data_dir), f"{run_dir(spark, job)}/summary")


def distinct_dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of every summary label column and of the create year."""
    clean = with_year_month(clean_call_frame(spark, data_dir))
    return D.distinct_values(clean, S.LABELS + [S.CREATE_YEAR])


def ranked_dictionaries(summary: DataFrame) -> DataFrame:
    return D.ranked_dictionary(D.distinct_values(summary, S.LABELS))


def published_dictionaries(summary: DataFrame) -> DataFrame:
    return D.published_dictionary(D.distinct_values(summary, S.LABELS))


def ranked_dimension_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids from 1 per label column, descending text order, NULL last."""
    return ranked_dictionaries(summary_frame(spark, data_dir))


def publish_dictionaries(dictionaries: DataFrame, store: DocumentStore) -> None:
    """One collection per dimension, named after it; replaces all earlier ones of the store."""
    store.replace_all(dictionaries.select("column_name", "id", "value"), F.col("column_name"))


def publish_dimension_dictionaries(spark: SparkSession, data_dir: str,
                                   store: DocumentStore | None = None) -> DataFrame:
    """Build the id-from-0 dictionaries and publish them to the dictionary store."""
    store = store or DocumentStore(f"{run_dir(spark, 'dictionaries')}/store")
    dictionaries = published_dictionaries(summary_frame(spark, data_dir))
    staged = stage_table(dictionaries, f"{run_dir(spark, 'dictionaries')}/staged")
    publish_dictionaries(staged, store)
    return staged


def encode_summary_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary with the nine dimensions replaced by their ranked ids."""
    summary = staged_summary(spark, data_dir, "encode_summary")
    # Stored once: the nine lookups read the finished dictionaries, not their numbering plan.
    dictionaries = stage_table(ranked_dictionaries(summary), f"{run_dir(spark, 'encode_summary')}/dictionaries")
    encoded = D.encode_dimensions(summary, dictionaries, S.DIMENSIONS)
    return encoded.select(S.YEAR_MONTH, *[f"{d}_id" for d in S.DIMENSIONS], S.COUNT_MEASURE, *S.AVG_MEASURES)


def year_month_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct year-month label with midnight on the first of its month."""
    labels = summary_frame(spark, data_dir).select(S.YEAR_MONTH).distinct()
    return labels.select(S.YEAR_MONTH, month_start(S.YEAR_MONTH).alias("month_start"))


def summary_preview_top(spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` summary rows in publishing order, numbered from 1.

    A top-k: each task keeps its best ``n`` rows, so only ``n`` rows per task
    reach the final merge.
    """
    summary = summary_frame(spark, data_dir)
    top = summary.orderBy(*publishing_order(summary)).limit(n)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*publishing_order(top))))
    return numbered.select(F.col("position").cast("int"), *S.SUMMARY_SCHEMA.names)


def assign_chunks(summary: DataFrame, size: int = CHUNK_SIZE, order: Sequence[Column] | None = None) -> DataFrame:
    """``chunk_id = (position - 1) div size`` over the publishing order, which may be given as the keys that ``summary`` is dealt by."""
    positioned = with_positions(summary, order or publishing_order(summary), "__position")
    return positioned.select(
        int_div(F.col("__position") - 1, F.lit(size)).cast("int").alias("chunk_id"), *S.SUMMARY_SCHEMA.names)


CHUNK_SCHEMA = T.StructType([T.StructField("chunk_id", T.IntegerType()), *S.SUMMARY_SCHEMA.fields])


def publish_chunks(chunked: DataFrame, store: DocumentStore) -> DataFrame:
    """Write every chunk as its own collection ``chunk_<id>``, replacing all earlier ones; returns the stored rows."""
    store.replace_all(chunked, F.concat(F.lit("chunk_"), F.col("chunk_id").cast("string")))
    return store.read_all(chunked.sparkSession, CHUNK_SCHEMA)


def publish_summary_chunks(spark: SparkSession, data_dir: str, store: DocumentStore | None = None,
                           size: int = CHUNK_SIZE) -> DataFrame:
    """Cut the sorted summary into chunks and publish them, replacing the previous set."""
    store = store or DocumentStore(f"{run_dir(spark, 'summary_chunks')}/store")
    chunked = assign_chunks(summary_frame(spark, data_dir), size)
    return publish_chunks(chunked, store)


def published_row_lineage(spark: SparkSession, data_dir: str, size: int = CHUNK_SIZE) -> DataFrame:
    """The published row that counts each clean call, as its chunk and place there, so that any number can be traced to its calls.

    The clean calls are stored once; the summary is built from them and numbered as for publishing, and each call finds its row by all ten labels.
    The measures are left out, and the labels meet as digests: they are most of a row, and nothing of them is returned.
    """
    counted = clean_call_frame(spark, data_dir).select(S.KEY, S.CREATE, S.CREATE_YEAR, S.CREATE_MONTH, *S.DIMENSIONS, *S.DURATIONS)
    calls = stage_table(counted, f"{run_dir(spark, 'row_lineage')}/calls")
    summary = monthly_summary(calls).select(*S.LABELS)
    labels = F.unhex(document_key(S.LABELS)).alias("__labels")
    placed = with_positions(summary, publishing_order(summary), "__position").select(labels, (F.col("__position") - 1).alias("__index"))
    return with_year_month(calls).select(S.KEY, S.CREATE, labels).join(placed, "__labels").select(
        S.KEY, S.CREATE, int_div("__index", F.lit(size)).cast("int").alias("chunk_id"), (F.col("__index") % size + 1).cast("int").alias("position"))


def mapping_documents_of(dictionaries: DataFrame, bucket_size: int = MAPPING_BUCKET) -> DataFrame:
    """Group each dictionary into documents of at most ``bucket_size`` sorted entries."""
    bucketed = dictionaries.withColumn("bucket", int_div(F.col("id"), F.lit(bucket_size)).cast("int"))
    return bucketed.groupBy("column_name", "bucket").agg(
        F.sort_array(F.collect_list(F.struct(F.col("id").cast("int").alias("id"), "value"))).alias("entries"))


def mapping_documents(spark: SparkSession, data_dir: str, store: DocumentStore | None = None) -> DataFrame:
    """Dictionaries as a few large documents of sorted (id, value) pairs, stored."""
    store = store or DocumentStore(f"{run_dir(spark, 'mapping_documents')}/store")
    docs = mapping_documents_of(published_dictionaries(summary_frame(spark, data_dir)))
    store.replace(docs, "mappings")
    return store.read(spark, "mappings")


def document_key(cols: list[str]) -> F.Column:
    """Deterministic key of a row's label values; NULL differs from any text."""
    return F.sha2(F.to_json(F.array(*[F.col(c) for c in cols])), 256)


def summary_documents(summary: DataFrame) -> DataFrame:
    """Summary rows as all-text documents keyed by their labels."""
    return summary.select(
        document_key(S.LABELS).alias("doc_key"),
        *S.LABELS,
        F.col(S.COUNT_MEASURE).cast("string").alias(S.COUNT_MEASURE),
        *[text_of_double(c).alias(c) for c in S.AVG_MEASURES],
    )


def append_collection_documents(spark: SparkSession, data_dir: str, store: DocumentStore | None = None) -> DataFrame:
    """Append the summary as keyed documents; a repeated append adds nothing."""
    store = store or DocumentStore(f"{run_dir(spark, 'summary_documents')}/store")
    docs = summary_documents(summary_frame(spark, data_dir))
    store.append_new(docs, "monthly_summary", "doc_key")
    return store.read(spark, "monthly_summary", docs.schema)


def rows_as_json(df: DataFrame) -> DataFrame:
    """One compact JSON object per row; NULL members are omitted."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "true"}).alias("json"))


def summary_rows_as_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Render the summary as JSON documents and write them as JSON Lines, packed with gzip."""
    out_dir = out_dir or f"{run_dir(spark, 'summary_json')}/lines"
    docs = rows_as_json(summary_frame(spark, data_dir))
    docs.write.mode("overwrite").option("compression", "gzip").text(out_dir)
    return spark.read.text(out_dir).select(F.col("value").alias("json"))


def deliver_in_batches(df: DataFrame, handler: Callable[[str, pd.DataFrame], None],
                       batch_size: int = HANDLER_BATCH, order: list[str] | None = None) -> DataFrame:
    """Hand every row to ``handler`` from executors in batches of ``batch_size``.

    Each partition is sorted, then cut into consecutive batches while its
    Arrow record batches stream through (only one of them is held at
    a time); a short last batch is delivered too.  ``batch_id`` is
    ``<partition>-<batch>`` and is the same when a task is retried, so an
    idempotent handler keyed by it sees each row once.  Returns the
    delivered rows with their batch id.
    """
    ship_package(df.sparkSession)
    order = order or df.columns
    sorted_parts = df.sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order])
    out_schema = "batch_id string, " + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)

    def deliver(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        seq = 0

        def send(rows: pd.DataFrame) -> pd.DataFrame:
            nonlocal seq
            ids = []
            for start in range(0, len(rows), batch_size):
                batch = rows.iloc[start:start + batch_size].reset_index(drop=True)
                handler(f"{pid}-{seq}", batch)
                ids += [f"{pid}-{seq}"] * len(batch)
                seq += 1
            # The log of all these batches goes back at once: a frame for each would cost more than its rows.
            log = rows.copy()
            log.insert(0, "batch_id", ids)
            return log

        pending = None
        for frame in batches:
            if pending is not None and len(pending):
                frame = pd.concat([pending, frame], ignore_index=True)
            full = len(frame) - len(frame) % batch_size
            if full:
                yield send(frame.iloc[:full])
            pending = frame.iloc[full:]
        if pending is not None and len(pending):
            yield send(pending)

    return sorted_parts.mapInPandas(deliver, out_schema)


def counting_handler(spark: SparkSession):
    """A handler that only counts delivered rows and batches (Spark accumulators).

    Stands in for an external service; replace it with a real client call.
    """
    rows = spark.sparkContext.accumulator(0)
    batches = spark.sparkContext.accumulator(0)

    def handle(batch_id: str, batch: pd.DataFrame) -> None:
        rows.add(len(batch))
        batches.add(1)

    return handle, rows, batches


def batched_handler_delivery(spark: SparkSession, data_dir: str, batch_size: int = HANDLER_BATCH) -> DataFrame:
    """Deliver the summary labels to a handler in batches; return the delivery log.

    The delivery runs once and its log is stored, so reading the result
    does not call the handler again.
    """
    handler, _rows, _batches = counting_handler(spark)
    labels = summary_frame(spark, data_dir).select(*S.LABELS)
    delivered = deliver_in_batches(labels, handler, batch_size)
    return stage_table(delivered, f"{run_dir(spark, 'handler_delivery')}/log")
