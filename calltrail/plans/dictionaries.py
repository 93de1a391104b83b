"""Jobs over the dictionaries left by earlier publish runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltrail import schema as S
from calltrail.functions.times import utc_date
from calltrail.operators import dictionary as D
from calltrail.plans.publish import distinct_dimension_values
from calltrail.session import run_dir
from calltrail.sinks.collections import DocumentStore
from calltrail.sinks.files import stage_table
from calltrail.sources.tables import read_table


def published_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "published_dictionary")


def read_published_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored dictionary document without the store's document id."""
    return published_documents(spark, data_dir).drop("doc_id")


def latest_published(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = published_documents(spark, data_dir)
    return D.latest_run_entries(docs, utc_date("published_at"))


def latest_published_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of each collection's most recent publish day, retried documents once."""
    return latest_published(spark, data_dir)


def _current_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_dimension_values(spark, data_dir).where(F.col("column_name") != S.CREATE_YEAR)


def dictionary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dimension: values kept, new and gone against the last publication."""
    published = latest_published(spark, data_dir).select(F.col("collection").alias("column_name"), "value")
    return D.dictionary_drift(_current_values(spark, data_dir), published)


def entry_key() -> F.Column:
    """Document key of a dictionary entry: its column, id and value (NULL distinct from text)."""
    return F.sha2(F.to_json(F.array(F.col("column_name"), F.col("id").cast("string"), F.col("value"))), 256)


def stable_dictionary_upsert(spark: SparkSession, data_dir: str, store: DocumentStore | None = None) -> DataFrame:
    """Merge current values into the published ids; insert only the new entries.

    Existing ids never change: the dictionary store starts as the last
    publication and receives only entries with fresh ids (after the
    column's largest id), keyed so that a rerun inserts nothing twice.
    Returns every current or published value with its id and status.
    """
    published = latest_published(spark, data_dir).select(
        F.col("collection").alias("column_name"), "id", "value")
    # Stored once: the merge looks at the current values several times.
    current = stage_table(_current_values(spark, data_dir), f"{run_dir(spark, 'dictionary_upsert')}/current")
    merged = D.stable_upsert(current, published)
    store = store or DocumentStore(f"{run_dir(spark, 'dictionary_upsert')}/store")
    staged = stage_table(merged, f"{run_dir(spark, 'dictionary_upsert')}/merged")
    if not store.exists(spark, "dictionary"):
        store.replace(published.withColumn("entry_key", entry_key()), "dictionary")
    new = staged.where(F.col("status") == "new").select("column_name", "id", "value")
    store.append_new(new.withColumn("entry_key", entry_key()), "dictionary", "entry_key")
    return staged.select("column_name", "value", "id", "status")
