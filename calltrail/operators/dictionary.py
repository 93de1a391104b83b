"""Dimension dictionaries: distinct values, id numbering, encoding, drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltrail.operators.numbering import number_within


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, value)``: each distinct value of each column, NULL included.

    One unpivot and one distinct for all columns together (a single pass);
    the distinct is partial per task, so repeated values shrink before the
    shuffle.
    """
    text = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    long = text.unpivot([], list(cols), "column_name", "value")
    return long.distinct()


def ranked_dictionary(values: DataFrame) -> DataFrame:
    """Ids from 1 per column in descending binary text order, NULL last."""
    numbered = number_within(values, "column_name", [F.col("value").desc_nulls_last()], "id", start=1)
    return numbered.select("column_name", "id", "value")


def published_dictionary(values: DataFrame) -> DataFrame:
    """Ids from 0 per column in ascending binary text order, NULL last."""
    numbered = number_within(values, "column_name", [F.col("value").asc_nulls_last()], "id", start=0)
    return numbered.select("column_name", "id", "value")


def encode_dimensions(df: DataFrame, dictionaries: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Replace each of ``dims`` by its dictionary id in ``<dim>_id``.

    ``dictionaries`` is long form ``(column_name, id, value)``.  NULL values
    have an id of their own and match with NULL-safe equality, so no row is
    lost or duplicated.  Each lookup is an equi-join; AQE broadcasts the small
    dictionaries by their measured size and splits skewed partitions of the
    large ones (addresses, coordinates).  Small dictionaries come first, so that the rows hold few texts by the time
    that the large ones shuffle them.
    """
    sizes = dict(dictionaries.groupBy("column_name").count().collect())
    out = df
    for dim in sorted(dims, key=lambda dim: sizes.get(dim, 0)):
        lookup = dictionaries.where(F.col("column_name") == F.lit(dim)).select(
            F.col("value").alias(f"__v_{dim}"), F.col("id").cast("int").alias(f"{dim}_id"))
        out = out.join(lookup, out[dim].eqNullSafe(lookup[f"__v_{dim}"]), "left").drop(f"__v_{dim}", dim)
    return out.select(*(c for c in df.columns if c not in dims), *(f"{dim}_id" for dim in dims))


def first_element(c) -> Column:
    """First item of a one-element tuple column as an int; NULL if the tuple
    is NULL or empty.  Tuples are arrays or structs."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_element_at(col, F.lit(1)).cast("int")


def latest_run_entries(published: DataFrame, run_key: Column) -> DataFrame:
    """Entries of each collection's latest run, one row per distinct entry.

    A run is the documents of one collection sharing ``run_key`` (for
    example the publish date).  The latest key per collection is a partial
    aggregate joined back by collection.
    """
    keyed = published.withColumn("__run", run_key)
    latest = keyed.groupBy("collection").agg(F.max("__run").alias("__latest"))
    joined = keyed.join(latest, "collection").where(F.col("__run") == F.col("__latest"))
    return joined.select("collection", "id", "value").distinct()


def dictionary_drift(current: DataFrame, published: DataFrame) -> DataFrame:
    """Per column: values on both sides, only current, only published.

    ``current`` is ``(column_name, value)``, ``published`` is
    ``(column_name, value)``; NULL matches NULL.  A full outer join on the
    distinct pairs, then one aggregate.
    """
    cur = current.select("column_name", "value").distinct().withColumn("__c", F.lit(True))
    pub = published.select("column_name", "value").distinct().withColumn("__p", F.lit(True))
    joined = cur.join(
        pub,
        (cur["column_name"] == pub["column_name"]) & cur["value"].eqNullSafe(pub["value"]),
        "full_outer",
    ).select(F.coalesce(cur["column_name"], pub["column_name"]).alias("column_name"), "__c", "__p")
    return joined.groupBy("column_name").agg(
        F.count_if(F.col("__c") & F.col("__p")).alias("in_both"),
        F.count_if(F.col("__c") & F.col("__p").isNull()).alias("only_current"),
        F.count_if(F.col("__c").isNull() & F.col("__p")).alias("only_published"),
    )


def stable_upsert(current: DataFrame, published: DataFrame) -> DataFrame:
    """Merge current values into published ids, never changing an existing id.

    ``published`` is ``(column_name, id, value)``, possibly with several ids
    per value and several values per id.  A value keeps its smallest id; if
    several values share an id, the smallest value (NULL after text) keeps
    it and the others count as new.  New current values get ``max + 1``,
    ``max + 2``, ... in ascending text order, NULL last (``max`` is the
    largest published id of the column, -1 if none).  Values only in the
    dictionary stay as ``retired`` with their smallest id.
    """
    smallest = published.groupBy("column_name", "value").agg(F.min("id").alias("id"))
    # min() skips NULL, so a NULL value owns an id only when it is alone on it.
    owners = smallest.groupBy("column_name", "id").agg(F.min("value").alias("__owner"))
    pub = smallest.join(owners, ["column_name", "id"]).select(
        "column_name", "value", "id", F.col("value").eqNullSafe(F.col("__owner")).alias("__owns"))
    max_id = published.groupBy("column_name").agg(F.max("id").alias("__max"))

    cur = current.select("column_name", "value").distinct().withColumn("__cur", F.lit(True))
    both = pub.join(
        cur, (pub["column_name"] == cur["column_name"]) & pub["value"].eqNullSafe(cur["value"]), "full_outer",
    ).select(
        F.coalesce(pub["column_name"], cur["column_name"]).alias("column_name"),
        F.when(pub["column_name"].isNotNull(), pub["value"]).otherwise(cur["value"]).alias("value"),
        pub["id"].alias("id"),
        F.coalesce(F.col("__owns"), F.lit(False)).alias("__owns"),
        F.coalesce(F.col("__cur"), F.lit(False)).alias("__cur"),
    )
    kept = both.where(F.col("__cur") & F.col("__owns")).select(
        "column_name", "value", "id", F.lit("kept").alias("status"))
    retired = both.where(~F.col("__cur")).select(
        "column_name", "value", "id", F.lit("retired").alias("status"))
    fresh = both.where(F.col("__cur") & ~F.col("__owns")).select("column_name", "value")
    numbered = number_within(fresh, "column_name", [F.col("value").asc_nulls_last()], "__rank", start=1)
    new = numbered.join(max_id, "column_name", "left").select(
        "column_name", "value",
        (F.coalesce(F.col("__max"), F.lit(-1)) + F.col("__rank")).cast("long").alias("id"),
        F.lit("new").alias("status"))
    return kept.unionByName(retired).unionByName(new)
