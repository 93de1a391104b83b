"""Dense numbering and chunking do not depend on how the input is partitioned."""

import pytest
from pyspark.sql import functions as F

from calltrail.operators.dictionary import distinct_values, published_dictionary
from calltrail.operators.numbering import number_within, with_positions
from calltrail.plans.publish import assign_chunks
from calltrail.plans.calls import summary_frame


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_positions_dense_and_stable(spark, parts):
    df = spark.range(0, 1000).select(((F.col("id") * 7919) % 1000).alias("v")).repartition(parts)
    got = with_positions(df, [F.col("v").asc()], "pos").collect()
    assert sorted(r["pos"] for r in got) == list(range(1, 1001))
    assert all(r["pos"] == r["v"] + 1 for r in got)


def test_number_within_groups(spark):
    rows = [("a", "x"), ("a", "y"), ("a", None), ("b", "k"), ("c", None)]
    df = spark.createDataFrame(rows, "g string, v string").repartition(4)
    got = {(r["g"], r["v"]): r["n"] for r in
           number_within(df, "g", [F.col("v").asc_nulls_last()], "n", start=0).collect()}
    assert got == {("a", "x"): 0, ("a", "y"): 1, ("a", None): 2, ("b", "k"): 0, ("c", None): 0}


def test_dictionary_ids_independent_of_partitions(spark, data_root):
    summary = summary_frame(spark, f"{data_root}/sf0.001")
    one = published_dictionary(distinct_values(summary.coalesce(1), ["address_x", "priority"])).collect()
    many = published_dictionary(distinct_values(summary.repartition(13), ["address_x", "priority"])).collect()
    assert sorted(map(tuple, one), key=repr) == sorted(map(tuple, many), key=repr)


@pytest.mark.parametrize("n,size,chunks", [(0, 5, 0), (1, 5, 1), (5, 5, 1), (6, 5, 2), (23, 5, 5)])
def test_chunk_edges(spark, n, size, chunks):
    from calltrail.schema import SUMMARY_SCHEMA

    rows = [(f"2020-{i % 12 + 1}", f"A{i:03d}") + (None,) * 8 + (1, None, None, None, None) for i in range(n)]
    df = spark.createDataFrame(rows, SUMMARY_SCHEMA)
    got = assign_chunks(df, size).groupBy("chunk_id").count().collect()
    assert len(got) == chunks
    assert sum(r["count"] for r in got) == n
    assert all(r["count"] <= size for r in got)
