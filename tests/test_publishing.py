"""Stored documents hold the values of the tables they were made from."""

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from calltrail import schema as S
from calltrail.plans import analytics, publish
from calltrail.sinks.collections import DocumentStore
from calltrail.sinks.files import qualified_path, staged_rows
from calltrail.sinks.partitioned import path_exists


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def summary(spark, data_dir):
    return [row.asDict() for row in publish.summary_frame(spark, data_dir).collect()]


def test_appended_documents_are_the_summary_as_text_and_never_double(spark, data_dir, summary):
    store = DocumentStore(tempfile.mkdtemp(prefix="documents-"))
    publish.append_collection_documents(spark, data_dir, store)
    found = [row.asDict() for row in publish.append_collection_documents(spark, data_dir, store).collect()]
    assert len({row["doc_key"] for row in found}) == len(found) == len(summary)
    labels = lambda row: tuple(row[c] or "" for c in S.LABELS)
    stored = {labels(row): row for row in found}
    for row in summary:
        document = stored[labels(row)]
        assert document[S.COUNT_MEASURE] == str(row[S.COUNT_MEASURE])
        for measure in S.AVG_MEASURES:
            assert (document[measure] is None) == (row[measure] is None)
            assert row[measure] is None or float(document[measure]) == row[measure]


def test_json_rows_are_the_summary_without_nulls(spark, data_dir, summary):
    found = [json.loads(row.json) for row in publish.summary_rows_as_json(spark, data_dir).collect()]
    expected = [{k: v for k, v in row.items() if v is not None} for row in summary]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_mapping_documents_hold_each_dictionary_in_order(spark):
    entries = [("beat", i, f"b{i}") for i in range(7)] + [("district", 0, None)]
    found = publish.mapping_documents_of(spark.createDataFrame(entries, "column_name string, id int, value string"), 3).collect()
    assert sorted((r.column_name, r.bucket, [tuple(e) for e in r.entries]) for r in found) == [
        ("beat", 0, [(0, "b0"), (1, "b1"), (2, "b2")]), ("beat", 1, [(3, "b3"), (4, "b4"), (5, "b5")]),
        ("beat", 2, [(6, "b6")]), ("district", 0, [(0, None)])]


def test_stored_mapping_documents_equal_the_dictionaries(spark, data_dir):
    stored = publish.mapping_documents(spark, data_dir).select("column_name", F.inline("entries"))
    expected = publish.published_dictionaries(publish.summary_frame(spark, data_dir)).select("column_name", F.col("id").cast("int"), "value")
    assert sorted(map(repr, map(tuple, stored.collect()))) == sorted(map(repr, map(tuple, expected.collect())))


def test_slow_calls_are_found_without_shuffling_all_calls(spark, data_dir):
    plan = analytics.response_time_outliers(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_paths_lie_where_spark_reads_them():
    root, here = "hdfs://names:8020", "hdfs://names:8020/user/me"
    assert qualified_path("/out/a.json", root, here) == "hdfs://names:8020/out/a.json"
    assert qualified_path("out/a.json", root, here) == "hdfs://names:8020/user/me/out/a.json"
    assert qualified_path("file:/out/a.json", root, here) == "file:/out/a.json"
    assert qualified_path("/out/a.json", "file:///", "file:/home/me") == "file:/out/a.json"


def test_staged_rows_are_removed_after_use(spark):
    with staged_rows(spark.range(3), "test_rows") as rows:
        path = rows.inputFiles()[0]
        assert rows.count() == 3 and path_exists(spark, path)
    assert not path_exists(spark, path)


def test_calls_find_their_published_row_by_a_digest(spark, data_dir):
    """No label text is moved to bring calls and published rows together."""
    plan = publish.published_row_lineage(spark, data_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Inner, (__labels#" in plan
