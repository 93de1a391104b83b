"""Small made-up inputs for single operators and expressions."""

import tempfile

import pytest
from pyspark.sql import functions as F

from calltrail import schema as S
from calltrail.functions.exact import mean_minutes_tenths, ratio_rounded
from calltrail.functions.missing import is_missing
from calltrail.functions.times import month_start, parse_time
from calltrail.operators.dictionary import dictionary_drift, encode_dimensions, stable_upsert
from calltrail.plans.analytics import decimal_cell
from calltrail.plans.extracts import normal_address
from calltrail.sinks.collections import text_of_double


def _one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_parse_time_rules(spark):
    values = ["2019-01-05T10:00:00.000", "2019-01-05 10:00:00", "2023-02-30T10:00:00", "00:00:00", "",
              "soon", None, "2019-01-05T10:00:00Z", "2019-1-5T10:00:00", "2019-01-05T24:00:00"]
    got = [r[0] for r in _one_col(spark, values).select(parse_time("v").cast("string")).collect()]
    assert got == ["2019-01-05 10:00:00", "2019-01-05 10:00:00"] + [None] * 8


def test_missing_rule(spark):
    values = ["N/A", "EAST - N/A", "NaN", " nan ", "+NaN", "n/a", "NA", "", None, "x"]
    got = [r[0] for r in _one_col(spark, values).select(is_missing("v")).collect()]
    assert got == [True, True, True, True, True, False, False, False, True, False]


def test_exact_rounding(spark):
    rows = [(75, 1), (-15, 1), (-9, 1), (9, 1), (0, 2), (None, 0), (-3, 1)]
    df = spark.createDataFrame(rows, "s long, n long")
    got = [r[0] for r in df.select(mean_minutes_tenths("s", "n")).collect()]
    # 75 s = 1.25 min -> 1.3; -15 s = -0.25 -> -0.3; 9 s = 0.15 -> 0.2; -3 s = -0.05 -> -0.1
    assert got == [1.3, -0.3, -0.2, 0.2, 0.0, None, -0.1]
    shares = spark.createDataFrame([(1, 8), (1, 3), (0, 5), (2, 0)], "a long, b long")
    assert [r[0] for r in shares.select(ratio_rounded("a", "b", 2, 100)).collect()] == [12.5, 33.33, 0.0, None]


def test_month_start(spark):
    got = [r[0] for r in _one_col(spark, ["2019-1", "2020-12", None, "2020-13", "x"]).select(
        month_start("v").cast("string")).collect()]
    assert got == ["2019-01-01 00:00:00", "2020-12-01 00:00:00", None, None, None]


def test_decimal_cell_is_exact(spark):
    values = ["-97.5000000", "-97.5000001", "35.4999999", "35.5", "-0.001", ".5", "-97", "123456789012.999"]
    got = [r[0] for r in _one_col(spark, values).select(decimal_cell("v")).collect()]
    assert got == [-9750, -9751, 3549, 3550, -1, 50, -9700, 12345678901299]


def test_text_of_double(spark):
    df = spark.createDataFrame([(5.0,), (-0.3,), (12345678.9,), (None,), (0.0,)], "d double")
    assert [r[0] for r in df.select(text_of_double("d")).collect()] == ["5.0", "-0.3", "12345678.9", None, "0.0"]


def test_normal_address(spark):
    values = ["  10XX main   st ", "10XX MAIN ST", "10xx\tMain St", "Ünï st"]
    got = [r[0] for r in _one_col(spark, values).select(normal_address("v")).collect()]
    assert got == ["10XX MAIN ST", "10XX MAIN ST", "10XX MAIN ST", "ÜNÏ ST"]


def test_stable_upsert_rules(spark):
    published = spark.createDataFrame(
        [("c", 0, "a"), ("c", 3, "a"), ("c", 1, "b"), ("c", 1, "B"), ("c", 2, None), ("c", 4, "old")],
        "column_name string, id long, value string")
    current = spark.createDataFrame([("c", "a"), ("c", "b"), ("c", "B"), ("c", None), ("c", "new"), ("d", "x")],
                                    "column_name string, value string")
    got = {(r["column_name"], r["value"]): (r["id"], r["status"]) for r in stable_upsert(current, published).collect()}
    assert got == {
        ("c", "a"): (0, "kept"),       # smallest of its ids
        ("c", "B"): (1, "kept"),       # smallest value on shared id 1
        ("c", None): (2, "kept"),
        ("c", "old"): (4, "retired"),
        ("c", "b"): (5, "new"),        # lost id 1; new ids after max 4, text order
        ("c", "new"): (6, "new"),
        ("d", "x"): (0, "new"),        # no published ids: max is -1
    }


def test_drift_counts_null_as_value(spark):
    current = spark.createDataFrame([("c", None), ("c", "a"), ("c", "b")], "column_name string, value string")
    published = spark.createDataFrame([("c", None), ("c", "A"), ("e", "z")], "column_name string, value string")
    got = {r[0]: tuple(r[1:]) for r in dictionary_drift(current, published).collect()}
    assert got == {"c": (1, 2, 1), "e": (0, 0, 1)}


def test_encoding_keeps_every_row(spark):
    rows = [("x", None), ("y", "p"), (None, "p"), ("x", "q")]
    df = spark.createDataFrame(rows, "a string, b string")
    dicts = spark.createDataFrame(
        [("a", 1, "x"), ("a", 2, "y"), ("a", 3, None), ("b", 1, "q"), ("b", 2, "p"), ("b", 3, None)],
        "column_name string, id int, value string")
    out = encode_dimensions(df, dicts, ["a", "b"]).collect()
    assert sorted((r["a_id"], r["b_id"]) for r in out) == [(1, 1), (1, 3), (2, 2), (3, 2)]


def test_encoding_looks_up_large_dictionaries_last(spark):
    df = spark.createDataFrame([("v1", "x")], "many string, few string")
    dicts = spark.createDataFrame([("many", i, f"v{i}") for i in range(5)] + [("few", 1, "x")], "column_name string, id int, value string")
    out = encode_dimensions(df, dicts, ["many", "few"])
    assert out.columns == ["many_id", "few_id"] and [tuple(row) for row in out.collect()] == [(1, 1)]
    joins = [line for line in out._jdf.queryExecution().analyzed().toString().splitlines() if "Join LeftOuter" in line]
    assert "__v_many" in joins[0] and "__v_few" in joins[1]


def test_sorted_summary_shuffles_once_and_adds_up_repeated_labels_first(spark):
    from calltrail.operators.calls import enrich_calls
    from calltrail.operators.numbering import with_positions
    from calltrail.operators.summary import monthly_summary, publishing_order, sorted_summary

    # Made-up calls: most have the same labels, the others differ by month and address; some fields are missing.
    calls = [dict.fromkeys(S.CALL_FIELDS) | {S.KEY: f"E{i}" if i % 7 else None, S.CREATE: f"2020-{i % 12 + 1:02d}-01T00:00:00" if i % 9 == 0 else None,
                                            S.CLOSED: f"2020-12-31T00:{i % 60:02d}:00", "address_x": f"A{i % 5}" if i % 10 == 0 else None} for i in range(3000)]
    clean = enrich_calls(spark.createDataFrame(calls, S.CALL_SCHEMA).repartition(6)).localCheckpoint()
    got, order = sorted_summary(clean)
    expected = monthly_summary(clean)
    ordered = got.orderBy(*order)
    rows = [tuple(row[c] for c in S.SUMMARY_SCHEMA.names) for row in ordered.collect()]
    assert rows == [tuple(row) for row in expected.orderBy(*publishing_order(expected)).collect()]
    plan = ordered._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("Exchange") == 1
    positions = with_positions(got, order).orderBy("position").select(*S.SUMMARY_SCHEMA.names).collect()
    assert [tuple(row) for row in positions] == rows


def test_dictionary_upsert_inserts_new_entries_once(spark, data_root):
    from calltrail.plans import dictionaries
    from calltrail.sinks.collections import DocumentStore

    d = f"{data_root}/sf0.001"
    store = DocumentStore(tempfile.mkdtemp(prefix="dict-store-"))
    merged = dictionaries.stable_dictionary_upsert(spark, d, store)
    first = store.read(spark, "dictionary").count()
    dictionaries.stable_dictionary_upsert(spark, d, store)
    assert store.read(spark, "dictionary").count() == first
    published = dictionaries.latest_published(spark, d).count()
    assert first == published + merged.where("status = 'new'").count()


def test_batched_delivery_hands_every_row_once(spark):
    from calltrail.plans.publish import counting_handler, deliver_in_batches

    df = spark.range(0, 257).select(F.col("id").cast("string").alias("k")).repartition(5)
    handler, rows, batches = counting_handler(spark)
    log = deliver_in_batches(df, handler, batch_size=10).collect()
    assert sorted(r["k"] for r in log) == sorted(str(i) for i in range(257))
    sizes = {}
    for r in log:
        sizes[r["batch_id"]] = sizes.get(r["batch_id"], 0) + 1
    assert all(1 <= n <= 10 for n in sizes.values())
    assert rows.value == 257 and batches.value == len(sizes)
