"""A key holding a third of all rows: results stay exact when the join is
split by AQE's skew handling instead of broadcast."""


from calltrail.operators.dedup import latest_per_key
from calltrail.session import scale_conf


def _skewed(spark, n=30000):
    # Made-up keys: "HOT" holds a third of the rows, NULL keys another share.
    rows = []
    for i in range(n):
        key = "HOT" if i % 3 == 0 else (None if i % 11 == 0 else f"K{i % 997}")
        rows.append((key, f"2020-01-{(i % 28) + 1:02d}T00:00:{i % 60:02d}", i))
    return spark.createDataFrame(rows, "k string, t string, v long").repartition(12)


def _brute(pdf):
    pdf = pdf.copy()
    pdf["kk"] = pdf.k.fillna("<null>")
    top = pdf.groupby("kk").t.transform("max")
    return sorted(map(tuple, pdf[pdf.t == top][["k", "t", "v"]].astype(object).where(pdf.notna(), None).values),
                  key=repr)


def test_hot_key_latest_matches_brute_force(spark):
    saved = {k: spark.conf.get(k, None) for k in [
        "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes"]}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1024")
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4096")
        df = _skewed(spark)
        out = latest_per_key(df, "k", "t")
        got = sorted(map(tuple, out.collect()), key=repr)
        assert got == _brute(df.toPandas())
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def test_scale_conf_sizes_partitions():
    conf = scale_conf(100 * 10 ** 12)
    assert int(conf["spark.sql.shuffle.partitions"]) >= 100 * 10 ** 12 // (256 << 20)
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
