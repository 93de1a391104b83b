"""Approximate and sampled results stay within their stated error bounds."""

import math

import pytest

from calltrail.plans import analytics, calls
from tests.conftest import duck
from calltrail.plans.calls_sql import CLEAN_CALLS_SQL


@pytest.fixture(scope="module")
def clean(data_root):
    return duck(f"{data_root}/sf0.01").sql(CLEAN_CALLS_SQL).df()


def _rank_ok(values, v, q, slack):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return v in values and below <= q * n + slack * n and at_or_below >= q * n - slack * n


def test_quantiles_rank_error(spark, data_root, clean):
    got = analytics.response_time_quantiles_by_priority(spark, f"{data_root}/sf0.01").collect()
    c = clean[clean.create_arrival_timedelta.notna()]
    for r in got:
        grp = c[(c.priority.fillna("<null>") == (r["priority"] or "<null>"))
                & (c.create_time_incident_year.fillna(-1) == (r["create_time_incident_year"] or -1))]
        values = list(grp.create_arrival_timedelta)
        assert r["n"] == len(values)
        assert _rank_ok(values, r["p50"], 0.5, 0.01)
        assert _rank_ok(values, r["p90"], 0.9, 0.01)


def test_approx_distinct_addresses(spark, data_root, clean):
    got = analytics.approx_distinct_addresses_by_month(spark, f"{data_root}/sf0.01").toPandas()
    c = clean.assign(ym=clean.create_time_incident_year.astype("Int64").astype(str) + "-"
                     + clean.create_time_incident_month.astype("Int64").astype(str))
    c.loc[c.create_time_incident_year.isna(), "ym"] = None
    for r in got.itertuples():
        grp = c[c.ym.isna()] if r.create_time_incident_year_month is None else c[c.ym == r.create_time_incident_year_month]
        exact = grp.address_x.dropna().nunique()
        assert r.calls == len(grp)
        assert abs(r.approx_addresses - exact) <= max(1, 0.05 * exact)


def test_stratified_sample_bounds_and_reproducible(spark, data_root, clean):
    data_dir = f"{data_root}/sf0.1"
    first = analytics.stratified_call_sample(spark, data_dir).toPandas()
    second = analytics.stratified_call_sample(spark, data_dir).toPandas()
    assert sorted(map(tuple, first.astype(str).values)) == sorted(map(tuple, second.astype(str).values))
    counts = calls.clean_call_frame(spark, data_dir).groupBy("district").count().toPandas()
    kept = first.district.fillna("<null>").value_counts()
    for r in counts.itertuples():
        n = r.count
        k = kept.get(r.district if r.district is not None else "<null>", 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1


def test_outliers_above_valid_threshold(spark, data_root, clean):
    got = analytics.response_time_outliers(spark, f"{data_root}/sf0.01").toPandas()
    c = clean[clean.create_arrival_timedelta.notna()]
    for prio, grp in got.groupby(got.priority.fillna("<null>")):
        threshold = grp.threshold.iloc[0]
        values = list(c[c.priority.fillna("<null>") == prio].create_arrival_timedelta)
        assert _rank_ok(values, threshold, 0.99, 0.005)
        expected = sum(1 for v in values if v > threshold)
        assert len(grp) == expected
