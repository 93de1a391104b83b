"""Hand-written call rows that pin the edge cases of cleaning and summarising.

All rows are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from calltrail import schema as S
from calltrail.operators import quality as Q
from calltrail.operators.calls import clean_calls
from calltrail.operators.dictionary import distinct_values, ranked_dictionary
from calltrail.operators.summary import monthly_summary, with_year_month

# (event, create, dispatch, arrival, closed, district, neighbourhood, longitude)
ROWS = [
    ("E1", "2019-01-05T10:00:00.000", "2019-01-05T10:01:00.000", "2019-01-05T10:06:00.000",
     "2019-01-05T10:50:00.000", "1", "NORTH", "-84.50"),
    ("E1", "2019-01-05T10:05:00.000", "2019-01-05T10:07:00.000", "2019-01-05T10:12:00.000",
     "2019-01-05T10:35:00.000", "1", "NORTH", "-84.50"),
    ("E2", "2019-01-20T08:00:00.900", "2019-01-20T08:00:30.100", None, "2019-01-20T08:15:00.000", "1", "NORTH",
     "-84.50"),
    ("E3", "2019-02-10T12:00:00.000", "2019-02-10T12:03:00.000", "2019-02-10T12:02:45.000",
     "2019-02-10T12:20:00.000", "2", "N/A", "-84.50"),
    ("E3", "2019-02-10T12:00:00.000", "2019-02-10T12:03:00.000", "2019-02-10T12:02:45.000",
     "2019-02-10T12:20:00.000", "2", "N/A", "-84.50"),
    ("E4", "2019-10-01T09:00:00.000", None, None, None, "3", "WEST", "-84.50"),
    ("E4", "2019-10-01T09:10:00.000", None, None, None, None, "WEST", "-84.50"),
    ("E5", "2019-10-31T23:59:59.500", "2019-11-01T00:00:08.000", None, None, "3", None, None),
    ("E6", "2020-03-08T01:50:00.000", "2020-03-08T01:55:00.000", "2020-03-08T03:05:00.000",
     "2020-03-08T03:30:00.000", "N/A", "NaN", "-84.50"),
    (None, "2020-06-01T00:00:00.000", None, None, None, "4", "SOUTH", "-84.50"),
    (None, "2020-06-02T00:00:00.000", None, None, "soon", "4", "EAST N/A", "-84.50"),
    ("E7", None, "2020-07-01T10:00:00.000", "2020-07-01T10:04:00.000", None, "5", "n/a", "-84.50"),
    ("E8", "2021-01-01T00:00:00.000", None, None, "2021-01-01T00:10:00.000", "5", "SOUTH", "-84.50"),
]


@pytest.fixture(scope="module")
def raw(spark):
    data = []
    for i, (ev, ct, dt, at, cl, dist, nb, lon) in enumerate(ROWS):
        rec = dict.fromkeys(S.CALL_FIELDS, "X")
        rec.update(event_number=ev, create_time_incident=ct, dispatch_time_primary_unit=dt,
                   arrival_time_primary_unit=at, closed_time_incident=cl, district=dist,
                   cpd_neighborhood=nb, longitude_x=lon, latitude_x="39.10")
        # Rows 4 and 5 are exact copies; give them distinct landing numbers.
        data.append(tuple(rec[c] for c in S.CALL_FIELDS) + (i, None))
    return spark.createDataFrame(data, S.LANDED_SCHEMA)


def test_clean_rows_kept(raw):
    clean = clean_calls(raw)
    kept = sorted((r[S.KEY] or "", r[S.CREATE] or "") for r in clean.collect())
    assert kept == sorted([
        ("E1", "2019-01-05T10:05:00.000"), ("E2", "2019-01-20T08:00:00.900"),
        ("E3", "2019-02-10T12:00:00.000"), ("E5", "2019-10-31T23:59:59.500"),
        ("E6", "2020-03-08T01:50:00.000"), ("", "2020-06-02T00:00:00.000"), ("E7", ""),
        ("E8", "2021-01-01T00:00:00.000")])


def test_summary_values(raw):
    summary = monthly_summary(clean_calls(raw))
    got = {
        (r[S.YEAR_MONTH], r["district"], r["cpd_neighborhood"]): (
            r["num_incidents"], r["avg_create_closed_timedelta"], r["avg_dispatch_arrival_timedelta"],
            r["avg_create_dispatch_timedelta"], r["avg_create_arrival_timedelta"])
        for r in summary.collect()
    }
    assert got == {
        (None, "5", "n/a"): (1, None, 4.0, None, None),
        ("2019-1", "1", "NORTH"): (2, 22.5, 5.0, 1.3, 7.0),
        ("2019-2", "2", "N/A"): (1, 20.0, -0.3, 3.0, 2.8),
        ("2019-10", "3", None): (1, None, None, 0.2, None),
        ("2020-3", "N/A", "NaN"): (1, 100.0, 70.0, 5.0, 75.0),
        ("2020-6", "4", "EAST N/A"): (0, None, None, None, None),
        ("2021-1", "5", "SOUTH"): (1, 10.0, None, None, None),
    }


def test_missing_profile(raw):
    profile = {r["column_name"]: r["missing_fraction"] for r in Q.missing_profile(raw, S.CALL_FIELDS).collect()}
    assert profile["cpd_neighborhood"] == pytest.approx(5 / 13)
    assert profile["district"] == pytest.approx(2 / 13)
    assert profile["closed_time_incident"] == pytest.approx(5 / 13)


def test_missing_share_by_year(raw):
    missing = Q.missing_rows(clean_calls(raw), "cpd_neighborhood")
    share = {r[S.CREATE_YEAR]: r["pct"] for r in
             Q.share_of_total(missing, [S.CREATE_YEAR], S.KEY, 2, scale=100, name="pct").collect()}
    # Rows 4 and 5 are one record; row 11 has no event number, so it counts
    # only in the denominator.
    assert share == {2019: 50.0, 2020: 25.0}


def test_missing_pivot(raw):
    clean = clean_calls(raw)
    pivot = Q.missing_pivot(Q.missing_rows(clean, "cpd_neighborhood"), ["district"], S.CREATE_YEAR,
                            [2019, 2020, 2021, None], S.KEY)
    cells = {r["district"]: (r["2019"], r["2020"], r["2021"], r["null"]) for r in pivot.collect()}
    assert cells == {"2": (1, None, None, None), "3": (1, None, None, None),
                     "4": (None, 0, None, None), "N/A": (None, 1, None, None)}


def test_ranked_year_months(raw):
    summary = with_year_month(clean_calls(raw))
    ranked = ranked_dictionary(distinct_values(summary, [S.YEAR_MONTH]))
    order = [r["value"] for r in ranked.orderBy("id").collect()]
    assert order == ["2021-1", "2020-6", "2020-3", "2019-2", "2019-10", "2019-1", None]
    assert [r["id"] for r in ranked.orderBy("id").collect()] == list(range(1, 8))


def test_latest_is_idempotent(raw):
    from calltrail.operators.calls import latest_versions

    once = latest_versions(raw)
    twice = latest_versions(once.withColumns({"load_batch": F.lit(0).cast("long"),
                                              "loaded_at": F.lit(None).cast("timestamp")}))
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
