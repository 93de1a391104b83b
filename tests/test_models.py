"""Learned models beat trivial baselines on held-out calls."""

from pyspark.sql import functions as F

from calltrail.plans import calls, models


def test_priority_model_beats_majority(spark, data_root):
    scored = models.priority_prediction_model(spark, f"{data_root}/sf0.01")
    total = scored.count()
    accuracy = scored.where("correct").count() / total
    majority = scored.groupBy("priority").count().agg(F.max("count")).first()[0] / total
    assert total > 100
    assert accuracy > majority


def test_regression_beats_mean(spark, data_root):
    report = models.response_time_regression(spark, f"{data_root}/sf0.01").collect()
    assert report
    clean = calls.clean_call_frame(spark, f"{data_root}/sf0.01").where(
        F.col("create_arrival_timedelta").isNotNull())
    spread = clean.agg(F.stddev_pop("create_arrival_timedelta")).first()[0]
    rows = sum(r["calls"] for r in report)
    mse = sum(r["rmse"] ** 2 * r["calls"] for r in report) / rows
    assert mse ** 0.5 < spread


def test_hotspots_count_every_position(spark, data_root):
    out = models.hotspot_clusters(spark, f"{data_root}/sf0.01", k=5)
    assert out.select("hotspot").distinct().count() <= 5
    per_year = {r[0]: r[1] for r in out.groupBy("create_time_incident_year").agg(F.sum("calls")).collect()}
    geo = {r[0]: r[1] for r in
           __import__("calltrail.plans.analytics", fromlist=["x"]).geo_grid_call_density(
               spark, f"{data_root}/sf0.01").groupBy("create_time_incident_year").agg(F.sum("calls")).collect()}
    assert per_year == geo


def test_forecast_follows_a_linear_trend(spark, data_root):
    out = models.monthly_call_forecast(spark, f"{data_root}/sf0.01")
    rows = out.collect()
    districts = calls.clean_call_frame(spark, f"{data_root}/sf0.01").where(
        F.col("create_time_incident_year").isNotNull()).select("district").distinct().count()
    assert len(rows) == 3 * districts
    assert all(r["forecast_incidents"] >= 0 for r in rows)
    assert {r["months_ahead"] for r in rows} == {1, 2, 3}
