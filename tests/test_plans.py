"""Physical plans: no Python in the hot path, pruned scans, no single-task steps."""

from calltrail.plans import analytics, calls, extracts, models, quality


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_jobs_stay_in_the_jvm(spark, data_root):
    d = f"{data_root}/sf0.001"
    keyed = [calls.clean_call_frame(spark, d), calls.summary_frame(spark, d),
             analytics.repeat_calls_same_address(spark, d), analytics.incident_bursts_by_address(spark, d)]
    for df in keyed + [quality.missing_value_report(spark, d)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan
        assert "ArrowEvalPython" not in plan
    # Only a global aggregate's final merge (one row per task) may use a single partition.
    for df in keyed:
        assert "SinglePartition" not in _plan(df)


def test_scans_read_only_needed_columns(spark, data_root):
    d = f"{data_root}/sf0.001"
    plan = _plan(extracts.late_landing_by_month(spark, d))
    read_schemas = [line for line in plan.split("\n") if "ReadSchema" in line]
    assert read_schemas and all("address_x" not in line for line in read_schemas)
    plan = _plan(quality.table_shape(spark, d))
    assert "event_number" not in plan


def test_top_k_limits_before_shuffle(spark, data_root):
    plan = _plan(analytics.top_addresses_by_district(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_latest_versions_pre_aggregates_keys(spark, data_root):
    plan = _plan(calls.latest_call_versions(spark, f"{data_root}/sf0.001"))
    assert "partial_max(create_time_incident" in plan


def _without_broadcasts(spark, build):
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    saved = {name: spark.conf.get(name, None) for name in names}
    try:
        for name in names:
            spark.conf.set(name, "-1")
        return _plan(build())
    finally:
        for name, value in saved.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_latest_versions_shuffle_whole_rows_once(spark, data_root):
    plan = _without_broadcasts(spark, lambda: calls.latest_call_versions(spark, f"{data_root}/sf0.001"))
    # One for the rows, two for the newest time of each event.
    assert plan.count("Exchange hashpartitioning") == 3


def test_priority_model_scores_stored_calls(spark, data_root):
    assert "Exchange" not in _plan(models.priority_prediction_model(spark, f"{data_root}/sf0.001"))
