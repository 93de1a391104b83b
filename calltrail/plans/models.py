"""Learned models over clean calls: hotspots, priority, response time, forecast.

Training runs on Spark MLlib (distributed, iterative jobs over cached
features); held-out rows are chosen by a seeded hash of the record, so the
split does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark import StorageLevel

from calltrail import schema as S
from calltrail.functions.times import parse_time
from calltrail.plans.analytics import is_nonzero_decimal
from calltrail.plans.calls import clean_call_frame
from calltrail.session import run_dir
from calltrail.sinks.files import stage_table

SEED = 42
HOTSPOTS = 8
HOLDOUT_PERCENT = 20
FORECAST_MONTHS = 3


def holdout_flag(seed: int = SEED, percent: int = HOLDOUT_PERCENT) -> F.Column:
    """True for about ``percent`` % of rows, decided by a seeded hash of the record."""
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in S.CALL_FIELDS]), F.lit(100))
    return draw < F.lit(percent)


def _call_features(df: DataFrame) -> DataFrame:
    created = parse_time(S.CREATE)
    return df.withColumns({
        "hour": F.hour(created).cast("double"),
        "weekday": F.dayofweek(created).cast("double"),
    })


def hotspot_clusters(spark: SparkSession, data_dir: str, k: int = HOTSPOTS, seed: int = SEED) -> DataFrame:
    """k-means hotspots of call positions; centre and size of each hotspot per year.

    One model over all years (Lloyd iterations with k-means|| start), then
    each year's calls are counted per hotspot and averaged for its centre.
    """
    calls = clean_call_frame(spark, data_dir).where(
        parse_time(S.CREATE).isNotNull() & is_nonzero_decimal(S.LONGITUDE) & is_nonzero_decimal(S.LATITUDE))
    points = calls.select(S.CREATE_YEAR, F.col(S.LONGITUDE).cast("double").alias("lon"),
                          F.col(S.LATITUDE).cast("double").alias("lat"))
    features = VectorAssembler(inputCols=["lon", "lat"], outputCol="features").transform(points)
    features = features.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = KMeans(k=k, seed=seed, maxIter=30, featuresCol="features", predictionCol="hotspot").fit(features)
        assigned = model.transform(features)
        out = assigned.groupBy(S.CREATE_YEAR, "hotspot").agg(
            F.avg("lon").alias("centre_lon"), F.avg("lat").alias("centre_lat"),
            F.count(F.lit(1)).alias("calls"))
        stored = out.checkpoint(eager=True)
    finally:
        features.unpersist()
    return stored.select(S.CREATE_YEAR, F.col("hotspot").cast("int"), "centre_lon", "centre_lat", "calls")


def _categorical(cols: list[str]) -> tuple[list, list[str]]:
    stages, outputs = [], []
    for c in cols:
        idx = f"{c}__idx"
        vec = f"{c}__vec"
        stages.append(StringIndexer(inputCol=c, outputCol=idx, handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=idx, outputCol=vec, handleInvalid="keep"))
        outputs.append(vec)
    return stages, outputs


def priority_prediction_model(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Multinomial logistic regression of priority on call type, time and place.

    Trained on about 80 % of the clean calls with a priority; every clean call
    is scored.  ``held_out`` marks the calls that the model has not seen, also those without a priority.
    """
    calls = _call_features(clean_call_frame(spark, data_dir)).fillna(-1.0, ["hour", "weekday"]).fillna(
        {"incident_type_id": "(none)", "district": "(none)", "beat": "(none)"})
    calls = calls.withColumn("held_out", holdout_flag(seed) | F.col("priority").isNull())
    # Stored once for training and scoring.
    calls = stage_table(calls.select(S.KEY, S.CREATE, "incident_type_id", "district", "beat", "hour", "weekday", "priority", "held_out"),
                        f"{run_dir(spark, 'priority_model')}/calls")
    stages, vectors = _categorical(["incident_type_id", "district", "beat", "hour", "weekday"])
    assembler = VectorAssembler(inputCols=vectors, outputCol="features")
    lr = LogisticRegression(maxIter=60, regParam=0.001, family="multinomial")
    train = calls.where(~F.col("held_out")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        label = StringIndexer(inputCol="priority", outputCol="label").fit(train)
        model = Pipeline(stages=[*stages, assembler, lr]).fit(label.transform(train))
    finally:
        train.unpersist()
    named = IndexToString(inputCol="prediction", outputCol="predicted_priority", labels=label.labels).transform(model.transform(calls))
    return named.select(S.KEY, S.CREATE, "incident_type_id", "district", "priority", "predicted_priority",
                        (F.col("priority") == F.col("predicted_priority")).alias("correct"), "held_out")


def response_time_regression(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Linear model of call-to-arrival minutes; residuals of all calls per district.

    Two models are trained, each on one half of the calls, and each predicts the
    other half, so no residual comes from a call the model has seen.
    Features: priority, call type, beat, hour and weekday (one-hot).
    """
    calls = _call_features(clean_call_frame(spark, data_dir)).where(
        F.col("create_arrival_timedelta").isNotNull() & F.col("hour").isNotNull())
    calls = calls.fillna({"priority": "(none)", "incident_type_id": "(none)", "beat": "(none)"})
    stages, vectors = _categorical(["priority", "incident_type_id", "beat", "hour", "weekday"])
    assembler = VectorAssembler(inputCols=vectors, outputCol="features")
    lin = LinearRegression(labelCol="create_arrival_timedelta", maxIter=50, regParam=0.01, elasticNetParam=0.0)
    half = F.col("half")
    # Stored once: both models are trained on it and both score it.
    calls = stage_table(calls.select("priority", "incident_type_id", "beat", "hour", "weekday", "district", "create_arrival_timedelta",
                                     holdout_flag(seed, 50).alias("half")), f"{run_dir(spark, 'response_regression')}/calls")
    calls.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        models = [Pipeline(stages=[*stages, assembler, lin]).fit(calls.where(side)) for side in (half, ~half)]
    finally:
        calls.unpersist()
    scored = models[0].transform(calls.where(~half)).unionByName(models[1].transform(calls.where(half))).withColumn(
        "residual", F.col("create_arrival_timedelta") - F.col("prediction"))
    return scored.groupBy("district").agg(
        F.count(F.lit(1)).alias("calls"),
        F.avg("create_arrival_timedelta").alias("mean_actual"),
        F.avg("prediction").alias("mean_predicted"),
        F.avg("residual").alias("mean_residual"),
        F.sqrt(F.avg(F.col("residual") * F.col("residual"))).alias("rmse"),
    )


def monthly_call_forecast(spark: SparkSession, data_dir: str, horizon: int = FORECAST_MONTHS) -> DataFrame:
    """The ``horizon`` months after the last month with calls, per district, from a linear trend."""
    created = parse_time(S.CREATE)
    calls = clean_call_frame(spark, data_dir).where(created.isNotNull())
    month_idx = (F.year(created) * 12 + F.month(created) - 1).alias("month_idx")
    return linear_forecast(calls.groupBy("district", month_idx).agg(F.count(F.lit(1)).alias("incidents")), horizon)


def linear_forecast(monthly: DataFrame, horizon: int) -> DataFrame:
    """Forecast rows (district, month_idx, incidents), one for each month with calls.

    Ordinary least squares on a district's whole history, from its first month to the last month of all
    districts; months without calls count as 0.  Forecasts are clipped at 0.
    """
    last_idx = monthly.agg(F.max("month_idx")).first()[0]
    first = monthly.groupBy("district").agg(F.min("month_idx").alias("first_idx"))
    grid = first.select("district", F.lit(last_idx).cast("int").alias("last_idx"),
                        F.explode(F.sequence("first_idx", F.lit(last_idx).cast("int"))).alias("month_idx"))
    known = monthly.select(F.col("district").alias("__district"), F.col("month_idx").alias("__month"), "incidents")
    filled = grid.join(known, grid["district"].eqNullSafe(known["__district"]) & (grid["month_idx"] == known["__month"]), "left").fillna(
        {"incidents": 0})
    fit = filled.groupBy("district", "last_idx").agg(
        F.regr_slope("incidents", "month_idx").alias("slope"),
        F.regr_intercept("incidents", "month_idx").alias("intercept"),
        F.avg("incidents").alias("mean"))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    target = F.col("last_idx") + F.col("step")
    estimate = F.coalesce(F.col("intercept") + F.col("slope") * target, F.col("mean"))
    return ahead.select(
        "district",
        F.make_date((target / 12).cast("int"), (target % 12 + 1).cast("int"), F.lit(1)).alias("month_start"),
        F.col("step").cast("int").alias("months_ahead"),
        F.greatest(estimate, F.lit(0.0)).alias("forecast_incidents"),
    )
