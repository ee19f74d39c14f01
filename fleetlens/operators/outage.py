"""Next-day outage risk of each interface, learned from its probe history.

Every (interface, UTC day) with valid samples becomes one feature row: the
day's probe volume (busier interfaces have more chances to catch a drop),
down share, status changes, failed probes and whether the day ended
down, plus the same measures over the trailing seven calendar days. The label
of a row is whether the interface had any down sample on the following
calendar day; rows whose next day has no valid sample are not labelled.

A logistic regression (Spark ML, distributed L-BFGS over the feature rows)
is fitted on all labelled rows and then scores each interface's latest day,
giving the probability that the link goes down at least once the next day.

Scale: features are one row per interface and day, orders of magnitude
fewer than probes. Status changes come from the bucketed previous-row lookup,
so a hot interface's probes are never gathered into one task; the trailing
windows are partitioned by interface and hold one row per day.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.samples import valid_samples
from fleetlens.operators.sequence import DEFAULT_BUCKET_SECONDS, with_previous

KEY = ["host", "interface"]

#: Trailing span of the history features, in calendar days (today included).
HISTORY_DAYS = 7

#: Model inputs, in vector order.
FEATURES = ["log_samples", "down_share", "changes", "failed_share", "ends_down",
            "down_share_7d", "down_days_7d", "changes_7d", "active_days_7d"]


def _day_number(ts: str) -> F.Column:
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int")


def daily_link_features(samples: DataFrame,
                        bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """One row per interface and UTC day with valid samples.

    Columns: host, interface, day (date), day_number, the columns of
    :data:`FEATURES`, samples, down and ``label`` (1 when the next calendar
    day has a down sample, 0 when it has valid samples and none down, null
    when it has no valid sample).
    """
    failed = (samples.filter(F.col("status").isNull())
              .groupBy(*KEY, _day_number("ts").alias("day_number"))
              .agg(F.count("*").alias("failed")))
    seq = with_previous(valid_samples(samples).select("probe_id", *KEY, "ts", "status"),
                        KEY, ["status"], bucket_seconds=bucket_seconds)
    changed = (F.col("prev_status").isNotNull()
               & (F.col("status") != F.col("prev_status"))).cast("int")
    daily = (seq.groupBy(*KEY, _day_number("ts").alias("day_number"))
             .agg(F.count("*").alias("samples"),
                  F.count_if(F.col("status") == 0).alias("down"),
                  F.sum(changed).alias("changes"),
                  F.max_by("status", F.struct("ts", "probe_id")).alias("_last")))
    daily = daily.join(failed, [*KEY, "day_number"], "left").fillna(0, ["failed"])

    trailing = (Window.partitionBy(*KEY).orderBy("day_number")
                .rangeBetween(-(HISTORY_DAYS - 1), 0))
    following = Window.partitionBy(*KEY).orderBy("day_number")
    next_day = F.lead(F.struct("day_number", "down"), 1).over(following)
    label = F.when(next_day.getField("day_number") == F.col("day_number") + 1,
                   (next_day.getField("down") > 0).cast("int"))
    return daily.select(
        *KEY, F.date_from_unix_date("day_number").alias("day"), "day_number",
        F.log1p("samples").alias("log_samples"),
        (F.col("down") / F.col("samples")).alias("down_share"),
        F.col("changes").cast("double").alias("changes"),
        (F.col("failed") / (F.col("failed") + F.col("samples"))).alias("failed_share"),
        (F.col("_last") == 0).cast("double").alias("ends_down"),
        (F.sum("down").over(trailing) / F.sum("samples").over(trailing)).alias("down_share_7d"),
        F.count_if(F.col("down") > 0).over(trailing).cast("double").alias("down_days_7d"),
        F.sum("changes").over(trailing).cast("double").alias("changes_7d"),
        F.count("*").over(trailing).cast("double").alias("active_days_7d"),
        "samples", "down", label.alias("label"))


def fit_outage_model(features: DataFrame, reg_param: float = 0.01,
                     max_iter: int = 100) -> PipelineModel:
    """Logistic regression of ``label`` on :data:`FEATURES` (labelled rows only)."""
    train = features.filter(F.col("label").isNotNull()).withColumn(
        "label", F.col("label").cast("double"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="label",
                           probabilityCol="_probability", rawPredictionCol="_raw",
                           predictionCol="_prediction", regParam=reg_param,
                           maxIter=max_iter, standardization=True)])
    return pipeline.fit(train)


def score_outage_risk(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``features`` with ``risk``: the modelled probability of a down next day."""
    scored = model.transform(features)
    return (scored.withColumn("risk", vector_to_array("_probability")[1])
            .drop("_features", "_probability", "_raw", "_prediction"))


def link_outage_prediction(samples: DataFrame,
                           bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each interface's risk of going down on the day after its latest day.

    Columns: host, interface, as_of (the interface's latest day with valid
    samples), :data:`FEATURES` and risk (0..1). The features are persisted
    because the fit and the scoring both read them.
    """
    features = daily_link_features(samples, bucket_seconds).persist()
    model = fit_outage_model(features)
    latest = Window.partitionBy(*KEY).orderBy(F.col("day_number").desc())
    last_day = (features.withColumn("_n", F.row_number().over(latest))
                .filter(F.col("_n") == 1).drop("_n"))
    scored = score_outage_risk(model, last_day)
    return scored.select(*KEY, F.col("day").alias("as_of"), *FEATURES, "risk")
