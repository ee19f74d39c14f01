"""Outage risk: hand-worked daily features and labels, and held-out accuracy."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from fleetlens.operators import outage, samples
from fleetlens.sources.tables import Tables

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def at(day, hour, minute=0):
    return T0 + dt.timedelta(days=day, hours=hour, minutes=minute)


def test_daily_features_and_labels(spark):
    # Day 0: up, down, up (two changes), one failed probe; ends up.
    # Day 1: down only; ends down. Day 2 has no probe; day 3: up only.
    rows = [(1, "h", "eth0", at(0, 1), 1), (2, "h", "eth0", at(0, 2), 0),
            (3, "h", "eth0", at(0, 3), 1), (4, "h", "eth0", at(0, 4), None),
            (5, "h", "eth0", at(1, 5), 0), (6, "h", "eth0", at(3, 6), 1),
            (7, "h", "eth1", at(0, 1), 1)]
    df = spark.createDataFrame(
        rows, "probe_id bigint, host string, interface string, ts timestamp, status int")
    got = {(r["interface"], r["day"].isoformat()): r
           for r in outage.daily_link_features(df).collect()}
    assert set(got) == {("eth0", "2026-03-01"), ("eth0", "2026-03-02"),
                        ("eth0", "2026-03-04"), ("eth1", "2026-03-01")}
    d0, d1, d3 = got["eth0", "2026-03-01"], got["eth0", "2026-03-02"], got["eth0", "2026-03-04"]
    assert (d0["samples"], d0["down"], d0["changes"], d0["ends_down"]) == (3, 1, 2.0, 0.0)
    assert d0["failed_share"] == 0.25 and d0["label"] == 1
    assert (d1["changes"], d1["ends_down"], d1["label"]) == (1.0, 1.0, None)
    assert d1["down_share_7d"] == 2 / 4 and d1["down_days_7d"] == 2.0
    assert (d3["changes"], d3["label"], d3["active_days_7d"]) == (1.0, None, 3.0)
    assert got["eth1", "2026-03-01"]["label"] is None


def test_held_out_days_rank_outages_better_than_any_single_feature(spark, data_root):
    """Fit on the first ten days; on the later days the model's risk must rank
    next-day outages better (AUC) than chance and than every feature alone."""
    probes = Tables(spark, os.path.join(data_root, "sf0.01")).probes
    features = outage.daily_link_features(samples.probe_samples(probes, speed=False)).cache()
    first = features.agg(F.min("day_number")).first()[0]
    model = outage.fit_outage_model(features.filter(F.col("day_number") < first + 10))
    held_out = (outage.score_outage_risk(model, features.filter(F.col("day_number") >= first + 10))
                .filter(F.col("label").isNotNull())
                .withColumn("label", F.col("label").cast("double")))

    def auc(column):
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=column, labelCol="label")
        return evaluator.evaluate(held_out)

    model_auc = auc("risk")
    single = {name: auc(name) for name in outage.FEATURES}
    features.unpersist()
    assert model_auc > 0.6, model_auc
    assert all(model_auc > v for v in single.values()), (model_auc, single)
