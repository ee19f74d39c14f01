"""Rows matched with the version of something that was in force at their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.samples import day_start

KEY = ["host", "interface"]


def with_version_in_force(rows: DataFrame, versions: DataFrame, key: str, at: str, since: str) -> DataFrame:
    """``rows`` with the ``since`` of the latest of ``versions`` of their ``key`` that is not after ``at``.

    Null before the first version. Both are cut into days, so that no task sorts the whole
    history of a key: each day starts with the version carried over from the days before.
    """
    rows = rows.withColumn("_day", day_start(at))
    changes = versions.select(key, since).distinct().withColumn("_day", day_start(since))
    in_days = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = changes.unionByName(rows.select(key, "_day").distinct(), allowMissingColumns=True)
    carried = days.groupBy(key, "_day").agg(F.max(since).alias("_last")).select(
        key, "_day", F.max("_last").over(in_days).alias(since), F.col("_day").alias("_at")).filter(F.col(since).isNotNull())
    marks = carried.unionByName(changes.withColumn("_at", F.col(since)))
    # Versions come before the rows of the same instant.
    in_order = Window.partitionBy(key, "_day").orderBy("_at", "_is_row").rowsBetween(Window.unboundedPreceding, 0)
    both = rows.withColumn("_at", F.col(at)).withColumn("_is_row", F.lit(True)).unionByName(
        marks.withColumn("_is_row", F.lit(False)), allowMissingColumns=True)
    return both.withColumn(since, F.max(since).over(in_order)).filter("_is_row").drop("_day", "_at", "_is_row")


def absent_interface_probes(samples: DataFrame, listings: DataFrame, listed: DataFrame) -> DataFrame:
    """Probes of interfaces that the host's listing in force then did not have, per listing and interface.

    ``listed`` has the interface names of the ``listings``, from ``interfaces.parse_interface_listing``.
    """
    known = listings.filter("output is not null").select("host", "captured_at")
    dated = with_version_in_force(samples.select("probe_id", *KEY, "ts", "status"), known, "host", "ts", "captured_at")
    counted = dated.filter("captured_at is not null").groupBy("host", "captured_at", "interface").agg(
        F.count("*").alias("probes"), F.count_if(F.col("status") == 1).alias("up"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return counted.join(listed.select("host", "captured_at", "interface").distinct(),
                        ["host", "captured_at", "interface"], "left_anti")
