"""How the previous-row lookup is planned, and what it does with odd rows."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from fleetlens.operators import timeline
from fleetlens.operators.sequence import with_previous

SCHEMA = "probe_id long, host string, interface string, ts timestamp, status int"


def at(minutes: int) -> datetime:
    return datetime(2026, 3, 1) + timedelta(minutes=minutes)


def plan_of(df: DataFrame) -> list[str]:
    """The operators of the plan that ran, the last one first."""
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return [line for line in text.splitlines() if "Project" not in line]


def test_rows_are_sorted_once_for_window_and_join(spark):
    rows = spark.createDataFrame([(n, "h", f"eth{n % 3}", at(n), n % 2) for n in range(200)], SCHEMA)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = plan_of(with_previous(rows, ["host", "interface"], ["status"]))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    join = next(i for i, line in enumerate(plan) if "SortMergeJoin" in line)
    assert "Window" in plan[join + 1]


def test_runs_of_odd_rows(spark):
    rows = [(1, "h", "e", at(0), 1), (2, "h", "e", at(1), 0), (2, "h", "e", at(1), 0), (3, None, "e", at(2), 0),
            (4, "h", None, at(2), 0), (5, "h", "e", at(3), None), (6, "h", "e", None, 0), (7, "h", "e", at(90), 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    runs = timeline.link_status_runs(df).orderBy("run_start").select("first_probe_id", "status", "run_start", "run_end", "samples")
    # Samples without a time count in the last run.
    assert list(map(tuple, runs.collect())) == [(1, 1, at(0), at(1), 1), (2, 0, at(1), at(90), 2), (7, 1, at(90), None, 2)]
    assert timeline.link_status_runs(df.limit(0)).count() == 0


def test_rows_and_run_starts_are_computed_once(spark):
    rows = spark.createDataFrame([(n, "h", f"eth{n % 3}", at(n), n // 7 % 2) for n in range(200)], SCHEMA)
    plan = plan_of(timeline.link_status_runs(rows))
    # One scan finds the runs, one counts all samples.
    assert sum("Scan ExistingRDD" in line for line in plan) == 2
