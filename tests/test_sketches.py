"""Interface counts of any period against exact ones, on probes made up for the tests."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone

import pytest

from fleetlens.plans import links
from fleetlens.sources.sketches import InterfaceSketches, trailing_counts
from fleetlens.sources.tables import Tables

SCHEMA = "host string, interface string, ts timestamp"
START = date(2024, 2, 20)


def _probes(days: range, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    return [(f"h{rng.randrange(40 * day + 1)}", rng.choice(["eth0", "eth1", None]),
             datetime(START.year, START.month, START.day, rng.randrange(24), tzinfo=timezone.utc) + timedelta(day))
            for day in days for _ in range(300)]


def _exact(rows: list[tuple], first: date, last: date) -> int:
    return len({row[:2] for row in rows if row[2] is not None and first <= row[2].date() <= last})


def test_any_period_is_counted_from_sketches_of_several_runs(spark, scratch):
    early, late = _probes(range(0, 12), 1), _probes(range(10, 20), 2)
    store = InterfaceSketches(spark, f"{scratch}/sketches")
    assert store.count(spark.createDataFrame([(START, START)], "first_day date, last_day date")).first().interfaces == 0
    for rows in (early, [*late, ("h", "eth0", None)], early[:500], []):
        store.add(spark.createDataFrame(rows, SCHEMA))
    # An interrupted run left a part without its mark of success.
    store.days().write.parquet(f"{scratch}/sketches/run=9")
    spark._jvm.java.io.File(f"{scratch}/sketches/run=9/_SUCCESS").delete()
    periods = [(START + timedelta(a), START + timedelta(b)) for a, b in [(0, 19), (3, 3), (9, 14), (15, 40), (30, 31), (5, 4), (0, 19)]]
    found = store.count(spark.createDataFrame(periods, "first_day date, last_day date")).collect()
    assert len(found) == 6
    for row in found:
        assert row.interfaces == pytest.approx(_exact(early + late, row.first_day, row.last_day), rel=0.03)


def test_trailing_counts_equal_exact_ones(spark, small_dir):
    rows = [tuple(r) for r in Tables(spark, small_dir).probes.selectExpr(
        "host", "interface", "unix_date(to_date(ts))").distinct().collect()]
    found = links.active_interfaces(spark, small_dir).collect()
    assert {(r.day - date(1970, 1, 1)).days for r in found} == {day for *_, day in rows}
    for row in found:
        day = (row.day - date(1970, 1, 1)).days
        for span in (1, 7, 30):
            exact = len({(host, name) for host, name, at in rows if day - span < at <= day})
            assert row[f"last_{span}_days"] == pytest.approx(exact, rel=0.03)


def test_spans_are_free_and_no_probes_give_no_days(spark, scratch):
    store = InterfaceSketches(spark, f"{scratch}/none")
    store.add(spark.createDataFrame([], SCHEMA))
    assert trailing_counts(store, (2,)).columns == ["day", "last_2_days"]
    assert trailing_counts(store, (2,)).count() == 0
