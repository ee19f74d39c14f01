"""Steady periods and charts against all possible cuts of short histories, made up for the tests."""

from __future__ import annotations

import itertools
import math
import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from fleetlens.operators import segments


def _cuts(length, most):
    for parts in range(1, min(length, most) + 1):
        for inner in itertools.combinations(range(1, length), parts - 1):
            yield list(itertools.pairwise((0, *inner, length)))


def _cost(samples, up):
    return 5 - sum(part * math.log(part / samples) for part in (up, samples - up) if part)


def test_periods_are_the_cheapest_of_all():
    rng = random.Random(1)
    assert segments.steady_periods([50, 50, 50], [50, 50, 0]) == [(0, 2), (2, 3)]
    assert segments.steady_periods([50] * 9, [45, 46, 45, 44, 45, 45, 46, 45, 45]) == [(0, 9)]
    for _ in range(150):
        samples = [rng.randrange(1, 60) for _ in range(rng.randrange(1, 8))]
        up = [rng.choice([0, n, rng.randrange(n + 1)]) for n in samples]
        totals = [(sum(_cost(sum(samples[a:b]), sum(up[a:b])) for a, b in cut), cut) for cut in _cuts(len(samples), 9)]
        least = min(total for total, _ in totals)
        best = min((len(cut), [-b for _, b in cut], cut) for total, cut in totals if total < least + 1e-9)[2]
        assert segments.steady_periods(samples, up) == best


def test_charts_are_wrong_for_the_least_time():
    rng = random.Random(2)
    for _ in range(200):
        lengths = [rng.choice([1, 2, rng.randrange(1, 30)]) for _ in range(rng.randrange(1, 9))]
        first, most = rng.randrange(2), rng.randrange(1, 6)
        best = min((sum(length for (a, b), i in zip(cut, itertools.count()) for run, length in enumerate(lengths[a:b], a)
                        if (first + run) % 2 != (start + i) % 2), len(cut)) for cut in _cuts(len(lengths), most) for start in (0, 1))
        wrong, found = segments.fewest_errors(lengths, first, most)
        assert (wrong, len(found)) == best
        assert [a for a, _, _ in found] == [0, *(b for _, b, _ in found[:-1])] and found[-1][1] == len(lengths)
        assert all(x[2] != y[2] for x, y in itertools.pairwise(found))
        assert wrong == sum(lengths[run] for a, b, status in found for run in range(a, b) if (first + run) % 2 != status)


def test_charts_of_links(spark):
    start = datetime(2026, 3, 1, tzinfo=timezone.utc)

    def at(second):
        return None if second is None else start + timedelta(seconds=second)

    rows = [("h", "short", s, at(a), at(b)) for s, a, b in ((1, 0, 10), (0, 10, 10), (1, 10, 30), (0, 30, None))]
    rows += [("h", "flapping", i % 2, at(10 * i), at(10 * i + 10)) for i in range(49)] + [("h", "flapping", 1, at(490), None)]
    rows += [("h", "new", 1, at(600), None)]
    runs = spark.createDataFrame(rows, "host string, interface string, status int, run_start timestamp, run_end timestamp")
    found = segments.link_charts(runs, F.lit(at(600))).withColumns(
        {name: F.unix_seconds(name) - int(start.timestamp()) for name in ("segment_start", "segment_end")})
    short = [tuple(r)[2:] for r in found.filter("interface = 'short'").orderBy("segment").collect()]
    assert short == [(1, 0, 30, 1, 0.0), (2, 30, 600, 0, 0.0)]
    flapping = found.filter("interface = 'flapping'").orderBy("segment").collect()
    assert len(flapping) <= 20 and flapping[0].segment_start == 0 and flapping[-1].segment_end == 600
    assert {r.interface for r in found.collect()} == {"short", "flapping"}
    assert segments.link_charts(runs.limit(0), F.lit(at(600))).count() == 0
