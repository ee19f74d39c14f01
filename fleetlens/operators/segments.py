"""Link histories cut into few segments: periods of steady availability, and charts.

Each link's history is one short list, counts per day or runs of equal status, and the
best cut of it is found by dynamic programming on that list.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["host", "interface"]
#: What a period costs by itself, so that chance differences between days don't end it.
PERIOD_COST = 5.0
#: Costs that differ by less count as equal.
EQUAL = 1e-9


def _per_link(histories: DataFrame, cut: Callable[[list[dict]], list[tuple]], schema: str) -> DataFrame:
    """What ``cut`` makes of the ``history`` of each link, as rows of ``schema`` behind the link's columns."""
    names = [*KEY, *(column.split()[0] for column in schema.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                rows = [(link["host"], link["interface"], *row) for link in batch.slice(start, 100).to_pylist()
                        for row in cut(link["history"])]
                if rows:
                    yield pa.record_batch([pa.array(column) for column in zip(*rows, strict=True)], names)

    return histories.select(*KEY, "history").mapInArrow(run, f"host string, interface string, {schema}")


def _period_costs(samples: np.ndarray, up: np.ndarray) -> np.ndarray:
    """How badly one rate fits periods with so many samples, of which so many were up."""
    with np.errstate(divide="ignore", invalid="ignore"):
        fit = np.where(up > 0, up * np.log(up / samples), 0) + np.where(up < samples, (samples - up) * np.log((samples - up) / samples), 0)
    return PERIOD_COST - fit


def steady_periods(samples: list[int], up: list[int]) -> list[tuple[int, int]]:
    """``(first, behind)`` of the periods with the least total cost.

    Of equal ones, the fewest periods count, then the longest first one, then the longest second.
    """
    n, u = np.concatenate([[0], np.cumsum(samples)]), np.concatenate([[0], np.cumsum(up)])
    days = len(samples)
    cost, periods, end = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days + 1, int)
    for first in reversed(range(days)):
        behind = np.arange(first + 1, days + 1)
        total = _period_costs(n[behind] - n[first], u[behind] - u[first]) + cost[behind]
        equal = np.flatnonzero(total < total.min() + EQUAL)
        count = periods[behind[equal]]
        chosen = equal[np.flatnonzero(count == count.min())[-1]]
        cost[first], periods[first], end[first] = total[chosen], count.min() + 1, behind[chosen]
    found, first = [], 0
    while first < days:
        found.append((first, int(end[first])))
        first = int(end[first])
    return found


def availability_shifts(daily: DataFrame) -> DataFrame:
    """Periods of consecutive days whose availability stays the same, for each link.

    ``daily`` comes from ``health.link_availability``. Days without valid samples don't count.
    """
    def cut(days: list[dict]) -> list[tuple]:
        rows = []
        for first, behind in steady_periods([day["samples"] for day in days], [day["up"] for day in days]):
            samples, up = (sum(day[name] for day in days[first:behind]) for name in ("samples", "up"))
            rows.append((days[first]["window_start"], days[behind - 1]["window_start"], samples, up, up / samples))
        return rows

    histories = daily.filter("samples > 0").groupBy(*KEY).agg(
        F.array_sort(F.collect_list(F.struct("window_start", "samples", "up"))).alias("history"))
    return _per_link(histories, cut, "period_start timestamp, period_end timestamp, samples long, up long, availability double")


def fewest_errors(lengths: list[int], first_status: int, most: int) -> tuple[int, list[tuple[int, int, int]]]:
    """``(wrong, segments)`` of the best chart of runs that alternate in status.

    At most ``most`` segments ``(first run, behind, status)`` are wrong for as short as possible, and
    are as few as that allows.
    """
    never = np.iinfo(np.int64).max // 2
    # wrong[s, k]: least wrong time so far with k + 1 segments, the last of which has status s.
    wrong = np.full((2, most), never, np.int64)
    wrong[:, 0] = 0
    turned = np.zeros((len(lengths), 2, most), bool)
    for run, length in enumerate(lengths):
        if run:
            new = np.concatenate([np.full((2, 1), never, np.int64), wrong[::-1, :-1]], 1)
            turned[run] = new < wrong
            wrong = np.minimum(new, wrong)
        wrong[1 - (first_status + run) % 2] += length
    best = int(wrong.min())
    segments = int(np.flatnonzero((wrong == best).any(0))[0])
    status = int(np.flatnonzero(wrong[:, segments] == best)[0])
    found, behind = [], len(lengths)
    for run in reversed(range(len(lengths))):
        if turned[run, status, segments]:
            found.append((run, behind, status))
            behind, status, segments = run, 1 - status, segments - 1
    return best, [(0, behind, status), *reversed(found)]


def link_charts(runs: DataFrame, end: Column, most: int = 20) -> DataFrame:
    """Each link's history as at most ``most`` segments that are wrong for as short as possible.

    ``runs`` comes from ``timeline.link_status_runs``; the last one lasts until ``end``.
    """
    def cut(history: list[dict]) -> list[tuple]:
        merged: list[list] = []
        for run in history:
            if merged and merged[-1][2] == run["status"]:
                merged[-1][1] = run["until"]
            else:
                merged.append([run["run_start"], run["until"], run["status"]])
        lengths = [round((until - start).total_seconds() * 1e6) for start, until, _ in merged]
        wrong, segments = fewest_errors(lengths, merged[0][2], most)
        return [(number, merged[first][0], merged[behind - 1][1], status, wrong / 1e6)
                for number, (first, behind, status) in enumerate(segments, 1)]

    until = runs.withColumn("until", F.coalesce("run_end", end)).filter("until > run_start")
    histories = until.groupBy(*KEY).agg(F.array_sort(F.collect_list(F.struct("run_start", "until", "status"))).alias("history"))
    charts = _per_link(histories, cut, "segment long, segment_start timestamp, segment_end timestamp, status long, wrong_seconds double")
    return charts.withColumns({name: F.col(name).cast("int") for name in ("segment", "status")})
