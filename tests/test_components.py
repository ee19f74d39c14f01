"""Connected components on shapes that are hard for label spreading."""

from __future__ import annotations

import random

from fleetlens.operators.components import connected_components


def _parts(rows: list[tuple[int, int]]) -> dict[int, int]:
    """Components by merging sets, one link at a time."""
    part: dict[int, set[int]] = {}
    for a, b in rows:
        both = part.get(a, {a}) | part.get(b, {b})
        part.update(dict.fromkeys(both, both))
    return {node: min(group) for node, group in part.items()}


def test_long_chain_star_and_random_links(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(400)]
    star = [(5000, i) for i in range(5001, 5300)]
    loose = [(rng.randrange(10_000, 10_200), rng.randrange(10_000, 10_200)) for _ in range(90)]
    rows = chain + star + loose + chain[:3]
    links = spark.createDataFrame([*rows, (None, 7), (7, None)], "x long, y long")
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == _parts(rows)


def test_no_links_and_only_loops(spark):
    assert connected_components(spark.createDataFrame([], "x long, y long")).collect() == []
    loops = spark.createDataFrame([("b", "b"), ("a", "a")], "x string, y string")
    assert sorted(map(tuple, connected_components(loops).collect())) == [("a", "a"), ("b", "b")]
