"""Hard-negative mining against brute force. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import hard_negatives


@pytest.mark.parametrize("size", [1, 3, 100, 60_000, 3_000_000])
def test_packed_products_are_exact(size):
    rng = np.random.default_rng(size)
    for low in (-size, 0):
        a, b = rng.integers(low, size, (7, 9)), rng.integers(low, size, (11, 9))
        assert (hard_negatives.packed_products(a.astype(float), b.astype(float)) == a @ b.T).all()
    assert hard_negatives.packed_products(np.zeros((2, 3)), np.zeros((0, 3))).shape == (2, 0)


def _brute_force(rows, anchors):
    whole = {row: [math.floor(256 * x) for x in v] + [0] * (6 - len(v)) for row, (_, v, label) in enumerate(rows)
             if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    for a in whole:
        if rows[a][0] is None or rows[a][0] % anchors:
            continue
        scores = sorted((-sum(map(int.__mul__, whole[a], whole[b])), rows[b][0], b) for b in whole
                        if b != a and rows[b][0] is not None)
        same = [(-s, i) for s, i, b in scores if rows[b][2] == rows[a][2]][:5]
        for positive, i in same:
            other = [(-s, j) for s, j, b in scores if rows[b][2] != rows[a][2] and 30 * positive <= -100 * s <= 90 * positive]
            for rank, (negative, j) in enumerate(other[:10], 1):
                yield rows[a][0], i, rank, j, positive, negative


def test_mining_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 90)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 9)
    monkeypatch.setattr(hard_negatives, "SCORES", 700)
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in v], int(rng.choice([0, 0, 0, 1, 2, 3])))
            for i, v in enumerate(rng.normal(0, 1, (420, 6)).round(1))]
    rows += [(500 + i, rows[0][1], i % 2) for i in range(30)] + [(600, rows[1][1], 9), rows[20], rows[20]]
    rows += [(700, None, 1), (720, [1.0, None], 1), (740, [float("nan")], 1), (760, [float("inf")], 1), (780, [1.0], None),
             (None, rows[3][1], 1), (800, [], 1), (820, [2.0], 1), (840, [0.0] * 6, 2)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, row string")
    found = hard_negatives.mine(table, F.col("vec_id") % 20 == 0).collect()
    assert sorted(map(tuple, found)) == sorted(_brute_force(rows, 20)) and len(found) > 500
    assert hard_negatives.mine(table.limit(0), F.lit(True)).count() == 0
