"""Removal of repeated probes. All rows are made up for the tests."""

from __future__ import annotations

from collections import Counter

from fleetlens.operators.samples import dedup_probes


def test_only_repeated_probes_are_compared(spark, monkeypatch):
    rows = [(1, "a"), (2, "b"), (2, "b"), (3, "c"), (3, "other"), (None, "d"), (None, "d"), (None, "e"), (4, None)]
    probes = spark.createDataFrame(rows, "probe_id long, output string")
    compared, drop = [], type(probes).dropDuplicates

    def counted(frame, *args):
        compared.extend(row.probe_id for row in frame.collect())
        return drop(frame, *args)

    monkeypatch.setattr(type(probes), "dropDuplicates", counted)
    assert Counter(map(tuple, dedup_probes(probes).collect())) == Counter(set(rows))
    assert Counter(compared) == {2: 2, 3: 2, None: 3}
