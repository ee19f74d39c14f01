"""Jobs over status histories read the text of probes once. All rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime

import pytest

from fleetlens import schemas
from fleetlens.plans import links


@pytest.fixture()
def tables(spark, scratch) -> str:
    at = [datetime(2026, 3, 1, hour) for hour in range(3)]
    rows = [(i, "h", "a", t, t, f"Link detected: {word}") for i, (t, word) in enumerate(zip(at, ("yes", "no", "yes"), strict=True))]
    spark.createDataFrame(rows, schemas.PROBES).write.parquet(f"{scratch}/probes.parquet")
    return scratch


def _reads_probes(frame) -> bool:
    return any("probes.parquet" in path for path in frame.inputFiles())


def test_runs_come_from_saved_samples(spark, tables):
    runs = links.link_status_runs(spark, tables)
    assert not _reads_probes(runs) and not _reads_probes(links.link_down_intervals(spark, tables))
    assert sorted((r.first_probe_id, r.status, r.samples) for r in runs.collect()) == [(0, 1, 1), (1, 0, 1), (2, 1, 1)]


def test_outage_features_come_from_saved_samples(spark, tables, monkeypatch):
    monkeypatch.setattr(links.otg, "link_outage_prediction", lambda samples: samples)
    samples = links.link_outage_prediction(spark, tables)
    assert not _reads_probes(samples) and samples.count() == 3
