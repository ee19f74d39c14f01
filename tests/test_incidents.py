"""Merged outages, isolated hosts and version drift, worked out by hand on made-up rows."""

from __future__ import annotations

import json
from datetime import datetime

from fleetlens.operators import catalog


def _at(hour: int | None) -> datetime | None:
    return None if hour is None else datetime(2026, 3, 1, hour)


def test_groups_with_several_versions_of_a_technology(spark):
    def tech(*versions):
        return json.dumps([{"type": "JAVA", "version": v} for v in versions] + ["JAVA", {"type": "PHP", "version": 7}])

    rows = [("p1", tech("17"), (["g", "g", "", None],)), ("p2", tech("17.0", "17"), (["g", "other"],)), ("p2", tech("17"), (["g"],)),
            ("p3", tech("8"), (["lone"],)), ("p4", None, (["g"],)), ("p5", tech("9"), None), ("p6", "{}", (["g"],))]
    table = spark.createDataFrame(
        rows, "entityId string, softwareTechnologies string, fromRelationships struct<isInstanceOf array<string>>")
    assert set(map(tuple, catalog.technology_version_drift(table).collect())) == {
        ("g", "JAVA", "17", 2), ("g", "JAVA", "17.0", 1), ("other", "JAVA", "17", 1), ("other", "JAVA", "17.0", 1)}
