"""Whole export jobs: stacked result, written sheets, failure before writing."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from fleetlens.operators import reference_sql
from fleetlens.plans import export
from fleetlens.schemas import TABLES
from fleetlens.sources.tables import Tables
from tests.compare import diff, duckdb_frame

#: Report statement, relation column and address column of each stacked kind.
PARTS = [("hosts", "host_report", None, "ipAddresses"),
         ("processes", "process_report", "fromRelationships_isProcessOf", "ipAddress"),
         ("process_groups", "process_group_report", "fromRelationships_runsOn", "ipAddress"),
         ("services", "service_report", "fromRelationships_runsOn", "ipAddress")]


def stacked_sql() -> str:
    parts = []
    for kind, name, relation, address in PARTS:
        body = reference_sql(name).strip().rstrip(";")
        rel = relation or "CAST(NULL AS VARCHAR)"
        parts.append(f"SELECT '{kind}' AS kind, entityId, displayName, {rel} AS relation, "
                     f"{address} AS address FROM ({body}) AS r_{kind}")
    return "\nUNION ALL\n".join(parts)


def test_written_sheets_keep_report_column_names_and_order(spark, odd_dir, scratch):
    t = Tables(spark, odd_dir)
    out = os.path.join(scratch, "reports")
    export.export_reports(t.hosts, t.processes, t.process_groups, t.services, out, csv=True)
    for kind, columns in export.REPORT_COLUMNS.items():
        sheet = spark.read.parquet(f"{out}/{kind}")
        assert sheet.columns == [dst for _, dst in columns]
        assert os.path.isdir(f"{out}/csv/{kind}")
    # A second export replaces the first rather than adding to it.
    first = spark.read.parquet(f"{out}/hosts").count()
    export.export_reports(t.hosts, t.processes, t.process_groups, t.services, out)
    assert spark.read.parquet(f"{out}/hosts").count() == first


def test_responses_without_a_usable_kind_write_nothing(spark, scratch):
    # Made-up responses: hosts answered, every other kind failed or is missing.
    when = datetime(2024, 1, 1)
    rows = [(1, "hosts", "https://monitoring.example/hosts", 200,
             '[{"entityId": "HOST-1", "displayName": "a", "ipAddresses": ["10.0.0.1"]}]', when),
            (2, "services", "https://monitoring.example/services", 500, "oops", when),
            (3, "processes", "https://monitoring.example/processes", 200, "[{", when)]
    responses = spark.createDataFrame(rows, TABLES["responses"])
    out = os.path.join(scratch, "export")
    with pytest.raises(export.UnusableResponses):
        export.export_from_responses(responses, out)
    assert not os.path.exists(out)


def test_unreadable_input_leaves_earlier_reports(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    out = os.path.join(scratch, "reports")
    before = export.export_reports(t.hosts, t.processes, t.process_groups, t.services, out).count()
    broken = os.path.join(scratch, "services.parquet")
    with open(broken, "w") as file:
        file.write("not a table")
    services = spark.read.schema(t.services.schema).parquet(broken)
    with pytest.raises(Exception, match="services.parquet"):
        export.export_reports(t.hosts.limit(1), t.processes, t.process_groups, services, out)
    assert export.stacked(spark, out).count() == before
