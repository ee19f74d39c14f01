"""Hand-worked inventory cases: nulls, empty lists, repeated ids, list order.

All entity rows here are made up for the tests.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.operators import inventory as inv
from fleetlens.sources.reports import CSV_READ_OPTIONS, read_report, write_report


def entity_frame(spark, table, objects):
    """Entity objects (as the API returns them) parsed with the declared schema."""
    body = json.dumps(objects)
    df = spark.createDataFrame([(body,)], "body string")
    parsed = df.select(F.posexplode(F.from_json("body", "array<string>")).alias("_ord", "_el"))
    schema = schemas.ENTITY_OBJECTS[table]
    return parsed.select(F.from_json("_el", schema).alias("e"), F.col("_ord").cast("bigint")) \
        .select(*[F.col("e").getField(f.name).alias(f.name) for f in schema.fields], "_ord")


HOSTS = [
    {"entityId": "HOST-A", "displayName": "alpha", "tags": [{"key": "env", "value": "prod"}],
     "ipAddresses": ["192.0.2.1", "192.0.2.2"]},
    {"entityId": "HOST-B", "displayName": "beta", "tags": [], "ipAddresses": ["192.0.2.3"],
     "unused": 1},
    {"entityId": "HOST-C", "displayName": "no address"},
    {"entityId": "HOST-D", "displayName": "twin 1", "ipAddresses": ["192.0.2.9"]},
    {"entityId": "HOST-D", "displayName": "twin 2", "ipAddresses": ["192.0.2.8"]},
]
PROCESSES = [
    {"entityId": "P-1", "fromRelationships": {"isProcessOf": ["HOST-A"],
                                              "isInstanceOf": ["PROCESS_GROUP-1"]}},
    {"entityId": "P-2", "fromRelationships": {"isProcessOf": ["HOST-A", "HOST-B"]}},
    {"entityId": "P-3", "fromRelationships": {"isProcessOf": ["HOST-X"]}},
    {"entityId": "P-4"},
    {"entityId": "P-5", "fromRelationships": {"isProcessOf": ["HOST-D"]}},
]
GROUPS = [
    {"entityId": "PROCESS_GROUP-1", "displayName": "web",
     "fromRelationships": {"runsOn": ["HOST-B", "HOST-A"]},
     "toRelationships": {"isInstanceOf": ["P-1", "P-2"]}},
    {"entityId": "PROCESS_GROUP-9", "fromRelationships": {"runsOn": ["HOST-B"]}},
    {"entityId": "PROCESS_GROUP-2", "displayName": "gaps",
     "fromRelationships": {"runsOn": ["HOST-X", "HOST-B", "HOST-C"]}},
    {"entityId": "PROCESS_GROUP-3", "displayName": "no hosts"},
    {"entityId": "PROCESS_GROUP-9", "displayName": "late name",
     "fromRelationships": {"runsOn": ["HOST-B"]}, "toRelationships": {"isInstanceOf": ["P-9"]}},
    {"entityId": "PROCESS_GROUP-4", "displayName": "twins",
     "fromRelationships": {"runsOn": ["HOST-D"]}},
    {"displayName": "no id", "fromRelationships": {"runsOn": ["HOST-A"]}},
]
SERVICES = [
    {"entityId": "S-1", "webApplicationId": "shop", "webServerName": "edge",
     "fromRelationships": {"runsOn": ["PROCESS_GROUP-1"]}},
    {"entityId": "S-2", "fromRelationships": {"runsOn": ["", None, "ANY-OTHER-2"]}},
    {"entityId": "S-3", "fromRelationships": {"runsOn": ["PROCESS_GROUP-1", "PROCESS_GROUP-2"]}},
    {"entityId": "S-4", "fromRelationships": {"runsOn": ["3"]}},
    {"entityId": "S-5"},
]


@pytest.fixture(scope="module")
def frames(spark):
    return {name: entity_frame(spark, name, objs) for name, objs in
            (("hosts", HOSTS), ("processes", PROCESSES), ("process_groups", GROUPS),
             ("services", SERVICES))}


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_host_report(frames):
    got = rows(inv.host_report(frames["hosts"]), "entityId", "tags", "ipAddresses")
    assert got == [
        ("HOST-A", '[{"key":"env","value":"prod"}]', "192.0.2.1, 192.0.2.2"),
        ("HOST-B", "[]", "192.0.2.3"),
        ("HOST-C", None, ""),
        ("HOST-D", None, "192.0.2.8"),
        ("HOST-D", None, "192.0.2.9"),
    ]


def test_process_report_matches_whole_host_text(frames):
    got = rows(inv.process_report(frames["processes"], frames["hosts"]),
               "entityId", "fromRelationships_isProcessOf", "ipAddress")
    assert got == [
        ("P-1", "HOST-A", "192.0.2.1, 192.0.2.2"),
        ("P-2", "HOST-A, HOST-B", ""),
        ("P-3", "HOST-X", ""),
        ("P-4", "", ""),
        ("P-5", "HOST-D", "192.0.2.8"),
        ("P-5", "HOST-D", "192.0.2.9"),
    ]


def test_process_group_report_merges_in_order(frames):
    got = rows(inv.process_group_report(frames["process_groups"], frames["hosts"]),
               "entityId", "displayName", "fromRelationships_runsOn",
               "toRelationships_isInstanceOf", "ipAddress")
    assert got == [
        ("PROCESS_GROUP-1", "web", "HOST-B, HOST-A", "P-1, P-2",
         "192.0.2.3, 192.0.2.1, 192.0.2.2"),
        ("PROCESS_GROUP-2", "gaps", "HOST-X, HOST-B, HOST-C", "", ", 192.0.2.3, "),
        ("PROCESS_GROUP-3", "no hosts", "", "", ""),
        ("PROCESS_GROUP-4", "twins", "HOST-D, HOST-D", "", "192.0.2.9, 192.0.2.8"),
        ("PROCESS_GROUP-9", "late name", "HOST-B, HOST-B", "", "192.0.2.3, 192.0.2.3"),
    ]


def test_group_report_is_partitioning_invariant(frames):
    base = inv.process_group_report(frames["process_groups"], frames["hosts"])
    spread = inv.process_group_report(frames["process_groups"].repartition(5),
                                      frames["hosts"].repartition(3))
    cols = base.columns
    assert rows(base, *cols) == rows(spread, *cols)


def test_service_report_through_saved_group_report(spark, frames, scratch):
    report = inv.process_group_report(frames["process_groups"], frames["hosts"])
    write_report(report, f"{scratch}/groups")
    lookup = read_report(spark, f"{scratch}/groups")
    got = rows(inv.service_report(frames["services"], lookup), "entityId",
               "fromRelationships_runsOn", "toRelationships_isInstanceOf", "ipAddress")
    assert got == [
        ("S-1", "PROCESS_GROUP-1", "P-1, P-2", "192.0.2.3, 192.0.2.1, 192.0.2.2"),
        ("S-2", "PROCESS_GROUP-2", None, ", 192.0.2.3, "),
        ("S-3", "PROCESS_GROUP-1, PROCESS_GROUP-2", None, ""),
        ("S-4", "PROCESS_GROUP-3", None, ""),
        ("S-5", "", None, ""),
    ]


def test_group_id_normalization_is_idempotent(spark):
    from fleetlens.functions.lists import normalize_group_ids
    df = spark.createDataFrame([(["PROCESS_GROUP-1", "process_group-ab12", "3", "", None,
                                  "A-B-C"],)], "ids array<string>")
    once = df.select(normalize_group_ids("ids").alias("ids"))
    twice = once.select(normalize_group_ids("ids").alias("ids"))
    assert once.first()["ids"] == ["PROCESS_GROUP-1", "PROCESS_GROUP-ab12",
                                   "PROCESS_GROUP-3", "PROCESS_GROUP-C"]
    assert twice.first()["ids"] == once.first()["ids"]


def test_service_dependency_depth_counts_shared_hosts_once(frames):
    from fleetlens.operators.relations import service_dependency_depth
    out = service_dependency_depth(frames["hosts"], frames["process_groups"], frames["services"])
    assert rows(out, "service_id", "groups", "known_groups", "hosts", "known_hosts") == [
        ("S-1", 1, 1, 2, 2),
        # "" and null are dropped; "ANY-OTHER-2" reads as group 2, which lists unknown HOST-X
        ("S-2", 1, 1, 3, 2),
        # groups 1 and 2 both run on HOST-B, counted once
        ("S-3", 2, 2, 4, 3),
        ("S-4", 1, 1, 0, 0),
        ("S-5", 0, 0, 0, 0),
    ]


def test_csv_report_keeps_empty_null_and_spaces_apart(spark, scratch):
    df = spark.createDataFrame([("a", "", None, " x ", ", 10.0.0.1, ")],
                               "k string, e string, n string, s string, l string")
    write_report(df, f"{scratch}/csv", "csv")
    back = spark.read.options(**CSV_READ_OPTIONS).schema(df.schema).csv(f"{scratch}/csv").first()
    assert back["e"] == "" and back["n"] is None
    assert back["s"] == " x " and back["l"] == ", 10.0.0.1, "
    readback = read_report(spark, f"{scratch}/csv", "csv", schema=df.schema).first()
    assert readback["e"] is None and readback["s"] == " x "


RESPONSE_CASES = [
    (200, '[{"entityId":"HOST-A"}]', "ok", 1),
    (200, "[]", "empty", 0),
    (204, "", "http_error", None),
    (401, '{"error":{"code":401}}', "http_error", None),
    (None, None, "http_error", None),
    (200, "[{bad", "malformed", None),
    (200, '{"error":1}', "malformed", None),
    (200, "<html><body>down</body></html>", "malformed", None),
    (200, "", "malformed", None),
    (200, "[1,2] trailing", "malformed", None),
    (200, '  [\n  {"entityId" : "A"},\n  {"entityId": "B"}\n]\n', "ok", 2),
]
