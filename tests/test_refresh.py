"""Fetching endpoints anew, comparing snapshots and keeping versions, against plain Python."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.operators import snapshots as snap
from fleetlens.plans import refresh
from fleetlens.sources.history import InventoryHistory
from fleetlens.sources.replay import store_answers
from fleetlens.sources.tables import Tables


def _page(status, body):
    """The elements of a usable answer, else None."""
    try:
        found = json.loads(body or "", parse_constant=lambda name: 1 / 0) if status == 200 else None
    except (ValueError, ZeroDivisionError):
        return None
    return found if isinstance(found, list) else None


def _entities(pages):
    out = {}
    for url, kind, elements in sorted(pages):
        for element in elements:
            if isinstance(element, dict) and isinstance(element.get("entityId"), str):
                out[kind, element["entityId"]] = element
    return out


def _differing(a, b):
    return ", ".join(name for name in snap.FIELDS if a.get(name) != b.get(name))


@pytest.fixture(scope="module")
def sides(spark, data_root):
    """Entities before and after, by plain Python over the small tables."""
    t = Tables(spark, f"{data_root}/sf0.001")
    listed = {r.url: r.kind for r in t.endpoints.collect()}
    stored = {r.url: _page(r.status, r.body) for r in t.endpoint_files.collect()}
    before = {}
    for r in sorted(t.responses.collect(), key=lambda r: (r.fetched_at, r.response_id)):
        if r.url in listed and (page := _page(r.status, r.body)) is not None:
            before[r.url] = page
    after = {url: page for url in listed if (page := stored.get(url) if stored.get(url) is not None else before.get(url)) is not None}
    return [_entities([(url, listed[url], page) for url, page in side.items()]) for side in (before, after)]


def test_changes_equal_plain_python(spark, small_dir, sides):
    before, after = sides
    want = {(*key, "added", None) for key in after.keys() - before.keys()}
    want |= {(*key, "removed", None) for key in before.keys() - after.keys()}
    want |= {(*key, "changed", fields) for key in before.keys() & after.keys() if (fields := _differing(before[key], after[key]))}
    found = [tuple(r) for r in refresh.inventory_refresh(spark, small_dir).collect()]
    assert set(found) == want and len(found) == len(want) > 10


def test_addresses_equal_plain_python(spark, small_dir, sides):
    def addresses(entities):
        def items(element, *path):
            for name in path:
                element = (element or {}).get(name)
            return {x for x in element or [] if x}

        own = {i: items(e, "ipAddresses") for (kind, i), e in entities.items() if kind == "hosts"}
        out = set()
        groups = {}
        for (kind, i), e in entities.items():
            if kind in ("processes", "process-groups"):
                hosts = items(e, "fromRelationships", "isProcessOf" if kind == "processes" else "runsOn")
                found = set().union(*(own.get(host, set()) for host in hosts))
                groups |= {i: found} if kind == "process-groups" else {}
                out |= {(kind, i, address) for address in found}
        for (kind, i), e in entities.items():
            if kind == "services":
                of = {"PROCESS_GROUP-" + x.rsplit("-", 1)[-1] for x in items(e, "fromRelationships", "runsOn")}
                out |= {(kind, i, address) for group in of for address in groups.get(group, ())}
        return out

    before, after = map(addresses, sides)
    found = [tuple(r) for r in refresh.address_changes(spark, small_dir).collect()]
    assert Counter(found) == Counter([(*row, "added") for row in after - before] + [(*row, "removed") for row in before - after])
    assert before and after


def test_a_failed_page_keeps_its_entities_and_is_listed(spark, scratch):
    page = '[{"entityId": "%s", "tags": [1, {"a": 1, "b": 2}], "displayName": null}]'
    responses = spark.createDataFrame(
        [(1, "hosts", "u1", 200, page % "A"), (2, "hosts", "u2", 200, page % "B"), (3, "hosts", "u2", 500, "")],
        "response_id long, kind string, url string, status int, body string").withColumn("fetched_at", F.timestamp_seconds("response_id"))
    endpoints = spark.createDataFrame([("u1", "hosts"), ("u2", "hosts")], "url string, kind string")
    answers = spark.createDataFrame([("u1", 200, '[{"tags":[1,{"b":2, "a":1}],"entityId":"A"}, {"entityId":"C"}, {"entityId":5}]'),
                                     ("u2", 200, "[{")], "url string, status int, body string")
    fetch = store_answers(answers, f"{scratch}/answers")
    for _ in range(2):  # the second run replaces the first one's reports
        found = refresh.refresh_inventory(endpoints, responses, fetch, f"{scratch}/out").collect()
    assert [tuple(r) for r in found] == [("hosts", "C", "added", None)]
    assert [r.url for r in spark.read.parquet(f"{scratch}/out/failed").collect()] == ["u2"]
    assert sorted(r.entityId for r in spark.read.parquet(f"{scratch}/out/reports/hosts").collect()) == ["A", "B", "C"]
    with pytest.raises(LookupError):
        fetch("u3")


def test_history_equals_plain_python_however_it_is_added(spark, scratch, small_dir):
    responses = Tables(spark, small_dir).responses
    # Later fetches of the same pages, changed for the test: names grow, and come back two fetches on.
    more = [responses.withColumn("fetched_at", F.col("fetched_at") + F.expr(f"interval {30 * n} days")).withColumn(
        "response_id", F.col("response_id") + 10 ** 6 * n).withColumn(
        "body", F.regexp_replace("body", '"displayName": ?"[abc]', f'"displayName":"new{n % 2}')) for n in range(1, 4)]
    fetches = [responses, *more]
    seen = defaultdict(dict)
    for r in sorted((r for part in fetches for r in part.collect()), key=lambda r: (r.fetched_at, r.response_id)):
        for element in _page(r.status, r.body) or []:
            if isinstance(element, dict) and isinstance(element.get("entityId"), str):
                seen[r.kind, element["entityId"]][r.fetched_at] = element
    want = set()
    for (kind, i), observed in seen.items():
        versions = []
        for at, element in observed.items():
            changed = _differing(versions[-1][2], element) if versions else None
            if changed == "":
                versions[-1][1] = at
            else:
                versions.append([at, at, element, changed])
        for version, later in zip(versions, [*versions[1:], [None]], strict=True):
            name = version[2].get("displayName")
            want.add((kind, i, version[0], version[1], later[0], name if isinstance(name, str) else None, version[3]))
    history = InventoryHistory(spark, f"{scratch}/history")
    for part in (fetches[0], fetches[1], fetches[1], fetches[2].unionByName(fetches[3])):
        history.add(part)
    found = history.versions().select("kind", "entityId", "valid_from", "last_seen", "valid_to", "displayName", "changed").collect()
    assert set(map(tuple, found)) == want and len(found) == len(want) > len(seen)


def test_empty_tables(spark, scratch):
    def empty(name):
        return spark.createDataFrame([], schemas.TABLES[name])

    assert refresh.refresh_inventory(empty("endpoints"), empty("responses"), None, f"{scratch}/out").count() == 0
    history = InventoryHistory(spark, f"{scratch}/history")
    assert history.versions().count() == 0
    history.add(empty("responses"))
    assert history.versions().count() == 0
