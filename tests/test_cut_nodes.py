"""Cut nodes against removing each node in turn, on small graphs made up for the tests."""

from __future__ import annotations

import random

from fleetlens.operators.cut_nodes import _numbered, cut_nodes


def _pieces(nodes, links):
    """Sizes of the connected pieces of ``nodes``."""
    left, sizes = set(nodes), []
    while left:
        found, reached = [left.pop()], 1
        while found:
            node = found.pop()
            near = {b for a, b in links if a == node} & left
            left -= near
            found += near
            reached += len(near)
        sizes.append(reached)
    return sizes


def test_cut_nodes_equal_removing_each_node(spark):
    rng = random.Random(5)
    graphs = [[("A", "B"), ("B", "C"), ("C", "D")], [("A", "B"), ("B", "C"), ("C", "A")], [("A", x) for x in "BCDEF"],
              [("A", "A")], [("A", "B"), ("B", "A"), ("A", "B")]]
    for size in range(3, 33):
        graphs.append([(chr(65 + rng.randrange(size)), chr(65 + rng.randrange(size))) for _ in range(rng.randrange(1, size * 3 // 2))])
    links = [(f"{number}-{a}", f"{number}-{b}") for number, graph in enumerate(graphs) for a, b in graph]
    want = set()
    for number in range(len(graphs)):
        own = {(a, b) for x in links for a, b in (x, x[::-1]) if a.startswith(f"{number}-") and a != b}
        nodes = {a for a, _ in own}
        for node in nodes:
            group = {node}
            while more := {b for a, b in own if a in group} - group:
                group |= more
            sizes = _pieces(group - {node}, own)
            if len(sizes) > 1:
                want.add((node, len(group), len(sizes), len(group) - 1 - max(sizes)))
    table = spark.createDataFrame([*links, (None, "0-A"), ("0-A", None)], "a string, b string")
    found = [tuple(r) for r in cut_nodes(table).collect()]
    assert set(found) == want and len(found) == len(want) > 50
    assert {("0-B", 4, 2, 1), ("0-C", 4, 2, 1), ("2-A", 6, 5, 4)} <= want
    assert cut_nodes(table.limit(0)).count() == 0


def test_links_are_kept_once_and_by_number(spark):
    table = spark.createDataFrame([("x", "y"), ("y", "x"), ("x", "y"), ("y", "z"), ("z", "z"), ("z", None)], "a string, b string")
    pairs, names = _numbered(table)
    assert dict(pairs.dtypes) == {"a": "bigint", "b": "bigint"}
    name = {r.id: r.name for r in names.collect()}
    assert sorted(name.values()) == ["x", "y", "z"]
    assert sorted(sorted((name[r.a], name[r.b])) for r in pairs.collect()) == [["x", "y"], ["y", "z"]]
