"""Merkle manifests against a tree built in plain Python. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from fleetlens.llm import merkle


def _hash(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root over the leaves, and for each the digests beside its path."""
    nodes, members, proofs = leaves, [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        for i, own in enumerate(members):
            for leaf in own:
                proofs[leaf] += [nodes[j] for j in range(i - i % 2, min(i - i % 2 + 2, len(nodes))) if j != i]
        members = [sum(members[i:i + 2], []) for i in range(0, len(nodes), 2)]
        nodes = [_hash(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [2, 10])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 2 ** levels)
    rng = random.Random(levels)
    groups = {None: 1, "": 2, "a": 23, "b": 5, "é": 1, "hot": 70}
    rows = [(i, group) for i, group in enumerate(g for g, n in groups.items() for _ in range(n))]
    rng.shuffle(rows)
    table = spark.createDataFrame([(i, g, None if i % 9 == 0 else "x" * (i % 7), "kept") for i, g in rows],
                                  "doc_id long, lang string, text string, root string")
    leaves = table.withColumn("leaf", merkle.row_digest(F.col("doc_id"), F.col("lang"), F.col("text")))
    found = merkle.manifest(leaves).withColumn("folded", merkle.folded_root(F.col("leaf"), F.col("proof"))).withColumn(
        "proof", merkle.proof_digest(F.col("proof"))).collect()

    def part(value: object) -> str:
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    own = {i: _hash(part(i), part(g), part(None if i % 9 == 0 else "x" * (i % 7))) for i, g in rows}
    names = [None, *sorted((g for g in groups if g is not None), key=str.encode)]
    members = {g: sorted(i for i, of in rows if of == g) for g in names}
    trees = {g: _tree([own[i] for i in ids]) for g, ids in members.items()}
    root, above = _tree([trees[g][0] for g in names])
    want = {i: (own[i], trees[g][0], root, _hash(*trees[g][1][at], *above[names.index(g)]), root)
            for g, ids in members.items() for at, i in enumerate(ids)}
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof, r.folded) for r in found} == want
    assert len(found) == len(rows)


def test_altered_and_odd_rows(spark):
    rows = [(None, None), (None, None), (3, "a"), (3, "a"), (3, "b")]
    leaves = spark.createDataFrame(rows, "doc_id long, lang string").withColumn("leaf", merkle.row_digest(F.col("doc_id")))
    found = merkle.manifest(leaves).select(
        (merkle.folded_root(F.col("leaf"), F.col("proof")) == F.col("root")).alias("right"),
        (merkle.folded_root(F.lit("0" * 64), F.col("proof")) == F.col("root")).alias("wrong")).collect()
    assert [tuple(r) for r in found] == [(True, False)] * 5
    assert merkle.manifest(leaves.limit(0)).count() == 0
