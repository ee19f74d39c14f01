"""A Merkle tree over a dataset, with a proof for every row.

Rows are leaves, in order of their ids within a group. Every two neighbours become
one node until a group has one, and the groups' nodes are joined up in the same way.
The proof of a row has the digests beside its path to the root, so that it can be
checked alone, and a row that was altered is found without reading the others.

The place of a leaf, written in binary, says which nodes it lies under. So blocks of
1024 leaves are rolled up by grouping one digit after another away, and a node holds
its children as nested structs. All that happens within the partition of the block and
in one sort order. The nodes of the blocks are leaves again, until one is left. On the
way back, a transform over the nested children hands each leaf its proof.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from fleetlens.session import saved

#: Nodes that become one, and how often they do within a block.
FANOUT = 2
LEVELS = 10
BLOCK = FANOUT ** LEVELS

_STEP = "array<struct<left string, right string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row as hex text.

    Each value goes in as its length in bytes, a colon and its text, a null as a dash,
    so that different rows never read the same.
    """
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts)), 256)


def proof_digest(proof: Column) -> Column:
    """One digest of all digests in a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest gives with its proof."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def _ranked(leaves: DataFrame) -> DataFrame:
    """``(tree, size, rank, digest, item)`` for ``(tree, place, digest, item)``.

    ``rank`` counts from 0 in order of ``place`` within a tree of ``size`` leaves. Leaves
    are sorted into ranges, so that a tree of any size is numbered range by range.
    """
    row = F.monotonically_increasing_id()
    ranges = saved(saved(leaves.withColumn("row", row), "merkle-leaves")
                   .repartitionByRange("tree", F.col("place").asc_nulls_first(), "digest", "row")
                   .withColumn("range", F.spark_partition_id()), "merkle-ranges")
    whole = Window.partitionBy("tree")
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranges.groupBy("tree", "range").count().select(
        "tree", "range", F.sum("count").over(whole).alias("size"),
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("tree", "range").orderBy(F.col("place").asc_nulls_first(), "digest", "row")
    return ranges.withColumn("at", F.row_number().over(within) - 1).join(counts, ["tree", "range"]).select(
        "tree", "size", (F.col("at") + F.col("before")).alias("rank"), "digest", "item")


def _has_more(level: int) -> Column:
    """Whether a tree still has several nodes once ``level`` levels are rolled up."""
    return F.col("size") > FANOUT ** level


def _rolled_up(nodes: DataFrame) -> DataFrame:
    """``(tree, size, block, node)``: each block as one node that holds all below it."""
    digits = [f"digit{level}" for level in range(LEVELS)]
    table = nodes.select(
        "tree", "size", F.floor(F.col("rank") / BLOCK).alias("block"),
        *((F.floor(F.col("rank") / FANOUT ** level) % FANOUT).alias(digit) for level, digit in enumerate(digits)),
        F.struct("digest", "item").alias("node")).repartition("tree", "block")
    for level, digit in enumerate(digits):
        children = [F.first(F.when(F.col(digit) == i, F.col("node")), ignorenulls=True) for i in range(FANOUT)]
        table = table.groupBy("tree", "size", "block", *reversed(digits[level + 1:])).agg(
            F.array_compact(F.array(*children)).alias("children"))
        joined = F.array_join(F.transform("children", lambda child: child["digest"]), "")
        digest = F.when(_has_more(level), F.sha2(joined, 256)).otherwise(F.col("children")[0]["digest"])
        table = table.withColumn("node", F.struct(digest.alias("digest"), "children")).drop("children")
    return table


def _rounds(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of the nodes, blocks of those blocks and so on, until every tree has one node."""
    rounds = []
    while True:
        rounds.append(saved(_rolled_up(nodes), "merkle-blocks"))
        if rounds[-1].filter(F.col("size") > BLOCK).isEmpty():
            return rounds
        nodes = rounds[-1].select("tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("rank"),
                                  "node.digest", F.lit(None).cast("string").alias("item"))


def _leaves(node: Column, level: int, proof: Column) -> Column:
    """All leaves below a node with their proofs, given the node's own."""
    if level == 0:
        return F.array(F.struct(node["item"].alias("item"), node["digest"].alias("digest"), proof.alias("proof")))
    children = node["children"]

    def below(child: Column, i: Column) -> Column:
        digests = F.transform(children, lambda other: other["digest"])
        step = F.struct(F.array_join(F.slice(digests, F.lit(1), i), "").alias("left"),
                        F.array_join(F.slice(digests, i + 2, F.lit(FANOUT)), "").alias("right"))
        steps = F.when(_has_more(level - 1), F.array(step)).otherwise(F.array().cast(_STEP))
        return _leaves(child, level - 1, F.concat(steps, proof))

    return F.flatten(F.transform(children, below))


def _unrolled(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """The leaves of ``blocks``, whose own proofs are ``above``."""
    leaves = F.posexplode(_leaves(F.col("node"), LEVELS, F.col("proof"))).alias("at", "leaf")
    return blocks.join(above.select("tree", F.col("rank").alias("block"), "subroot", "root", "proof"), ["tree", "block"]).select(
        "tree", "block", "subroot", "root", leaves).select(
        "tree", (F.col("block") * BLOCK + F.col("at")).alias("rank"), "subroot", "root", "leaf.*")


def manifest(rows: DataFrame, leaf: str = "leaf", group: str = "lang", place: str = "doc_id") -> DataFrame:
    """``rows`` with the ``subroot`` of their group, the ``root`` of all and their ``proof``.

    ``leaf`` names the column with a row's digest, see :func:`row_digest`. Leaves ascend by
    ``place`` within their group, nulls first and then by digest where places are equal;
    groups ascend by name, null first. A single leaf is its group's subroot. All columns
    are kept, except for those named like an added one; keep them few and narrow, since
    they go through the tree. No rows give no rows.
    """
    kept = [column for column in rows.columns if column not in ("subroot", "root", "proof")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rounds = _rounds(_ranked(rows.select(
        tree.alias("tree"), F.col(place).alias("place"), F.col(leaf).alias("digest"), F.struct(*kept).alias("item"))))
    groups = rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("place"), "node.digest", F.col("tree").alias("item"))
    group_rounds = _rounds(_ranked(groups))
    above = group_rounds[-1].select("tree", F.col("block").alias("rank"), F.lit(None).cast("string").alias("subroot"),
                                    F.col("node.digest").alias("root"), F.array().cast(_STEP).alias("proof"))
    for blocks in reversed(group_rounds):
        above = _unrolled(blocks, above)
    above = above.select(F.col("item").alias("tree"), F.lit(0).alias("rank"), F.col("digest").alias("subroot"), "root", "proof")
    for blocks in reversed(rounds):
        above = _unrolled(blocks, above)
    return above.select("item.*", "subroot", "root", "proof")
