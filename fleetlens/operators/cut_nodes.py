"""Nodes whose loss splits an undirected graph, found on a spanning tree.

A breadth-first tree gives each node its path from the root. Every link outside the tree
closes a cycle with the tree links between its ends, and links that share a cycle, directly
or through others, hold together when any one node goes. So the tree links of each cycle
are joined up as connected components. A node whose tree links belong to several components
holds these parts together alone.

Rounds and path lengths grow with the distance from the root, which is short in graphs of
hosts and what runs on them. All work is joins and groupings; nothing is kept per node
but its path. Nodes go by numbers meanwhile, since every round moves all links.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.components import connected_components
from fleetlens.session import saved


def _tree_paths(edges: DataFrame, components: DataFrame) -> DataFrame:
    """``(id, component, path)``: ids from the component's least node to each node, by the shortest way."""
    reached = saved(components.filter("id = component").withColumn("path", F.array("id")), "tree-level")
    levels, before = [reached], reached
    while True:
        # Neighbours of a level lie in it, in the one before or in the next.
        near = reached.select("id").union(before.select("id"))
        found = (edges.join(reached.select(F.col("id").alias("a")), "a").groupBy("b").agg(F.min("a").alias("a"))
                 .join(near.withColumnRenamed("id", "b"), "b", "left_anti")
                 .join(reached.withColumnRenamed("id", "a"), "a").select(F.col("b").alias("id"), "component", "path"))
        before, reached = reached, saved(found.withColumn("path", F.array_append("path", F.col("id"))), "tree-level")
        if reached.isEmpty():
            return saved(reduce(DataFrame.unionByName, levels), "tree-paths")
        levels.append(reached)


def _numbered(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(a, b)``: each linked pair of nodes once, by number; and ``(id, name)``: the number of each node."""
    a, b = links.columns
    ends = links.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna().filter("a <> b")
    pairs = saved(ends.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "graph-pairs")
    names = saved(pairs.select(F.explode(F.array("a", "b")).alias("name")).distinct()
                  .select(F.monotonically_increasing_id().alias("id"), "name"), "graph-names")
    for end in ("a", "b"):
        pairs = pairs.join(names.withColumnRenamed("name", end), end).drop(end).withColumnRenamed("id", end)
    return saved(pairs, "graph-links"), names


def cut_nodes(links: DataFrame) -> DataFrame:
    """``(id, size, pieces, cut_off)`` for each node without which the rest of its component falls apart.

    ``links`` has two columns with the ends; direction, repeats, null ends and links from a
    node to itself don't matter. ``size`` counts the nodes of the component, ``pieces`` the
    parts left of it without the node, and ``cut_off`` the nodes outside the largest part.
    """
    pairs, names = _numbered(links)
    edges = pairs.union(pairs.select("b", "a"))
    components = saved(connected_components(pairs), "graph-components")
    nodes = _tree_paths(edges, components).withColumn("parent", F.try_element_at("path", F.lit(-2)))
    one, other = (nodes.select(F.col("id").alias(end), F.col("path").alias(f"path_{end}"), F.col("parent").alias(f"parent_{end}"))
                  for end in ("a", "b"))
    closing = pairs.join(one, "a").join(other, "b").filter(
        "not (a <=> parent_b) and not (b <=> parent_a)")
    # A tree link goes by its lower end; those above the meeting point are not on the cycle.
    shared = F.size(F.array_intersect("path_a", "path_b"))
    cycle = F.concat(*(F.slice(path, shared + 1, F.size(path)) for path in ("path_a", "path_b")))
    together = closing.select(cycle.alias("cycle")).select(F.col("cycle")[0].alias("a"), F.explode("cycle").alias("b"))
    own = nodes.filter("parent is not null").select(F.col("id").alias("a"), F.col("id").alias("b"))
    blocks = saved(connected_components(together.union(own)).withColumnRenamed("component", "block"), "graph-blocks")
    below = nodes.select(F.explode("path").alias("id")).groupBy("id").agg(F.count("*").alias("below"))
    tree = saved(nodes.select("id", "component", "parent").join(below, "id").join(blocks, "id", "left"), "graph-tree")
    parts = tree.filter("parent is not null").groupBy(F.col("parent").alias("id"), F.col("block").alias("part")).agg(
        F.sum("below").alias("nodes"))
    sizes = components.groupBy("component").agg(F.count("*").alias("size"))
    # The part that holds the link upwards goes with all that lies above.
    cut = parts.join(tree.select("id", "component", "block"), "id").filter("not (part <=> block)").groupBy("id", "component", "block").agg(
        F.count("*").alias("parts"), F.sum("nodes").alias("nodes"), F.max("nodes").alias("most"))
    above = F.when(F.col("block").isNotNull(), F.col("size") - 1 - F.col("nodes"))
    return cut.join(sizes, "component").join(names, "id").select(
        F.col("name").alias("id"), "size", (F.col("parts") + above.isNotNull().cast("int")).alias("pieces"),
        (F.col("size") - 1 - F.greatest("most", above)).alias("cut_off")).filter("pieces > 1")
