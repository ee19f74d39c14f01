"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from fleetlens.session import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of ``links``, whose two columns name the ends.

    ``component`` is the smallest id that can be reached. Rows with a null end
    are ignored; a link from a node to itself only makes the node appear.

    Every round, each node points at the node with the least random rank among
    itself and its neighbours, and the links move to the nodes pointed at. A
    constant share of the nodes vanishes per round whatever the shape of the
    graph, so long chains and stars take a number of rounds that grows with the
    logarithm of their size. The rounds' tables shrink in the same way. Each is
    written out, which cuts the lineage and lets adaptive execution split the
    links of a node that has very many.
    """
    a, b = links.columns
    ends = links.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna()
    edges = saved(ends.union(ends.select("b", "a")).distinct(), "component-links")
    nodes, pointers = edges.select(F.col("a").alias("id")).distinct(), []
    edges = edges.filter("a <> b")
    while not edges.isEmpty():
        rank = [F.xxhash64(F.lit(len(pointers)), F.col(c)) for c in ("a", "b")]
        best = edges.groupBy("a").agg(F.min(F.struct(rank[1].alias("rank"), F.col("b").alias("id"))).alias("best"))
        best = saved(best.select(
            F.col("a").alias("id"),
            F.when(F.struct(rank[0].alias("rank"), F.col("a").alias("id")) < F.col("best"), F.col("a"))
            .otherwise(F.col("best.id")).alias("parent")), "component-parents")
        pointers.append(best)
        first = best.select(F.col("id").alias("a"), F.col("parent").alias("pa"))
        second = best.select(F.col("id").alias("b"), F.col("parent").alias("pb"))
        edges = saved(edges.join(first, "a").join(second, "b").filter("pa <> pb")
                      .select(F.col("pa").alias("a"), F.col("pb").alias("b")).distinct(),
                      "component-links")
    roots = None
    for step in reversed(pointers):
        if roots is None:
            roots = step.withColumnRenamed("parent", "root")
        else:
            later = roots.select(F.col("id").alias("parent"), "root")
            roots = step.join(later, "parent", "left").select(
                "id", F.coalesce("root", "parent").alias("root"))
    if roots is None:
        return nodes.withColumn("component", F.col("id"))
    roots = saved(nodes.join(roots, "id", "left").select("id", F.coalesce("root", "id").alias("root")),
                  "component-roots")
    least = saved(roots.groupBy("root").agg(F.min("id").alias("component")), "component-least")
    return roots.join(least, "root").select("id", "component")
