"""Exact search for the greatest inner products with two cover trees.

The top of the tree over the data is laid once for the whole table: centres far from each
other, of which each vector goes to the nearest, and the radius that covers what went there.
A query is first searched among the vectors of its own centre. That gives a k-th score to
beat, and only centres whose best possible product reaches it are searched as well.

Where queries meet the vectors of a centre, both are indexed by a tree whose nodes know a
centre and a covering radius. Going down both trees together, a pair of nodes is left out
when even the best product that the radii allow is below the worst k-th score of the
queries in the node.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from fleetlens.session import saved

#: Vectors and queries that meet in a task, on average.
DATA_BLOCK = 4096
QUERY_BLOCK = 4096
#: Centres at most, and vectors that they are chosen from.
CENTRES = 256
SAMPLE = 4096
#: Vectors in a leaf, and children of a node, at most.
LEAF = 128
CHILDREN = 8


@dataclass
class Node:
    """Vectors from ``start`` to ``end`` of the tree's order, all within ``radius`` of the centre."""

    start: int
    end: int
    centre: np.ndarray
    radius: float
    children: list[Node]


def cover_tree(vectors: np.ndarray) -> tuple[np.ndarray, Node]:
    """An order of the vectors and the root over it.

    The children of a node are chosen farthest first: they cover its vectors within
    some radius and are at least that far from each other.
    """
    order = np.arange(len(vectors))

    def build(start: int, end: int) -> Node:
        own = vectors[order[start:end]]
        centre = own.mean(0)
        radius = float(np.sqrt(((own - centre) ** 2).sum(1).max()))
        node = Node(start, end, centre, radius, [])
        if end - start <= LEAF or radius == 0:
            return node
        nearest, owner = np.full(len(own), np.inf), np.zeros(len(own), np.int64)
        chosen = int(((own - centre) ** 2).sum(1).argmax())
        for child in range(CHILDREN):
            far = ((own - own[chosen]) ** 2).sum(1)
            owner[far < nearest] = child
            nearest = np.minimum(nearest, far)
            chosen = int(nearest.argmax())
        order[start:end] = order[start:end][np.argsort(owner, kind="stable")]
        bounds = start + np.concatenate([[0], np.cumsum(np.bincount(owner))])
        node.children = [build(a, b) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True) if b > a]
        return node

    return order, build(0, len(vectors))


def search(queries: np.ndarray, query_rows: np.ndarray, data: np.ndarray, data_rows: np.ndarray, data_ids: np.ndarray,
           least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of each query's ``k`` greatest products that are not below its ``least``.

    Missing ones score minus infinity. Ties go to the smaller id. The query's own row is left out.
    """
    query_order, query_root = cover_tree(queries)
    data_order, data_root = cover_tree(data)
    queries, own, least = queries[query_order], query_rows[query_order], least[query_order]
    data, rows, ids = data[data_order], data_rows[data_order], data_ids[data_order]
    scores = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def bound(q: Node, d: Node) -> float:
        size = np.linalg.norm
        best = q.centre @ d.centre + q.radius * size(d.centre) + d.radius * size(q.centre) + q.radius * d.radius
        return float(best + 1e-9 * abs(best) + 1e-3)  # for rounding

    def visit(q: Node, d: Node, best: float) -> None:
        if best < np.maximum(scores[q.start:q.end, -1], least[q.start:q.end]).min():
            return
        if not q.children and not d.children:
            products = queries[q.start:q.end] @ data[d.start:d.end].T
            products[own[q.start:q.end, None] == rows[None, d.start:d.end]] = -np.inf
            all_scores = np.concatenate([scores[q.start:q.end], products], 1)
            all_ids = np.concatenate(
                [found[q.start:q.end], np.broadcast_to(ids[d.start:d.end], products.shape)], 1)
            top = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
            scores[q.start:q.end] = np.take_along_axis(all_scores, top, 1)
            found[q.start:q.end] = np.take_along_axis(all_ids, top, 1)
            return
        if q.children and (not d.children or q.radius > d.radius):
            pairs = [(child, d) for child in q.children]
        else:
            pairs = [(q, child) for child in d.children]
        for best, _, (a, b) in sorted(((bound(*pair), i, pair) for i, pair in enumerate(pairs)), reverse=True):
            visit(a, b, best)

    visit(query_root, data_root, np.inf)
    back = np.argsort(query_order)
    return found[back], scores[back]


def _matrix(column: pa.Array | pa.ChunkedArray, width: int, scale: float) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy()
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = np.floor(column.flatten().to_numpy().astype(np.float64) * scale)
    return out


def far_apart(vectors: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of the vectors, each the farthest from those before it."""
    chosen, nearest = [0], ((vectors - vectors[0]) ** 2).sum(1)
    while len(chosen) < count and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, ((vectors - vectors[chosen[-1]]) ** 2).sum(1))
    return vectors[chosen]


def _distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squares = (vectors ** 2).sum(1)[:, None] - 2 * vectors @ centres.T + (centres ** 2).sum(1)
    return np.sqrt(np.maximum(squares, 0))


def _with_centres(rows: DataFrame, centres: np.ndarray, scale: float) -> DataFrame:
    """``rows`` with the number of the nearest of ``centres`` and the distance to it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = _distances(_matrix(batch.column("embedding"), centres.shape[1], scale), centres)
            yield pa.record_batch([*batch.columns, pa.array(far.argmin(1)), pa.array(far.min(1))],
                                  [*batch.schema.names, "centre", "distance"])

    return rows.mapInArrow(run, rows.select("*", F.lit(0).cast("long").alias("centre"), F.lit(0.0).alias("distance")).schema)


def _worth_searching(queries: DataFrame, centres: np.ndarray, radii: np.ndarray, scale: float) -> DataFrame:
    """``queries`` once for each other centre whose vectors could reach their ``least`` score."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _matrix(batch.column("embedding"), centres.shape[1], scale)
            best = own @ centres.T + np.sqrt((own ** 2).sum(1))[:, None] * radii
            best += 1e-9 * np.abs(best) + 1e-3  # for rounding
            best[np.arange(len(own)), batch.column("centre").to_numpy()] = -np.inf
            query, centre = np.nonzero((best >= batch.column("least").to_numpy()[:, None]) & (best > -np.inf))
            yield batch.take(pa.array(query)).set_column(batch.schema.get_field_index("centre"), "centre", pa.array(centre))

    return queries.mapInArrow(run, queries.schema)


def _best_matches(queries: DataFrame, data: DataFrame, blocks: DataFrame, query_blocks: int, k: int, width: int,
                  scale: float) -> DataFrame:
    """``(row, query_id, vec_id, score)``: matches of queries among the vectors of the centre they are sent to.

    The vectors of one centre are dealt to as many blocks as their number asks for.
    """
    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        # Columns are named anew, since both sides come from one table.
        return table.join(blocks, "centre").withColumn("asked_blocks", F.lit(query_blocks).cast("long")).select(
            *(F.col(column).alias(column) for column in table.columns), F.pmod(F.xxhash64("row"), f"{own}_blocks").alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_blocks") - 1)).alias(other))

    def run(queries: pa.Table, data: pa.Table) -> pa.Table:
        names = ["row", "query_id", "vec_id", "score"]
        if not queries.num_rows or not data.num_rows:
            return pa.table([pa.array([], pa.int64())] * 4, names)
        rows, ids = queries.column("row").to_numpy(), queries.column("vec_id").to_numpy()
        found, scores = search(
            _matrix(queries.column("embedding"), width, scale), rows, _matrix(data.column("embedding"), width, scale),
            data.column("row").to_numpy(), data.column("vec_id").to_numpy(), queries.column("least").to_numpy(), k)
        there = scores > -np.inf
        return pa.table([np.broadcast_to(x[:, None], found.shape)[there] for x in (rows, ids)]
                        + [found[there], scores[there].astype(np.int64)], names)

    keys = ["centre", "data", "asked"]
    return dealt(queries, "asked", "data").groupBy(*keys).cogroup(dealt(data, "data", "asked").groupBy(*keys)).applyInArrow(
        run, "row long, query_id long, vec_id long, score long")


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: float = 1024) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` greatest products of every query.

    Components are turned into whole numbers, ``floor(scale * x)``. Queries are the
    rows where ``is_query`` holds; each is compared with every row but itself. Rows that
    share an id count each for itself, so a repeated query is answered as often as it occurs.
    Rows without an id, null vectors and those with null or non-finite components take no
    part; a shorter vector ends in zeros. Scores are exact up to 2 ** 53.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = saved(vectors.filter(usable & F.col("vec_id").isNotNull()).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"), "embedding",
        F.coalesce(is_query, F.lit(False)).alias("is_query")), "search-vectors")
    total, asked, width = rows.agg(F.count("*"), F.count_if("is_query"), F.max(F.size("embedding"))).first()
    # Centres need not be the best ones for right results, so a bounded sample will do.
    sample = rows.select("embedding").orderBy(F.xxhash64("row")).limit(SAMPLE).toArrow().column("embedding")
    centres = far_apart(_matrix(sample, width, scale), min(CENTRES, 1 + total // DATA_BLOCK)) if total else np.zeros((1, 1))
    placed = saved(_with_centres(rows, centres, scale), "search-blocks")
    groups = saved(placed.groupBy("centre").agg(F.max("distance").alias("radius"), F.count("*").alias("count")), "search-centres")
    radii = np.full(len(centres), -np.inf)  # nothing is found where no vector went
    for group in groups.collect():
        radii[group["centre"]] = group["radius"]
    blocks = groups.select("centre", (1 + F.floor(F.col("count") / DATA_BLOCK)).alias("data_blocks"))
    data = placed.select("row", "vec_id", "embedding", "centre")
    queries = placed.filter("is_query").select("row", "vec_id", "embedding", "centre", F.lit(float("-inf")).alias("least"))
    query_blocks = 1 + asked // QUERY_BLOCK
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "vec_id"))
    near = saved(_best_matches(queries, data, blocks, query_blocks, k, width or 1, scale)
                 .withColumn("rank", rank).filter(F.col("rank") <= k), "near-matches")
    to_beat = near.filter(F.col("rank") == k).select("row", F.col("score").cast("double").alias("to_beat"))
    others = _worth_searching(queries.join(to_beat, "row", "left").withColumn("least", F.coalesce("to_beat", "least")).drop("to_beat"),
                              centres, radii, scale)
    far = _best_matches(saved(others, "far-queries"), data, blocks, query_blocks, k, width or 1, scale)
    return near.drop("rank").unionByName(far).withColumn("rank", rank).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches in all embeddings for every hundredth one."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return top_products(vectors, F.col("vec_id") % 100 == 0)
