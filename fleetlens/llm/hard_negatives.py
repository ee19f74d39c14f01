"""Hard negatives: rows of another label that score close to an anchor's positives.

Scores are exact inner products of whole-number vectors. Several candidates share one
multiplication: their components, made non-negative by a bias, lie in separate bit fields
of one wide number, so that its product with an anchor's component holds all their
products side by side. The fields never run into each other, and taking them apart and
taking off the bias gives each candidate's exact score. The wide numbers stay below
2 ** 53, where floating-point matrix products of whole numbers are exact.

Anchors meet the table block by block. First they meet the rows of their own label, which
gives the positives, then all rows, where each positive sets the scores its negatives may
have. A pair of full blocks takes seconds to multiply and a moment to move.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from fleetlens.session import saved

#: Rows and anchors in a block, on average.
ROW_BLOCK = 1 << 16
ANCHOR_BLOCK = 1 << 13
#: Scores held at a time.
SCORES = 1 << 21
#: Bits of a float64 that hold whole numbers.
EXACT_BITS = 53


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of all anchors with all candidates, whole numbers held as float64.

    Exact as long as one biased score stays below 2 ** 53.
    """
    low, other_low = min(anchors.min(initial=0), 0), min(candidates.min(initial=0), 0)
    anchors, candidates = anchors - low, candidates - other_low
    size, other_size = anchors.sum(1), candidates.sum(1)
    most = min(size.max(initial=0) * candidates.max(initial=0), other_size.max(initial=0) * anchors.max(initial=0))
    bits = int(most).bit_length() + 1
    fields = max(EXACT_BITS // bits, 1)
    columns = -(-len(candidates) // fields)
    wide = np.zeros((columns, candidates.shape[1]))
    for field in range(fields):
        own = candidates[field * columns:(field + 1) * columns]
        wide[:len(own)] += own * 2.0 ** (field * bits)
    products = anchors @ wide.T
    if fields > 1:
        whole = products.astype(np.int64)
        products = np.concatenate([whole >> field * bits & (1 << bits) - 1 for field in range(fields)], 1)
    products = products[:, :len(candidates)].astype(np.float64)
    products += (other_low * size + low * other_low * anchors.shape[1])[:, None]
    products += low * other_size
    return products


class Best:
    """The ``k`` best candidates of each of several searches: highest score, then smallest id."""

    def __init__(self, searches: int, k: int):
        self.scores = np.full((searches, k), -np.inf)
        self.ids = np.full((searches, k), np.iinfo(np.int64).max)

    def add(self, searches: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in candidates, each for the search of that number."""
        k = self.scores.shape[1]
        touched = np.unique(searches)
        searches = np.concatenate([np.repeat(touched, k), searches])
        scores = np.concatenate([self.scores[touched].ravel(), scores])
        ids = np.concatenate([self.ids[touched].ravel(), ids])
        order = np.lexsort((ids, -scores, searches))
        first = np.searchsorted(searches[order], touched)
        top = order[first[:, None] + np.arange(k)]
        self.scores[touched], self.ids[touched] = scores[top], ids[top]


def whole_vectors(column: pa.Array, width: int, scale: float) -> np.ndarray:
    """Vectors as rows of ``floor(scale * x)``; shorter ones end in zeros."""
    out = np.zeros((len(column), width))
    filled = np.arange(width) < column.value_lengths().to_numpy()[:, None]
    out[filled] = np.floor(column.flatten().to_numpy().astype(np.float64) * scale)
    return out


def _search(anchors: pa.Table, rows: pa.Table, k: int, scale: float, same_label: bool) -> pa.Table:
    """The ``k`` best rows of a block for each anchor and each range of scores that it asks for."""
    names = ["anchor", "anchor_id", "slot", "vec_id", "score"]
    if not anchors.num_rows or not rows.num_rows:
        return pa.table([pa.array([], pa.int64())] * 5, names)
    vectors, others, ranges = (table.column(name).combine_chunks() for table, name in (
        (anchors, "embedding"), (rows, "embedding"), (anchors, "ranges")))
    width = int(max(x.value_lengths().to_numpy().max() for x in (vectors, others)))
    asked = whole_vectors(vectors, width, scale)
    anchor, anchor_id, label = (anchors.column(name).to_numpy() for name in ("row", "vec_id", "label"))
    row, ids, other_label = (rows.column(name).to_numpy() for name in ("row", "vec_id", "label"))
    slots = ranges.value_lengths().to_numpy()
    owner = np.repeat(np.arange(len(asked)), slots)
    slot = np.arange(len(owner)) - np.repeat(np.cumsum(slots) - slots, slots)
    low, high = (ranges.flatten().field(name).to_numpy() for name in ("low", "high"))
    best = Best(len(owner), k)
    start, step = 0, 64  # few rows at first, since they set the scores that later ones must reach
    while start < len(ids):
        part = slice(start, start + step)
        scores = packed_products(asked, whole_vectors(others[part], width, scale))
        barred = anchor[:, None] == row[None, part] if same_label else label[:, None] == other_label[None, part]
        scores[barred] = np.nan
        for number in range(int(slots.max())):
            search = np.flatnonzero(slot == number)
            own = scores if len(search) == len(scores) else scores[owner[search]]
            least = np.maximum(low[search], best.scores[search, -1])
            at, candidate = np.nonzero((own >= least[:, None]) & (own <= high[search][:, None]))
            best.add(search[at], own[at, candidate], ids[part][candidate])
        start, step = start + step, max(min(2 * step, SCORES // len(asked)), 1)
    at, place = np.nonzero(best.scores > -np.inf)
    return pa.table([anchor[owner[at]], anchor_id[owner[at]], slot[at], best.ids[at, place],
                     best.scores[at, place].astype(np.int64)], names)


def _best_rows(anchors: DataFrame, rows: DataFrame, part: Column, k: int, scale: float, same_label: bool) -> DataFrame:
    """``(anchor, anchor_id, slot, vec_id, score, rank)``: each anchor's ``k`` best rows for each of its ranges.

    Anchors meet the rows of their own ``part`` only. Both are dealt to as many blocks as
    their number in the part asks for, so that a part of any size is shared out.
    """
    anchors, rows = anchors.withColumn("part", part), rows.withColumn("part", part)
    sizes = saved(rows.groupBy("part").agg((1 + F.floor(F.count("*") / ROW_BLOCK)).alias("row_blocks")).join(
        anchors.groupBy("part").agg((1 + F.floor(F.count("*") / ANCHOR_BLOCK)).alias("anchor_blocks")), "part"), "block-sizes")

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        # Columns are named anew, since both sides come from one table.
        return table.join(sizes, "part").select(
            *(F.col(column).alias(column) for column in table.columns), F.pmod(F.xxhash64("row"), f"{own}s").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)).alias(other))

    keys = ["part", "row_block", "anchor_block"]
    found = dealt(anchors, "anchor_block", "row_block").groupBy(*keys).cogroup(
        dealt(rows, "row_block", "anchor_block").groupBy(*keys)).applyInArrow(
        lambda left, right: _search(left, right, k, scale, same_label),
        "anchor long, anchor_id long, slot long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
         scale: float = 256) -> DataFrame:
    """The best ``negatives`` of every anchor for each of its best ``positives``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; anchors are the rows where
    ``is_anchor`` holds. Components become whole numbers, ``floor(scale * x)``, and a score
    is the inner product with the anchor. Positives are other rows of the anchor's label.
    Negatives have another label and score from ``least`` to ``most`` per cent of the
    positive. Both come highest score first, then smallest ``vec_id``. Returns ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``, ``negative_score``.

    Rows without an id, label or vector, or with a null or non-finite component, take no
    part. A shorter vector ends in zeros. Rows that share an id count each for itself; a
    repeated anchor is answered as often as it occurs. Scores are exact up to 2 ** 53.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = saved(vectors.filter(usable & F.col("vec_id").isNotNull() & F.col("label").isNotNull()).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding",
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")), "labelled-vectors")
    anchors, rows = rows.filter("is_anchor").drop("is_anchor"), rows.drop("is_anchor")

    def score_range(low: Column, high: Column) -> Column:
        return F.struct(low.cast("double").alias("low"), high.cast("double").alias("high"))

    anything = F.array(score_range(F.lit(float("-inf")), F.lit(float("inf"))))
    best = saved(_best_rows(anchors.withColumn("ranges", anything), rows, F.col("label"), positives, scale, True)
                 .select("anchor", (F.col("rank") - 1).cast("long").alias("slot"), F.col("vec_id").alias("positive_id"),
                         F.col("score").alias("positive_score")), "positives")
    # No score lies between the bounds of a negative one; the others come first.
    bounds = score_range(F.ceil(F.col("positive_score") * least / 100), F.floor(F.col("positive_score") * most / 100))
    ranges = best.filter("positive_score >= 0").groupBy(F.col("anchor").alias("row")).agg(
        F.array_sort(F.collect_list(F.struct("slot", bounds.alias("range")))).getField("range").alias("ranges"))
    found = _best_rows(anchors.join(ranges, "row"), rows, F.lit(0), negatives, scale, False)
    return found.join(best, ["anchor", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
