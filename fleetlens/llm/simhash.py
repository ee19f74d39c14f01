"""Near-duplicate documents by SimHash fingerprints within a few bits.

Fingerprints are compared by way of their segment popcounts: the bits are cut
into 21 segments of three and each is replaced by its number of set bits. Flipping one
bit moves one of these numbers by one, so the Manhattan distance of two such
points never exceeds the bit distance of the fingerprints. A range join on the
grid of these points therefore finds every pair within the allowed distance;
what it finds is then verified on the bits themselves.

Two fingerprints at distance ``d`` have bits in their middle, within
``ceil(d / 2)`` of each, whose grid point is as near to both of theirs. Every
fingerprint is listed at the grid places around its own, and places that only one
is listed at are dropped. Those that share a place are told apart by the bits they
can reach there: they are linked where they reach the same. The work per
fingerprint is thus constant, also in crowded places and large groups of near
copies, and no pairs of a group are ever enumerated.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fleetlens.llm.words import per_doc, slices, split
from fleetlens.operators.components import connected_components
from fleetlens.session import saved

SEGMENTS = 21
_LANES = np.uint64(0x0101010101010101)


def _majority_bits(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per stretch of hashes, a 64-bit number of the bits set in over half of them.

    Eight one-byte counters share a 64-bit number, so sums are taken over at
    most 255 hashes and then widened.
    """
    sizes = np.diff(bounds)
    out = np.zeros(len(sizes), np.uint64)
    if not len(hashes):
        return out
    full = np.flatnonzero(sizes)
    runs = -(-sizes[full] // 255)
    within = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
    starts = np.repeat(bounds[full], runs) + 255 * within
    for shift in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(shift)) & _LANES, starts)
        run_bounds = np.concatenate([[0], np.cumsum(runs)])
        for lane in range(8):
            counts = per_doc((sums >> np.uint64(8 * lane)) & np.uint64(255), run_bounds)
            over = (2 * counts > sizes[full]).astype(np.uint64)
            out[full] |= over << np.uint64(8 * lane + shift)
    return out


def text_fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """The SimHash of each text, as unsigned 64-bit numbers."""
    words = split(texts, lower=True)
    counts = words.counts
    shingles = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(shingles)])
    first = np.repeat(words.docs[:-1], shingles) + np.arange(bounds[-1]) - np.repeat(bounds[:-1], shingles)
    last = np.minimum(first + shingle, np.repeat(words.docs[1:], shingles)) - 1
    # Words joined by single spaces: each keeps its bytes and one space after it.
    lengths = words.ends - words.starts + 1
    places = np.concatenate([[0], np.cumsum(lengths)])
    joined = np.full(places[-1], 32, np.uint8)
    if len(words):
        inside = np.ones(places[-1], bool)
        inside[places[1:] - 1] = False
        jumps = np.zeros(len(words.data) + 1, np.int32)
        jumps[words.starts] += 1
        jumps[words.ends] -= 1
        joined[inside] = words.data[np.cumsum(jumps[:-1]) > 0]
    view, digest = memoryview(joined.tobytes()), xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(view[a:b], 42) for a, b in zip(places[first].tolist(), (places[last + 1] - 1).tolist(),
                                               strict=True)), np.uint64, len(first))
    return _majority_bits(hashes, bounds)


def fingerprints(docs: DataFrame, shingle: int, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``(doc_id, bits)``: the SimHash of every text as a signed 64-bit number.

    Texts are lower-cased (A-Z) and cut into runs of ``shingle`` words, repeats
    included. Shorter texts are one run; texts without words get zero.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                bits = text_fingerprints(part.column("text"), shingle).view(np.int64)
                yield pa.record_batch([part.column("doc_id"), pa.array(bits)], ["doc_id", "bits"])

    chosen = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return chosen.mapInArrow(run, "doc_id long, bits long")


def _moves(radius: int) -> pa.Table:
    """Ways to flip up to ``radius`` bits: ``mask``, their number ``far`` and the ``step`` on the grid.

    A flipped bit moves the count of its segment up or down, as it was unset or
    set, so a mask comes with every step that it may lead to.
    """
    found = []
    for far in range(radius + 1):
        for flipped in combinations(range(64), far):
            sizes = [1 << 3 * (bit // 3) for bit in flipped if bit < 3 * SEGMENTS]
            steps = {sum(signed) for signed in product(*[(size, -size) for size in sizes])}
            found += [(_signed(sum(1 << bit for bit in flipped)), far, step) for step in sorted(steps)]
    return pa.table([pa.array(column, pa.int64()) for column in zip(*found, strict=True)], ["mask", "far", "step"])


def _grid_point(bits: Column) -> Column:
    """Popcounts of the segments, each in the place of the 3 bits it counts.

    The last bit is left out, which keeps the distance a lower bound and leaves
    room for the sign.
    """
    one_in_three = F.lit(sum(1 << 3 * s for s in range(SEGMENTS)))
    first, second, third = (F.shiftrightunsigned(bits, i).bitwiseAND(one_in_three) for i in range(3))
    return first + second + third


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """``(a, b)`` links that join all distinct ``bits`` within ``max_bits`` of each other.

    The links have the same connected components as the full set of pairs
    within that distance, and every link is such a pair.
    """
    moves = _moves(-(-max_bits // 2))
    around = F.array(*[F.lit(step) for step in sorted(set(moves.column("step").to_pylist()))])
    places = prints.select("bits", _grid_point(F.col("bits")).alias("point"), F.explode(around).alias("step"))
    places = places.select("bits", "step", (F.col("point") + F.col("step")).alias("place"))
    shared = saved(places.groupBy("place").agg(F.min("bits").alias("least"), F.max("bits").alias("most"))
                   .filter("least <> most").select("place"), "simhash-places")

    middle = F.col("bits").bitwiseXOR(F.col("mask"))
    met = (places.join(shared, "place").join(prints.sparkSession.createDataFrame(moves), "step")
           .filter(_grid_point(middle) == F.col("place"))
           .select("place", middle.alias("middle"), F.struct("far", "bits").alias("one")))
    # At most as many fingerprints as there are masks can reach the same bits.
    groups = met.groupBy("place", "middle").agg(F.sort_array(F.collect_list("one")).alias("all")).filter("size(all) > 1")
    pairs = groups.select(F.col("all")[0].alias("first"), F.explode("all").alias("other"))
    return (pairs.filter(F.col("first.far") + F.col("other.far") <= max_bits)
            .select(F.col("first.bits").alias("a"), F.col("other.bits").alias("b"))
            .filter("a <> b").distinct())


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_duplicates(docs: DataFrame, shingle: int = 5, max_bits: int = 3, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest id that links lead to, the own one
    included. Texts without words (null, empty, blank) have fingerprint zero and
    are linked like any other. Copies of a fingerprint are compared once. A
    repeated id gives one row per input row; other columns are ignored.
    """
    prints = saved(fingerprints(docs, shingle, id_column, text_column), "simhash-prints")
    kinds = saved(prints.groupBy("bits").agg(F.min("doc_id").alias("least")), "simhash-kinds")
    parts = connected_components(near_links(kinds.select("bits"), max_bits)).withColumnRenamed("id", "bits")
    members = saved(kinds.join(parts, "bits", "left").select(
        "bits", "least", F.coalesce("component", "bits").alias("component")), "simhash-members")
    least = members.groupBy("component").agg(F.min("least").alias("component_id"))
    named = saved(members.join(least, "component").select("bits", "component_id"), "simhash-named")
    return prints.join(named, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table: 3-word shingles, 2 bits."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle=3, max_bits=2)
