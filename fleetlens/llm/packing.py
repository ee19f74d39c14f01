"""Pack tokenized documents into sequences of a fixed length, best two fit.

A bin is filled greedily with the longest piece that still fits. Then its
smallest piece is replaced by two unpacked ones that fit the larger gap more
tightly. Pieces of equal length are interchangeable, so the bins are planned on
the number of pieces per length, which is a table of at most ``capacity`` rows
whatever the corpus. Bins that hold the same lengths are planned together.
Spark then numbers the pieces of each length and gives each number its place.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from fleetlens.llm.tokens import word_tokenizer
from fleetlens.llm.words import slices
from fleetlens.session import saved

#: Pieces of one length that are numbered together.
NUMBERED_TOGETHER = 400


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0,
                 keep_ids: bool = False) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)`` and, if asked for, ``ids``.

    A document is its token ids and then ``end_id``; a null text is empty. Only
    documents longer than ``capacity`` are cut. ``start`` counts the document's
    ids before the piece; ``ids_crc32`` is that of its little-endian 32-bit ids.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, bounds = tokenizer.encode(part.column("text"), end_id)
                pieces = -(-np.diff(bounds) // capacity)
                owner = np.repeat(np.arange(len(pieces)), pieces)
                number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                begin = bounds[owner] + number * capacity
                end = np.minimum(begin + capacity, bounds[owner + 1])
                view = memoryview(ids.astype("<u4").tobytes())
                sums = [zlib.crc32(view[4 * a:4 * b]) for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
                columns = [part.column("doc_id").take(pa.array(owner)), pa.array(number, pa.int32()),
                           pa.array(begin - bounds[owner]), pa.array(end - begin), pa.array(sums, pa.int64())]
                if keep_ids:
                    columns.append(pa.ListArray.from_arrays(
                        pa.array(np.append(begin, len(ids)), pa.int32()), pa.array(ids.astype(np.int32))))
                yield pa.record_batch(columns, names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def _longest(lengths: np.ndarray, room: int) -> int:
    """The greatest of the sorted ``lengths`` that is at most ``room``, or 0."""
    at = int(np.searchsorted(lengths, room, "right"))
    return int(lengths[at - 1]) if at else 0


def _best_pair(left: np.ndarray, room: int, above: int) -> tuple[int, int] | None:
    """Two lengths with pieces left whose sum is the greatest from ``above`` to ``room``."""
    lengths = np.flatnonzero(left)
    lengths = lengths[lengths < room]
    at = np.searchsorted(lengths, room - lengths, "right") - 1
    ok = at >= 0
    # A length can be taken twice only if two pieces of it are left.
    alone = ok & (lengths[at] == lengths) & (left[lengths] < 2)
    at = np.where(alone, at - 1, at)
    ok = at >= 0
    if not ok.any():
        return None
    sums = np.where(ok, lengths + lengths[at], 0)
    best = int(np.argmax(sums))
    return (int(lengths[best]), int(lengths[at[best]])) if sums[best] > above else None


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """``(bins, {length: pieces in each})`` that use up all ``counts`` of lengths."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    plan = []
    while left.any():
        held: Counter[int] = Counter()
        gap = capacity
        lengths = np.flatnonzero(left)
        while length := _longest(lengths, gap):
            take = min(int(left[length]), gap // length)
            held[length] += take
            gap -= take * length
            lengths = lengths[lengths < length]
        smallest = min(held)
        if gap and (pair := _best_pair(left - np.bincount(list(held), list(held.values()), capacity + 1)
                                       .astype(np.int64), gap + smallest, smallest)):
            held[smallest] -= 1
            held.update(pair)
            held = +held
        bins = min(int(left[length]) // number for length, number in held.items())
        for length, number in held.items():
            left[length] -= bins * number
        plan.append((bins, dict(held)))
    return plan


def _places(plan: list[tuple[int, dict[int, int]]]) -> list[tuple[int, int, int, int, int, int]]:
    """``(length, first, last, in_bin, sequence, offset)``: where the pieces of a length go.

    Pieces numbered from ``first`` to ``last`` fill the bins from ``sequence``
    on, ``in_bin`` of them in each, one after another from ``offset``.
    """
    used: Counter[int] = Counter()
    rows, sequence = [], 0
    for bins, held in plan:
        offset = 0
        for length, number in sorted(held.items(), reverse=True):
            rows.append((length, used[length], used[length] + bins * number - 1, number, sequence, offset))
            used[length] += bins * number
            offset += length * number
        sequence += bins
    return rows


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``); it
    is read more than once, so it should be a saved table.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = spark.createDataFrame(
        _places(plan_bins(counts, capacity)),
        "length long, first long, last long, in_bin long, sequence long, begin long")
    shares = spark.createDataFrame([(k, -(-n // NUMBERED_TOGETHER)) for k, n in counts.items()],
                                   "length long, shares long")
    # A length that very many pieces have is numbered share by share.
    dealt = pieces.join(F.broadcast(shares), "length").withColumn(
        "share", F.pmod(F.xxhash64("doc_id", "piece"), "shares")).drop("shares")
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    earlier = dealt.groupBy("length", "share").count().select(
        "length", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    row = F.row_number().over(Window.partitionBy("length", "share").orderBy("doc_id", "piece")) - 1
    numbered = dealt.withColumn("row", row).join(earlier, ["length", "share"]).withColumn(
        "number", F.col("row") + F.col("earlier"))
    spot = F.col("number") - F.col("first")
    return (numbered.join(F.broadcast(places), "length")
            .filter(F.col("number").between(F.col("first"), F.col("last")))
            .select(*pieces.columns, (F.col("sequence") + F.floor(spot / F.col("in_bin"))).alias("sequence_id"),
                    (F.col("begin") + F.pmod(spot, "in_bin") * F.col("length")).alias("offset")))


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 2048,
                   end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` ids as the method finds.

    One row per piece, with its place in its sequence. ``keep_ids`` adds the ids,
    from which the sequences can be written out. An empty or null text is a
    piece of one id. Repeated rows are packed as often as they occur; columns
    other than ``doc_id`` and ``text`` are ignored; no documents give no rows.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(saved(token_pieces(docs, path, capacity, end_id, keep_ids), "token-pieces"), capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
