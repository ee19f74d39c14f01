"""Pack token ids into sequences, longest document first, each into the first that has room.

Documents are dealt at random to groups, and each group is packed in one task. A
tournament tree over the sequences knows the most room below each of its nodes, so the
first sequence with enough room is found by going down from the root. Where sequences
are left with gaps, the emptiest ones are taken apart and cut to fill the others. What
remains at the end of a group makes sequences whose lengths are powers of two, which
need no padding.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlens.llm.tokens import byte_tokenizer
from fleetlens.llm.words import slices

#: Documents packed together, on average.
GROUP = 1024


class Rooms:
    """The room left in sequences of one capacity, as a tournament tree."""

    def __init__(self, sequences: int, capacity: int):
        self.leaves = 1 << max(sequences - 1, 0).bit_length()
        self.most = [capacity] * (2 * self.leaves)

    def place(self, length: int) -> int:
        """Take ``length`` from the first sequence that has that much room; its number."""
        most, at = self.most, 1
        while at < self.leaves:
            at *= 2
            if most[at] < length:
                at += 1
        most[at] -= length
        found = at - self.leaves
        while at > 1:
            at //= 2
            most[at] = max(most[2 * at], most[2 * at + 1])
        return found


Piece = tuple[int, int, int]


def _take(pieces: list[Piece], length: int) -> list[Piece]:
    """Up to ``length`` ids from the end of ``pieces``, of which one is cut if need be."""
    out = []
    while length and pieces:
        piece, start, size = pieces.pop()
        if size > length:
            pieces.append((piece, start + length, size - length))
            size = length
        out.append((piece, start, size))
        length -= size
    return out


def fill_sequences(lengths: list[int], capacity: int) -> list[list[Piece]]:
    """Sequences of ``(piece, start, length)`` that hold all pieces of up to ``capacity`` ids.

    Every sequence is full or has a length that is a power of two.
    """
    rooms = Rooms(len(lengths), capacity)
    held: list[list[Piece]] = []
    for piece in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        sequence = rooms.place(lengths[piece])
        if sequence == len(held):
            held.append([])
        held[sequence].append((piece, 0, lengths[piece]))

    def room(sequence: list[Piece]) -> int:
        return capacity - sum(length for _, _, length in sequence)

    filled = [sequence for sequence in held if not room(sequence)]
    open_ones = deque(sorted((sequence for sequence in held if room(sequence)), key=room))
    rest: list[Piece] = []
    while open_ones:
        sequence = open_ones.popleft()
        while (gap := room(sequence)) and (rest or open_ones):
            rest = rest or open_ones.pop()
            sequence += _take(rest, gap)
        if gap:
            rest = sequence
        else:
            filled.append(sequence)
    total = sum(length for _, _, length in rest)
    powers = [1 << bit for bit in reversed(range(total.bit_length())) if total >> bit & 1]
    return filled + [_take(rest, power) for power in powers]


def _token_pieces(docs: DataFrame, path: str, capacity: int, end_id: int, keep_ids: bool) -> DataFrame:
    """Documents cut into pieces of ``capacity`` ids, of which the last may be shorter.

    Ids that packing need not see are left out: those of whole pieces, unless they are kept.
    """
    names = ["doc_id", "start", "length", "doc_tokens", "ids_crc32", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(path)
        kind = "<u2" if tokenizer.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        for batch in batches:
            for part in slices(batch, "text"):
                ids, bounds = tokenizer.encode(part.column("text"), end_id)
                pieces = -(-np.diff(bounds) // capacity)
                owner = np.repeat(np.arange(len(pieces)), pieces)
                number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                begin = bounds[owner] + number * capacity
                end = np.minimum(begin + capacity, bounds[owner + 1])
                sums, kept = [], []
                for a, b in zip(begin.tolist(), end.tolist(), strict=True):
                    whole = b - a == capacity
                    sums.append(zlib.crc32(ids[a:b].astype("<u4").tobytes()) if whole else None)
                    kept.append(ids[a:b].astype(kind).tobytes() if keep_ids or not whole else None)
                yield pa.record_batch([
                    part.column("doc_id").take(pa.array(owner)), pa.array(begin - bounds[owner]), pa.array(end - begin),
                    pa.array(np.diff(bounds)[owner]), pa.array(sums, pa.int64()), pa.array(kept, pa.binary())], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, start long, length long, doc_tokens long, ids_crc32 long, ids binary")


def pack_first_fit(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 1024, end_id: int = 0,
                   keep_ids: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` ids without padding.

    A document is its token ids and then ``end_id``; a null or empty text is that one
    id. One row per piece: its ``doc_id``, ``start`` (the document's ids before it) and
    ``length``, ``ids_crc32`` of its little-endian 32-bit ids, ``doc_tokens`` of the whole
    document, and its place: ``offset`` in ``sequence_id``. ``keep_ids`` adds the ids, from
    which the sequences can be written out. ``capacity`` is a power of two. Documents are
    cut where they are longer than a sequence or where a gap is to be filled. Repeated rows
    are packed as often as they occur, rows without an id as well; columns other than
    ``doc_id`` and ``text`` are ignored; no documents give no rows.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    groups = 1 + docs.count() // GROUP
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] + ["ids"] * keep_ids

    def run(group: pa.Table) -> pa.Table:
        doc, begin, lengths, totals, sums, kept, number = (
            group.column(name).to_pylist() for name in
            ("doc_id", "start", "length", "doc_tokens", "ids_crc32", "ids", "group"))
        ids = [None if x is None else np.frombuffer(x, "<u2" if len(x) == 2 * n else "<u4").astype("<u4")
               for x, n in zip(kept, lengths, strict=True)]
        short = [i for i, n in enumerate(lengths) if n < capacity]
        sequences = [[(i, 0, capacity)] for i, n in enumerate(lengths) if n == capacity]
        sequences += [[(short[i], start, length) for i, start, length in sequence]
                      for sequence in fill_sequences([lengths[i] for i in short], capacity)]
        rows = []
        for sequence, pieces in enumerate(sequences, number[0] << 32):
            offset = 0
            for i, start, length in pieces:
                own = None if ids[i] is None else ids[i][start:start + length]
                rows.append((doc[i], begin[i] + start, length, sums[i] if sums[i] is not None else zlib.crc32(own.tobytes()),
                             totals[i], sequence, offset, *[own] * keep_ids))
                offset += length
        kinds = [pa.int64()] * 7 + [pa.list_(pa.int32())] * keep_ids
        return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return (_token_pieces(docs, path, capacity, end_id, keep_ids)
            .withColumn("group", F.floor(F.rand(7) * groups)).groupBy("group").applyInArrow(
                run, ", ".join(f"{name} {'array<int>' if name == 'ids' else 'long'}" for name in names)))


def documents_first_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_first_fit(spark.read.parquet(f"{tables_dir}/documents.parquet"))
