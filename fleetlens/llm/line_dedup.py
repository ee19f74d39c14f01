"""Delete passages that an earlier document already has, by aligning pairs.

Texts are cut at line breaks and behind sentences, so that a passage is also found
where it stands inside a longer line; what lies between two cuts is a line here.
Documents that overlap are found through line hashes. A line points at the first
document that has it, so a line of a million documents makes one candidate for each
of them, and none has to be left out as too frequent. The short lines of a menu or a
dialogue may each stand first in a different document, none of which has the passage.
So the shortest runs of neighbouring lines that are long enough for a block point at
the first document that has the whole run.

All that only names pairs of documents. Each pair is then aligned line by line with
patience diff: lines that both have once are anchors, the longest run of anchors in the
same order in both is kept, and the stretches between them are aligned in the same way.
Aligned lines that stand together make a block, also where a single line between them was
changed, and blocks that are long enough go from the later document. What was moved or
repeated is not in order; it goes where it matches without a change.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlens.llm.words import Words, run_hashes, slices, split
from fleetlens.session import saved

#: Text cut into lines at a time, in bytes, and pairs of documents aligned at a time.
SLICE_BYTES = 1 << 19
ALIGNED_TOGETHER = 100
#: Words that an aligned block has at least to be deleted.
LEAST_WORDS = 10

#: Where texts are cut, as :func:`line_starts` has it too. Blank lines stay with the line before them.
_CUT = r"(?<=\n|[^.!?][.!?] )(?=[^\n])"
_MARK = np.zeros(256, bool)
_MARK[np.frombuffer(b".!?", np.uint8)] = True
_BLANKS = " \t\r\n"


def _in_order(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``pairs``, sorted by the first, that rises in the second too."""
    tops: list[int] = []
    last: list[int] = []
    before: list[int] = []
    for i, (_, there) in enumerate(pairs):
        at = bisect_left(tops, there)
        before.append(last[at - 1] if at else -1)
        tops[at:at + 1] = [there]
        last[at:at + 1] = [i]
    found, i = [], last[-1] if last else -1
    while i >= 0:
        found.append(pairs[i])
        i = before[i]
    return found[::-1]


def aligned_lines(own: list[int], other: list[int]) -> list[tuple[int, int]]:
    """Places of equal lines in two documents that patience diff puts side by side, in order."""
    found, ranges = [], [(0, len(own), 0, len(other))]
    while ranges:
        start, end, there, stop = ranges.pop()
        while start < end and there < stop and own[start] == other[there]:
            found.append((start, there))
            start, there = start + 1, there + 1
        while start < end and there < stop and own[end - 1] == other[stop - 1]:
            end, stop = end - 1, stop - 1
            found.append((end, stop))
        times, times_there = Counter(own[start:end]), Counter(other[there:stop])
        places = {line: i for i, line in enumerate(other[there:stop], there)}
        anchors = _in_order([(i, places[line]) for i, line in enumerate(own[start:end], start)
                             if times[line] == 1 and times_there[line] == 1])
        if anchors:
            found += anchors
            behind = [(start, there), *((i + 1, j + 1) for i, j in anchors)]
            ranges += [(a, b, c, d) for (a, c), (b, d) in zip(behind, [*anchors, (end, stop)], strict=True) if a < b and c < d]
    return sorted(found)


def _shortest_runs(words: list[int], least_words: int) -> Iterator[tuple[int, int]]:
    """``(first, behind)`` of the shortest stretch with ``least_words`` from each line on."""
    behind = total = 0
    for first, own in enumerate(words):
        while total < least_words and behind < len(words):
            total += words[behind]
            behind += 1
        if total < least_words:
            return
        yield first, behind
        total -= own


def repeated_lines(own: list[int], words: list[int], other: list[int], other_words: list[int],
                   least_words: int) -> list[tuple[int, int]]:
    """``(first, behind)`` of the stretches of a document that repeat those of an earlier one."""
    blocks: list[list[tuple[int, int]]] = []
    for i, j in aligned_lines(own, other):
        if blocks and i - blocks[-1][-1][0] <= 2 and j - blocks[-1][-1][1] <= 2:
            blocks[-1].append((i, j))
        else:
            blocks.append([(i, j)])
    gone = {i for block in blocks if sum(words[i] for i, _ in block) >= least_words for i, _ in block}
    if len(gone) < len(own):  # the rest may have been moved or repeated
        known = {tuple(other[first:behind]) for first, behind in _shortest_runs(other_words, least_words)}
        for first, behind in _shortest_runs(words, least_words):
            if tuple(own[first:behind]) in known:
                gone.update(range(first, behind))
    lines = sorted(gone)
    return list(zip((i for i in lines if i - 1 not in gone), (i + 1 for i in lines if i + 1 not in gone), strict=True))


def line_starts(words: Words) -> np.ndarray:
    """Where the lines of a batch of texts start."""
    data, texts = words.data, words.bounds[:-1][np.diff(words.bounds) > 0]
    mark, cut = _MARK[data], np.zeros(len(data), bool)
    cut[3:] = (data[2:-1] == 32) & mark[1:-2] & ~mark[:-3]
    for step in (1, 2):  # these would look at the text before
        cut[texts[texts + step < len(data)] + step] = False
    cut[1:] |= data[:-1] == 10
    cut &= data != 10
    cut[texts] = True
    return np.flatnonzero(cut)


def line_runs(words: np.ndarray, docs: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the shortest runs of two or more lines with ``least_words`` start and end.

    ``words`` has the words of each line, above zero, and ``docs`` its text. A run is
    the shortest one from its first line on or up to its last line, within one text.
    """
    total = np.concatenate([np.zeros(1, np.int64), np.cumsum(words)])
    lines = np.arange(len(words))
    starts = np.concatenate([lines, np.searchsorted(total, total[1:] - least_words, "right") - 1])
    ends = np.concatenate([np.searchsorted(total, total[:-1] + least_words), lines + 1])
    whole = (starts >= 0) & (ends <= len(words)) & (ends - starts > 1)
    starts, ends = starts[whole], ends[whole]
    inside = docs[starts] == docs[ends - 1]
    runs = np.unique(np.stack([starts[inside], ends[inside]], 1), axis=0)
    return runs[:, 0], runs[:, 1]


def _document_lines(docs: DataFrame, least_words: int) -> DataFrame:
    """Each document's lines that have words, and behind them its runs of short lines.

    ``number`` has the place of each line in the text; ``hash`` and ``words`` have a value
    for each line and then for each run.
    """
    names = ["doc_id", "number", "hash", "words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                words = split(part.column("text"))
                starts = line_starts(words)
                first = np.searchsorted(starts, words.bounds)
                doc = np.repeat(np.arange(part.num_rows), np.diff(first))
                begin = np.searchsorted(words.starts, starts)
                end = np.append(begin[1:], len(words))
                filled = np.flatnonzero(end > begin)
                begin, end, doc = begin[filled], end[filled], doc[filled]
                hashes = words.span_hashes(words.starts[begin], words.ends[end - 1])
                run_starts, run_ends = line_runs(end - begin, doc, least_words)
                hashes = np.concatenate([hashes, run_hashes(hashes, run_starts, run_ends)])
                number = (filled - first[doc]).astype(np.int32)
                lines = np.searchsorted(doc, np.arange(part.num_rows + 1))
                count = np.concatenate([end - begin, end[run_ends - 1] - begin[run_starts]]).astype(np.int32)
                doc = np.concatenate([doc, doc[run_starts]])
                order = np.argsort(doc, kind="stable")
                both = pa.array(np.searchsorted(doc[order], np.arange(part.num_rows + 1)), pa.int32())
                yield pa.record_batch([
                    part.column("doc_id"), pa.ListArray.from_arrays(pa.array(lines, pa.int32()), pa.array(number)),
                    *(pa.ListArray.from_arrays(both, pa.array(x[order])) for x in (hashes.view(np.int64), count))], names)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, number array<int>, hash array<long>, words array<int>")


def _overlapping(lines: DataFrame, least_words: int) -> DataFrame:
    """``(doc_id, other)``: documents and the earlier ones that first had enough of their lines or runs.

    Different lines that share a hash only make a pair more.
    """
    keys = lines.select("doc_id", F.inline(F.arrays_zip("hash", "words")))
    first = saved(keys.groupBy("hash").agg(F.min("doc_id").alias("other"), F.max("doc_id").alias("latest"))
                  .filter("latest > other").drop("latest"), "repeated-lines")
    return (keys.join(first, "hash").filter("doc_id > other").groupBy("doc_id", "other")
            .agg(F.sum("words").alias("words")).filter(F.col("words") >= least_words).select("doc_id", "other"))


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``(doc_id, deleted, others)``: for each line whether to delete it, and the documents that have them.

    ``deleted`` ends with the last line to delete.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.slice(start, ALIGNED_TOGETHER) for batch in batches
                      for start in range(0, batch.num_rows, ALIGNED_TOGETHER)):
            ids, others, deleted = [], [], []
            for row in batch.to_pylist():
                number = row["number"]
                if found := repeated_lines(row["own"], row["words"], row["there"], row["there_words"], least_words):
                    gone = np.zeros(number[found[-1][1] - 1] + 1, bool)
                    for first, behind in found:  # with the blank lines in between
                        gone[number[first]:number[behind - 1] + 1] = True
                    ids.append(row["doc_id"])
                    others.append(row["other"])
                    deleted.append(gone)
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(others, pa.int64()),
                                   pa.array(deleted, pa.list_(pa.bool_()))], ["doc_id", "other", "deleted"])

    lines = saved(_document_lines(docs.filter("doc_id is not null"), least_words), "document-lines")
    count = F.size("number")
    own = lines.select("doc_id", "number", F.slice("hash", F.lit(1), count).alias("own"), F.slice("words", F.lit(1), count).alias("words"))
    pairs = saved(_overlapping(lines, least_words), "overlapping-documents")
    there = own.select(F.col("doc_id").alias("other"), F.col("own").alias("there"), F.col("words").alias("there_words"))
    aligned = (pairs.join(there, "other").join(own, "doc_id")
               .mapInArrow(run, "doc_id long, other long, deleted array<boolean>"))
    either = F.aggregate(F.collect_list("deleted"), F.array().cast("array<boolean>"), lambda found, more: F.zip_with(
        found, more, lambda x, y: F.coalesce(x, F.lit(False)) | F.coalesce(y, F.lit(False))))
    return aligned.groupBy("doc_id").agg(either.alias("deleted"), F.array_sort(F.collect_set("other")).alias("others"))


def delete_repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with the repeated passages deleted from ``text``, and what was deleted.

    ``deleted_lines`` counts the lines taken out, ``repeats_of`` lists the earlier
    documents that have them, null if there are none. Earlier means a smaller
    ``doc_id``; rows with the same id are taken for copies of one document and not
    compared with each other, and rows without one stay as they are. A copy of an
    earlier document is left with an empty text. Null and empty texts stay as they
    are; a changed text loses blanks at its end. All other columns are kept, except
    for those named like an added one.
    """
    kept = docs.drop("deleted_lines", "repeats_of")
    found = saved(repeated_passages(kept.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), least_words)
                  .select(F.col("doc_id").alias("_of"), F.col("deleted").alias("_deleted"),
                          F.col("others").alias("repeats_of")), "repeated-passages")
    left = F.filter(F.split("text", _CUT), lambda line, i: ~F.coalesce(F.get("_deleted", i), F.lit(False)))
    text = F.rtrim(F.array_join(left, ""), F.lit(_BLANKS))
    # Merged at every size: texts move once, whether or not the other side is small.
    return (kept.join(found.hint("merge"), kept["doc_id"] == found["_of"], "left")
            .withColumn("text", F.when(F.col("_of").isNull(), F.col("text")).otherwise(text))
            .withColumn("deleted_lines", F.coalesce(F.size(F.filter("_deleted", lambda x: x)), F.lit(0)))
            .drop("_of", "_deleted"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that an earlier one has."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return delete_repeated_passages(docs)
