"""Web archives (WARC) and their merged capture index.

Pages are written as WARC records into gzipped archives of limited size. Reading an
archive gives a run of captures, sorted by URL key and time. The runs are merged
into one globally ordered index: Spark deals out ranges of keys, and each range is
merged from its runs by a tree of losers.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator
from operator import itemgetter
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fleetlens.session import new_work_dir, saved

#: Payload bytes of an archive before compression, about. A reader holds one archive at a time.
ARCHIVE_BYTES = 16 << 20
#: Payloads shorter than this are always stored, also when they are repeated.
LEAST_REVISIT_BYTES = 1000
#: Captures of the index that are merged by one task, about.
MERGED_TOGETHER = 50_000

_BREAK = "\r\n"
_END = (_BREAK * 2).encode()


def _line(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit(_BREAK))


def warc_records(pages: DataFrame, captured_at: Column) -> DataFrame:
    """``(page_id, bytes, record)``: a WARC record of every page, without the closing blank lines.

    Of equal payloads of at least ``LEAST_REVISIT_BYTES``, the page with the
    greatest id is stored; the others refer to it.
    """
    html = F.coalesce("html", F.lit(""))
    sized = pages.select("page_id", "url", captured_at.alias("captured_at"), html.alias("html"),
                         F.octet_length(html).alias("size"), F.sha1(F.encode(html, "UTF-8")).alias("digest"))
    stored = saved(sized.filter(F.col("size") >= LEAST_REVISIT_BYTES).groupBy("digest").agg(
        F.max("page_id").alias("stored"), F.count("*").alias("times")).filter("times > 1").drop("times"),
        "repeated-payloads")
    both = sized.join(stored, "digest", "left")
    repeats = F.coalesce(F.col("stored") != F.col("page_id"), F.lit(False))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_BREAK}Content-Type: text/html; charset=utf-8{_BREAK}"),
                    _line("Content-Length", F.col("size").cast("string")), F.lit(_BREAK))
    block = F.concat(http, F.when(repeats, F.lit("")).otherwise(F.col("html")))
    page = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))
    refers = F.concat(
        _line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("stored").cast("string"), F.lit(">"))),
        _line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "")
    record = F.concat(
        F.lit(f"WARC/1.1{_BREAK}"), _line("WARC-Type", F.when(repeats, F.lit("revisit")).otherwise(F.lit("response"))),
        _line("WARC-Record-ID", page), _line("WARC-Date", F.coalesce("captured_at", F.lit(""))),
        _line("WARC-Target-URI", url), _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(repeats, refers).otherwise(F.lit("")),
        _line("Content-Type", F.lit("application/http;msgtype=response")),
        _line("Content-Length", F.octet_length(block).cast("string")), F.lit(_BREAK), block)
    return both.select("page_id", F.col("size").alias("bytes"), record.alias("record"))


def write_archives(pages: DataFrame, path: str, captured_at: Column) -> None:
    """Write the pages as gzipped WARC files of limited size below ``path``."""
    html_bytes = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    records = warc_records(pages, captured_at).repartition(1 + html_bytes // ARCHIVE_BYTES, "page_id")
    records.select("record").write.option("lineSep", _BREAK * 2).text(path, compression="gzip")


def url_key(url: str) -> str:
    """A sort key that keeps hosts of a domain together: ``com,example)/path?query``."""
    try:
        parts = urlsplit(url)
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return url.lower()
    host = ",".join(reversed(re.sub(r"^www\d*\.", "", host).split(".")))
    query = "&".join(sorted(parts.query.split("&")))
    return f"{host}{f':{port}' if port else ''}){parts.path or '/'}{'?' + query if query else ''}".lower()


def _captures(archive: memoryview, name: str) -> Iterator[tuple]:
    """The records of an archive, with the digest and size of what is really stored."""
    offset, raw = 0, archive.obj
    while offset < len(archive):
        start = raw.index(_END, offset) + len(_END)
        lines = bytes(archive[offset:start]).decode("utf-8", "replace").split(_BREAK)
        fields = dict(line.split(": ", 1) for line in lines[1:] if ": " in line)
        end = start + int(fields["Content-Length"])
        payload = raw.index(_END, start) + len(_END)
        http = dict(line.split(": ", 1) for line in bytes(archive[start:payload]).decode().split(_BREAK) if ": " in line)
        kind, page, refers = (fields.get(x, "") for x in ("WARC-Type", "WARC-Record-ID", "WARC-Refers-To"))
        stored = kind == "response"
        digest = hashlib.sha1(archive[payload:end]).hexdigest() if stored else fields["WARC-Payload-Digest"][5:]
        page, refers = (int(x[10:-1]) if x[10:-1] else None for x in (page, refers))
        yield (page, url_key(fields.get("WARC-Target-URI", "")), fields.get("WARC-Date", ""),
               end - payload if stored else int(http["Content-Length"]), digest, kind, refers, name, offset)
        offset = end + len(_END)


def _order(capture: tuple) -> tuple:
    page, key, time = capture[:3]
    return key, time, -1 if page is None else page


def _batch(captures: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*captures, strict=True) if captures else [[] for _ in schema]
    return pa.record_batch([pa.array(x, f.type) for x, f in zip(columns, schema, strict=True)], schema=schema)


_RUN = pa.schema([("page_id", pa.int64()), ("url_key", pa.string()), ("captured_at", pa.string()),
                  ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
                  ("refers_to", pa.int64()), ("archive", pa.string()), ("offset", pa.int64())])
_MERGED = _RUN.append(pa.field("part", pa.int32())).append(pa.field("place", pa.int64()))
_RUN_DDL = ("page_id long, url_key string, captured_at string, payload_bytes long, payload_digest string,"
            " record_type string, refers_to long, archive string, offset long")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The captures in all archives below ``path``, a sorted run per archive."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content"), strict=True):
                archive, name = content.as_py(), name.as_py()
                archive = gzip.decompress(archive) if name.endswith(".gz") else archive
                yield _batch(sorted(_captures(memoryview(archive), name), key=_order), _RUN)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, _RUN_DDL)


def merge_runs(runs: list[list], key) -> Iterator:
    """Merge sorted lists by a tree of losers.

    Each inner node remembers the run that lost there, so that the next item of the
    winner only meets the losers on its way up: one comparison per level.
    """
    size = len(runs)
    heads = [iter(run) for run in runs]
    items = [next(head, None) for head in heads]
    keys = [None if item is None else (key(item), i) for i, item in enumerate(items)]

    def beats(a: int, b: int) -> bool:
        return keys[b] is None or keys[a] is not None and keys[a] < keys[b]

    winners, losers = [0] * size + list(range(size)), [0] * size
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if size > 1 else 0
    while size and keys[best] is not None:
        yield items[best]
        items[best] = next(heads[best], None)
        keys[best] = None if items[best] is None else (key(items[best]), best)
        node = (best + size) // 2
        while node:
            if beats(losers[node], best):
                best, losers[node] = losers[node], best
            node //= 2


def merge_index(runs: DataFrame) -> DataFrame:
    """One index over all runs, ordered by ``part`` and then ``place``.

    Ranges are cut by key, time and page, so that the captures of one URL can fill
    several parts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_run: dict[str, list[tuple]] = {}
        for batch in batches:
            for capture in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                by_run.setdefault(capture[7], []).append(capture)
        for captures in by_run.values():
            captures.sort(key=_order)  # a run arrives in order; this holds if its rows came in pieces
        part = TaskContext.get().partitionId()
        merged = merge_runs([by_run[name] for name in sorted(by_run)], _order)
        yield _batch([(*capture, part, place) for place, capture in enumerate(merged)], _MERGED)

    parts = 1 + runs.count() // MERGED_TOGETHER
    return runs.repartitionByRange(parts, "url_key", "captured_at", "page_id").mapInArrow(
        run, f"{_RUN_DDL}, part int, place long")


def archive_pages(pages: DataFrame, path: str, captured_at: Column) -> DataFrame:
    """Write ``pages`` to archives below ``path`` and return their merged index.

    One row per page: ``payload_bytes`` and ``payload_digest`` (SHA-1) of the whole
    payload, ``record_type``, ``refers_to``, and where the record stands in the unpacked archive. A null html
    is an empty payload, a null url an empty one, a null id stays null. Columns other
    than ``page_id``, ``url`` and ``html`` are used by ``captured_at`` only.
    """
    write_archives(pages, path, captured_at)
    return merge_index(saved(read_archives(pages.sparkSession, path), "capture-runs"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to archives and read back.

    The pages have no capture time; all get the same, and a URL's captures are in
    the order of their ids.
    """
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return archive_pages(pages, new_work_dir(spark, "archives"), F.lit("2026-03-01T00:00:00Z"))
