"""Previous-row lookups over long per-key histories, split by time bucket.

Queries such as alerts, status runs and gaps need, for every sample, the one
before it in (ts, tie) order within its interface. A window partitioned only
by the interface would send an interface's whole history to one task, and a
single hot interface can hold a large share of all probes.

Instead the history is cut into fixed time buckets. A window partitioned by
(key, bucket) finds the previous row inside a bucket; the first row of a
bucket takes the last row of the nearest earlier non-empty bucket, found from
a per-(key, bucket) summary that is orders of magnitude smaller than the
samples. The same summary gives each bucket's row offset, so every row also
gets its exact ordinal within the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Default bucket width; bounds the rows one window partition can hold to one
#: interface's samples over this span.
DEFAULT_BUCKET_SECONDS = 3600


def with_previous(df: DataFrame, keys: Sequence[str], carry: Sequence[str],
                  order: Sequence[str] = ("ts", "probe_id"), prefix: str = "prev_",
                  ordinal: str | None = None, reverse: bool = False,
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the row
    before, in ``order`` within ``keys`` (after it, with ``reverse``).

    ``order`` must be a total order within a key and start with a timestamp;
    the previous values are null on a key's first row. With ``ordinal`` the
    1-based position of each row within its key (in the same direction) is
    added under that name.
    """
    keys, carry, order = list(keys), list(carry), list(order)
    bucket = F.floor(F.unix_micros(F.col(order[0])) / F.lit(bucket_seconds * 1_000_000))
    # Rows without a key or time have no place in any sequence. Dropping them
    # here, rather than through an inner join below, keeps the two uses of
    # ``rows`` identical plans. Both need its rows by key and bucket, so that
    # shuffle is stated once and reused, and ``df`` is computed only once.
    # This holds if ``carry`` and ``order`` name all columns but the keys.
    present = F.lit(True)
    for c in [*keys, order[0]]:
        present = present & F.col(c).isNotNull()
    rows = df.filter(present).withColumn("_sq_b", bucket).repartition(*keys, "_sq_b")
    payload = F.struct(*[F.col(c) for c in carry])
    sort_key = F.struct(*[F.col(c) for c in order])
    edge = F.min_by(payload, sort_key) if reverse else F.max_by(payload, sort_key)
    summary = rows.groupBy(*keys, "_sq_b").agg(edge.alias("_sq_edge"),
                                                F.count("*").alias("_sq_n"))
    bucket_order = F.col("_sq_b").desc() if reverse else F.col("_sq_b").asc()
    across = Window.partitionBy(*keys).orderBy(bucket_order)
    summary = summary.select(
        *keys, "_sq_b",
        F.lag("_sq_edge").over(across).alias("_sq_before"),
        F.coalesce(F.sum("_sq_n").over(across.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_sq_offset"))
    within = Window.partitionBy(*keys, "_sq_b").orderBy(
        *[F.col(c).desc() if reverse else F.col(c).asc() for c in order])
    # The window comes before the join: its order serves the join too, so a task sorts its rows once.
    inside = rows.withColumn("_sq_in", F.lag(payload).over(within))
    if ordinal:
        inside = inside.withColumn("_sq_row", F.row_number().over(within))
    out = (inside.join(summary, [*keys, "_sq_b"], "left")
           .withColumn("_sq_prev", F.coalesce(F.col("_sq_in"), F.col("_sq_before"))))
    if ordinal:
        out = out.withColumn(ordinal, F.col("_sq_offset") + F.col("_sq_row"))
    for c in carry:
        out = out.withColumn(prefix + c, F.col("_sq_prev").getField(c))
    return out.drop("_sq_b", "_sq_in", "_sq_row", "_sq_before", "_sq_offset", "_sq_prev")
