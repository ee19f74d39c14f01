"""Link status samples, metric lines and the interface monitor as streams.

The watch list is computed once, saved, and joined to the stream as a static
table, so it stays fixed for the life of the query, restarts included.

Collector retries repeat a probe with the same ``probe_id`` and the same values.
A repeat can arrive at any time after the first, and a first arrival can be late
by any time, so neither is told by its age: each micro-batch is compared with the
probes kept before it, of which only those received in the same span are read.

Each micro-batch writes its probes to a folder named after the batch id, replacing
what a failed earlier attempt of the same batch wrote; together with the
checkpointed offsets this gives exactly-once output.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import IntegerType, StructField, StructType

from fleetlens import schemas
from fleetlens.functions.text import link_status
from fleetlens.operators.samples import DEFAULT_METRIC_KEY, metric_line
from fleetlens.session import finished_writes
from fleetlens.streaming.runner import run_to_end

KEPT_SCHEMA = StructType([*[schemas.PROBES[name] for name in ("probe_id", "host", "interface", "ts", "received_at")],
                          StructField("status", IntegerType())])

#: Micro-batches whose probes are merged into one part.
MERGED = 100

#: Receives the ``(probe_id, line)`` rows of a micro-batch and its id.
Transport = Callable[[DataFrame, int], None]


def status_stream(probes: DataFrame, watch: DataFrame | None = None) -> DataFrame:
    """Probes of watched interfaces with their status (1, 0, null), repeats included.

    ``watch`` is a static (host, interface) table; ``None`` keeps every probe.
    """
    if watch is not None:
        probes = probes.join(watch.select("host", "interface"), ["host", "interface"], "left_semi")
    return probes.select(*KEPT_SCHEMA.names[:-1], link_status("output").alias("status"))


class KeptProbes:
    """The probes that a stream has kept below ``out_dir``, each once.

    Every micro-batch writes a part of its own. After :data:`MERGED` batches their parts are
    merged into one, after as many of those these are, and so on: a stream that runs for
    months has few parts to look through. Merged parts are in order of arrival, so that
    reading a span of time skips most of their files.
    """

    def __init__(self, out_dir: str):
        self.path = f"{out_dir}/probes"
        self.written: set[str] = set()
        self.replaced: set[str] = set()

    def _parts(self, spark: SparkSession, first: int = 0, behind: float = math.inf) -> list[str]:
        """Complete parts of the batches from ``first`` up to ``behind`` that are not merged into another of them."""
        spans = []
        for folder in finished_writes(spark, f"{self.path}/batches=*"):
            start, end = map(int, folder.rsplit("=", 1)[1].split("-"))
            if first <= start and end < behind:
                spans.append((start, -end))
        found, last = [], -1
        for start, end in sorted(spans):
            if -end > last:
                found.append(f"{self.path}/batches={start}-{-end}")
                last = -end
        return found

    def _read(self, spark: SparkSession, parts: list[str]) -> DataFrame:
        return spark.read.schema(KEPT_SCHEMA).parquet(*parts) if parts else spark.createDataFrame([], KEPT_SCHEMA)

    def read(self, spark: SparkSession) -> DataFrame:
        """All probes kept so far."""
        return self._read(spark, self._parts(spark))

    def _merge(self, spark: SparkSession, batch_id: int) -> None:
        """Merge what came just before a batch whose number is due for it."""
        size = 1
        while batch_id and batch_id % (size * MERGED) == 0:
            size *= MERGED
        parts = self._parts(spark, batch_id - size, batch_id)
        if size == 1 or len(parts) < 2:
            return
        merged = f"{self.path}/batches={batch_id - size}-{batch_id - 1}"
        self._read(spark, parts).sort("received_at").write.mode("overwrite").parquet(merged)
        # Readers may still be at the parts replaced just now; those of the merge before can go.
        for old in self.replaced:
            folder = spark._jvm.org.apache.hadoop.fs.Path(old)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        self.replaced = self.written & set(parts)
        self.written = self.written - self.replaced | {merged}

    def keep(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Write the probes of a micro-batch that were not kept before, and return them.

        Earlier batches are complete when this one starts, so only they are merged, and a
        batch that is tried again finds everything as it was.
        """
        spark = batch.sparkSession
        self._merge(spark, batch_id)
        first, last = batch.agg(F.min("received_at"), F.max("received_at")).first()
        earlier = self._read(spark, self._parts(spark, 0, batch_id)).filter(
            F.col("received_at").between(F.lit(first), F.lit(last)))
        part = f"{self.path}/batches={batch_id}-{batch_id}"
        (batch.dropDuplicates().join(earlier.select("probe_id"), "probe_id", "left_anti")
         .select(*KEPT_SCHEMA.names).write.mode("overwrite").parquet(part))
        self.written.add(part)
        return self._read(spark, [part])


def valid_and_failed(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The kept samples, and the probes whose status could not be read."""
    kept = KeptProbes(out_dir).read(spark).drop("received_at")
    return kept.filter(F.col("status").isNotNull()), kept.filter(F.col("status").isNull()).drop("status")


def sample_writer(stream: DataFrame, out_dir: str, line: F.Column | None = None,
                  transport: Transport | None = None) -> DataStreamWriter:
    """A writer that keeps each probe once and, with ``line``, publishes metric lines.

    Lines go as text to ``<out_dir>/lines``. ``transport`` is for a caller's own
    delivery; its errors fail the micro-batch, which is then tried again.
    """
    probes = KeptProbes(out_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        kept = probes.keep(batch, batch_id)
        if line is not None:
            lines = kept.filter(F.col("status").isNotNull()).select("probe_id", line.alias("line"))
            lines.select("line").write.mode("overwrite").text(f"{out_dir}/lines/batch={batch_id}")
            if transport is not None:
                transport(lines, batch_id)

    return stream.writeStream.foreachBatch(write)


def link_status_samples(probes: DataFrame, watch: DataFrame, out_dir: str) -> DataFrame:
    """Stream watched probes to status samples until the source is drained.

    Returns the valid samples written (probe_id, host, interface, ts, status).
    """
    run_to_end(sample_writer(status_stream(probes, watch), out_dir), f"{out_dir}/_checkpoint")
    return valid_and_failed(probes.sparkSession, out_dir)[0]


def monitor_line(key: str = DEFAULT_METRIC_KEY) -> F.Column:
    """The metric line of a watched interface."""
    return metric_line(F.col("interface"), F.col("status"), key)


def interface_monitor(probes: DataFrame, watch: DataFrame, out_dir: str,
                      key: str = DEFAULT_METRIC_KEY) -> DataFrame:
    """Stream watched probes to samples and metric lines until drained."""
    line = monitor_line(key)
    run_to_end(sample_writer(status_stream(probes, watch), out_dir, line), f"{out_dir}/_checkpoint")
    return valid_and_failed(probes.sparkSession, out_dir)[0].withColumn("line", line)


def metric_sink(probes: DataFrame, out_dir: str, key: str = DEFAULT_METRIC_KEY,
                transport: Transport | None = None) -> DataFrame:
    """Publish ``<key>,interface-name=..,host=.. status ms`` once per valid probe.

    Returns ``(probe_id, line)`` of all lines published so far.
    """
    line = metric_line(F.col("interface"), F.col("status"), key, host=F.col("host"), ts=F.col("ts"))
    run_to_end(sample_writer(status_stream(probes), out_dir, line, transport), f"{out_dir}/_checkpoint")
    return valid_and_failed(probes.sparkSession, out_dir)[0].select("probe_id", line.alias("line"))


def polling_rounds(spark: SparkSession, out_dir: str, seconds: int = 5) -> DataFrame:
    """Kept probes per interface and round of ``seconds``, with the last status read in it."""
    round_start = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / F.lit(seconds)) * F.lit(seconds))
    when = F.when(F.col("status").isNotNull(), F.struct("ts", "probe_id"))
    return (KeptProbes(out_dir).read(spark).groupBy("host", "interface", round_start.alias("round_start"))
            .agg(F.count("*").alias("probes"), F.max_by("status", when).alias("status")))
