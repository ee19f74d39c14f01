"""Alerts on links that go down or recover, while their probes arrive.

Samples count at their ``ts`` but come in any order within a longest delay. So samples
wait until the newest arrival is that much later: then none can come before them any more,
they are put in order and their alerts are final. What waits and the links that are down
make up the state, whatever the length of the history.

A probe that is repeated later on lies behind what is final and changes nothing. First
arrivals must come in order of ``received_at`` for that, as a collector writes them.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetlens.operators import timeline
from fleetlens.operators.samples import late_samples
from fleetlens.streaming.link_status import KEPT_SCHEMA, status_stream
from fleetlens.streaming.runner import DEFAULT_INTERVAL, start
from fleetlens.streaming.state import KEY, StateTable

ALERTS = "probe_id long, host string, interface string, ts timestamp, alert string"
LATE = "probe_id long, host string, interface string, ts timestamp, received_at timestamp, delay_seconds double"
#: Seconds that a probe may take to arrive.
LONGEST_DELAY = 600


def _state(spark: SparkSession, out_dir: str) -> StateTable:
    """Waiting samples, and a row without ``probe_id`` and ``received_at`` for each link that is down before them."""
    return StateTable(spark, f"{out_dir}/_waiting", KEPT_SCHEMA)


def _passed(samples: DataFrame, longest_delay: int) -> int | None:
    """The time, in microseconds, before which no sample can come any more."""
    newest = samples.agg(F.unix_micros(F.max("received_at"))).first()[0]
    return None if newest is None else newest - longest_delay * 1_000_000


def alert_writer(samples: DataFrame, out_dir: str, hosts: DataFrame | None = None,
                 longest_delay: int = LONGEST_DELAY) -> DataStreamWriter:
    """A writer of final alerts from a stream of samples; later ones than ``longest_delay`` are left out.

    Each micro-batch writes a folder of its own, replacing what a failed attempt left there.
    """
    state = _state(samples.sparkSession, out_dir)
    micros = F.unix_micros("ts")

    def write(batch: DataFrame, batch_id: int) -> None:
        before = state.at(batch_id - 1)
        new = batch.filter(F.col("status").isNotNull() & (F.unix_micros("received_at") - micros <= longest_delay * 1_000_000))
        if (passed := _passed(before, longest_delay)) is not None:
            new = new.filter(micros >= passed)  # others repeat a probe that is final already
        known = before.unionByName(new).persist(StorageLevel.DISK_ONLY)
        passed = F.lit(_passed(known, longest_delay))
        changes = timeline.status_changes(known.filter(micros < passed)).persist(StorageLevel.DISK_ONLY)
        final = timeline.link_alerts(changes).persist(StorageLevel.DISK_ONLY)
        found = final.filter("probe_id is not null")
        if hosts is not None:
            found = found.join(hosts, "host", "left").select(*found.columns, *hosts.drop("host").columns)
        found.write.mode("overwrite").parquet(f"{out_dir}/alerts/batch={batch_id}")
        down = final.groupBy(*KEY).agg(F.max(F.struct("ts", "probe_id", "alert")).alias("last")).filter(
            "last.alert = 'down'").select(*KEY, "last.ts", F.lit(0).alias("status"))
        state.write(known.filter(micros >= passed).dropDuplicates().unionByName(down, allowMissingColumns=True), batch_id)
        for table in (final, changes, known):
            table.unpersist()

    return samples.writeStream.foreachBatch(write)


def start_alerts(probes: DataFrame, out_dir: str, watch: DataFrame | None = None, hosts: DataFrame | None = None,
                 longest_delay: int = LONGEST_DELAY, interval: str | None = DEFAULT_INTERVAL) -> list[StreamingQuery]:
    """Write final alerts and late probes of a probe stream to ``out_dir`` until stopped.

    Goes on where it stopped if ``out_dir`` was used before; every alert is written once.
    ``hosts`` is a static table with one row per ``host``, whose other columns alerts get.
    With ``interval`` None the queries end when all is read.
    """
    samples = status_stream(probes, watch)
    late = late_samples(samples, longest_delay).writeStream.format("parquet").option("path", f"{out_dir}/late")
    return [start(alert_writer(samples, out_dir, hosts, longest_delay), f"{out_dir}/_alerts", interval),
            start(late, f"{out_dir}/_late", interval)]


def all_alerts(spark: SparkSession, out_dir: str, hosts: DataFrame | None = None) -> DataFrame:
    """The final alerts written so far and the :func:`open_alerts`.

    ``hosts`` is the table that the alerts were started with, if any.
    """
    waiting = open_alerts(spark, out_dir)
    if hosts is not None:
        waiting = waiting.join(hosts, "host", "left")
    written = spark.read.schema(waiting.schema).parquet(f"{out_dir}/alerts").select(*waiting.columns)
    return written.unionByName(waiting)


def late_probes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Probes that came too late to count, each once."""
    return spark.read.schema(LATE).parquet(f"{out_dir}/late").distinct()


def open_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Alerts of the samples that still wait, as if nothing came before them any more.

    They are read from the state after the last micro-batch and not written anywhere.
    """
    return timeline.link_alerts(_state(spark, out_dir).latest()).filter("probe_id is not null")
