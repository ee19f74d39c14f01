"""Streaming jobs over the probe table of a folder.

The jobs that take only ``(spark, tables_dir)`` run until the table is drained, in a
new work folder, and return what the sink holds. :func:`start_monitor` runs until
it is stopped and can be resumed from its work folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.operators import health
from fleetlens.operators.interfaces import DEFAULT_SPEED_THRESHOLD
from fleetlens.plans import catalog, links
from fleetlens.session import finished_writes, new_work_dir
from fleetlens.sources.tables import Tables
from fleetlens.streaming import alerts as al
from fleetlens.streaming import link_status as ls
from fleetlens.streaming import state as st
from fleetlens.streaming.runner import DEFAULT_INTERVAL, probe_stream, start


def _probes(spark: SparkSession, tables_dir: str) -> DataFrame:
    # A pattern fits a single file as well as a folder of part files.
    return probe_stream(spark, f"{tables_dir}/probes.parque[t]")


def _saved_once(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table in ``path``; made and saved first unless an earlier start completed that."""
    if not finished_writes(spark, path):
        make().write.mode("overwrite").parquet(path)  # over what an interrupted start left
    return spark.read.parquet(path)


def saved_watch_list(spark: SparkSession, tables_dir: str, work: str, interfaces: list[str] | None = None,
                     threshold: int = DEFAULT_SPEED_THRESHOLD) -> DataFrame:
    """The watch list of a work folder: made and saved once, and kept when resuming.

    Given names are watched on every host that is probed, whatever their speed.
    """
    def watched() -> DataFrame:
        if not interfaces:
            return links.watch_list(spark, tables_dir, threshold).select("host", "interface")
        return Tables(spark, tables_dir).probes.select("host", "interface").filter(
            F.col("interface").isin(interfaces)).distinct()

    return _saved_once(spark, f"{work}/watch_list", watched)


def start_monitor(spark: SparkSession, tables_dir: str, work: str, interfaces: list[str] | None = None,
                  interval: str | None = DEFAULT_INTERVAL,
                  threshold: int = DEFAULT_SPEED_THRESHOLD) -> StreamingQuery:
    """Start the interface monitor, or resume it where it stopped in ``work``.

    It takes new probes every ``interval`` until the returned query is stopped; with
    ``None`` it ends when all are read. Samples and rounds can be read meanwhile with
    :func:`~fleetlens.streaming.link_status.valid_and_failed` and ``polling_rounds``.
    """
    watch = saved_watch_list(spark, tables_dir, work, interfaces, threshold)
    stream = ls.status_stream(_probes(spark, tables_dir), watch)
    return start(ls.sample_writer(stream, work, ls.monitor_line()), f"{work}/_checkpoint", interval)


def link_status_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "link-status")
    return ls.link_status_samples(_probes(spark, tables_dir), saved_watch_list(spark, tables_dir, work), work)


def interface_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "interface-monitor")
    return ls.interface_monitor(_probes(spark, tables_dir), saved_watch_list(spark, tables_dir, work), work)


def polling_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the monitor reports per watched interface and five-second round."""
    work = new_work_dir(spark, "polling-monitor")
    query = start_monitor(spark, tables_dir, work, interval=None)
    query.awaitTermination()
    return ls.polling_rounds(spark, work)


def metric_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ls.metric_sink(_probes(spark, tables_dir), new_work_dir(spark, "metric-sink"))


def current_link_state_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.current_link_state(_probes(spark, tables_dir), new_work_dir(spark, "link-state"))


def link_availability_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.link_availability(_probes(spark, tables_dir), new_work_dir(spark, "link-availability"))


def link_alerts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts from the probes that arrived within ten minutes."""
    work = new_work_dir(spark, "alerts")
    _finish(al.start_alerts(_table_at_rest(spark, tables_dir), work, interval=None))
    return al.all_alerts(spark, work)


def _table_at_rest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All probes as one micro-batch, since the files of a finished table lie in any order."""
    return probe_stream(spark, f"{tables_dir}/probes.parque[t]", None)


def _finish(queries: list[StreamingQuery]) -> None:
    for query in queries:
        query.awaitTermination()


def saved_hosts(spark: SparkSession, tables_dir: str, work: str) -> DataFrame:
    """``(host, host_name, services)``: names and the services behind each host, saved once like the watch list."""
    def hosts() -> DataFrame:
        t = Tables(spark, tables_dir)
        names = catalog.entity_current_state(spark, tables_dir).filter("kind = 'host'").select(
            F.col("entityId").alias("host"), F.col("displayName").alias("host_name"))
        services = health.service_hosts(t.services, t.process_groups).groupBy(F.col("host_id").alias("host")).agg(
            F.count_distinct("service_id").alias("services"))
        # Every watched host is there, known to the inventory or not.
        watched = saved_watch_list(spark, tables_dir, work).select("host").distinct()
        return watched.join(names, "host", "left").join(services, "host", "left").fillna(0, ["services"])

    return _saved_once(spark, f"{work}/hosts", hosts)


def start_alert_monitor(spark: SparkSession, tables_dir: str, work: str, probes: DataFrame | None = None,
                        interval: str | None = DEFAULT_INTERVAL) -> list[StreamingQuery]:
    """Start alerting on watched links, or resume it where it stopped in ``work``.

    Alerts are appended to ``<work>/alerts`` every ``interval`` as soon as they are final,
    with the host's name and the number of services behind it; probes over ten minutes
    late go to ``<work>/late``. ``probes`` is another stream to read instead of the table's.
    """
    watch = saved_watch_list(spark, tables_dir, work)
    return al.start_alerts(probes if probes is not None else _probes(spark, tables_dir), work, watch,
                           saved_hosts(spark, tables_dir, work), interval=interval)


def alert_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts on watched links with what depends on them, from a table of probes."""
    work = new_work_dir(spark, "alert-monitor")
    _finish(start_alert_monitor(spark, tables_dir, work, _table_at_rest(spark, tables_dir), interval=None))
    return al.all_alerts(spark, work, saved_hosts(spark, tables_dir, work))
