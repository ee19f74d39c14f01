"""Probes as samples: deduplicated, parsed, routed and formatted.

Collectors retry, so a probe can arrive more than once; copies share a
``probe_id`` and all values. Parsing runs before deduplication so that the
shuffle moves a few small columns per probe instead of the raw tool output,
and deduplication is a hash aggregate whose map side already collapses a
probe's copies, however many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import link_status, speed_text, speed_value
from fleetlens.session import saved

#: Metric key of the link status metric.
DEFAULT_METRIC_KEY = "int-test"


def dedup_probes(probes: DataFrame) -> DataFrame:
    """One row per probe id, columns unchanged (copies are identical).

    Ids alone tell which probes were repeated. Only these are compared, so tasks need not
    hold the raw output of all others.
    """
    repeated = saved(probes.groupBy("probe_id").agg(F.count("*").alias("copies")).filter("copies > 1 and probe_id is not null")
                     .select("probe_id"), "repeated-probes")
    once = probes.filter("probe_id is not null").join(repeated, "probe_id", "left_anti")
    copies = probes.join(repeated, "probe_id", "left_semi").unionByName(probes.filter("probe_id is null"))
    return once.unionByName(copies.dropDuplicates())


def probe_samples(probes: DataFrame, speed: bool = True) -> DataFrame:
    """Deduplicated probes with ``status`` (1, 0 or null) and the parsed speed.

    Columns: probe_id, host, interface, ts, received_at, status and, with
    ``speed``, speed_text and speed.
    """
    cols = [F.col("probe_id"), F.col("host"), F.col("interface"), F.col("ts"),
            F.col("received_at"), link_status("output").alias("status")]
    if not speed:
        return probes.select(*cols).dropDuplicates()
    # The number is read from the projected text column, so the optimizer keeps
    # one evaluation of the text extraction instead of inlining it per use.
    parsed = probes.select(*cols, speed_text("output").alias("speed_text"))
    return parsed.withColumn("speed", speed_value("speed_text")).dropDuplicates()


def probe_arrivals(probes: DataFrame) -> DataFrame:
    """When each probe was taken and received, without reading its output."""
    return probes.select("probe_id", "host", "interface", "ts", "received_at").dropDuplicates()


def valid_samples(samples: DataFrame) -> DataFrame:
    """Samples whose status could be read (0 is a valid status)."""
    return samples.filter(F.col("status").isNotNull())


def failed_samples(samples: DataFrame) -> DataFrame:
    """Probes whose status could not be read; these are not "down"."""
    return samples.filter(F.col("status").isNull())


def route_samples(samples: DataFrame) -> DataFrame:
    """Each probe labelled ``valid`` or ``failed``."""
    return samples.select(
        "probe_id", "host", "interface",
        F.when(F.col("status").isNotNull(), "valid").otherwise("failed").alias("route"))


def metric_line(interface: Column, status: Column, key: str = DEFAULT_METRIC_KEY,
                host: Column | None = None, ts: Column | None = None) -> Column:
    """``<key>,interface-name=<name>[,host=<host>] <status>[ <epoch ms>]``."""
    parts = [F.lit(f"{key},interface-name="), interface]
    if host is not None:
        parts += [F.lit(",host="), host]
    parts += [F.lit(" "), status.cast("string")]
    if ts is not None:
        parts += [F.lit(" "), F.unix_millis(ts).cast("string")]
    return F.concat(*parts)


def metric_lines(samples: DataFrame, key: str = DEFAULT_METRIC_KEY) -> DataFrame:
    """One metric line per valid sample, the interface name as dimension."""
    return valid_samples(samples).select(
        "probe_id", "host", metric_line(F.col("interface"), F.col("status"), key).alias("line"))


def delay_seconds(ts: str = "ts", received_at: str = "received_at") -> Column:
    """Arrival delay in seconds, with microsecond fractions."""
    return (F.unix_micros(F.col(received_at)) - F.unix_micros(F.col(ts))) / F.lit(1_000_000.0)


def late_samples(samples: DataFrame, max_delay_seconds: float = 600.0) -> DataFrame:
    """Probes that arrived more than ``max_delay_seconds`` after they were taken."""
    return (samples.withColumn("delay_seconds", delay_seconds())
            .filter(F.col("delay_seconds") > F.lit(float(max_delay_seconds)))
            .select("probe_id", "host", "interface", "ts", "received_at", "delay_seconds"))


def probe_failure_rate(samples: DataFrame) -> DataFrame:
    """Per host: probes, failed probes and their share."""
    return (samples.groupBy("host")
            .agg(F.count("*").alias("probes"),
                 F.count_if(F.col("status").isNull()).alias("failed"))
            .withColumn("failure_rate", F.col("failed") / F.col("probes")))


def probe_delay_quantiles(samples: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per host: exact probe count and approximate p50, p95 and p99 delays.

    ``percentile_approx`` keeps a bounded sketch per host and merges partial
    sketches, so a host with a large share of probes costs no more memory.
    """
    q = F.percentile_approx(delay_seconds(), [0.5, 0.95, 0.99], accuracy)
    return (samples.groupBy("host")
            .agg(F.count("*").alias("probes"), q.alias("_q"))
            .select("host", "probes", F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p95"),
                    F.col("_q")[2].cast("double").alias("p99")))


def day_of(ts: str | Column) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def day_start(ts: str | Column) -> Column:
    """00:00 UTC of the timestamp's day, as a timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(
        F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)) * F.lit(86_400_000_000))


def distinct_interfaces_approx(samples: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day, a HyperLogLog++ estimate of distinct (host, interface) pairs."""
    return (samples.groupBy(day_of("ts").alias("day"))
            .agg(F.approx_count_distinct(F.struct("host", "interface"), rsd)
                 .cast("double").alias("interfaces")))


def failing_hosts_heavy_hitters(samples: DataFrame, share: float = 0.01) -> DataFrame:
    """Hosts causing at least ``share`` of all failed probes, with their counts.

    Counts are exact: the grouping combines per-task partial counts before the
    shuffle, so one host owning a third of all failures is still one small
    row per task. The total is a one-row scalar subquery, evaluated once.
    """
    failed = failed_samples(samples)
    per_host = failed.groupBy("host").agg(F.count("*").alias("failed_est"))
    total = failed.agg(F.count("*")).scalar()
    return (per_host.filter(F.col("failed_est") >= total * F.lit(share))
            .select("host", "failed_est"))
