"""Status histories of interfaces: alerts, runs, down periods, flaps and gaps.

All of these work on deduplicated samples (see
:func:`fleetlens.operators.samples.probe_samples`) ordered by ``ts`` and then
``probe_id`` within each (host, interface), using the bucketed previous-row
lookup of :mod:`fleetlens.operators.sequence` so that no interface's full
history has to fit in one task. Late-arriving probes count at their ``ts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.samples import valid_samples
from fleetlens.operators.sequence import DEFAULT_BUCKET_SECONDS, with_previous

KEY = ["host", "interface"]


def link_alerts(samples: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """``down`` when a valid status goes 1 -> 0, ``recovered`` when 0 -> 1.

    The state starts as up, so a first sample of 0 is an alert; failed probes
    (null status) are ignored.
    """
    seq = with_previous(valid_samples(samples).select("probe_id", *KEY, "ts", "status"),
                        KEY, ["status"], bucket_seconds=bucket_seconds)
    before = F.coalesce(F.col("prev_status"), F.lit(1))
    alert = (F.when((F.col("status") == 0) & (before == 1), "down")
             .when((F.col("status") == 1) & (before == 0), "recovered"))
    return (seq.withColumn("alert", alert).filter(F.col("alert").isNotNull())
            .select("probe_id", *KEY, "ts", "alert"))


def status_changes(samples: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """The samples whose status differs from the one before, and the first in each span of time.

    They give the same :func:`link_alerts` as all samples and are far fewer. Repeats of a
    probe don't count as changes, so they need not be removed before.
    """
    bucket = F.floor(F.unix_micros("ts") / F.lit(bucket_seconds * 1_000_000))
    before = F.lag("status").over(Window.partitionBy(*KEY, bucket).orderBy("ts", "probe_id"))
    return (valid_samples(samples).select("probe_id", *KEY, "ts", "status").withColumn("_before", before)
            .filter("not (status <=> _before)").drop("_before"))


def link_flap_counts(samples: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per interface: valid samples, up samples and status changes."""
    seq = with_previous(valid_samples(samples).select("probe_id", *KEY, "ts", "status"),
                        KEY, ["status"], bucket_seconds=bucket_seconds)
    return seq.groupBy(*KEY).agg(
        F.count("*").alias("samples"),
        F.count_if(F.col("status") == 1).alias("ups"),
        F.count_if(F.col("prev_status").isNotNull()
                   & (F.col("status") != F.col("prev_status"))).alias("changes"))


def flap_windows(samples: DataFrame, width_seconds: int = 3600,
                 bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per interface and tumbling window of ``ts``: valid samples and changes.

    Windows are ``width_seconds`` wide and aligned to the epoch. A change is
    counted in the window of the sample whose status differs from the
    interface's previous valid sample, which may lie in an earlier window, so
    summing a window series gives :func:`link_flap_counts`. Only windows with
    at least one valid sample appear.
    """
    seq = with_previous(valid_samples(samples).select("probe_id", *KEY, "ts", "status"),
                        KEY, ["status"], bucket_seconds=bucket_seconds)
    micros = F.unix_micros("ts")
    start = F.timestamp_micros(micros - F.pmod(micros, F.lit(width_seconds * 1_000_000)))
    return seq.groupBy(*KEY, start.alias("window_start")).agg(
        F.count("*").alias("samples"),
        F.count_if(F.col("prev_status").isNotNull()
                   & (F.col("status") != F.col("prev_status"))).alias("changes"))


def top_flapping_interfaces(samples: DataFrame, n: int = 20,
                            bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """The ``n`` interfaces with the most changes (ties by host, interface)."""
    top = (link_flap_counts(samples, bucket_seconds)
           .orderBy(F.col("changes").desc(), "host", "interface").limit(n))
    rank = F.row_number().over(Window.orderBy(F.col("changes").desc(), "host", "interface"))
    return top.select(rank.cast("int").alias("rank"), *KEY, "changes")


def link_status_runs(samples: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Maximal runs of equal valid status per interface.

    Each run: status, its first probe and ts, ``run_end`` = ts of the next
    run's first sample (null for the last run) and its sample count.
    """
    valid = valid_samples(samples).select("probe_id", *KEY, "ts", "status")
    seq = with_previous(valid, KEY, ["status"], ordinal="_n", bucket_seconds=bucket_seconds)
    starts = seq.filter(F.col("prev_status").isNull()
                        | (F.col("prev_status") != F.col("status")))
    # The status is carried along so that the starts are found only once.
    nxt = with_previous(starts.select("probe_id", *KEY, "ts", "status", "_n"),
                        KEY, ["ts", "_n", "status"], prefix="next_", reverse=True,
                        bucket_seconds=bucket_seconds)
    totals = valid.groupBy(*KEY).agg(F.count("*").alias("_total"))
    return (nxt.join(totals, KEY)
            .select(*KEY, "status", F.col("probe_id").alias("first_probe_id"),
                    F.col("ts").alias("run_start"), F.col("next_ts").alias("run_end"),
                    (F.coalesce(F.col("next__n"), F.col("_total") + 1) - F.col("_n"))
                    .alias("samples")))


def link_down_intervals(samples: DataFrame,
                        bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each down run: first down probe and ts, the next up ts (or null), length."""
    return (link_status_runs(samples, bucket_seconds).filter(F.col("status") == 0)
            .select(*KEY, F.col("first_probe_id").alias("down_probe_id"),
                    F.col("run_start").alias("down_start"), F.col("run_end").alias("up_at"),
                    F.col("samples").alias("samples_down")))


def down_duration_quantiles(samples: DataFrame, accuracy: int = 10_000,
                            bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per host: closed down intervals and approximate p50 / p90 durations."""
    closed = link_down_intervals(samples, bucket_seconds).filter(F.col("up_at").isNotNull())
    seconds = (F.unix_micros("up_at") - F.unix_micros("down_start")) / F.lit(1_000_000.0)
    q = F.percentile_approx(seconds, [0.5, 0.9], accuracy)
    return (closed.groupBy("host").agg(F.count("*").alias("intervals"), q.alias("_q"))
            .select("host", "intervals", F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p90")))


def speed_downgrades(samples: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Probes reporting a lower speed than the interface's previous probe with one."""
    with_speed = samples.filter(F.col("speed").isNotNull()).select(
        "probe_id", *KEY, "ts", "speed")
    seq = with_previous(with_speed, KEY, ["speed"], bucket_seconds=bucket_seconds)
    return (seq.filter(F.col("speed") < F.col("prev_speed"))
            .select("probe_id", *KEY, "ts", F.col("prev_speed").alias("from_speed"),
                    F.col("speed").alias("to_speed")))


def interface_speed_changes(samples: DataFrame) -> DataFrame:
    """Per interface: first and last reported speed, distinct speeds, probes with one."""
    order = F.struct("ts", "probe_id")
    return (samples.filter(F.col("speed").isNotNull()).groupBy(*KEY)
            .agg(F.min_by("speed", order).alias("first_speed"),
                 F.max_by("speed", order).alias("last_speed"),
                 F.count_distinct("speed").alias("speeds"),
                 F.count("*").alias("samples")))


def probe_gaps(samples: DataFrame, gap_seconds: int = 86_400,
               bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Consecutive probes of an interface more than ``gap_seconds`` apart."""
    seq = with_previous(samples.select("probe_id", *KEY, "ts"), KEY, ["ts"],
                        bucket_seconds=bucket_seconds)
    micros = F.unix_micros("ts") - F.unix_micros("prev_ts")
    return (seq.filter(micros > F.lit(gap_seconds * 1_000_000))
            .select(*KEY, F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"),
                    (micros / F.lit(1_000_000.0)).alias("gap_seconds")))


def current_link_state(samples: DataFrame) -> DataFrame:
    """Latest valid status per interface (greatest ts, then probe id)."""
    latest = F.max_by(F.struct("status", "ts", "probe_id"), F.struct("ts", "probe_id"))
    return (valid_samples(samples).groupBy(*KEY).agg(latest.alias("_l"))
            .select(*KEY, F.col("_l.status").alias("status"), F.col("_l.ts").alias("ts"),
                    F.col("_l.probe_id").alias("probe_id")))


def stale_interfaces(samples: DataFrame, hours: float = 6.0) -> DataFrame:
    """Interfaces without a valid sample in the last ``hours`` before the newest probe."""
    newest = samples.agg(F.max("ts")).scalar()
    per_key = samples.groupBy(*KEY).agg(
        F.max(F.when(F.col("status").isNotNull(), F.col("ts"))).alias("last_valid_ts"))
    cutoff = F.timestamp_micros(F.unix_micros(newest) - F.lit(int(hours * 3_600_000_000)))
    return (per_key
            .filter(F.col("last_valid_ts").isNull() | (F.col("last_valid_ts") < cutoff))
            .select(*KEY, "last_valid_ts"))
