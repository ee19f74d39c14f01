"""Interface discovery and probe jobs over a folder of listing and probe tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import asof
from fleetlens.operators import catalog as cat
from fleetlens.operators import health as hl
from fleetlens.operators import interfaces as itf
from fleetlens.operators import outage as otg
from fleetlens.operators import overlaps
from fleetlens.operators import samples as smp
from fleetlens.operators import segments
from fleetlens.operators import timeline as tl
from fleetlens.session import new_work_dir, saved
from fleetlens.sources.sketches import InterfaceSketches, trailing_counts
from fleetlens.sources.tables import Tables

SPEED_THRESHOLD = itf.DEFAULT_SPEED_THRESHOLD


def _samples(spark: SparkSession, tables_dir: str, speed: bool = True) -> DataFrame:
    return smp.probe_samples(Tables(spark, tables_dir).probes, speed=speed)


def _saved_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples for jobs that need them several times, so that each probe's text is read once."""
    return saved(_samples(spark, tables_dir, speed=False).select("probe_id", "host", "interface", "ts", "status"), "samples")


def _arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return smp.probe_arrivals(Tables(spark, tables_dir).probes)


def parse_interface_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itf.parse_interface_listing(Tables(spark, tables_dir).link_listings)


def exclude_interfaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itf.exclude_interfaces(Tables(spark, tables_dir).link_listings)


def extract_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _samples(spark, tables_dir).select("probe_id", "speed_text", "speed")


def extract_link_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _samples(spark, tables_dir, speed=False).select("probe_id", "status")


def speed_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    speeds = itf.first_probe_speed(Tables(spark, tables_dir).probes)
    return speeds.withColumn("selected", F.coalesce(F.col("speed") >= F.lit(SPEED_THRESHOLD),
                                                    F.lit(False)))


def discover_interfaces(spark: SparkSession, tables_dir: str, threshold: int = SPEED_THRESHOLD) -> DataFrame:
    t = Tables(spark, tables_dir)
    return itf.discover_from_speeds(t.link_listings, itf.first_probe_speed(t.probes),
                                    threshold)


def watch_list(spark: SparkSession, tables_dir: str, threshold: int = SPEED_THRESHOLD) -> DataFrame:
    t = Tables(spark, tables_dir)
    return itf.watch_list(t.explicit_interfaces, discover_interfaces(spark, tables_dir, threshold))


def probe_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return saved(smp.dedup_probes(Tables(spark, tables_dir).probes), "distinct-probes")


def route_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return smp.route_samples(_samples(spark, tables_dir, speed=False))


def metric_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return smp.metric_lines(_samples(spark, tables_dir, speed=False))


def late_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return smp.late_samples(_arrivals(spark, tables_dir))


def probe_failure_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return smp.probe_failure_rate(_samples(spark, tables_dir, speed=False))


def probe_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return smp.probe_delay_quantiles(_arrivals(spark, tables_dir))


def distinct_interfaces_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return smp.distinct_interfaces_approx(_arrivals(spark, tables_dir))


def active_interfaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interfaces probed in the last 1, 7 and 30 days as of each day, from saved daily sketches."""
    sketches = InterfaceSketches(spark, new_work_dir(spark, "interface-sketches"))
    sketches.add(Tables(spark, tables_dir).probes)
    return trailing_counts(sketches)


def failing_hosts_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return smp.failing_hosts_heavy_hitters(_samples(spark, tables_dir, speed=False))


def unlisted_probe_interfaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return itf.unlisted_probe_interfaces(smp.probe_arrivals(t.probes), t.link_listings)


def interface_speed_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return itf.interface_speed_inventory(t.link_listings, smp.probe_samples(t.probes))


# ------------------------------------------------------------ histories

def link_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tl.link_alerts(_samples(spark, tables_dir, speed=False))


def link_flap_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tl.link_flap_counts(_samples(spark, tables_dir, speed=False))


def top_flapping_interfaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tl.top_flapping_interfaces(_samples(spark, tables_dir, speed=False))


def interface_flap_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status changes per interface and hour, to find bursts of flapping."""
    return tl.flap_windows(_samples(spark, tables_dir, speed=False))


def link_status_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tl.link_status_runs(_saved_samples(spark, tables_dir))


def link_down_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tl.link_down_intervals(_saved_samples(spark, tables_dir))


def down_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tl.down_duration_quantiles(_samples(spark, tables_dir, speed=False))


def speed_downgrades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tl.speed_downgrades(_samples(spark, tables_dir))


def interface_speed_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tl.interface_speed_changes(_samples(spark, tables_dir))


def probe_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tl.probe_gaps(_arrivals(spark, tables_dir))


def stale_interfaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tl.stale_interfaces(_samples(spark, tables_dir, speed=False))


# ------------------------------------------------------------ availability

def link_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hl.link_availability(_samples(spark, tables_dir, speed=False))


def availability_by_env(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    tags = cat.tag_inventory(t.hosts, t.processes, t.process_groups, t.services)
    return hl.availability_by_env(smp.probe_samples(t.probes, speed=False), t.hosts, tags)


def group_link_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return hl.group_link_availability(t.process_groups, smp.probe_samples(t.probes, speed=False))


def host_link_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hl.host_link_health(_samples(spark, tables_dir, speed=False))


def service_link_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return hl.service_link_impact(t.services, t.process_groups,
                                  smp.probe_samples(t.probes, speed=False))


def service_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged link outages of the hosts behind each service."""
    t = Tables(spark, tables_dir)
    return hl.service_incidents(hl.service_hosts(t.services, t.process_groups), link_down_intervals(spark, tables_dir))


def host_isolation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a host was cut off."""
    return hl.host_isolation(watch_list(spark, tables_dir), saved(link_status_runs(spark, tables_dir), "status-runs"))


def watch_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hl.watch_coverage(watch_list(spark, tables_dir),
                             _samples(spark, tables_dir, speed=False))


def listing_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itf.listing_changes(Tables(spark, tables_dir).link_listings)


def link_outage_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return otg.link_outage_prediction(_saved_samples(spark, tables_dir))


def absent_interface_probes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interfaces probed while their host did not list them."""
    return asof.absent_interface_probes(_samples(spark, tables_dir, speed=False), Tables(spark, tables_dir).link_listings,
                                        parse_interface_listing(spark, tables_dir))


def _last_probe(spark: SparkSession, tables_dir: str) -> Column:
    return Tables(spark, tables_dir).probes.agg(F.max("ts")).scalar()


def joint_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of one process group that tend to be down at the same time."""
    groups = hl.group_hosts(Tables(spark, tables_dir).process_groups)
    return overlaps.joint_outages(saved(link_down_intervals(spark, tables_dir), "down-intervals"), groups,
                                  _last_probe(spark, tables_dir))


def availability_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The days on which links became worse or better."""
    return segments.availability_shifts(link_availability(spark, tables_dir))


def link_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status histories short enough for a dashboard."""
    return segments.link_charts(link_status_runs(spark, tables_dir), _last_probe(spark, tables_dir))


def service_uptime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each service had a host that could be reached."""
    t = Tables(spark, tables_dir)
    runs = saved(link_status_runs(spark, tables_dir), "status-runs")
    watch = saved(watch_list(spark, tables_dir).select("host", "interface"), "watch-list")
    watched = runs.join(watch, ["host", "interface"], "left_semi").select("host").distinct()
    span = t.probes.agg(F.min("ts").alias("start"), F.max("ts").alias("end"))
    ids = t.services.filter("entityId is not null").select(F.col("entityId").alias("service_id")).distinct()
    return overlaps.service_uptime(ids, saved(hl.service_hosts(t.services, t.process_groups), "service-hosts"), watched,
                                   saved(hl.host_isolation(watch, runs), "isolation"), span)
