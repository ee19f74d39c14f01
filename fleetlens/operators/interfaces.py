"""Interface discovery from captured listings and probes.

A host's interfaces come from its ``ip link``-style listing; the ones worth
watching are those not named ``lo*`` or ``docker*`` whose speed, read from
their earliest probe, reaches a threshold. Hosts with explicitly named
interfaces are watched on exactly those names instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import (is_excluded_name, lines, listing_name, speed_line,
                                     speed_text, speed_value)
from fleetlens.operators.sequence import with_previous

DEFAULT_SPEED_THRESHOLD = 10


def parse_interface_listing(listings: DataFrame) -> DataFrame:
    """One row per listing row and interface-naming line (1-based ``line_no``)."""
    exploded = listings.select("host", "captured_at",
                               F.posexplode(lines("output")).alias("_pos", "_line"))
    return (exploded
            .select("host", "captured_at", (F.col("_pos") + 1).alias("line_no"),
                    listing_name(F.col("_line")).alias("interface"))
            .filter(F.col("interface").isNotNull()))


def exclude_interfaces(listings: DataFrame) -> DataFrame:
    """Listed interfaces with ``kept`` false for ``lo*`` and ``docker*`` names."""
    return parse_interface_listing(listings).withColumn(
        "kept", ~is_excluded_name("interface"))


def chosen_listing_names(listings: DataFrame, latest: bool = False) -> DataFrame:
    """Distinct (host, interface) names of each host's first (or last) listing.

    Only listings with output count; listings sharing the chosen time are
    combined.
    """
    usable = listings.filter(F.col("output").isNotNull())
    pick = F.max("captured_at") if latest else F.min("captured_at")
    chosen = usable.groupBy("host").agg(pick.alias("captured_at"))
    rows = usable.join(chosen, ["host", "captured_at"], "left_semi")
    return parse_interface_listing(rows).select("host", "interface").distinct()


def earliest_probe_speed(samples: DataFrame) -> DataFrame:
    """Speed text and value of each (host, interface)'s earliest probe.

    Earliest by ts, ties to the smaller probe id. The per-group minimum is a
    partial aggregate, so a hot interface does not gather in one task.
    """
    first = F.min_by(F.struct("speed_text", "speed"), F.struct("ts", "probe_id"))
    return (samples.groupBy("host", "interface").agg(first.alias("_f"))
            .select("host", "interface", F.col("_f.speed_text").alias("speed_text"),
                    F.col("_f.speed").alias("speed")))


def first_probe_speed(probes: DataFrame) -> DataFrame:
    """:func:`earliest_probe_speed` read straight from raw probes.

    Copies of a probe are identical, so the earliest one per (host, interface)
    can be picked before any deduplication. Picking a text sorts all rows of a
    task, so each output is cut to its speed line first: the sort holds one
    short line per probe, and the speed is parsed once per interface.
    """
    cut = probes.select("host", "interface", "ts", "probe_id", speed_line("output").alias("_line"))
    first = F.min_by("_line", F.struct("ts", "probe_id"))
    picked = cut.groupBy("host", "interface").agg(first.alias("_line"))
    parsed = picked.select("host", "interface", speed_text("_line").alias("speed_text"))
    return parsed.withColumn("speed", speed_value("speed_text"))


def discover_from_speeds(listings: DataFrame, speeds: DataFrame,
                         threshold: int = DEFAULT_SPEED_THRESHOLD) -> DataFrame:
    """Listed, non-excluded interfaces whose first speed is at least ``threshold``."""
    names = chosen_listing_names(listings).filter(~is_excluded_name("interface"))
    fast = speeds.filter(F.col("speed") >= F.lit(threshold))
    return names.join(fast, ["host", "interface"]).select("host", "interface", "speed")


def watch_list(explicit: DataFrame, discovered: DataFrame) -> DataFrame:
    """Explicit names for hosts that have any, discovered ones for the rest."""
    named = explicit.select("host", "interface").distinct().withColumn(
        "source", F.lit("explicit"))
    found = (discovered.select("host", "interface")
             .join(explicit.select("host").distinct(), "host", "left_anti")
             .distinct().withColumn("source", F.lit("discovered")))
    return named.unionByName(found)


def unlisted_probe_interfaces(samples: DataFrame, listings: DataFrame) -> DataFrame:
    """Probed (host, interface) pairs that no listing of the host names."""
    listed = parse_interface_listing(listings).select("host", "interface").distinct()
    return (samples.groupBy("host", "interface").agg(F.count("*").alias("probes"))
            .join(listed, ["host", "interface"], "left_anti"))


def interface_speed_inventory(listings: DataFrame, samples: DataFrame) -> DataFrame:
    """Every interface of each host's latest listing with its latest known speed."""
    names = chosen_listing_names(listings, latest=True)
    latest = (samples.filter(F.col("speed").isNotNull())
              .groupBy("host", "interface")
              .agg(F.max_by(F.struct("speed", "ts"), F.struct("ts", "probe_id")).alias("_l")))
    return (names.join(latest, ["host", "interface"], "left")
            .select("host", "interface", is_excluded_name("interface").alias("excluded"),
                    F.col("_l.speed").alias("speed"), F.col("_l.ts").alias("speed_ts")))


def listing_changes(listings: DataFrame) -> DataFrame:
    """Interfaces added or removed between consecutive listings of a host.

    Listings with output are ordered by ``captured_at`` per host (rows sharing
    a time form one listing); each listing after the first is compared with
    the one before it.
    """
    usable = listings.filter(F.col("output").isNotNull())
    times = usable.select("host", "captured_at").distinct()
    steps = (with_previous(times, ["host"], ["captured_at"], order=["captured_at"])
             .filter(F.col("prev_captured_at").isNotNull()))
    names = parse_interface_listing(usable).select("host", "captured_at", "interface").distinct()
    now = names.join(steps.select("host", "captured_at"), ["host", "captured_at"]) \
        .withColumn("_now", F.lit(True))
    before = (steps.join(names.withColumnRenamed("captured_at", "prev_captured_at"),
                         ["host", "prev_captured_at"])
              .select("host", "captured_at", "interface").withColumn("_before", F.lit(True)))
    both = now.join(before, ["host", "captured_at", "interface"], "full_outer")
    return (both.filter(F.col("_now").isNull() | F.col("_before").isNull())
            .select("host", "captured_at", "interface",
                    F.when(F.col("_before").isNull(), "added").otherwise("removed")
                    .alias("change")))
