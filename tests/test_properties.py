"""Properties that hold for any input: partitioning, bucketing, bounds, state."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetlens.operators import catalog, interfaces, relations, samples, timeline
from fleetlens.operators.sequence import with_previous
from fleetlens.sources.tables import Tables


def test_bucketed_previous_matches_plain_window(spark, odd_dir):
    s = samples.valid_samples(samples.probe_samples(Tables(spark, odd_dir).probes, speed=False))
    w = Window.partitionBy("host", "interface").orderBy("ts", "probe_id")
    plain = s.select("probe_id", F.lag("status").over(w).alias("p"),
                     F.row_number().over(w).alias("n"))
    for bucket in (60, 3600, 86400 * 30):
        seq = with_previous(s, ["host", "interface"], ["status"], ordinal="n",
                            bucket_seconds=bucket).select("probe_id", F.col("prev_status").alias("p"), "n")
        assert plain.exceptAll(seq).count() == 0 and seq.exceptAll(plain).count() == 0


def test_runs_cover_all_valid_samples(spark, odd_dir):
    s = samples.probe_samples(Tables(spark, odd_dir).probes, speed=False)
    runs = timeline.link_status_runs(s, bucket_seconds=600)
    per_key = runs.groupBy("host", "interface").agg(F.sum("samples").alias("n"))
    valid = samples.valid_samples(s).groupBy("host", "interface").agg(F.count("*").alias("n"))
    assert per_key.exceptAll(valid).count() == 0 and valid.exceptAll(per_key).count() == 0


def _exact_rank_bounds(values, q):
    values = sorted(values)
    n = len(values)
    lo = min(max(math.ceil((q - 0.01) * n), 1), n)
    hi = min(max(math.ceil((q + 0.01) * n), 1), n)
    return values[lo - 1], values[hi - 1]


def test_delay_quantiles_within_rank_bounds(spark, odd_dir):
    s = samples.probe_samples(Tables(spark, odd_dir).probes, speed=False)
    delays = defaultdict(list)
    for r in s.select("host", samples.delay_seconds().alias("d")).collect():
        delays[r["host"]].append(r["d"])
    for r in samples.probe_delay_quantiles(s).collect():
        assert r["probes"] == len(delays[r["host"]])
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            lo, hi = _exact_rank_bounds(delays[r["host"]], q)
            assert lo - 1e-6 <= r[col] <= hi + 1e-6


def test_down_duration_quantiles_within_rank_bounds(spark, odd_dir):
    s = samples.probe_samples(Tables(spark, odd_dir).probes, speed=False)
    closed = timeline.link_down_intervals(s).filter(F.col("up_at").isNotNull())
    seconds = (F.unix_micros("up_at") - F.unix_micros("down_start")) / F.lit(1_000_000.0)
    durations = defaultdict(list)
    for r in closed.select("host", seconds.alias("d")).collect():
        durations[r["host"]].append(r["d"])
    result = timeline.down_duration_quantiles(s).collect()
    assert {r["host"] for r in result} == set(durations)
    for r in result:
        assert r["intervals"] == len(durations[r["host"]])
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            lo, hi = _exact_rank_bounds(durations[r["host"]], q)
            assert lo - 1e-6 <= r[col] <= hi + 1e-6


def test_first_speed_from_raw_probes_equals_first_speed_of_samples(spark, odd_dir):
    probes = Tables(spark, odd_dir).probes
    raw = interfaces.first_probe_speed(probes)
    parsed = interfaces.earliest_probe_speed(samples.probe_samples(probes))
    assert raw.exceptAll(parsed).count() == 0 and parsed.exceptAll(raw).count() == 0


def test_flap_windows_sum_to_whole_period_counts(spark, odd_dir):
    s = samples.probe_samples(Tables(spark, odd_dir).probes, speed=False)
    summed = (timeline.flap_windows(s, width_seconds=900, bucket_seconds=600)
              .groupBy("host", "interface")
              .agg(F.sum("samples").alias("samples"), F.sum("changes").alias("changes")))
    whole = timeline.link_flap_counts(s).select("host", "interface", "samples", "changes")
    assert summed.exceptAll(whole).count() == 0 and whole.exceptAll(summed).count() == 0


def test_distinct_interfaces_estimate_within_five_percent(spark, odd_dir):
    s = samples.probe_samples(Tables(spark, odd_dir).probes, speed=False)
    exact = {r["day"]: r["n"] for r in s.groupBy(samples.day_of("ts").alias("day"))
             .agg(F.count_distinct("host", "interface").alias("n")).collect()}
    for r in samples.distinct_interfaces_approx(s).collect():
        assert abs(r["interfaces"] - exact[r["day"]]) <= 0.05 * exact[r["day"]]


def test_heavy_hitters_bounds(spark, odd_dir):
    s = samples.probe_samples(Tables(spark, odd_dir).probes, speed=False).repartition(7)
    failed = defaultdict(int)
    for r in samples.failed_samples(s).select("host").collect():
        failed[r["host"]] += 1
    total = sum(failed.values())
    got = {r["host"]: r["failed_est"] for r in samples.failing_hosts_heavy_hitters(s).collect()}
    for host, f in failed.items():
        if f >= 0.01 * total:
            assert host in got
        if f < 0.009 * total:
            assert host not in got
    for host, est in got.items():
        assert abs(est - failed[host]) <= 0.001 * total


def test_components_match_union_find(spark, odd_dir):
    t = Tables(spark, odd_dir)
    got = {r["entity_id"]: (r["component"], r["size"]) for r in
           relations.entity_components(t.hosts, t.processes, t.process_groups, t.services).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for df in (t.hosts, t.processes, t.process_groups, t.services):
        for r in df.select("entityId").collect():
            if r[0] is not None:
                find(r[0])
    for r in relations.edge_list(t.processes, t.process_groups, t.services).collect():
        a, b = find(r["src_id"]), find(r["dst_id"])
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    assert got == expected


def test_entity_state_merge_batches_and_replays(spark, odd_dir):
    t = Tables(spark, odd_dir)
    rows = catalog.entities(t.hosts, t.processes, t.process_groups, t.services,
                            "entityId", "displayName", "_ord")
    whole = catalog.merge_entity_state(catalog.empty_entity_state(spark), rows)
    cut = rows.approxQuantile("_ord", [0.5], 0.0)[0]
    first, second = rows.filter(F.col("_ord") <= cut), rows.filter(F.col("_ord") > cut)
    state = catalog.merge_entity_state(catalog.empty_entity_state(spark), first).checkpoint()
    state = catalog.merge_entity_state(state, second).checkpoint()
    again = catalog.merge_entity_state(state, second)
    cols = catalog.STATE_COLUMNS
    for other in (state, again):
        assert whole.select(cols).exceptAll(other.select(cols)).count() == 0
        assert other.select(cols).exceptAll(whole.select(cols)).count() == 0


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    t = Tables(spark, odd_dir)
    s1 = samples.probe_samples(t.probes)
    s2 = samples.probe_samples(t.probes.repartition(11, "probe_id"))
    for fn in (timeline.link_flap_counts, timeline.interface_speed_changes,
               timeline.current_link_state):
        a, b = fn(s1), fn(s2)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
