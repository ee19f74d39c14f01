"""Streams split into many micro-batches, stopped and restarted, equal batch."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from fleetlens.operators import samples, timeline
from fleetlens.plans import links, streams
from fleetlens.sources.tables import Tables
from fleetlens.streaming import alerts as al
from fleetlens.streaming import link_status as ls
from fleetlens.streaming import state as st
from fleetlens.streaming.runner import probe_stream


def arrival_files(spark, tables_dir, target, pieces=5):
    """Write the probe table as ``pieces`` files in arrival order, one at a time."""
    probes = Tables(spark, tables_dir).probes
    bounds = probes.select(F.unix_micros("received_at").alias("r")) \
        .approxQuantile("r", [i / pieces for i in range(1, pieces)], 0.0)
    edges = [None, *bounds, None]
    staged = []
    for i in range(pieces):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.unix_micros("received_at") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.unix_micros("received_at") <= edges[i + 1])
        out = f"{target}-stage/{i}"
        probes.filter(cond).coalesce(1).write.parquet(out)
        staged.append(next(os.path.join(out, f) for f in sorted(os.listdir(out))
                           if f.endswith(".parquet")))
    os.makedirs(target, exist_ok=True)
    return staged


def publish(files, target):
    """Copy staged files into the watched folder, continuing its numbering."""
    start = len(os.listdir(target))
    for i, path in enumerate(files, start):
        shutil.copy2(path, os.path.join(target, f"probes-{i:03d}.parquet"))


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_status_stream_restart_equals_batch(spark, small_dir, scratch):
    source = f"{scratch}/source"
    files = arrival_files(spark, small_dir, source)
    publish(files[:2], source)
    watch = Tables(spark, small_dir).explicit_interfaces.select("host", "interface").union(
        Tables(spark, small_dir).probes.select("host", "interface")).distinct()
    out = f"{scratch}/out"
    stream = probe_stream(spark, source, max_files_per_trigger=1)
    ls.interface_monitor(stream, watch, out)
    publish(files[2:], source)
    result = ls.interface_monitor(probe_stream(spark, source, max_files_per_trigger=1), watch, out)
    expected = samples.valid_samples(samples.probe_samples(Tables(spark, small_dir).probes,
                                                           speed=False))
    assert result.count() == result.select("probe_id").distinct().count()
    assert same(result.select("probe_id", "host", "interface", "ts", "status"),
                expected.select("probe_id", "host", "interface", "ts", "status"))
    lines = spark.read.text(f"{out}/lines")
    assert lines.count() == result.count()


def late_probe_files(spark, target):
    """Five made-up probes received at hours 0, 10, 11, 2 and 12, one file each; the fourth comes twice."""
    os.makedirs(target)
    for number, hour in enumerate((0, 10, 11, 2, 12, 2)):
        probe = 3 if number == 5 else number
        when = F.timestamp_seconds(F.lit(1772323200 + 3600 * hour))
        row = spark.range(1).select(
            F.lit(probe).cast("long").alias("probe_id"), F.lit("HOST-1").alias("host"), F.lit("eth0").alias("interface"),
            when.alias("ts"), when.alias("received_at"), F.lit("\tSpeed: 1000Mb/s\n\tLink detected: yes\n").alias("output"))
        row.coalesce(1).write.parquet(f"{target}-stage/{number}")
        part = next(f for f in os.listdir(f"{target}-stage/{number}") if f.endswith(".parquet"))
        file = f"{target}/part-{number}.parquet"
        shutil.copy2(f"{target}-stage/{number}/{part}", file)
        os.utime(file, (1772323200 + number, 1772323200 + number))


def test_late_first_arrivals_are_kept_and_repeats_are_not(spark, scratch):
    late_probe_files(spark, f"{scratch}/probes.parquet")
    watch = spark.createDataFrame([("HOST-1", "eth0")], "host string, interface string")

    def stream():
        return probe_stream(spark, f"{scratch}/probes.parque[t]", max_files_per_trigger=1)

    for job in (lambda out: ls.metric_sink(stream(), out), lambda out: ls.interface_monitor(stream(), watch, out),
                lambda out: ls.link_status_samples(stream(), watch, out)):
        rows = job(f"{scratch}/{id(job)}").select("probe_id").collect()
        assert sorted(r.probe_id for r in rows) == [0, 1, 2, 3, 4]
    state = st.current_link_state(stream(), f"{scratch}/state").collect()
    assert [(r.host, r.interface, r.status, r.probe_id) for r in state] == [("HOST-1", "eth0", 1, 4)]
    days = st.link_availability(stream(), f"{scratch}/days").collect()
    assert [(r.samples, r.up, r.failed, r.availability) for r in days] == [(5, 5, 0, 1.0)]


def test_many_small_batches_leave_few_parts(spark, small_dir, scratch, monkeypatch):
    monkeypatch.setattr(ls, "MERGED", 3)
    source, out = f"{scratch}/source", f"{scratch}/out"
    files = arrival_files(spark, small_dir, source, pieces=15)
    for some in (files[:8], files[8:] + files[2:4]):  # stopped once; the last two repeat earlier probes
        publish(some, source)
        result = ls.link_status_samples(probe_stream(spark, source, 1), Tables(spark, small_dir).probes, out)
    valid = samples.valid_samples(samples.probe_samples(Tables(spark, small_dir).probes, speed=False))
    assert same(result, valid.select(*result.columns))
    kept = ls.KeptProbes(out)
    assert [part.rsplit("=")[-1] for part in kept._parts(spark)] == ["0-8", "9-11", "12-14", "15-15", "16-16"]
    # A batch that is tried again gives the same probes as before.
    last = kept._read(spark, [f"{out}/probes/batches=12-14"])
    assert same(ls.KeptProbes(out).keep(last, 12), last)


def test_monitor_resumes_and_keeps_its_watch_list(spark, small_dir, scratch):
    work = f"{scratch}/work"
    for names in (["eth0"], ["eth1"]):
        streams.start_monitor(spark, small_dir, work, names, interval=None).awaitTermination()
    samples_kept, _ = ls.valid_and_failed(spark, work)
    assert {r.interface for r in samples_kept.select("interface").distinct().collect()} <= {"eth0"}
    assert samples_kept.count() == samples_kept.select("probe_id").distinct().count()
    query = streams.start_monitor(spark, small_dir, work)
    try:
        assert query.isActive
    finally:
        query.stop()


def test_state_table_resumes_from_its_checkpoint(spark, small_dir, scratch):
    source = f"{scratch}/source"
    files = arrival_files(spark, small_dir, source)
    for some in (files[:2], files[2:], []):
        publish(some, source)
        table = st.current_link_state(probe_stream(spark, source, max_files_per_trigger=1), f"{scratch}/state")
    expected = timeline.current_link_state(samples.probe_samples(Tables(spark, small_dir).probes, speed=False))
    assert same(table, expected.select(*table.columns))


def test_metric_sink_restart_adds_no_duplicates(spark, small_dir, scratch):
    source = f"{scratch}/source"
    files = arrival_files(spark, small_dir, source, pieces=4)
    publish(files[:1], source)
    out = f"{scratch}/sink"
    ls.metric_sink(probe_stream(spark, source, max_files_per_trigger=1), out)
    publish(files[1:], source)
    ledger = ls.metric_sink(probe_stream(spark, source, max_files_per_trigger=1), out)
    valid = samples.valid_samples(samples.probe_samples(Tables(spark, small_dir).probes,
                                                       speed=False))
    assert ledger.count() == valid.count() == ledger.select("probe_id").distinct().count()


def test_sink_errors_are_raised(spark, small_dir, scratch):
    def broken(lines, batch_id):
        raise OSError("transport down")

    try:
        ls.metric_sink(probe_stream(spark, f"{small_dir}/probes.parque[t]"), f"{scratch}/x",
                       transport=broken)
    except Exception as err:
        assert "transport down" in str(err)
    else:
        raise AssertionError("sink error was swallowed")


def test_state_table_split_equals_batch(spark, small_dir, scratch):
    source = f"{scratch}/source"
    files = arrival_files(spark, small_dir, source)
    publish(files, source)
    table = st.current_link_state(probe_stream(spark, source, max_files_per_trigger=1),
                                  f"{scratch}/state")
    expected = timeline.current_link_state(samples.probe_samples(
        Tables(spark, small_dir).probes, speed=False))
    assert same(table, expected.select(*table.columns))


def alerts_in_time(probes):
    in_time = probes.filter(F.unix_micros("received_at") - F.unix_micros("ts") <= 600_000_000)
    return timeline.link_alerts(samples.probe_samples(in_time, speed=False))


def test_alerts_come_once_while_probes_arrive_and_after_a_restart(spark, small_dir, scratch):
    source, out = f"{scratch}/source", f"{scratch}/out"
    files = arrival_files(spark, small_dir, source)
    written = []
    for part in (files[:3], files[3:], files[1:2]):  # the last ones repeat earlier probes
        publish(part, source)
        for query in al.start_alerts(probe_stream(spark, source, 1), out, interval=None):
            query.awaitTermination()
        written.append(spark.read.schema(al.ALERTS).parquet(f"{out}/alerts").count())
    probes = Tables(spark, small_dir).probes
    expected = alerts_in_time(probes)
    assert 0 < written[0] < written[1] == written[2] <= expected.count()
    assert same(al.all_alerts(spark, out), expected)
    assert same(al.late_probes(spark, out), samples.late_samples(samples.probe_arrivals(probes)))


def test_status_changes_give_the_alerts_of_all_samples(spark, small_dir):
    probes = Tables(spark, small_dir).probes
    every = samples.probe_samples(probes, speed=False)
    repeated = every.unionByName(every.filter("probe_id % 3 = 0"))
    changes = timeline.status_changes(repeated)
    assert 0 < changes.count() < every.count()
    assert same(timeline.link_alerts(changes), timeline.link_alerts(every))


def test_alerts_do_not_depend_on_how_a_table_is_cut_into_files(spark, small_dir, scratch):
    probes = Tables(spark, small_dir).probes
    probes.repartition(4, "host").write.parquet(f"{scratch}/probes.parquet")
    found = streams.link_alerts_stream(spark, scratch)
    assert found.count() > 0 and same(found, alerts_in_time(probes))


def test_a_watch_list_whose_write_was_interrupted_is_made_again(spark, small_dir, scratch):
    os.makedirs(f"{scratch}/watch_list/_temporary")
    watch = streams.saved_watch_list(spark, small_dir, scratch)
    assert watch.count() == links.watch_list(spark, small_dir).count() > 0
    assert same(streams.saved_watch_list(spark, f"{small_dir}/none", scratch), watch)
