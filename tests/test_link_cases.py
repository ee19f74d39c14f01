"""Hand-worked cases for listings, probe parsing, watch lists and histories.

Listing and probe texts here are made up for the tests, including the dirty
variants collectors produce.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetlens.functions.text import link_status, speed_line, speed_text, speed_value
from fleetlens.operators import interfaces, samples, timeline

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def test_listing_lines(spark):
    lines = ["1: lo: <LOOPBACK,UP> mtu 65536", "2: eth0: <BROADCAST,UP> mtu 1500",
             "    link/ether 00:00:5e:00:53:01", "3: docker0: <BROADCAST> mtu 1500",
             "4: lowpan0: <BROADCAST> mtu 1280", "5: veth1@if4: <BROADCAST> mtu 1500",
             "    minmtu 68", "6: Docker1:\t<UP> mtu 1500"]
    text = "\r\n".join(lines[:3]) + "\n" + "\r".join(lines[3:])
    df = spark.createDataFrame([("h1", T0, text), ("h2", T0, None)],
                               "host string, captured_at timestamp, output string")
    got = [(r["line_no"], r["interface"], r["kept"]) for r in
           interfaces.exclude_interfaces(df).orderBy("line_no").collect()]
    assert got == [(1, "lo", False), (2, "eth0", True), (4, "docker0", False),
                   (5, "lowpan0", False), (6, "veth1@if4", True), (8, "Docker1", True)]


SPEEDS = [
    ("Settings for eth0:\n\tSpeed: 1000Mb/s\n", "1000", 1000),
    ("\tSpeed: 10Mb/s", "10", 10),
    ("\tSpeed: 9Mb/s\n\tSpeed: 100Mb/s", "9", 9),
    ("\tSpeed: Unknown!", "", None),
    ("\tSpeed: 2.5Gb/s", "25", 25),
    ("\tSpeed: +40", "+40", 40),
    ("\tDuplex: Full", None, None),
    ("\tSpeed: 10+", "10+", None),
    (None, None, None),
    ("\r\n\tSpeed: 100Mb/s\r\n", "100", 100),
]


def test_speed_parsing(spark):
    df = spark.createDataFrame([(o,) for o, _, _ in SPEEDS], "output string")
    got = [(r["t"], r["v"]) for r in df.select(
        speed_text("output").alias("t"), speed_value(speed_text("output")).alias("v")).collect()]
    assert got == [(t, v) for _, t, v in SPEEDS]


def test_speed_line_has_the_speed_of_its_output(spark):
    odd = ["eth0: Speed: 10", "a: b\r\tSpeed: 5Mb/s\r\nSpeed: 6", "Speed:", "Speed: 1 Speed: 2", "Speed", "", None]
    df = spark.createDataFrame([(o,) for o in [*odd, *(o for o, _, _ in SPEEDS)]], "output string")
    rows = df.select(speed_line("output").alias("line"), speed_text("output").alias("whole"), speed_text(speed_line("output")).alias("cut")).collect()
    assert [r["line"] for r in rows[:7]] == ["eth0: Speed: 10", "\tSpeed: 5Mb/s", "Speed:", "Speed: 1 Speed: 2", None, None, None]
    assert [r["cut"] for r in rows] == [r["whole"] for r in rows]


def test_first_speed_is_picked_without_the_raw_output(spark):
    rows = [(2, "h", "eth0", T0, "Speed: 2"), (1, "h", "eth0", T0, "x\n\tSpeed: 1Mb/s\ny"), (1, "h", "eth0", T0, "x\n\tSpeed: 1Mb/s\ny"),
            (3, "h", "eth1", T0, None), (4, "h", "eth1", T0 + dt.timedelta(1), "Speed: 5"), (5, None, "eth1", T0, "Speed: 7")]
    probes = spark.createDataFrame(rows, "probe_id long, host string, interface string, ts timestamp, output string")
    speeds = interfaces.first_probe_speed(probes)
    assert set(map(tuple, speeds.collect())) == {("h", "eth0", "1", 1), ("h", "eth1", None, None), (None, "eth1", "7", 7)}
    assert interfaces.first_probe_speed(probes.limit(0)).count() == 0
    # Rows are sorted to pick a text, so they must not hold the whole output.
    assert "min_by(output" not in speeds._jdf.queryExecution().executedPlan().toString()


STATUSES = [
    ("\tSpeed: 1000Mb/s\n\tLink detected: yes\n", 1),
    ("\tLink detected: yes \t", 1),
    ("\tLink detected: no", 0),
    ("\tLink detected: no (No cable)", 0),
    ("\tLink detected: YES", 0),
    ("\tLink detected:yes", 0),
    ("", None),
    (None, None),
    ("\tLink detected: yes\n\tLink detected: yes", None),
    ("ethtool: bad command\r\n", None),
    ("\tLink detected: yes\r\n", 1),
    ("yes Link detected", 0),
    ("Link detectedyes", 0),
    ("Link detected yes", 1),
    ("Link detected: no Link detected: yes", 1),
]


def test_link_status_parsing(spark):
    df = spark.createDataFrame([(o,) for o, _ in STATUSES], "output string")
    got = [r[0] for r in df.select(link_status("output")).collect()]
    assert got == [s for _, s in STATUSES]


def test_watch_list_prefers_explicit_names(spark):
    discovered = spark.createDataFrame([("h1", "eth0"), ("h2", "eth0")], "host string, interface string")
    explicit = spark.createDataFrame([("h1", "lo"), ("h1", "lo")], "host string, interface string")
    got = sorted(tuple(r) for r in interfaces.watch_list(explicit, discovered).collect())
    assert got == [("h1", "lo", "explicit"), ("h2", "eth0", "discovered")]


def test_metric_line(spark):
    df = spark.createDataFrame([(1, "h", "eth0", 1)], "probe_id bigint, host string, interface string, status int")
    assert samples.metric_lines(df).first()["line"] == "int-test,interface-name=eth0 1"


def sample_frame(spark, statuses, host="h", interface="eth0", step=5):
    rows = [(i + 1, host, interface, T0 + dt.timedelta(seconds=step * i), s)
            for i, s in enumerate(statuses)]
    return spark.createDataFrame(rows, "probe_id bigint, host string, interface string, ts timestamp, status int")


def test_runs_and_down_intervals(spark):
    df = sample_frame(spark, [1, 1, 0, None, 0, 1, 0])
    runs = [(r["status"], r["first_probe_id"], r["samples"], r["run_end"] is None)
            for r in timeline.link_status_runs(df).orderBy("run_start").collect()]
    assert runs == [(1, 1, 2, False), (0, 3, 2, False), (1, 6, 1, False), (0, 7, 1, True)]
    down = [(r["down_probe_id"], r["samples_down"], r["up_at"] is None)
            for r in timeline.link_down_intervals(df).orderBy("down_start").collect()]
    assert down == [(3, 2, False), (7, 1, True)]


def test_speed_downgrades_example(spark):
    rows = [(i + 1, "h", "eth0", T0 + dt.timedelta(minutes=i), s)
            for i, s in enumerate([1000, 100, 100, None, 1000, 10])]
    df = spark.createDataFrame(rows, "probe_id bigint, host string, interface string, ts timestamp, speed bigint")
    got = [(r["from_speed"], r["to_speed"]) for r in timeline.speed_downgrades(df).orderBy("ts").collect()]
    assert got == [(1000, 100), (1000, 10)]


def test_probe_gaps_exact_day_is_not_a_gap(spark):
    times = [T0, T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=2, microseconds=1),
             T0 + dt.timedelta(days=2, microseconds=1)]
    rows = [(i + 1, "h", "eth0", t, 1) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "probe_id bigint, host string, interface string, ts timestamp, status int")
    got = [(r["gap_seconds"]) for r in timeline.probe_gaps(df).collect()]
    assert got == [86400.000001]


def test_duplicate_probes_collapse(spark):
    rows = [(7, "h", "eth0", T0, T0, "\tLink detected: yes")] * 3 + [
        (8, "h", "eth0", T0, T0, "\tLink detected: no")]
    df = spark.createDataFrame(rows, "probe_id bigint, host string, interface string, ts timestamp, received_at timestamp, output string")
    got = sorted((r["probe_id"], r["status"]) for r in samples.probe_samples(df).collect())
    assert got == [(7, 1), (8, 0)]
