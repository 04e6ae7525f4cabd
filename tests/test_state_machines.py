"""Order-dependent jobs without a SQL statement, against row-by-row references."""

from __future__ import annotations

from collections import Counter

import pytest

import bruteforce
from testdata import data_root
from tidewater.plans import patterns, sensors

ROOTS = ["odd", "sf0.001", "sf0.01"]


def _rows(spark, root):
    return [r.asDict() for r in sensors.readings(spark, root).collect()]


@pytest.mark.parametrize("name", ROOTS)
@pytest.mark.parametrize("restart", [False, True])
def test_rise_alerts(spark, small_buckets, name, restart):
    root = data_root(name)
    fn = sensors.vc_rise_alerts_restart if restart else sensors.vc_rise_alerts
    got = Counter((r.sensor_id, r.armed_seq, r.fire_ts_ms) for r in fn(spark, root).collect())
    want = bruteforce.rise_alerts(_rows(spark, root), restart)
    assert max(got.values(), default=1) == 1
    assert set(got) == want
    assert want


@pytest.mark.parametrize("name", ROOTS)
def test_late_capture_and_expired(spark, small_buckets, name):
    root = data_root(name)
    rows = _rows(spark, root)
    firings, expired = bruteforce.late_capture(rows)
    got = Counter((r.sensor_id, int(r.window_start.timestamp() * 1000), r.firing, r.n, r.vc_sum)
                  for r in sensors.sensor_window_late_capture(spark, root).collect())
    assert got == Counter(firings)
    got_expired = sorted(r.seq for r in sensors.expired_late_readings(spark, root).collect())
    assert got_expired == sorted(expired)


@pytest.mark.parametrize("name", ROOTS)
def test_match_until(spark, small_buckets, name):
    root = data_root(name)
    got = Counter((r.sensor_id, tuple(r.a_seqs), r.first_ts_ms, r.last_ts_ms)
                  for r in patterns.match_until(spark, root).collect())
    want = Counter(bruteforce.loop_matches(_rows(spark, root), 2, stop_high=True))
    assert got == want
    assert want


def _rising_rows():
    """Made-up readings: sensor_a rises steadily for a minute (every bucket rises
    throughout), then falls and rises again; sensor_b zigzags with equal times and
    null levels; sensor_c is a single reading."""
    rows, seq = [], 0

    def add(sid, ts, vc):
        nonlocal seq
        seq += 1
        rows.append({"seq": seq, "sensor_id": sid, "ts_ms": ts, "vc": vc})

    for i in range(90):
        add("sensor_a", 700 * i, i)
    add("sensor_a", 63_500, 5)
    for i in range(12):
        add("sensor_a", 64_000 + 1_300 * i, 10 + i)
    levels = [3, 5, 5, 7, None, 9, 2, 4, 6, 8, 10, 1]
    for i, v in enumerate(levels):
        add("sensor_b", 2_000 * (i // 2), v)
    add("sensor_c", 1_000, 7)
    return rows
