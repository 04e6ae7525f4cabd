"""Hand-checked results on tiny inputs built here, through the generic operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewater.functions import udfs
from tidewater.operators import aggregates, running, sequences as sq, topn, windows

SCHEMA = "seq long, sensor_id string, ts_ms long, vc int"


@pytest.fixture
def six(spark):
    """Six readings one second apart, levels 10..60, sensors 1 1 2 1 1 2."""
    ids = ["sensor_1", "sensor_1", "sensor_2", "sensor_1", "sensor_1", "sensor_2"]
    return spark.createDataFrame([(i + 1, ids[i], (i + 1) * 1000, (i + 1) * 10) for i in range(6)], SCHEMA)


def per_sensor(df, col, order="seq"):
    out = {}
    for r in df.orderBy(order).collect():
        out.setdefault(r.sensor_id, []).append(r[col])
    return out


def test_filter_sum_mean_top2(six):
    high = six.where(F.col("vc") >= 20)
    assert per_sensor(high, "vc") == {"sensor_1": [20, 40, 50], "sensor_2": [30, 60]}
    sums = {r.sensor_id: r.s for r in aggregates.grouped_sum(high, ["sensor_id"], "vc", "s").collect()}
    assert sums == {"sensor_1": 110, "sensor_2": 90}
    means = {r.sensor_id: r.m for r in aggregates.grouped_mean(six, ["sensor_id"], "vc", "m").collect()}
    assert means == {"sensor_1": 30.0, "sensor_2": 45.0}
    top = topn.top_two(six, "sensor_id", "vc", dense_ties=False)
    assert per_sensor(top, "vc", "pos") == {"sensor_1": [50, 40], "sensor_2": [60, 30]}


def test_table_aggregate_matches_native_top_two(six):
    schema = "sensor_id string, pos int, vc int, rank int"
    fn = udfs.top_two_pandas("vc", dense_ties=True)
    got = udfs.table_aggregate(six.select("sensor_id", "vc"), ["sensor_id"], fn, schema)
    native = topn.top_two(six, "sensor_id", "vc", dense_ties=True)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, native.select(*got.columns).collect()))


def test_over_windows(six):
    cum = running.cumulative_rows(six, ["sensor_id"], "ts_ms", "seq", "vc")
    assert per_sensor(cum, "sum_vc") == {"sensor_1": [10, 30, 70, 120], "sensor_2": [30, 90]}
    last3 = running.sum_last_rows(six, ["sensor_id"], "ts_ms", "seq", "vc", 3)
    assert per_sensor(last3, "sum_vc") == {"sensor_1": [10, 30, 70, 110], "sensor_2": [30, 90]}
    last2s = running.sum_last_span(six, ["sensor_id"], "ts_ms", "vc", 2000)
    assert per_sensor(last2s, "sum_vc") == {"sensor_1": [10, 30, 60, 90], "sensor_2": [30, 60]}
    run = running.running_sum(six, ["sensor_id"], "vc")
    assert per_sensor(run, "vc_sum") == {"sensor_1": [10, 30, 70, 120], "sensor_2": [30, 90]}


def _windows(df):
    return sorted((r.sensor_id, int(r.window_start.timestamp()), int(r.window_end.timestamp()), r.s)
                  for r in df.collect())


def test_time_windows(six):
    s = [F.sum("vc").alias("s")]
    assert _windows(windows.tumbling(six, ["sensor_id"], "ts_ms", 3000, s)) == [
        ("sensor_1", 0, 3, 30), ("sensor_1", 3, 6, 90), ("sensor_2", 3, 6, 30), ("sensor_2", 6, 9, 60)]
    assert _windows(windows.sliding(six, ["sensor_id"], "ts_ms", 3000, 2000, s)) == [
        ("sensor_1", 0, 3, 30), ("sensor_1", 2, 5, 60), ("sensor_1", 4, 7, 90),
        ("sensor_2", 2, 5, 30), ("sensor_2", 4, 7, 60), ("sensor_2", 6, 9, 60)]
    assert _windows(windows.sessions(six, ["sensor_id"], "ts_ms", 2000, s)) == [
        ("sensor_1", 1, 7, 120), ("sensor_2", 3, 5, 30), ("sensor_2", 6, 8, 60)]


def test_count_windows(six):
    blocks = windows.count_tumbling(six, ["sensor_id"], "vc", 3)
    assert [(r.sensor_id, r.vc_sum) for r in blocks.collect()] == [("sensor_1", 70)]
    slide = windows.count_sliding(six, ["sensor_id"], "vc", 3, 2, full_only=False)
    assert per_sensor(slide, "vc_sum", "last_seq") == {"sensor_1": [30, 110], "sensor_2": [90]}
    full = windows.count_sliding(six, ["sensor_id"], "vc", 2, 1, full_only=True)
    assert per_sensor(full, "vc_sum", "last_seq") == {"sensor_1": [30, 60, 90], "sensor_2": [90]}


def test_jump_alerts(six):
    strict = running.jump_alerts(six, ["sensor_id"], "vc", 10, inclusive=False)
    assert per_sensor(strict, "vc") == {"sensor_1": [40], "sensor_2": [30, 60]}
    assert running.jump_alerts(six, ["sensor_id"], "vc", 10, inclusive=True).count() == 6


@pytest.fixture
def line_log(spark):
    """One key; A rows (sensor_1) at 1, 2, 4, 6 s and B rows (sensor_2) at 3, 5 s; levels 10..60."""
    ids = ["sensor_1", "sensor_1", "sensor_2", "sensor_1", "sensor_2", "sensor_1"]
    df = spark.createDataFrame([(i + 1, ids[i], (i + 1) * 1000, (i + 1) * 10) for i in range(6)], SCHEMA)
    return sq.Stream(df.withColumn("k", F.lit("all")), "k", "ts_ms", "seq", width=10 ** 12)


def a_row():
    return F.col("sensor_id") == "sensor_1"


def b_row():
    return F.col("sensor_id") == "sensor_2"


WIDE = 10 ** 9


def seqs(df):
    out = []
    for r in df.collect():
        d = r.asDict()
        a = tuple(d["a_seqs"]) if "a_seqs" in d else (d.get("seq"),)
        out.append((a, d.get("b_seq")) if "b_seq" in d else a)
    return sorted(out, key=str)


def test_single_and_combined(line_log):
    assert seqs(sq.match_where(line_log, a_row())) == [(1,), (2,), (4,), (6,)]
    cond = (a_row() & (F.col("vc") > 30)) | (F.col("ts") > 3000)
    assert seqs(sq.match_where(line_log, cond)) == [(4,), (5,), (6,)]


def test_loops(line_log):
    assert seqs(sq.match_times(line_log, a_row(), 2)) == sorted([(1, 2), (2, 4), (4, 6)], key=str)
    assert seqs(sq.match_times_range(line_log, a_row(), 2, 4)) == sorted(
        [(1, 2), (2, 4), (4, 6), (1, 2, 4), (2, 4, 6), (1, 2, 4, 6)], key=str)
    assert len(seqs(sq.match_loop_within(line_log, a_row(), 1, WIDE))) == 10
    assert seqs(sq.match_loop_within(line_log, a_row(), 2, WIDE, stop=F.col("vc") >= 40)) == [(1, 2)]
    assert seqs(sq.match_consecutive(line_log, a_row())) == [(1, 2)]
    assert len(seqs(sq.match_combinations(line_log, a_row(), WIDE))) == 6


def test_contiguity(line_log):
    assert seqs(sq.match_next(line_log, a_row(), b_row())) == [((2,), 3), ((4,), 5)]
    assert [r.a_seq for r in sq.match_not_next(line_log, a_row(), b_row()).collect()] == [1]
    assert seqs(sq.match_followed_by(line_log, a_row(), b_row())) == [((1,), 3), ((2,), 3), ((4,), 5)]
    assert seqs(sq.match_followed_by(line_log, a_row(), b_row(), veto=F.col("vc") == 20)) == [((2,), 3), ((4,), 5)]
    assert seqs(sq.match_followed_by_any(line_log, a_row(), b_row(), WIDE)) == sorted(
        [((1,), 3), ((1,), 5), ((2,), 3), ((2,), 5), ((4,), 5)], key=str)


def test_optional_and_group(line_log):
    assert seqs(sq.match_optional_pair_then_next(line_log, a_row(), b_row())) == sorted(
        [((1, 2), 3), ((2, 4), 5), ((), 3), ((), 5)], key=str)
    g = sq.match_group_twice(line_log, a_row(), b_row()).collect()
    assert [(tuple(r.a_seqs), tuple(r.b_seqs)) for r in g] == [((2, 4), (3, 5))]


def test_within_is_strict(spark):
    rows = [(1, "sensor_1", 1000, 10), (2, "sensor_2", 4000, 50), (3, "sensor_1", 5000, 10), (4, "sensor_2", 7000, 50)]
    st = sq.Stream(spark.createDataFrame(rows, SCHEMA).withColumn("k", F.lit("all")), "k", "ts_ms", "seq")
    assert seqs(sq.match_next(st, a_row(), b_row(), max_gap=2999)) == [((3,), 4)]


def test_greedy_loop(spark):
    # Levels and ids of a seven-row case where a 30 cm reading fits both the loop and the end step.
    rows = [(1, "sensor_1", 1000, 10), (2, "sensor_1", 2000, 20), (3, "sensor_1", 3000, 30),
            (4, "sensor_2", 4000, 30), (5, "sensor_1", 4000, 40), (6, "sensor_2", 5000, 50),
            (7, "sensor_2", 6000, 60)]
    st = sq.Stream(spark.createDataFrame(rows, SCHEMA).withColumn("k", F.lit("all")), "k", "ts_ms", "seq")
    got = seqs(sq.match_greedy_loop_then(st, a_row(), 2, 3, F.col("vc") == 30))
    assert got == sorted([((1, 2, 3), 4), ((2, 3), 4)], key=str)


def test_running_top_three_carries_over_a_bucket_of_nulls(spark):
    """Width 3: seq 3-5 form a bucket with no level at all, between valued buckets."""
    levels = [5, 9, None, None, None, 7, 3, 10, 1]
    df = spark.createDataFrame([(i + 1, "sensor_1", (i + 1) * 1000, v) for i, v in enumerate(levels)], SCHEMA)
    got = per_sensor(running.running_top_n(df, ["sensor_id"], "vc", 3, width=3), "top3")["sensor_1"]
    assert got == [[5], [9, 5], [9, 5], [9, 5], [9, 5], [9, 7, 5], [9, 7, 5], [10, 9, 7], [10, 9, 7]]
