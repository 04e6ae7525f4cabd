"""The streaming forms give the table results, also across a stop and restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import diff, duck
from testdata import data_root
from tidewater.plans import feed as feed_plans
from tidewater.plans import sensors, text
from tidewater.sources.tables import READINGS, SENSOR_FEED
from tidewater.streaming import jobs


def _split(spark, root, table, parts, by):
    """Write a table as ``parts`` files in arrival order, the way a log arrives."""
    d = tempfile.mkdtemp(prefix="tidewater-stream-", dir="/tmp")
    df = spark.read.parquet(os.path.join(root, f"{table}.parquet"))
    bounds = df.approxQuantile(by, [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col(by) > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col(by) <= edges[i + 1])
        df.where(cond).coalesce(1).write.parquet(os.path.join(d, f"part={i:03d}"))
    flat = tempfile.mkdtemp(prefix="tidewater-flat-", dir="/tmp")
    for i in range(parts):
        sub = os.path.join(d, f"part={i:03d}")
        for name in os.listdir(sub):
            if name.endswith(".parquet"):
                os.link(os.path.join(sub, name), os.path.join(flat, f"{i:03d}-{name}"))
    return flat


def test_resumable_count_survives_restart(spark):
    root = data_root("sf0.01")
    src = _split(spark, root, "readings", 6, "seq")
    base = tempfile.mkdtemp(prefix="tidewater-count-", dir="/tmp")
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    # The first run drains the source; restarts from the same checkpoint find nothing
    # new and must not count anything twice.
    jobs.run_available(jobs.sensor_counts(spark, src, out, ckpt))
    jobs.run_available(jobs.sensor_counts(spark, src, out, ckpt))
    jobs.run_available(jobs.sensor_counts(spark, src, out, ckpt))
    result = jobs.latest_snapshot(spark, out).select("sensor_id", F.col("n").cast("long").alias("n"))
    assert diff(result, duck(root), "select sensor_id, count(*)::bigint as n from readings group by sensor_id") is None


def test_resumable_count_restart_midway(spark):
    root = data_root("sf0.01")
    src_all = _split(spark, root, "readings", 6, "seq")
    names = sorted(os.listdir(src_all))
    src = tempfile.mkdtemp(prefix="tidewater-grow-", dir="/tmp")
    for n in names[:3]:
        os.link(os.path.join(src_all, n), os.path.join(src, n))
    base = tempfile.mkdtemp(prefix="tidewater-count2-", dir="/tmp")
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    jobs.run_available(jobs.sensor_counts(spark, src, out, ckpt))
    for n in names[3:]:
        os.link(os.path.join(src_all, n), os.path.join(src, n))
    jobs.run_available(jobs.sensor_counts(spark, src, out, ckpt))
    result = jobs.latest_snapshot(spark, out).select("sensor_id", F.col("n").cast("long").alias("n"))
    assert diff(result, duck(root), "select sensor_id, count(*)::bigint as n from readings group by sensor_id") is None


def test_word_count_stream_equals_table(spark):
    root = data_root("sf0.01")
    lines = text.load(spark, root, "text_lines")
    d = tempfile.mkdtemp(prefix="tidewater-text-", dir="/tmp")
    # One file per source name, one line per line (lines hold no line breaks).
    for i, part in enumerate(lines.select("line").randomSplit([1.0] * 3, seed=3)):
        with open(os.path.join(d, f"lines-{i}.txt"), "w", encoding="utf-8", newline="\n") as fh:
            for r in part.collect():
                fh.write(r.line + "\n")
    base = tempfile.mkdtemp(prefix="tidewater-wc-", dir="/tmp")
    out = os.path.join(base, "out")
    jobs.run_available(jobs.word_counts(spark, d, out, os.path.join(base, "ckpt")))
    streamed = jobs.latest_snapshot(spark, out)
    assert diff(streamed, duck(root), text.WORD_COUNT_SQL) is None


def test_tumbling_stream_equals_table(spark):
    """All windows, those still open when the input ends included."""
    root = data_root("sf0.01")
    out = jobs.run_to_end(spark, root, "readings", "ts_ms", 1000, lambda rows, out, checkpoint: jobs.tumbling_sums(spark, rows, out, checkpoint))
    streamed = spark.read.parquet(out).drop("batch_id")
    assert diff(streamed, duck(root), sensors.SENSOR_TUMBLING_SUMS_SQL) is None


def test_feed_ingest_stream_equals_table(spark):
    root = data_root("sf0.01")
    src = _split(spark, root, "sensor_feed", 4, "msg_offset")
    base = tempfile.mkdtemp(prefix="tidewater-feed-", dir="/tmp")
    good, bad, ckpt = (os.path.join(base, n) for n in ("good", "bad", "ckpt"))
    jobs.run_available(jobs.feed_ingest(spark, src, good, bad, ckpt))
    jobs.run_available(jobs.feed_ingest(spark, src, good, bad, ckpt))
    got = spark.read.parquet(good).drop("batch_id")
    assert diff(got, duck(root), feed_plans.SENSOR_FEED_INGEST_SQL) is None
    quarantined = spark.read.parquet(bad).drop("batch_id")
    assert got.count() + quarantined.count() == spark.read.schema(SENSOR_FEED).parquet(
        os.path.join(root, "sensor_feed.parquet")).count()


def test_feed_ingest_parses_each_message_once(spark, monkeypatch):
    read = spark.sparkContext.accumulator(0)
    classify = jobs.feed.classify

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(jobs.feed, "classify", lambda df: classify(df.mapInArrow(counted, df.schema)))
    src = _split(spark, data_root("sf0.001"), "sensor_feed", 2, "msg_offset")
    base = tempfile.mkdtemp(prefix="tidewater-feed-", dir="/tmp")
    good, bad, ckpt = (os.path.join(base, n) for n in ("good", "bad", "ckpt"))
    jobs.run_available(jobs.feed_ingest(spark, src, good, bad, ckpt))
    assert read.value == spark.read.parquet(good).count() + spark.read.parquet(bad).count() > 0


def test_topic_relay_stream_equals_table(spark):
    root = data_root("sf0.01")
    src = _split(spark, root, "sensor_feed", 3, "msg_offset")
    base = tempfile.mkdtemp(prefix="tidewater-relay-", dir="/tmp")
    out = os.path.join(base, "out")
    jobs.run_available(jobs.topic_relay(spark, src, out, os.path.join(base, "ckpt")))
    got = spark.read.parquet(out).select("msg_offset", "value")
    assert diff(got, duck(root), feed_plans.SENSOR_TOPIC_RELAY_SQL) is None
    assert spark.read.parquet(out).where(F.col("key").isNotNull()).count() == 0


def test_readings_schema_is_declared():
    assert [f.name for f in READINGS.fields] == ["seq", "sensor_id", "ts_ms", "vc"]


def _stream_dirs(name):
    base = tempfile.mkdtemp(prefix=f"tidewater-{name}-", dir="/tmp")
    return os.path.join(base, "out"), os.path.join(base, "ckpt")


def test_count_jobs_stream_equal_table(spark):
    from tidewater.plans import shop
    from tidewater.sources.tables import AD_CLICK_LOG, MARKETING_EVENTS, USER_BEHAVIOR
    root = data_root("sf0.01")
    con = duck(root)
    ub = _split(spark, root, "user_behavior", 3, "ts")
    out, ck = _stream_dirs("pv")
    jobs.run_available(jobs.grouped_counts(spark, ub, USER_BEHAVIOR, [], out, ck, F.col("behavior") == "pv", "pv"))
    assert diff(jobs.latest_snapshot(spark, out), con, shop.PAGE_VIEW_COUNT_SQL) is None
    out, ck = _stream_dirs("uv")
    jobs.run_available(jobs.distinct_count(spark, ub, USER_BEHAVIOR, "user_id", out, ck, F.col("behavior") == "pv"))
    assert diff(jobs.latest_snapshot(spark, out), con, shop.UNIQUE_VISITOR_COUNT_SQL) is None
    me = _split(spark, root, "marketing_events", 3, "ts_ms")
    out, ck = _stream_dirs("chan")
    jobs.run_available(jobs.grouped_counts(spark, me, MARKETING_EVENTS, ["channel", "behavior"], out, ck))
    assert diff(jobs.latest_snapshot(spark, out), con, shop.CHANNEL_BEHAVIOR_COUNTS_SQL) is None
    ads = _split(spark, root, "ad_click_log", 3, "ts")
    out, ck = _stream_dirs("ads")
    jobs.run_available(jobs.grouped_counts(spark, ads, AD_CLICK_LOG, ["province", "ad_id"], out, ck, name="clicks"))
    assert diff(jobs.latest_snapshot(spark, out), con, shop.AD_CLICKS_BY_PROVINCE_SQL) is None


def test_sql_view_on_stream_equals_table(spark):
    root = data_root("sf0.01")
    src = _split(spark, root, "readings", 3, "seq")
    out, ck = _stream_dirs("sqlview")
    sql = "SELECT seq, sensor_id, ts_ms, vc FROM readings_stream WHERE sensor_id = 'sensor_1'"
    jobs.run_available(jobs.sql_on_stream(spark, src, READINGS, "readings_stream", sql, out, ck))
    got = spark.read.parquet(out).drop("batch_id")
    assert diff(got, duck(root), sensors.SQL_VIEW_QUERY_SQL) is None


def _rows_of(df, cols):
    return {tuple(r[c] for c in cols) for r in df.select(*cols).collect()}


def _max_of(spark, root, table, col, where=None):
    df = spark.read.parquet(os.path.join(root, f"{table}.parquet"))
    if where is not None:
        df = df.where(where)
    return df.agg(F.max(col)).first()[0]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_rise_alerts_stream_equals_table(spark, data):
    """Timers fire once the watermark passes the deadline; deadlines armed at the very end
    stay armed on the stream (the watermark stops at the last reading), so only those may
    be missing."""
    from tidewater.streaming import keyed
    root = data_root(data)
    src = _split(spark, root, "readings", 5, "ts_ms")
    last = _max_of(spark, root, "readings", "ts_ms", F.col("vc").isNotNull())
    cols = ["sensor_id", "armed_seq", "fire_ts_ms"]
    for restart, table_fn in [(False, sensors.vc_rise_alerts), (True, sensors.vc_rise_alerts_restart)]:
        out, ckpt = _stream_dirs("rise")
        jobs.run_available(keyed.rise_alerts_job(spark, src, out, ckpt, restart=restart, delay="0 seconds"))
        got = _rows_of(spark.read.parquet(out), cols)
        want = _rows_of(table_fn(spark, root), cols)
        assert got <= want
        assert len(got) == len(spark.read.parquet(out).collect())
        missing = want - got
        assert all(fire >= last - 1 for _, _, fire in missing), sorted(missing)[:5]
        assert len(got) > 0 or data == "odd"


def test_rise_alerts_stream_survives_restart_midway(spark):
    """Armed deadlines are timers in the checkpointed state: a restart between batches
    fires them exactly as one uninterrupted run would."""
    from tidewater.streaming import keyed
    root = data_root("sf0.01")
    src_all = _split(spark, root, "readings", 6, "ts_ms")
    names = sorted(os.listdir(src_all))
    src = tempfile.mkdtemp(prefix="tidewater-grow-", dir="/tmp")
    for n in names[:2]:
        os.link(os.path.join(src_all, n), os.path.join(src, n))
    out, ckpt = _stream_dirs("rise-restart")
    jobs.run_available(keyed.rise_alerts_job(spark, src, out, ckpt, delay="0 seconds"))
    for n in names[2:]:
        os.link(os.path.join(src_all, n), os.path.join(src, n))
    jobs.run_available(keyed.rise_alerts_job(spark, src, out, ckpt, delay="0 seconds"))
    cols = ["sensor_id", "armed_seq", "fire_ts_ms"]
    got_df = spark.read.parquet(out)
    got = _rows_of(got_df, cols)
    assert len(got) == got_df.count()
    want = _rows_of(sensors.vc_rise_alerts(spark, root), cols)
    assert got <= want
    last = _max_of(spark, root, "readings", "ts_ms", F.col("vc").isNotNull())
    assert all(fire >= last - 1 for _, _, fire in want - got)
