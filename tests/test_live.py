"""Live jobs: closed logs give the table's rows, however the log is cut into files."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from compare import diff, duck, spark_rows
from testdata import data_root
from tidewater.plans import feed, live, orders, patterns, sensors
from tidewater.sources.tables import SCHEMAS, load
from tidewater.streaming import jobs
from tidewater.streaming.routing import start_routing

#: Live jobs, the order in which their log arrives, and what they must return.
JOBS = {
    live.order_pay_timeouts_stream: ("order_events", orders.ORDER_PAY_TIMEOUTS_SQL),
    live.order_status_stream: ("order_events", orders.ORDER_STATUS_SQL),
    live.login_failure_alerts_stream: ("login_events", orders.LOGIN_FAILURE_ALERTS_SQL),
    live.login_failure_alerts_once_stream: ("login_events", orders.LOGIN_FAILURE_ALERTS_ONCE_SQL),
    live.login_break_ins: ("login_events", live.LOGIN_BREAK_INS_SQL),
    live.login_failures_by_ip: ("login_events", live.LOGIN_FAILURES_BY_IP_SQL),
    live.accounts_per_address: ("login_events", live.ACCOUNTS_PER_ADDRESS_SQL),
    live.sensor_silence_alerts: ("readings", live.SENSOR_SILENCE_ALERTS_SQL),
    live.running_vc_sum_stream: ("readings", sensors.RUNNING_VC_SUM_SQL),
    live.vc_sum_changelog_stream: ("readings", sensors.VC_SUM_CHANGELOG_SQL),
    live.vc_jump_alerts_stream: ("readings", sensors.VC_JUMP_ALERTS_SQL),
    live.vc_sum_per_3_readings_stream: ("readings", sensors.VC_SUM_PER_3_READINGS_SQL),
    live.vc_sum_count_sliding_stream: ("readings", sensors.VC_SUM_COUNT_SLIDING_SQL),
    live.running_three_highest_vc_stream: ("readings", sensors.RUNNING_THREE_HIGHEST_VC_SQL),
    live.record_level_alerts: ("readings", live.RECORD_LEVEL_ALERTS_SQL),
    live.vc_outliers: ("readings", live.VC_OUTLIERS_SQL),
    live.level_surges: ("readings", live.LEVEL_SURGES_SQL),
    live.match_within_stream: ("readings", patterns.MATCH_WITHIN_SQL),
    live.match_followed_by_stream: ("readings", live.MATCH_FOLLOWED_BY_STREAM_SQL),
    live.match_not_followed_by_stream: ("readings", live.MATCH_NOT_FOLLOWED_BY_STREAM_SQL),
    live.feed_without_redeliveries: ("sensor_feed", live.FEED_WITHOUT_REDELIVERIES_SQL),
    live.feed_switch_routing: ("sensor_feed", live.FEED_SWITCH_ROUTING_SQL),
    live.payment_reconciliation: ("order_events", live.PAYMENT_RECONCILIATION_SQL),
    live.unconfirmed_payments: ("order_events", live.UNCONFIRMED_PAYMENTS_SQL),
}
#: The second log that a job reads.
ALSO = {live.feed_switch_routing: "route_switches", live.payment_reconciliation: "receipts", live.unconfirmed_payments: "receipts"}
ORDER = {"sensor_feed": "msg_offset"}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_odd_rows(spark, job):
    """Nulls, repeated rows and repeated keys."""
    assert diff(job(spark, data_root("odd")), duck(data_root("odd")), JOBS[job][1]) is None


def in_parts(spark, *names, parts=3):
    """Copies of small tables as several files, each of which arrived later than the one before."""
    root = tempfile.mkdtemp(prefix="tidewater-parts-")
    for name in names:
        order, rows = ORDER.get(name, "seq"), load(spark, data_root("sf0.001"), name)
        edges = rows.approxQuantile(order, [part / parts for part in range(parts + 1)], 0.0)
        for part in range(parts):
            chosen = (F.col(order) > edges[part]) & (F.col(order) <= edges[part + 1]) if part else F.col(order) <= edges[1]
            rows.where(chosen).coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")
    return root


@pytest.fixture
def one_file_a_batch(monkeypatch):
    def load_stream(spark, root, name):
        return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 1).parquet(f"{root}/{name}.parquet")
    monkeypatch.setattr("tidewater.streaming.jobs.load_stream", load_stream)
    monkeypatch.setattr(live, "load_stream", load_stream)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_batches_in_arrival_order(spark, one_file_a_batch, job):
    """Rows come late across batches, and the job is restarted before the log is closed."""
    name, sql = JOBS[job]
    root = in_parts(spark, *{name, ALSO.get(job, name)})
    assert diff(job(spark, root), duck(data_root("sf0.001")), sql) is None


@pytest.mark.parametrize("switches_first", [False, True])
def test_routing_waits_for_the_control_stream(spark, switches_first):
    """Messages that are read long before the switch in force are routed by it all the same."""
    base = tempfile.mkdtemp(prefix="tidewater-routing-")
    messages = spark.createDataFrame([(i, f"m{i}", i * 10) for i in range(10)], "msg_offset long, payload string, ms long")
    switches = spark.createDataFrame([(25, 0, "1"), (55, 1, "2"), (55, 2, "x"), (1000, 3, "1")], "ms long, seq long, mode string")
    for rows, name in ((messages, "messages"), (switches, "switches")):
        rows.limit(0).write.parquet(f"{base}/{name}")
    for rows, name in ((switches, "switches"), (messages, "messages"))[::1 if switches_first else -1]:
        rows.write.mode("append").parquet(f"{base}/{name}")
        streams = (spark.readStream.schema(df.schema).parquet(f"{base}/{n}") for df, n in ((messages, "messages"), (switches, "switches")))
        jobs.run_available(start_routing(*streams, F.coalesce("mode", F.lit("none")), f"{base}/out", f"{base}/checkpoint"))
    got = jobs.all_batches(spark, f"{base}/out/routed", "msg_offset long, payload string, route string").collect()
    assert sorted((r.msg_offset, r.route) for r in got) == [(i, "none" if i < 3 else "1" if i < 6 else "x") for i in range(10)]


@pytest.mark.parametrize("data", ["sf0.001", "odd", "parts"])
def test_late_windows_fire_as_on_the_table(spark, request, data):
    source = data_root("sf0.001" if data == "parts" else data)
    root = source
    if data == "parts":
        request.getfixturevalue("one_file_a_batch")
        root = in_parts(spark, "readings", parts=5)
    assert spark_rows(live.sensor_window_late_capture_stream(spark, root)) == spark_rows(sensors.sensor_window_late_capture(spark, source))


@pytest.mark.parametrize("data", ["sf0.001", "odd", "parts"])
def test_rising_levels(spark, request, data):
    source = data_root("sf0.001" if data == "parts" else data)
    root = source
    if data == "parts":
        request.getfixturevalue("one_file_a_batch")
        root = in_parts(spark, "readings", parts=8)
    assert spark_rows(live.vc_rise_alerts_stream(spark, root)) == spark_rows(sensors.vc_rise_alerts(spark, source))


def test_rising_levels_are_worked_out_once_a_batch(spark, monkeypatch):
    """One stream gives the alerts and passes the readings on, also those without a level or sensor and repeated ones."""
    base, worked_out = tempfile.mkdtemp(prefix="tidewater-rises-"), []
    real = live.timers.rise_alerts
    monkeypatch.setattr(live.timers, "rise_alerts", lambda *a, **b: worked_out.append(1) or real(*a, **b))
    batches = [[(1, "a", 0, 5), (2, "a", 3000, 6), (2, "a", 3000, 6), (3, "b", 3000, None), (4, None, 4000, 1), (5, "a", 20_000, 7)],
               [(6, "a", 9000, 9), (7, "a", 26_000, 8), (8, "b", 60_000, 1), (9, "c", None, 1)]]
    spark.createDataFrame([], live.READING).write.parquet(f"{base}/readings")
    for rows in batches:
        spark.createDataFrame(rows, live.READING).write.mode("append").parquet(f"{base}/readings")
        jobs.run_available(live.start_rise_alerts(spark.readStream.schema(live.READING).parquet(f"{base}/readings"), f"{base}/out", f"{base}/checkpoint", delay_ms=15_000))
    assert len(worked_out) == len(batches)
    alerts = jobs.all_batches(spark, f"{base}/out/results", "sensor_id string, armed_seq long, fire_ts_ms long").drop("batch_id")
    on_table = real(spark.createDataFrame(sum(batches, []), live.READING).where("ts_ms is not null"), ["sensor_id"], "ts_ms", "seq", "vc", 4999, restart=False)
    assert spark_rows(alerts) == spark_rows(on_table.where(F.col("fire_ts_ms") < 60_000 - 15_000)) and alerts.count() == 3
    passed_on = jobs.all_batches(spark, f"{base}/out/readings", live.READING).drop("batch_id").collect()
    assert sorted(map(str, map(tuple, passed_on))) == sorted(str(r) for rows in batches for r in rows if r[2] is not None)


@pytest.mark.parametrize("batches", [False, True])
def test_feed_totals(spark, request, batches):
    root = data_root("sf0.001")
    con = duck(root)
    parsed = feed.sensor_feed_ingest(spark, root).toPandas()
    con.register("parsed", parsed)
    if batches:
        request.getfixturevalue("one_file_a_batch")
        root = in_parts(spark, "sensor_feed")
    totals = live.feed_window_totals(spark, root)
    assert diff(totals, con, live.FEED_WINDOW_TOTALS_SQL) is None
    assert totals.agg(F.sum(F.col("n") + F.col("expired"))).first()[0] == len(parsed)


def test_visits_end_as_soon_as_nothing_can_join_them(spark):
    """Late clicks join visits of earlier batches, and only visits still open are remembered."""
    base, day = tempfile.mkdtemp(prefix="tidewater-visits-"), 86_400
    schema = "user_id long, behavior string, ts long"
    batches = [
        [(1, "pv", 0), (1, "pv", 0), (1, "buy", 1800), (1, "pv", 3601), (None, "cart", 10), (None, None, 20), (2, "pv", None), (3, "pv", day - 3600), (3, "fav", day)],
        [(3, "other", day - 1800), (1, "pv", 5), (4, "pv", 3 * day)],  # the second is too late
        [],
    ]
    finished = [{(1, 0, 1800, 2, 0, 0, 1), (1, 3601, 3601, 1, 0, 0, 0), (None, 10, 20, 0, 1, 0, 0)}, {(3, day - 3600, day, 1, 0, 1, 0)}, set()]
    spark.createDataFrame([], schema).write.parquet(f"{base}/clicks")
    seen = set()
    for clicks, new in zip(batches, finished, strict=True):
        spark.createDataFrame(clicks, schema).write.mode("append").parquet(f"{base}/clicks")
        jobs.run_available(live.start_visits(spark.readStream.schema(schema).parquet(f"{base}/clicks"), f"{base}/out", f"{base}/checkpoint"))
        rows = jobs.all_batches(spark, f"{base}/out/results", live.VISIT_SCHEMA).withColumns({t: F.unix_seconds(t) for t in ("visit_start", "visit_end")})
        got = [tuple(r) for r in rows.drop("batch_id").collect()]
        assert len(got) == len(set(got)) and set(got) - seen == new
        seen |= new
    remembered = jobs.all_batches(spark, f"{base}/out/remembered/open", live.OPEN_VISIT)
    assert {r.user_id for r in remembered.where(F.col("batch_id") == remembered.agg(F.max("batch_id")).first()[0]).collect()} == {4}


def test_visits_in_batches(spark, one_file_a_batch, monkeypatch):
    """Clicks that come in several files, in any order within the allowance, give the table's visits."""
    root, clicks = tempfile.mkdtemp(prefix="tidewater-parts-"), load(spark, data_root("sf0.001"), "user_behavior")
    span = clicks.agg(F.max("ts") - F.min("ts")).first()[0]
    monkeypatch.setattr(live.start_visits, "__defaults__", (live.VISIT_GAP_S, span, None))
    for part in range(3):
        clicks.where(F.pmod(F.hash("user_id", "ts"), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(f"{root}/user_behavior.parquet")
    assert diff(live.shop_visits(spark, root), duck(data_root("sf0.001")), live.SHOP_VISITS_SQL) is None
