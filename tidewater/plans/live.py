"""Jobs on live logs.

Each operator takes streaming DataFrames, from files or from a topic, and its
allowance for late rows. The jobs ``(spark, root)`` read whole tables as streams, with
state and progress in a checkpoint below the shared checkpoint folder, and return what
the outputs hold once the log is closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidewater.operators import alerts, running, sequences, timers, windows
from tidewater.plans import orders, patterns
from tidewater.plans.sensors import DEFAULT_ROUTE, ROUTES
from tidewater.session import ensure_utc, scratch_path
from tidewater.sources import feed
from tidewater.sources.tables import load_stream
from tidewater.streaming import keyed
from tidewater.streaming.carried import Hold, Tables, last_rows, latest, start_carrying, start_in_arrival_order, start_within_reach
from tidewater.streaming.jobs import END_S, all_batches, append_sink, run_all_to_end, run_available, run_to_end, start
from tidewater.streaming.late_windows import FIRINGS, OPEN, start_late_windows, window_step
from tidewater.streaming.order_status import STATUS, start_order_status
from tidewater.streaming.routing import start_routing

VISIT_GAP_S = 1800
VISIT_SCHEMA = "user_id long, visit_start timestamp, visit_end timestamp, views long, carts long, favs long, buys long"
OPEN_VISIT = "user_id long, first long, last long, views long, carts long, favs long, buys long"
VISIT_KINDS = {"views": "pv", "carts": "cart", "favs": "fav", "buys": "buy"}
#: Fixed windows of the feed's totals, and how late its readings may be, in ms.
TOTALS_MS, DISORDER_MS, LATENESS_MS = 5000, 3000, 2000
#: How far each log's rows can arrive behind newer ones.
ORDER_DELAY_S, LOGIN_DELAY_S, CLICK_DELAY_S, READING_DELAY_MS, SWITCH_DELAY_MS = 120, 60, 25_200, 3_600_000, 0
#: How long a sensor may send nothing.
SILENCE_MS = 5000
RECEIPT_DELAY = "20 minutes"
PAIR = ("key string, tx_id string, pay struct<seq: long, order_id: long, event_time: long>, "
        "receipt struct<seq: long, pay_channel: string, event_time: long>, status string")
READING = "seq long, sensor_id string, ts_ms long, vc int"
LOGIN = "seq long, user_id long, event_type string, event_time long"
LOGIN_ALERT = "user_id long, seq long, prev_seq long, event_time long, prev_time long"
MESSAGE = "msg_offset long, topic string, msg_key string, payload string, arrived_at timestamp"


def _closed(spark: SparkSession, root: str, name: str, time: str, per_second: int, job, schema: str) -> DataFrame:
    """All ``results`` that ``job`` gives for the table ``name``, read as a stream and closed."""
    ensure_utc(spark)
    return all_batches(spark, run_to_end(spark, root, name, time, per_second, job) + "/results", schema).drop("batch_id")


def _drained(spark: SparkSession, name: str, job) -> str:
    """Run ``job(out, checkpoint)`` over the input there is; returns its output folder."""
    ensure_utc(spark)
    base = scratch_path(spark, name)
    run_available(job(f"{base}/out", f"{base}/checkpoint"))
    return f"{base}/out"


def order_pay_timeouts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Whether a pay directly follows each order creation within 15 minutes, on the live log.

    Matched and timed-out creations go to folders of their own."""
    out = run_to_end(spark, root, "order_events", "event_time", 1, start_pay_timeouts)
    return all_batches(spark, f"{out}/results", "order_id long, create_seq long, create_time long, status string, pay_time long").drop("batch_id")


def start_pay_timeouts(events: DataFrame, out: str, checkpoint: str, delay_s: int = ORDER_DELAY_S, trigger: dict | None = None):
    """Start order events, at most ``delay_s`` late, into matched and timed-out creations in ``results`` below ``out``."""
    return start_within_reach(events, orders.pay_timeouts, "seq long, order_id long, event_type string, event_time long", "event_time", "create_time",
                              orders.PAY_DEADLINE_S, delay_s, out, checkpoint, per_second=1, by="status", trigger=trigger)


def order_status_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every order's status on the live log, emitted when final."""
    out = run_to_end(spark, root, "order_events", "event_time", 1, lambda events, out, checkpoint: start_order_status(events, out, checkpoint, ORDER_DELAY_S))
    return all_batches(spark, out + "/status", STATUS).drop("batch_id")


def vc_rise_alerts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Alerts for levels that keep rising for five seconds, on the live readings, which are passed on."""
    ensure_utc(spark)
    out = run_to_end(spark, root, "readings", "ts_ms", 1000, start_rise_alerts)
    return all_batches(spark, f"{out}/results", keyed.RISE_SCHEMA).drop("batch_id")


def start_rise_alerts(readings: DataFrame, out: str, checkpoint: str, duration: int = 4999, delay_ms: int = READING_DELAY_MS, trigger: dict | None = None):
    """Start readings, at most ``delay_ms`` late, into rising-level alerts in ``results`` below ``out``; ``readings`` gets the readings themselves."""
    def rises(rows: DataFrame) -> DataFrame:
        return timers.rise_alerts(rows, ["sensor_id"], "ts_ms", "seq", "vc", duration, restart=False)

    def in_force(rows: DataFrame, found: DataFrame) -> DataFrame:
        """Each sensor's last reading and one before it, which leave its timer as all of ``rows`` do."""
        last = rows.where("vc is not null").groupBy("sensor_id").agg(F.max(F.struct("ts_ms", "seq", "vc")).alias("r"))
        timer = found.groupBy("sensor_id").agg(F.max(F.struct("fire_ts_ms", "armed_seq")).alias("a"))
        armed = F.col("a.fire_ts_ms") >= F.col("r.ts_ms")
        row = F.col("r")
        lower = F.struct((F.col("a.fire_ts_ms") - duration).alias("ts_ms"), F.col("a.armed_seq").alias("seq"), (F.col("r.vc") - 1).alias("vc"))
        equal = F.struct(F.col("r.ts_ms").alias("ts_ms"), (F.col("r.seq") - 1).alias("seq"), F.col("r.vc").alias("vc"))
        rows = F.when(armed & (F.col("a.armed_seq") == F.col("r.seq")), F.array(row)).when(armed, F.array(lower, row)).otherwise(F.array(equal, row))
        return last.join(timer, "sensor_id", "left").select("sensor_id", F.explode(rows).alias("x")).select("x.seq", "sensor_id", "x.ts_ms", "x.vc")
    return start_within_reach(readings, rises, READING, "ts_ms", "fire_ts_ms", 0, delay_ms, out, checkpoint, trigger=trigger, sum_up=in_force, pass_on="readings")


def sensor_silence_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Sensors that sent nothing for five seconds, and when each came back."""
    ensure_utc(spark)
    out = run_to_end(spark, root, "readings", "ts_ms", 1000, start_silence_alerts)
    news = all_batches(spark, f"{out}/results", "sensor_id string, last long, back long")
    return (news.groupBy("sensor_id", F.col("last").alias("last_ts_ms"), (F.col("last") + SILENCE_MS).alias("alert_ts_ms"))
            .agg(F.max("back").alias("back_ts_ms")))


def start_silence_alerts(readings: DataFrame, out: str, checkpoint: str, wait_ms: int = SILENCE_MS, delay_ms: int = READING_DELAY_MS, trigger: dict | None = None):
    """Start readings, at most ``delay_ms`` late, into ``results`` below ``out``: a row when a sensor falls silent and one when it is back."""
    def last(rows: DataFrame) -> DataFrame:
        return rows.groupBy("sensor_id").agg(F.max(F.struct("ts_ms", "seq")).alias("r")).select("r.seq", "sensor_id", "r.ts_ms")
    return start_within_reach(readings, lambda rows: alerts.silences(rows, "sensor_id", "ts_ms", wait_ms), "seq long, sensor_id string, ts_ms long",
                              "ts_ms", "at", 0, delay_ms, out, checkpoint, trigger=trigger, keep=last)


SENSOR_SILENCE_ALERTS_SQL = """
with t as (select distinct sensor_id, ts_ms from readings),
n as (select *, lead(ts_ms) over (partition by sensor_id order by ts_ms) as back_ts_ms from t)
select sensor_id, ts_ms as last_ts_ms, ts_ms + 5000 as alert_ts_ms, back_ts_ms from n
where back_ts_ms is null or back_ts_ms > ts_ms + 5000
"""


def login_break_ins(spark: SparkSession, root: str) -> DataFrame:
    """Successful logins that directly follow a burst of failures: guessed passwords."""
    ensure_utc(spark)
    out = run_to_end(spark, root, "login_events", "event_time", 1, start_break_ins)
    return all_batches(spark, f"{out}/results", keyed.BREAK_IN_SCHEMA).drop("batch_id")


def start_break_ins(logins: DataFrame, out: str, checkpoint: str, gap_s: int = orders.LOGIN_GAP_S, delay_s: int = LOGIN_DELAY_S, trigger: dict | None = None):
    """Start logins, at most ``delay_s`` late, into break-ins in ``results`` below ``out``."""
    def found(rows: DataFrame) -> DataFrame:
        return alerts.failure_runs(rows, gap_s).where("burst and success is not null").select(
            "user_id", F.col("success.seq").alias("success_seq"), F.col("success.event_time").alias("success_time"), "success.ip", "fails",
            F.col("first").alias("first_fail_time"))

    def open_runs(rows: DataFrame) -> DataFrame:
        return alerts.failure_runs(rows, gap_s).where("success is null").select("user_id", "last.seq", "last.ip", "last.event_type", "last.event_time", "fails", "first", "burst")
    each = logins.withColumns({"fails": F.lit(1).cast("long"), "first": F.col("event_time"), "burst": F.lit(False)})
    return start_within_reach(each, found, "seq long, user_id long, ip string, event_type string, event_time long, fails long, first long, burst boolean",
                              "event_time", "success_time", 0, delay_s, out, checkpoint, per_second=1, trigger=trigger, keep=open_runs)


LOGIN_BREAK_INS_SQL = """
with e as (select *, count(case when event_type = 'success' then 1 end) over (partition by user_id order by event_time, seq
    rows between unbounded preceding and current row) - (event_type = 'success')::int as run,
  lag(event_time) over (partition by user_id order by event_time, seq) as before,
  lag(event_type) over (partition by user_id order by event_time, seq) as kind_before
  from login_events where event_type in ('fail', 'success')),
f as (select user_id, run, count(*) as fails, min(event_time) as first_fail_time,
  bool_or(coalesce(kind_before = 'fail' and event_time - before < 2, false)) as burst
  from e where event_type = 'fail' group by user_id, run)
select user_id, seq as success_seq, event_time as success_time, ip, fails, first_fail_time
from e join f using (user_id, run) where event_type = 'success' and burst
"""


def _in_arrival_order(spark: SparkSession, root: str, name: str, operator, schema: str, keep, result: str, at: str = "seq") -> DataFrame:
    """All results of an operator on arrival order for the table ``name``, read as a stream."""
    out = _drained(spark, f"{name}-in-order", lambda out, checkpoint: start_in_arrival_order(
        load_stream(spark, root, name), operator, schema, keep, out, checkpoint, at))
    return all_batches(spark, f"{out}/results", result).drop("batch_id")


def login_failure_alerts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Failures at most two seconds after the user's previous attempt, itself a failure."""
    return _in_arrival_order(spark, root, "login_events", orders.failure_alerts, LOGIN, last_rows(["user_id"], 1), LOGIN_ALERT)


def login_failure_alerts_once_stream(spark: SparkSession, root: str) -> DataFrame:
    """The same, but once per user until the next successful login."""
    return _in_arrival_order(spark, root, "login_events", orders.failure_alerts_once, LOGIN, alert_in_force, LOGIN_ALERT)


def alert_in_force(logins: DataFrame) -> DataFrame:
    """Each user's last attempt, and the two that raised an alert if no success came after them."""
    users = logins.groupBy("user_id").agg(F.max("seq").alias("last"), F.max(F.when(F.col("event_type") == "success", F.col("seq"))).alias("success"))
    alert = orders.failure_alerts_once(logins).groupBy("user_id").agg(F.max_by(F.array("prev_seq", "seq"), "seq").alias("pair"))
    known = users.join(alert, "user_id", "left")
    in_force = F.array_contains("pair", F.col("seq")) & (F.element_at("pair", 2) > F.coalesce("success", F.lit(-1)))
    return logins.join(known, "user_id").where((F.col("seq") == F.col("last")) | F.coalesce(in_force, F.lit(False))).select(logins.columns)


def vc_jump_alerts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Live readings that differ from their sensor's previous level by more than 10 cm."""
    return _in_arrival_order(
        spark, root, "readings", lambda rows: running.jump_alerts(rows, ["sensor_id"], "vc", 10, False).select("seq", "sensor_id", "vc", "prev_vc"),
        READING, lambda rows: last_rows(["sensor_id"], 1)(rows.where("vc is not null")), "seq long, sensor_id string, vc int, prev_vc int")


def totals_so_far(rows: DataFrame) -> DataFrame:
    """One reading for each sensor that stands for all of ``rows`` in a running total."""
    return rows.groupBy("sensor_id").agg(F.max("seq").alias("seq"), F.max("ts_ms").alias("ts_ms"), F.sum("vc").alias("vc"))


def running_vc_sum_stream(spark: SparkSession, root: str) -> DataFrame:
    """Each sensor's level total after every reading, as it arrives."""
    return _in_arrival_order(spark, root, "readings", lambda rows: running.running_sum(rows, ["sensor_id"], "vc").select("seq", "sensor_id", "vc_sum"),
                            "seq long, sensor_id string, ts_ms long, vc long", totals_so_far, "seq long, sensor_id string, vc_sum long")


def vc_sum_changelog_stream(spark: SparkSession, root: str) -> DataFrame:
    """Changes of each sensor's level total on the live readings: the old total taken back, the new one given."""
    return _in_arrival_order(spark, root, "readings", lambda rows: running.sum_changelog(rows, ["sensor_id"], "vc"),
                            "seq long, sensor_id string, ts_ms long, vc long", totals_so_far, "sensor_id string, seq long, is_add boolean, vc_sum long")


def vc_sum_per_3_readings_stream(spark: SparkSession, root: str) -> DataFrame:
    """Level totals of every three readings of a sensor, as soon as the third is there."""
    return _in_arrival_order(spark, root, "readings", lambda rows: windows.count_tumbling(rows, ["sensor_id"], "vc", 3), READING,
                            last_rows(["sensor_id"], 0, 3), "sensor_id string, first_seq long, last_seq long, vc_sum long", "last_seq")


def vc_sum_count_sliding_stream(spark: SparkSession, root: str) -> DataFrame:
    """At every second reading of a sensor, the level total of the last up to three."""
    return _in_arrival_order(spark, root, "readings", lambda rows: windows.count_sliding(rows, ["sensor_id"], "vc", 3, 2, False), READING,
                            last_rows(["sensor_id"], 2, 2), "sensor_id string, first_seq long, last_seq long, n long, vc_sum long", "last_seq")


def running_three_highest_vc_stream(spark: SparkSession, root: str) -> DataFrame:
    """After each live reading, the three highest levels that its sensor has shown so far."""
    return _in_arrival_order(spark, root, "readings", lambda rows: running.running_top_n(rows, ["sensor_id"], "vc", 3), READING,
                            three_highest, "seq long, sensor_id string, top3 array<int>")


def three_highest(rows: DataFrame) -> DataFrame:
    """The readings with each sensor's three highest levels."""
    place = F.row_number().over(W.partitionBy("sensor_id").orderBy(F.col("vc").desc(), "seq"))
    return rows.where("vc is not null").withColumn("__i", place).where("__i <= 3").drop("__i")


def record_level_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Readings higher than the third highest of all their sensor's earlier ones."""
    return _in_arrival_order(
        spark, root, "readings", lambda rows: alerts.record_alerts(rows, ["sensor_id"], "vc").select("seq", "sensor_id", "ts_ms", "vc", "place", "pushed_out"),
        READING, three_highest, "seq long, sensor_id string, ts_ms long, vc int, place int, pushed_out int")


RECORD_LEVEL_ALERTS_SQL = """
with r as (select * from readings where vc is not null),
e as (select r.*, list_reverse_sort(list(vc) over (partition by sensor_id order by seq rows between unbounded preceding and 1 preceding)) as earlier from r)
select seq, sensor_id, ts_ms, vc, (1 + len(list_filter(earlier, lambda x: x >= vc)))::int as place, earlier[3] as pushed_out
from e where vc > earlier[3]
"""


def vc_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Readings more than three standard deviations from the mean of their sensor's 20 before."""
    return _in_arrival_order(
        spark, root, "readings", lambda rows: alerts.outliers(rows, ["sensor_id"], "vc").select(
            "seq", "sensor_id", "ts_ms", "vc", F.col("mean").alias("mean_vc"), F.col("stddev").alias("stddev_vc")),
        READING, lambda rows: last_rows(["sensor_id"], 20)(rows.where("vc is not null")),
        "seq long, sensor_id string, ts_ms long, vc int, mean_vc double, stddev_vc double")


VC_OUTLIERS_SQL = """
with s as (select *, count(*) over w as n, sum(vc::bigint) over w as s, sum(vc::bigint * vc) over w as q from readings where vc is not null
  window w as (partition by sensor_id order by seq rows between 20 preceding and 1 preceding))
select seq, sensor_id, ts_ms, vc, s / 20 as mean_vc, sqrt((20 * q - s * s)::double) / 20 as stddev_vc
from s where n = 20 and (20 * vc - s) * (20 * vc - s) > 9 * (20 * q - s * s)
"""


def accounts_per_address(spark: SparkSession, root: str) -> DataFrame:
    """How many accounts each address holds, whenever that changes. An account belongs to the address of its last login."""
    def successes(rows: DataFrame) -> DataFrame:
        return rows.where((F.col("event_type") == "success") & F.col("ip").isNotNull())
    return _in_arrival_order(
        spark, root, "login_events", lambda rows: alerts.membership_changes(successes(rows), "user_id", "ip").withColumnsRenamed(
            {"old": "old_accounts", "new": "new_accounts"}), "seq long, user_id long, ip string, event_type string",
        lambda rows: last_rows(["user_id"], 1)(successes(rows)), "seq long, ip string, old_accounts long, new_accounts long")


ACCOUNTS_PER_ADDRESS_SQL = """
with e as (select *, lag(ip) over (partition by user_id order by seq) as was from login_events where event_type = 'success' and ip is not null),
c as (select seq, ip, 1 as step from e where was is distinct from ip union all select seq, was, -1 from e where was <> ip),
t as (select *, (sum(step) over (partition by ip order by seq))::bigint as new_accounts from c)
select seq, ip, new_accounts - step as old_accounts, new_accounts from t
"""


def level_surges(spark: SparkSession, root: str) -> DataFrame:
    """Sudden rises of a sensor's level: how high each went and when the level was back."""
    def surges(rows: DataFrame) -> DataFrame:
        return alerts.surges(rows, "sensor_id", "ts_ms", "vc").select(
            "sensor_id", "start_seq", F.col("start_ts").alias("start_ts_ms"), F.col("base").alias("base_vc"), F.col("peak").alias("peak_vc"),
            F.col("rows").alias("readings"), "back_seq", F.col("back_ts").alias("back_ts_ms"))

    def job(readings: DataFrame, out: str, checkpoint: str):
        return start_within_reach(readings, surges, READING, "ts_ms", "start_ts_ms", 60_000, READING_DELAY_MS, out, checkpoint, before=60_000)
    return all_batches(spark, run_to_end(spark, root, "readings", "ts_ms", 1000, job) + "/results",
                       "sensor_id string, start_seq long, start_ts_ms long, base_vc int, peak_vc int, readings long, back_seq long, back_ts_ms long").drop("batch_id")


LEVEL_SURGES_SQL = """
with r as (select *, lag(vc) over w as base, lag(ts_ms) over w as before, row_number() over w as i from readings where vc is not null
  window w as (partition by sensor_id order by ts_ms, seq)),
s as (select * from r where vc > base + 10 and ts_ms - before < 60000),
b as (select s.sensor_id, s.seq, min(r.i) as back from s join r on r.sensor_id = s.sensor_id and r.i > s.i and r.ts_ms - s.ts_ms < 60000 and r.vc <= s.base group by all),
p as (select s.sensor_id, s.seq, s.ts_ms, s.base, b.back, max(r.vc) as peak, count(*) as n from s left join b using (sensor_id, seq)
  join r on r.sensor_id = s.sensor_id and r.i >= s.i and r.ts_ms - s.ts_ms < 60000 and (b.back is null or r.i < b.back) group by all)
select p.sensor_id, p.seq as start_seq, p.ts_ms as start_ts_ms, base as base_vc, peak as peak_vc, n as readings, e.seq as back_seq, e.ts_ms as back_ts_ms
from p left join (select sensor_id, i, seq, ts_ms from r) e on e.sensor_id = p.sensor_id and e.i = p.back
"""


def feed_without_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    """The feed's messages but for those that already came up to an hour before."""
    hour = 3_600_000_000

    def first_ones(rows: DataFrame) -> DataFrame:
        # Messages are told apart by a digest, so that long payloads are not sorted.
        marked = rows.withColumn("mark", F.sha2(F.to_json(F.struct("topic", "payload")), 256))
        return alerts.without_repeats(marked, "mark", "us", "msg_offset", hour, hour).drop("mark")

    def job(messages: DataFrame, out: str, checkpoint: str):
        return start_within_reach(messages.withColumn("us", F.unix_micros("arrived_at")), first_ones, MESSAGE + ", us long", "us", "us", 0, 0,
                                  out, checkpoint, before=hour, per_second=1_000_000)
    return all_batches(spark, run_to_end(spark, root, "sensor_feed", "arrived_at", 1, job) + "/results", MESSAGE).drop("batch_id")


FEED_WITHOUT_REDELIVERIES_SQL = """
select msg_offset, topic, msg_key, payload, arrived_at from sensor_feed
qualify coalesce(arrived_at - lag(arrived_at) over (partition by topic, payload order by arrived_at, msg_offset) > interval 1 hour, true)
"""


def start_patterns(readings: DataFrame, match, within_ms: int, out: str, checkpoint: str, delay_ms: int = READING_DELAY_MS, trigger: dict | None = None):
    """Start a sequence pattern over live readings into ``results`` below ``out``.

    ``match`` is one of :mod:`tidewater.operators.sequences` for a ``Stream``. Matches
    that take ``within_ms`` or longer do not count, so readings older than that are forgotten.
    """
    def found(rows: DataFrame) -> DataFrame:
        return match(sequences.Stream(rows, "sensor_id", "ts_ms", "seq")).where(F.col("last_ts_ms") - F.col("first_ts_ms") < within_ms)
    return start_within_reach(readings, found, READING, "ts_ms", "first_ts_ms", within_ms, delay_ms, out, checkpoint, trigger=trigger)


def _live_pattern(spark: SparkSession, root: str, match) -> DataFrame:
    out = run_to_end(spark, root, "readings", "ts_ms", 1000, lambda readings, out, checkpoint: start_patterns(readings, match, patterns.WITHIN_MS, out, checkpoint))
    return all_batches(spark, f"{out}/results", "sensor_id string, a_seqs array<long>, b_seq long, first_ts_ms long, last_ts_ms long").drop("batch_id")


def match_within_stream(spark: SparkSession, root: str) -> DataFrame:
    """On the live readings, a low level directly followed by a high one less than three seconds later."""
    return _live_pattern(spark, root, lambda s: sequences.match_next(s, patterns.low(), patterns.high()))


def match_followed_by_stream(spark: SparkSession, root: str) -> DataFrame:
    """On the live readings, a low level and the first high one after it, less than three seconds later."""
    return _live_pattern(spark, root, lambda s: sequences.match_followed_by(s, patterns.low(), patterns.high()))


def match_not_followed_by_stream(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`match_followed_by_stream`, without a level of 20 cm in between."""
    return _live_pattern(spark, root, lambda s: sequences.match_followed_by(s, patterns.low(), patterns.high(), F.col("vc") == 20))


MATCH_FOLLOWED_BY_STREAM_SQL = f"select * from ({patterns.MATCH_FOLLOWED_BY_SQL}) where last_ts_ms - first_ts_ms < 3000"
MATCH_NOT_FOLLOWED_BY_STREAM_SQL = f"select * from ({patterns.MATCH_NOT_FOLLOWED_BY_SQL}) where last_ts_ms - first_ts_ms < 3000"


def sensor_window_late_capture_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every firing of the sensors' five-second windows on the live readings; expired readings go to an output of their own."""
    out = run_to_end(spark, root, "readings", "ts_ms", 1000, start_late_windows)
    return all_batches(spark, f"{out}/firings", FIRINGS.format(key="sensor_id")).drop("batch_id")


def visits(rows: DataFrame, gap_s: int = VISIT_GAP_S) -> DataFrame:
    """Visits: runs of a user's rows at most ``gap_s`` apart.

    A row is an event or a visit itself, with the times ``first`` and ``last`` in seconds and its numbers of events.
    """
    in_order = W.partitionBy("user_id").orderBy("first")
    idle = F.col("first") - F.max("last").over(in_order.rowsBetween(W.unboundedPreceding, -1))
    return (rows.withColumn("new", F.coalesce((idle > gap_s).cast("int"), F.lit(1)))
            .withColumn("visit", F.sum("new").over(in_order.rowsBetween(W.unboundedPreceding, 0)))
            .groupBy("user_id", "visit")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), *(F.sum(name).alias(name) for name in VISIT_KINDS)).drop("visit"))


def start_visits(clicks: DataFrame, out: str, checkpoint: str, gap_s: int = VISIT_GAP_S, delay_s: int = CLICK_DELAY_S, trigger: dict | None = None):
    """Start clicks, at most ``delay_s`` late, into visits in ``results`` below ``out``.

    A visit is given when no click can join it any more. Until then it is remembered as one row.
    """
    def step(rows: DataFrame, known: Tables, hold: Hold) -> tuple[Tables, Tables]:
        old = latest(known["clock"])
        new = max((t for t in (old, rows.agg(F.max("ts")).first()[0]) if t is not None), default=0)
        # A click is of use as long as a visit of its own would be open.
        in_time = F.lit(True) if old is None else F.col("ts") >= old - delay_s - gap_s
        events = rows.where((F.col("ts") < END_S) & in_time).select(
            "user_id", F.col("ts").alias("first"), F.col("ts").alias("last"),
            *(F.col("behavior").eqNullSafe(kind).cast("long").alias(name) for name, kind in VISIT_KINDS.items()))
        found = hold(visits(known["open"].unionByName(events), gap_s))
        over = F.col("last") < new - delay_s - gap_s
        results = found.where(over).select("user_id", F.timestamp_seconds("first").alias("visit_start"), F.timestamp_seconds("last").alias("visit_end"), *VISIT_KINDS)
        clock = rows.sparkSession.range(1).select(F.lit(new).cast("long").alias("newest"))
        return {"results": results}, {"open": found.where(~over), "clock": clock}
    return start_carrying(clicks.select("user_id", "behavior", "ts"), step, {"open": OPEN_VISIT, "clock": "newest long"}, out, checkpoint, trigger=trigger)


def shop_visits(spark: SparkSession, root: str) -> DataFrame:
    """Visits per shop user and what each led to."""
    return _closed(spark, root, "user_behavior", "ts", 1, start_visits, VISIT_SCHEMA)


SHOP_VISITS_SQL = """
with b as (select *, coalesce(ts - lag(ts) over (partition by user_id order by ts) > 1800, true)::int as new from user_behavior),
v as (select *, sum(new) over (partition by user_id order by ts, new desc rows between unbounded preceding and current row) as visit from b)
select user_id, make_timestamp(min(ts) * 1000000) as visit_start, make_timestamp(max(ts) * 1000000) as visit_end,
  count(*) filter (behavior = 'pv') as views, count(*) filter (behavior = 'cart') as carts,
  count(*) filter (behavior = 'fav') as favs, count(*) filter (behavior = 'buy') as buys
from v group by user_id, visit
"""


def failures_by_address(logins: DataFrame, delay: str = keyed.LOGIN_DELAY) -> DataFrame:
    """Failures per address, user and window of ten minutes, a new one every minute."""
    rows = logins.withColumn("event_ts", F.timestamp_seconds("event_time")).withWatermark("event_ts", delay)
    return (rows.where((F.col("event_type") == "fail") & F.col("ip").isNotNull())
            .groupBy("ip", "user_id", F.window("event_ts", "10 minutes", "1 minute").alias("w"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select("ip", "user_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n"))


def login_failures_by_ip(spark: SparkSession, root: str) -> DataFrame:
    """Failed logins and accounts tried per source address over ten minutes.

    Every batch writes the counts that changed; a count only grows, so the largest is the latest.
    """
    out = _drained(spark, "failures-by-ip", lambda out, checkpoint: start(
        failures_by_address(load_stream(spark, root, "login_events")), append_sink(out), checkpoint, "update"))
    counts = all_batches(spark, out, "ip string, user_id long, window_start timestamp, window_end timestamp, n long")
    latest = counts.groupBy("ip", "window_start", "window_end", "user_id").agg(F.max("n").alias("n"))
    return latest.groupBy("ip", "window_start", "window_end").agg(F.sum("n").alias("failures"), F.count("user_id").alias("users"))


LOGIN_FAILURES_BY_IP_SQL = """
select ip, make_timestamp(s * 1000000) as window_start, make_timestamp((s + 600) * 1000000) as window_end,
  count(*) as failures, count(distinct user_id) as users
from (select *, unnest(generate_series(event_time // 60 * 60 - 540, event_time // 60 * 60, 60)) as s
  from login_events where event_type = 'fail' and ip is not null) group by ip, s
"""


def reconciliation(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """First payment and first receipt of each tx_id over two streams, either side first.

    Both wait in the state without a time limit. A payment or receipt without a tx_id
    is a group of its own, and so is the row that closes a log.
    """
    pay = F.struct("seq", "order_id", "event_time")
    receipt = F.struct("seq", "pay_channel", "event_time")
    tx = F.nullif("tx_id", F.lit(""))

    def side(df: DataFrame, name: str, own, other) -> DataFrame:
        over = F.col("event_time") >= END_S
        alone = F.when(over, "end").when(tx.isNull(), F.concat_ws(":", F.lit(name), "seq"))
        empty = F.when(F.lit(False), other)
        return df.select(F.when(~over, tx).alias("tx_id"), alone.alias("alone"), *((own.alias("pay"), empty.alias("receipt")) if name == "pay"
                                                                    else (empty.alias("pay"), own.alias("receipt"))))

    no_pay = F.struct(F.lit(0).cast("long").alias("seq"), F.lit(0).cast("long").alias("order_id"), F.lit(0).cast("long").alias("event_time"))
    no_receipt = F.struct(F.lit(0).cast("long").alias("seq"), F.lit("").alias("pay_channel"), F.lit(0).cast("long").alias("event_time"))
    both = side(orders.where(F.col("event_type") == "pay"), "pay", pay, no_receipt).unionByName(
        side(receipts, "receipt", receipt, no_pay))
    found = both.groupBy("tx_id", "alone").agg(F.min("pay").alias("pay"), F.min("receipt").alias("receipt"))
    status = F.when(F.col("pay").isNull(), "no_payment").when(F.col("receipt").isNull(), "no_receipt").otherwise("matched")
    return found.withColumn("status", status)


def start_reconciliation(orders: DataFrame, receipts: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Start payments and receipts into ``matched`` below ``out``, and into ``unmatched`` those still alone when the logs are closed.

    A match is written again, unchanged, when one of its rows is delivered again.
    """
    def step(rows: DataFrame, known: Tables, hold: Hold) -> tuple[Tables, Tables]:
        rows = rows.withColumn("key", F.coalesce(F.concat(F.lit("="), "tx_id"), "alone"))
        waiting = (known["waiting"].join(rows, "key", "left_anti")
                   .unionByName(rows.where((F.col("status") != "matched") & ~F.col("alone").eqNullSafe("end")).drop("alone")))
        closed = bool(rows.where("alone = 'end'").take(1))
        return ({"matched": rows.where("status = 'matched'").drop("alone"), "unmatched": waiting.where(F.lit(closed))},
                {"waiting": waiting.where(F.lit(not closed))})
    return start_carrying(reconciliation(orders, receipts), step, {"waiting": PAIR}, out, checkpoint, "update", trigger=trigger)


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Payments and receipts that match, and those of either side that are alone."""
    out = run_all_to_end(spark, root, {"order_events": ("event_time", 1), "receipts": ("event_time", 1)},
                         lambda s, out, checkpoint: start_reconciliation(s["order_events"], s["receipts"], out, checkpoint))
    rows = all_batches(spark, f"{out}/matched", PAIR).unionByName(all_batches(spark, f"{out}/unmatched", PAIR))
    last = rows.groupBy("key").agg(F.max_by(F.struct("tx_id", "status", "pay", "receipt"), "batch_id").alias("r"))
    return last.select("r.tx_id", "r.status", F.col("r.pay.seq").alias("pay_seq"), "r.pay.order_id", F.col("r.pay.event_time").alias("pay_time"),
                       F.col("r.receipt.seq").alias("receipt_seq"), "r.receipt.pay_channel", F.col("r.receipt.event_time").alias("receipt_time"))


PAYMENT_RECONCILIATION_SQL = """
with p as (select nullif(tx_id, '') as tx_id, seq, order_id, event_time from order_events where event_type = 'pay'),
r as (select nullif(tx_id, '') as tx_id, seq, pay_channel, event_time from receipts),
p1 as (select * from p qualify tx_id is null or row_number() over (partition by tx_id order by seq) = 1),
r1 as (select * from r qualify tx_id is null or row_number() over (partition by tx_id order by seq) = 1)
select coalesce(p1.tx_id, r1.tx_id) as tx_id,
  case when r1.seq is null then 'no_receipt' when p1.seq is null then 'no_payment' else 'matched' end as status,
  p1.seq as pay_seq, order_id, p1.event_time as pay_time, r1.seq as receipt_seq, pay_channel, r1.event_time as receipt_time
from p1 full join r1 on p1.tx_id = r1.tx_id
"""


def unconfirmed(orders: DataFrame, receipts: DataFrame, wait_s: int = orders.PAY_DEADLINE_S, delay: str = RECEIPT_DELAY) -> DataFrame:
    """Payments that no receipt of the same tx_id confirms within ``wait_s`` seconds before or after, given once that time is over.

    Both streams forget rows when nothing can match them any more.
    """
    end = F.timestamp_seconds(F.lit(END_S))
    tx = F.nullif("tx_id", F.lit(""))
    # A condition on the watermark's own column stays behind it, so a closing row counts as time only.
    pays = (orders.select(F.col("seq").alias("pay_seq"), "order_id", "tx_id", F.col("event_time").alias("pay_time"), "event_type", tx.alias("tx"),
                          F.when(tx.isNull(), F.col("seq")).otherwise(-1).alias("alone"), F.timestamp_seconds("event_time").alias("paid_at"))
            .withWatermark("paid_at", delay).where(F.when(F.col("paid_at") < end, F.col("event_type") == "pay")))
    receipts = (receipts.select(tx.alias("receipt_tx"), F.timestamp_seconds("event_time").alias("received_at"))
                .withWatermark("received_at", delay).where(F.when(F.col("received_at") < end, F.col("receipt_tx").isNotNull())))
    near = F.expr(f"received_at between paid_at - interval {wait_s} seconds and paid_at + interval {wait_s} seconds")
    joined = pays.join(receipts, (F.col("tx") == F.col("receipt_tx")) & (F.col("alone") == -1) & near, "left_outer")
    return joined.where("received_at is null").select("pay_seq", "order_id", "tx_id", "pay_time")


def unconfirmed_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments without a provider's receipt within 15 minutes."""
    ensure_utc(spark)
    out = run_all_to_end(spark, root, {"order_events": ("event_time", 1), "receipts": ("event_time", 1)},
                         lambda s, out, checkpoint: start(unconfirmed(s["order_events"], s["receipts"]), append_sink(out), checkpoint))
    return all_batches(spark, out, "pay_seq long, order_id long, tx_id string, pay_time long").drop("batch_id")


UNCONFIRMED_PAYMENTS_SQL = """
select seq as pay_seq, order_id, tx_id, event_time as pay_time from order_events o where event_type = 'pay' and not exists (
  select 1 from receipts r where r.tx_id = o.tx_id and r.tx_id <> '' and abs(r.event_time - o.event_time) <= 900)
"""


def feed_switch_routing(spark: SparkSession, root: str) -> DataFrame:
    """Every feed message with the store that the control stream names when it arrives.

    A message waits until the control stream has passed it. Each route's messages go to a folder of their own.
    """
    ensure_utc(spark)
    route = F.lit(DEFAULT_ROUTE)
    for mode, name in ROUTES.items():
        route = F.when(F.col("mode") == mode, name).otherwise(route)

    def job(streams: dict[str, DataFrame], out: str, checkpoint: str):
        messages = streams["sensor_feed"].withColumn("ms", F.unix_millis("arrived_at"))
        return start_routing(messages, streams["route_switches"].withColumnRenamed("ts_ms", "ms"), route, out, checkpoint, SWITCH_DELAY_MS)
    out = run_all_to_end(spark, root, {"sensor_feed": ("arrived_at", 1), "route_switches": ("ts_ms", 1000)}, job)
    return all_batches(spark, f"{out}/routed", "msg_offset long, payload string, route string").drop("batch_id")


FEED_SWITCH_ROUTING_SQL = """
select msg_offset, payload, case (select mode from route_switches s where s.ts_ms <= epoch_ms(arrived_at)
  order by s.ts_ms desc, s.seq desc limit 1) when '1' then 'kafka' when '2' then 'redis' else 'hbase' end as route from sensor_feed
"""


def feed_totals_job(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Stream raw feed messages, in arrival order, into five-second totals per sensor.

    Below ``out``, ``totals`` gets the totals of each window that a batch changes, late readings
    included, ``expired`` the readings that are too late, and ``quarantine`` the messages that do not parse.
    """
    windows_of = window_step("sensor_id", "ts_ms", "vc", "msg_offset", TOTALS_MS, DISORDER_MS, LATENESS_MS)

    def step(rows: DataFrame, known: Tables, hold: Hold) -> tuple[Tables, Tables]:
        sorted_out = feed.classify(rows)
        found, keep = windows_of(hold(feed.parsed_readings(sorted_out)), known, hold)
        return {"totals": found["totals"], "expired": found["expired"], "quarantine": feed.quarantined(sorted_out)}, keep
    return start_carrying(messages, step, {"open": OPEN.format(key="sensor_id"), "clock": "newest long"}, out, checkpoint, trigger=trigger)


def feed_window_totals(spark: SparkSession, root: str) -> DataFrame:
    """Five-second totals per sensor from the raw feed; expired readings are only counted."""
    out = _drained(spark, "feed-totals", lambda out, checkpoint: feed_totals_job(load_stream(spark, root, "sensor_feed"), out, checkpoint))
    window = ["sensor_id", "w_start"]
    last = (all_batches(spark, f"{out}/totals", "sensor_id string, w_start long, n long, vc_sum long")
            .groupBy(*window).agg(F.max_by(F.struct("n", "vc_sum"), "batch_id").alias("t")))
    expired = all_batches(spark, f"{out}/expired", "sensor_id string, w_start long").groupBy(*window).agg(F.count("*").alias("expired"))
    return (last.join(expired, window, "full")
            .select("sensor_id", F.timestamp_millis("w_start").alias("window_start"), F.timestamp_millis(F.col("w_start") + TOTALS_MS).alias("window_end"),
                    F.coalesce("t.n", F.lit(0)).alias("n"), "t.vc_sum", F.coalesce("expired", F.lit(0)).alias("expired")))


#: Over the parsed readings of the feed, as a view ``parsed``.
FEED_WINDOW_TOTALS_SQL = """
with p as (select *, max(ts_ms) over (order by msg_offset rows between unbounded preceding and 1 preceding) - 3001 as wm,
  ts_ms // 5000 * 5000 as s from parsed), e as (select *, coalesce(wm >= s + 5000 + 1999, false) as late from p)
select sensor_id, make_timestamp(s * 1000) as window_start, make_timestamp((s + 5000) * 1000) as window_end,
  count(*) filter (not late) as n, sum(vc) filter (not late)::bigint as vc_sum, count(*) filter (late) as expired
from e group by sensor_id, s
"""
