"""Jobs over order events, payment receipts and login attempts.

Times are epoch seconds. Order and login sequences are per order or per user in
event order (time, ties by ``seq``) unless arrival order is named.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import joins, scan
from tidewater.operators.scan import BUCKET, SEQ_BUCKET_WIDTH, TIME_BUCKET_WIDTH_S
from tidewater.sources.tables import load

PAY_DEADLINE_S = 900
PAY_WAIT_S = 1200
LOGIN_GAP_S = 2


def order_receipt_match(spark: SparkSession, root: str) -> DataFrame:
    """Pays matched with receipts on tx_id, earliest arrival of each side, no time bound."""
    orders = load(spark, root, "order_events")
    pays = orders.where((F.col("event_type") == "pay") & F.col("tx_id").isNotNull() & (F.col("tx_id") != ""))
    pays = pays.select("tx_id", "seq", "order_id", F.col("event_time").alias("pay_time"))
    receipts = load(spark, root, "receipts").select("tx_id", "seq", "pay_channel",
                                                    F.col("event_time").alias("receipt_time"))
    out = joins.reconcile(pays, receipts, "tx_id", "seq", "seq", ["order_id", "pay_time"],
                          ["pay_channel", "receipt_time"])
    return out.select("tx_id", "order_id", "pay_time", "pay_channel", "receipt_time")


ORDER_RECEIPT_MATCH_SQL = """
with p as (select tx_id, arg_min(order_id, seq) as order_id, arg_min(event_time, seq) as pay_time
  from order_events where event_type = 'pay' and tx_id is not null and tx_id <> '' group by tx_id),
r as (select tx_id, arg_min(pay_channel, seq) as pay_channel, arg_min(event_time, seq) as receipt_time
  from receipts group by tx_id)
select p.tx_id, order_id, pay_time, pay_channel, receipt_time from p join r using (tx_id)
"""


def order_pay_timeouts(spark: SparkSession, root: str) -> DataFrame:
    """For each order creation: 'matched' when the order's very next event is a pay less than
    15 minutes later, 'timeout' when there is no next event or it comes 15 minutes or more later."""
    return pay_timeouts(load(spark, root, "order_events"))


def pay_timeouts(events: DataFrame) -> DataFrame:
    """The same for any table of order events. An order has a handful of them, so one window
    per order is enough."""
    ev = events.select("seq", "order_id", "event_type", "event_time")
    e = F.col("__nx")
    nxt = ev.withColumn("__nx", F.lead(F.struct(F.col("event_type").alias("k"), F.col("event_time").alias("t")))
                        .over(scan.window(["order_id"]).orderBy("event_time", "seq")))
    in_time = (e["t"] - F.col("event_time")) < PAY_DEADLINE_S
    status = (F.when(e.isNull() | ~in_time, F.lit("timeout"))
              .when(e["k"] == "pay", F.lit("matched")))
    out = nxt.where(F.col("event_type") == "create").withColumn("status", status).where(F.col("status").isNotNull())
    return out.select("order_id", F.col("seq").alias("create_seq"), F.col("event_time").alias("create_time"),
                      "status", F.when(F.col("status") == "matched", e["t"]).alias("pay_time"))


def write_order_pay_timeouts(result: DataFrame, matched_path: str, timeout_path: str) -> None:
    """Write matched creations to one output and timed-out creations to a separate one."""
    from tidewater.sources.files import write_split
    write_split(result.withColumn("__ok", F.col("status") == "matched"), "__ok", matched_path, timeout_path)


ORDER_PAY_TIMEOUTS_SQL = """
with n as (select *, lead(event_type) over w as nk, lead(event_time) over w as nt
  from order_events window w as (partition by order_id order by event_time, seq))
select order_id, seq as create_seq, event_time as create_time,
  case when nt is null or nt - event_time >= 900 then 'timeout' else 'matched' end as status,
  case when nt is not null and nt - event_time < 900 then nt end as pay_time
from n where event_type = 'create' and (nt is null or nt - event_time >= 900 or nk = 'pay')
"""


def order_status(spark: SparkSession, root: str) -> DataFrame:
    """Every order as paid, paid late, unpaid or paid without creation, in either arrival order."""
    ev = load(spark, root, "order_events")
    per = ev.groupBy("order_id").agg(F.min(F.when(F.col("event_type") == "create", F.col("event_time"))).alias("c"),
                                     F.min(F.when(F.col("event_type") == "pay", F.col("event_time"))).alias("p"))
    d = F.abs(F.col("p") - F.col("c"))

    def row(status: str, c, p):
        return F.struct(F.lit(status).alias("status"), c.alias("create_time"), p.alias("pay_time"))

    nul = F.lit(None).cast("long")
    rows = (F.when(F.col("c").isNotNull() & F.col("p").isNotNull() & (d <= PAY_DEADLINE_S),
                   F.array(row("paid", F.col("c"), F.col("p"))))
            .when(F.col("c").isNotNull() & F.col("p").isNotNull() & (d <= PAY_WAIT_S),
                  F.array(row("paid_late", F.col("c"), F.col("p"))))
            .when(F.col("c").isNotNull() & F.col("p").isNotNull(),
                  F.array(row("unpaid", F.col("c"), nul), row("pay_without_create", nul, F.col("p"))))
            .when(F.col("c").isNotNull(), F.array(row("unpaid", F.col("c"), nul)))
            .otherwise(F.array(row("pay_without_create", nul, F.col("p")))))
    out = per.select("order_id", F.explode(rows).alias("r"))
    return out.select("order_id", "r.status", "r.create_time", "r.pay_time")


ORDER_STATUS_SQL = """
with o as (select order_id, min(case when event_type = 'create' then event_time end) as c,
  min(case when event_type = 'pay' then event_time end) as p from order_events group by order_id)
select order_id, 'paid' as status, c as create_time, p as pay_time from o where abs(p - c) <= 900
union all select order_id, 'paid_late', c, p from o where abs(p - c) > 900 and abs(p - c) <= 1200
union all select order_id, 'unpaid', c, null from o where c is not null and (p is null or abs(p - c) > 1200)
union all select order_id, 'pay_without_create', null, p from o where p is not null and (c is null or abs(p - c) > 1200)
"""


def orders_receipts_connect(spark: SparkSession, root: str) -> DataFrame:
    """Order and receipt logs merged into one stream of payment events."""
    orders = load(spark, root, "order_events")
    receipts = load(spark, root, "receipts")

    def from_orders(df: DataFrame) -> DataFrame:
        return df.select(F.lit("order").alias("source"), "seq",
                         F.when(F.col("tx_id") != "", F.col("tx_id")).alias("tx_id"),
                         F.col("event_type").alias("kind"), "event_time")

    def from_receipts(df: DataFrame) -> DataFrame:
        return df.select(F.lit("receipt").alias("source"), "seq",
                         F.when(F.col("tx_id") != "", F.col("tx_id")).alias("tx_id"),
                         F.col("pay_channel").alias("kind"), "event_time")

    return joins.connect(orders, receipts, from_orders, from_receipts)


ORDERS_RECEIPTS_CONNECT_SQL = """
select 'order' as source, seq, nullif(tx_id, '') as tx_id, event_type as kind, event_time from order_events
union all select 'receipt', seq, nullif(tx_id, ''), pay_channel, event_time from receipts
"""


# --- logins ------------------------------------------------------------------

def _logins(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "login_events").select("seq", "user_id", "event_type", "event_time")


def login_failure_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Every stretch of two or more back-to-back failures of a user spanning under two seconds.

    Failures are split into runs by a running count of the user's other events (in
    event order); each failure is paired with every later failure of its run at
    most one second after it, through a range frame over time buckets with a halo.
    """
    ev = _logins(spark, root)
    fail = F.col("event_type") == "fail"
    runs = scan.running_totals(ev.withColumn("__other", F.when(fail, None).otherwise(F.lit(1))),
                               ["user_id"], ["event_time", "seq"], "__other", TIME_BUCKET_WIDTH_S,
                               sum_name="__o_sum", count_name="__run")
    fails = runs.where(fail).select("user_id", "seq", "event_time", "__run")
    span = LOGIN_GAP_S - 1
    halo = scan.with_halo(fails, "event_time", TIME_BUCKET_WIDTH_S, span)
    w = scan.window(["user_id", "__run"], BUCKET).orderBy("event_time").rangeBetween(0, span)
    ev_struct = F.struct(F.col("event_time").alias("t"), F.col("seq").alias("s"))
    later = F.filter(F.array_sort(F.collect_list(ev_struct).over(w)),
                     lambda e: (e["t"] > F.col("event_time")) |
                     ((e["t"] == F.col("event_time")) & (e["s"] > F.col("seq"))))
    out = (halo.withColumn("__f", later).where(F.col("_own"))
           .select("user_id", "seq", "event_time", F.posexplode("__f").alias("__i", "__e")))
    return out.select("user_id", F.col("seq").alias("first_seq"), F.col("__e.s").alias("last_seq"),
                      (F.col("__i") + 2).cast("long").alias("fails"), F.col("event_time").alias("first_time"),
                      F.col("__e.t").alias("last_time"))


LOGIN_FAILURE_BURSTS_SQL = """
with o as (select *, sum(case when event_type = 'fail' then 0 else 1 end) over (partition by user_id
  order by event_time, seq rows between unbounded preceding and current row) as run,
  row_number() over (partition by user_id order by event_time, seq) as rk from login_events),
f as (select * from o where event_type = 'fail')
select a.user_id, a.seq as first_seq, b.seq as last_seq, (b.rk - a.rk + 1)::bigint as fails,
  a.event_time as first_time, b.event_time as last_time
from f a join f b on a.user_id = b.user_id and a.run = b.run and b.rk > a.rk and b.event_time - a.event_time < 2
"""


def _alert_candidates(ev: DataFrame) -> DataFrame:
    """Failures whose user's previous event in arrival order is a failure at most 2 s away."""
    b = scan.with_bucket(ev, "seq", SEQ_BUCKET_WIDTH)
    prev = scan.prev_rows(b, ["user_id"], ["seq"], F.struct(F.col("seq").alias("s"), F.col("event_type").alias("k"),
                                                            F.col("event_time").alias("t")), 1, "__pv")
    g = F.get(F.col("__pv"), 0)
    cand = ((F.col("event_type") == "fail") & (F.size("__pv") == 1) & (g["k"] == "fail") &
            (F.abs(F.col("event_time") - g["t"]) <= LOGIN_GAP_S))
    return prev.withColumn("__cand", F.coalesce(cand, F.lit(False))).select(
        "user_id", "seq", "event_type", "event_time", "__cand",
        g["s"].alias("prev_seq"), g["t"].alias("prev_time"))


def login_failure_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Each failure at most two seconds after the user's previous attempt, itself a failure."""
    return failure_alerts(_logins(spark, root))


def failure_alerts(logins: DataFrame) -> DataFrame:
    """The same for any table of login events."""
    c = _alert_candidates(logins).where(F.col("__cand"))
    return c.select("user_id", "seq", "prev_seq", "event_time", "prev_time")


LOGIN_FAILURE_ALERTS_SQL = """
with n as (select *, lag(seq) over w as prev_seq, lag(event_type) over w as pk, lag(event_time) over w as prev_time
  from login_events window w as (partition by user_id order by seq))
select user_id, seq, prev_seq, event_time, prev_time from n
where event_type = 'fail' and pk = 'fail' and abs(event_time - prev_time) <= 2
"""


def login_failure_alerts_once(spark: SparkSession, root: str) -> DataFrame:
    """As login_failure_alerts, but once per user until the next successful login.

    A user's events are cut into segments at each success (running count of
    successes in arrival order); the first candidate of each segment alerts.
    """
    return failure_alerts_once(_logins(spark, root))


def failure_alerts_once(logins: DataFrame) -> DataFrame:
    """The same for any table of login events."""
    c = _alert_candidates(logins)
    seg = scan.running_totals(c.withColumn("__ok", F.when(F.col("event_type") == "success", 1)),
                              ["user_id"], ["seq"], "__ok", SEQ_BUCKET_WIDTH, sum_name="__s", count_name="__seg")
    first = (seg.where(F.col("__cand"))
             .groupBy("user_id", "__seg")
             .agg(F.min_by(F.struct("seq", "prev_seq", "event_time", "prev_time"), F.col("seq")).alias("a")))
    return first.select("user_id", "a.seq", "a.prev_seq", "a.event_time", "a.prev_time")


LOGIN_FAILURE_ALERTS_ONCE_SQL = """
with n as (select *, lag(seq) over w as prev_seq, lag(event_type) over w as pk, lag(event_time) over w as prev_time,
  count(case when event_type = 'success' then 1 end) over (partition by user_id order by seq
    rows between unbounded preceding and current row) as seg
  from login_events window w as (partition by user_id order by seq)),
c as (select * from n where event_type = 'fail' and pk = 'fail' and abs(event_time - prev_time) <= 2)
select user_id, arg_min(seq, seq) as seq, arg_min(prev_seq, seq) as prev_seq, arg_min(event_time, seq) as event_time,
  arg_min(prev_time, seq) as prev_time from c group by user_id, seg
"""
