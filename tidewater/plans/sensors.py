"""Jobs over the typed sensor readings (``readings``: seq, sensor_id, ts_ms, vc).

Each job is ``(spark, root) -> DataFrame`` over the Parquet tables in ``root``.
Where a job's result can be stated in SQL, the statement sits next to it as a
constant (``<JOB>_SQL``); tests run it in DuckDB over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.payloads import reading_json
from tidewater.functions.text import split_pieces
from tidewater.functions.time import event_time
from tidewater.operators import aggregates, dedup, joins, lateness, running, scan, timers, topn, windows
from tidewater.session import ensure_utc
from tidewater.sources.tables import load

LOW_HIGH_THRESHOLD = 40


def readings(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return load(spark, root, "readings")


# --- grouped aggregates ------------------------------------------------------

def high_vc_sums(spark: SparkSession, root: str) -> DataFrame:
    """Sum of water levels per sensor over readings of at least 20 cm."""
    r = readings(spark, root).where(F.col("vc") >= 20)
    return aggregates.grouped_sum(r, ["sensor_id"], "vc", "vc_sum")


HIGH_VC_SUMS_SQL = """
select sensor_id, sum(vc)::bigint as vc_sum from readings where vc >= 20 group by sensor_id
"""


def vc_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of non-null water levels per sensor (0 when all are null)."""
    return aggregates.grouped_count(readings(spark, root), ["sensor_id"], "vc", "n")


VC_COUNTS_SQL = "select sensor_id, count(vc)::bigint as n from readings group by sensor_id"


def mean_vc(spark: SparkSession, root: str) -> DataFrame:
    """Mean water level per sensor as a double (null when all are null)."""
    return aggregates.grouped_mean(readings(spark, root), ["sensor_id"], "vc", "vc_avg")


MEAN_VC_SQL = "select sensor_id, avg(vc)::double as vc_avg from readings group by sensor_id"


def keyed_max_first_fields(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, the highest level carried on the first-arriving reading's seq and time."""
    return aggregates.keyed_max(readings(spark, root), ["sensor_id"], "vc", "seq", ["seq", "ts_ms"], "max_vc")


KEYED_MAX_FIRST_FIELDS_SQL = """
select sensor_id, arg_min(seq, seq) as seq, arg_min(ts_ms, seq) as ts_ms, max(vc) as max_vc
from readings group by sensor_id
"""


def max_vc_row(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, the reading with the highest level; ties go to the latest arrival."""
    return aggregates.keyed_max_by(readings(spark, root), ["sensor_id"], "vc", "seq", ["seq", "ts_ms", "vc"],
                                   newest_wins=True)


MAX_VC_ROW_SQL = """
select sensor_id, seq, ts_ms, vc from (
  select *, row_number() over (partition by sensor_id order by vc desc, seq desc) as rn
  from readings where vc is not null) where rn = 1
"""


def vc_total_first_ts(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, total level with the time of its first-arriving reading."""
    return aggregates.keyed_reduce(readings(spark, root), ["sensor_id"], "vc", "seq", "ts_ms", keep="first")


VC_TOTAL_FIRST_TS_SQL = """
select sensor_id, arg_min(ts_ms, seq) as ts_ms, sum(vc)::bigint as vc_sum from readings group by sensor_id
"""


def vc_total_latest_ts(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, total level with the time of its latest-arriving reading."""
    return aggregates.keyed_reduce(readings(spark, root), ["sensor_id"], "vc", "seq", "ts_ms", keep="last")


VC_TOTAL_LATEST_TS_SQL = """
select sensor_id, arg_max(ts_ms, seq) as ts_ms, sum(vc)::bigint as vc_sum from readings group by sensor_id
"""


# --- de-duplication and top-n ------------------------------------------------

def first_reading_per_value(spark: SparkSession, root: str) -> DataFrame:
    """The first-arriving reading of each level per sensor."""
    return dedup.first_per(readings(spark, root), ["sensor_id", "vc"], "seq", ["seq", "sensor_id", "ts_ms", "vc"])


FIRST_READING_PER_VALUE_SQL = """
select min(seq) as seq, sensor_id, arg_min(ts_ms, seq) as ts_ms, vc from readings group by sensor_id, vc
"""


def first_reading_per_time_value(spark: SparkSession, root: str) -> DataFrame:
    """Redeliveries dropped: the first arrival of each (sensor, time, level)."""
    return dedup.first_per(readings(spark, root), ["sensor_id", "ts_ms", "vc"], "seq",
                           ["seq", "sensor_id", "ts_ms", "vc"])


FIRST_READING_PER_TIME_VALUE_SQL = """
select min(seq) as seq, sensor_id, ts_ms, vc from readings group by sensor_id, ts_ms, vc
"""


def two_highest_vc_numbered(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, its two highest levels with ranks 1 and 2."""
    return topn.top_two(readings(spark, root), "sensor_id", "vc", dense_ties=False)


TWO_HIGHEST_VC_NUMBERED_SQL = """
select sensor_id, pos::int as pos, vc, pos::int as rank from (
  select sensor_id, vc, row_number() over (partition by sensor_id order by vc desc) as pos
  from readings where vc is not null) where pos <= 2
"""


def two_highest_vc_ranked(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, its two highest levels; a second value equal to the first shares rank 1."""
    return topn.top_two(readings(spark, root), "sensor_id", "vc", dense_ties=True)


TWO_HIGHEST_VC_RANKED_SQL = """
select sensor_id, pos::int as pos, vc,
  (case when pos = 1 then 1 when vc = first_value(vc) over (partition by sensor_id order by pos) then 1
        else 2 end)::int as rank
from (select sensor_id, vc, row_number() over (partition by sensor_id order by vc desc) as pos
      from readings where vc is not null) where pos <= 2
"""


# --- running values ----------------------------------------------------------

def running_vc_sum(spark: SparkSession, root: str) -> DataFrame:
    """Each sensor's total after every reading, in arrival order."""
    r = readings(spark, root).select("seq", "sensor_id", "vc")
    return running.running_sum(r, ["sensor_id"], "vc").select("seq", "sensor_id", "vc_sum")


RUNNING_VC_SUM_SQL = """
select seq, sensor_id, sum(vc) over (partition by sensor_id order by seq
  rows between unbounded preceding and current row)::bigint as vc_sum from readings
"""


def running_vc_avg(spark: SparkSession, root: str) -> DataFrame:
    """Each sensor's mean level after every reading, in arrival order."""
    r = readings(spark, root).select("seq", "sensor_id", "vc")
    return running.running_avg(r, ["sensor_id"], "vc").select("seq", "sensor_id", "vc_avg")


RUNNING_VC_AVG_SQL = """
select seq, sensor_id, avg(vc) over (partition by sensor_id order by seq
  rows between unbounded preceding and current row)::double as vc_avg from readings
"""


def arrival_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Each reading's 1-based arrival position within its sensor and overall."""
    r = readings(spark, root).select("seq", "sensor_id")
    per_key = running.running_count(r, ["sensor_id"], name="n")
    return running.running_count(per_key, [], name="n_all", width=scan.LOG_BUCKET_WIDTH).select("seq", "sensor_id", "n", "n_all")


ARRIVAL_NUMBERS_SQL = """
select seq, sensor_id, row_number() over (partition by sensor_id order by seq)::bigint as n,
  row_number() over (order by seq)::bigint as n_all from readings
"""


def cumulative_vc_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor in event order, cumulative sum and count of levels, row by row."""
    r = readings(spark, root)
    return running.cumulative_rows(r, ["sensor_id"], "ts_ms", "seq", "vc").select(
        "seq", "sensor_id", "ts_ms", "vc", "sum_vc", "cnt")


CUMULATIVE_VC_ROWS_SQL = """
select seq, sensor_id, ts_ms, vc,
  sum(vc) over w::bigint as sum_vc, count(vc) over w::bigint as cnt
from readings window w as (partition by sensor_id order by ts_ms, seq
  rows between unbounded preceding and current row)
"""


def cumulative_vc_range(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, cumulative level sum up to each reading's time; equal times share it."""
    r = readings(spark, root)
    return running.cumulative_range(r, ["sensor_id"], "ts_ms", "vc").select(
        "seq", "sensor_id", "ts_ms", "vc", "sum_vc")


CUMULATIVE_VC_RANGE_SQL = """
select seq, sensor_id, ts_ms, vc, sum(vc) over (partition by sensor_id order by ts_ms
  range between unbounded preceding and current row)::bigint as sum_vc from readings
"""


def vc_sum_last3_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, sum over each reading and the two before it in event order."""
    r = readings(spark, root)
    return running.sum_last_rows(r, ["sensor_id"], "ts_ms", "seq", "vc", 3).select(
        "seq", "sensor_id", "ts_ms", "vc", "sum_vc")


VC_SUM_LAST3_ROWS_SQL = """
select seq, sensor_id, ts_ms, vc, sum(vc) over (partition by sensor_id order by ts_ms, seq
  rows between 2 preceding and current row)::bigint as sum_vc from readings
"""


def vc_sum_last2s(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, sum over the two seconds up to each reading's time, both ends included."""
    r = readings(spark, root)
    return running.sum_last_span(r, ["sensor_id"], "ts_ms", "vc", 2000).select(
        "seq", "sensor_id", "ts_ms", "vc", "sum_vc")


VC_SUM_LAST2S_SQL = """
select seq, sensor_id, ts_ms, vc, sum(vc) over (partition by sensor_id order by ts_ms
  range between 2000 preceding and current row)::bigint as sum_vc from readings
"""


def running_three_highest_vc(spark: SparkSession, root: str) -> DataFrame:
    """After each reading, the sensor's three highest levels so far, descending."""
    r = readings(spark, root).select("seq", "sensor_id", "vc")
    return running.running_top_n(r, ["sensor_id"], "vc", 3, name="top3").select("seq", "sensor_id", "top3")


RUNNING_THREE_HIGHEST_VC_SQL = """
select seq, sensor_id, coalesce(list_slice(list_sort(list_filter(list(vc) over (partition by sensor_id order by seq
  rows between unbounded preceding and current row), lambda x: x is not null), 'DESC'), 1, 3), []::int[]) as top3
from readings
"""


def vc_sum_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Retract/add messages of each sensor's running total, in arrival order."""
    r = readings(spark, root).select("seq", "sensor_id", "vc")
    return running.sum_changelog(r, ["sensor_id"], "vc").select("sensor_id", "seq", "is_add", "vc_sum")


VC_SUM_CHANGELOG_SQL = """
with s as (
  select sensor_id, seq, vc,
    row_number() over w as n,
    sum(vc) over w::bigint as new_s,
    count(vc) over w as cnt
  from readings window w as (partition by sensor_id order by seq rows between unbounded preceding and current row)),
t as (select *, case when n = 1 or cnt - (case when vc is null then 0 else 1 end) = 0 then null
                     else new_s - coalesce(vc, 0) end as old_s from s)
select sensor_id, seq, true as is_add, new_s as vc_sum from t where n = 1
union all select sensor_id, seq, false, old_s from t where n > 1 and old_s is distinct from new_s
union all select sensor_id, seq, true, new_s from t where n > 1 and old_s is distinct from new_s
"""


def vc_jump_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Readings whose level differs from the sensor's previous one by more than 10 cm."""
    r = readings(spark, root).select("seq", "sensor_id", "vc")
    return running.jump_alerts(r, ["sensor_id"], "vc", 10, inclusive=False).select(
        "seq", "sensor_id", "vc", "prev_vc")


def vc_jump_alerts_inclusive(spark: SparkSession, root: str) -> DataFrame:
    """Readings whose level differs from the sensor's previous one by 10 cm or more."""
    r = readings(spark, root).select("seq", "sensor_id", "vc")
    return running.jump_alerts(r, ["sensor_id"], "vc", 10, inclusive=True).select(
        "seq", "sensor_id", "vc", "prev_vc")


_JUMP_SQL = """
select seq, sensor_id, vc, prev_vc from (
  select seq, sensor_id, vc, coalesce(lag(vc) over (partition by sensor_id order by seq), 0) as prev_vc
  from readings where vc is not null) where abs(vc - prev_vc) {op} 10
"""
VC_JUMP_ALERTS_SQL = _JUMP_SQL.format(op=">")
VC_JUMP_ALERTS_INCLUSIVE_SQL = _JUMP_SQL.format(op=">=")


# --- windows -----------------------------------------------------------------

def _n_and_sum():
    return [F.count(F.lit(1)).alias("n"), F.sum(F.col("vc").cast("long")).alias("vc_sum")]


def sensor_tumbling_sums(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, count and level sum in fixed five-second event-time windows."""
    return windows.tumbling(readings(spark, root), ["sensor_id"], "ts_ms", 5000, _n_and_sum())


SENSOR_TUMBLING_SUMS_SQL = """
select sensor_id, make_timestamp((ts_ms // 5000 * 5000) * 1000) as window_start,
  make_timestamp((ts_ms // 5000 * 5000 + 5000) * 1000) as window_end,
  count(*)::bigint as n, sum(vc)::bigint as vc_sum
from readings group by all
"""


def sensor_sliding_sums(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, count and level sum in five-second windows sliding every two seconds."""
    return windows.sliding(readings(spark, root), ["sensor_id"], "ts_ms", 5000, 2000, _n_and_sum())


SENSOR_SLIDING_SUMS_SQL = """
with w as (select r.*, s as ws from readings r,
  unnest(generate_series((floor(ts_ms / 2000) * 2000 - 4000)::bigint, (floor(ts_ms / 2000) * 2000)::bigint, 2000)) t(s)
  where s > ts_ms - 5000)
select sensor_id, make_timestamp(ws * 1000) as window_start, make_timestamp((ws + 5000) * 1000) as window_end,
  count(*)::bigint as n, sum(vc)::bigint as vc_sum from w group by sensor_id, ws
"""


def sensor_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, sessions of readings separated by gaps over two seconds."""
    return windows.sessions(readings(spark, root), ["sensor_id"], "ts_ms", 2000, _n_and_sum())


SENSOR_SESSIONS_SQL = """
with g as (select *, case when ts_ms - lag(ts_ms) over (partition by sensor_id order by ts_ms) <= 2000
                          then 0 else 1 end as st from readings),
s as (select *, sum(st) over (partition by sensor_id order by ts_ms, st desc
      rows between unbounded preceding and current row) as sid from g)
select sensor_id, make_timestamp(min(ts_ms) * 1000) as window_start,
  make_timestamp((max(ts_ms) + 2000) * 1000) as window_end, count(*)::bigint as n, sum(vc)::bigint as vc_sum
from s group by sensor_id, sid
"""


def window_reading_lists(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and five-second window, every level in time then arrival order."""
    return windows.window_lists(readings(spark, root), ["sensor_id"], "ts_ms", "seq", "vc", 5000)


WINDOW_READING_LISTS_SQL = """
select sensor_id, make_timestamp((ts_ms // 5000 * 5000) * 1000) as window_start,
  make_timestamp((ts_ms // 5000 * 5000 + 5000) * 1000) as window_end, count(*)::bigint as n,
  list(vc order by ts_ms, seq) as vcs
from readings group by all
"""


def vc_sum_per_3_readings(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, level sum of each full block of three readings in arrival order."""
    return windows.count_tumbling(readings(spark, root), ["sensor_id"], "vc", 3)


VC_SUM_PER_3_READINGS_SQL = """
with n as (select *, (row_number() over (partition by sensor_id order by seq) - 1) // 3 as blk from readings)
select sensor_id, min(seq) as first_seq, max(seq) as last_seq, sum(vc)::bigint as vc_sum
from n group by sensor_id, blk having count(*) = 3
"""


def vc_sum_count_sliding(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, at every second reading, the sum of the last up to three readings."""
    return windows.count_sliding(readings(spark, root), ["sensor_id"], "vc", 3, 2, full_only=False)


VC_SUM_COUNT_SLIDING_SQL = """
with n as (select *, row_number() over w as k, first_value(seq) over w3 as first_seq,
  count(*) over w3 as cnt, sum(vc) over w3 as s from readings
  window w as (partition by sensor_id order by seq),
         w3 as (partition by sensor_id order by seq rows between 2 preceding and current row))
select sensor_id, first_seq, seq as last_seq, cnt::bigint as n, s::bigint as vc_sum from n where k % 2 = 0
"""


def vc_sum_count_sliding_full(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, at every reading from the second on, the sum of it and the one before."""
    return windows.count_sliding(readings(spark, root), ["sensor_id"], "vc", 2, 1, full_only=True).drop("n")


VC_SUM_COUNT_SLIDING_FULL_SQL = """
with n as (select *, row_number() over w as k, lag(seq) over w as first_seq,
  sum(vc) over (partition by sensor_id order by seq rows between 1 preceding and current row) as s
  from readings window w as (partition by sensor_id order by seq))
select sensor_id, first_seq, seq as last_seq, s::bigint as vc_sum from n where k >= 2
"""


# --- lateness ----------------------------------------------------------------

def sensor_disorder_audit(spark: SparkSession, root: str) -> DataFrame:
    """After each arrival, the 3 s bounded-disorder watermark and whether the reading is behind it."""
    r = readings(spark, root).select("seq", "ts_ms")
    return lateness.watermark_trace(r, "ts_ms", 3000).select("seq", "ts_ms", "watermark_ms", "behind")


SENSOR_DISORDER_AUDIT_SQL = """
with t as (select seq, ts_ms, max(ts_ms) over (order by seq rows between unbounded preceding and current row) - 3001
  as watermark_ms from readings)
select seq, ts_ms, watermark_ms, coalesce(ts_ms <= lag(watermark_ms) over (order by seq), false) as behind from t
"""


def expired_late_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings arriving after their 5 s window expired (3 s delay, 2 s allowed lateness)."""
    out = lateness.late_rows(readings(spark, root), "ts_ms", 5000, 3000, 2000)
    return out.select("seq", "sensor_id", "ts_ms", "vc", F.timestamp_millis(F.col("w_start")).alias("window_start"))


EXPIRED_LATE_READINGS_SQL = """
with t as (select *, max(ts_ms) over (order by seq rows between unbounded preceding and 1 preceding) - 3001 as wm
  from readings)
select seq, sensor_id, ts_ms, vc, make_timestamp((ts_ms // 5000 * 5000) * 1000) as window_start
from t where wm >= (ts_ms // 5000 * 5000) + 5000 - 1 + 2000
"""


def sensor_window_late_capture(spark: SparkSession, root: str) -> DataFrame:
    """Firings of late-tolerant 5 s windows per sensor: on time, then once per late row."""
    return lateness.window_firings(readings(spark, root), ["sensor_id"], "ts_ms", "vc", 5000, 3000, 2000)


# --- timers ------------------------------------------------------------------

def reading_followups(spark: SparkSession, root: str) -> DataFrame:
    """Every reading passed on, plus one follow-up 5 s after each distinct sensor time."""
    return timers.pass_and_follow_up(readings(spark, root), ["sensor_id"], "ts_ms", "seq", "vc", 5000).select(
        "kind", "sensor_id", "ts_ms", "seq", "vc")


READING_FOLLOWUPS_SQL = """
select 'row' as kind, sensor_id, ts_ms, seq, vc from readings
union all
select distinct 'timer', sensor_id, ts_ms + 5000, null::bigint, null::int from readings
"""


def vc_rise_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alert when a sensor's level keeps rising for five seconds; a non-rise cancels."""
    return timers.rise_alerts(readings(spark, root), ["sensor_id"], "ts_ms", "seq", "vc", 4999, restart=False)


def vc_rise_alerts_restart(spark: SparkSession, root: str) -> DataFrame:
    """Rising-level alerts in which a non-rise restarts the five-second timer."""
    return timers.rise_alerts(readings(spark, root), ["sensor_id"], "ts_ms", "seq", "vc", 5000, restart=True)


# --- projections, functions and routing ----------------------------------------

def readings_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Epoch-millisecond times as event-time timestamps, full and truncated to the second."""
    r = readings(spark, root)
    return r.select("seq", "ts_ms", event_time(F.col("ts_ms"), "ms").alias("event_ts"),
                    event_time(F.col("ts_ms"), "ms", "second").alias("event_ts_s"))


READINGS_EVENT_TIME_SQL = """
select seq, ts_ms, make_timestamp(ts_ms * 1000) as event_ts, make_timestamp((ts_ms // 1000) * 1000000) as event_ts_s
from readings
"""


def sql_view_query(spark: SparkSession, root: str) -> DataFrame:
    """SQL text over readings registered as a named view."""
    r = readings(spark, root)
    r.createOrReplaceTempView("readings")
    return spark.sql("SELECT seq, sensor_id, ts_ms, vc FROM readings WHERE sensor_id = 'sensor_1'")


SQL_VIEW_QUERY_SQL = "select seq, sensor_id, ts_ms, vc from readings where sensor_id = 'sensor_1'"


def sensor_side_output(spark: SparkSession, root: str) -> DataFrame:
    """Every reading with a ``high`` flag (vc > 5); flagged rows also go to a second output."""
    r = readings(spark, root)
    return r.withColumn("high", F.coalesce(F.col("vc") > 5, F.lit(False)))


SENSOR_SIDE_OUTPUT_SQL = "select seq, sensor_id, ts_ms, vc, coalesce(vc > 5, false) as high from readings"


def sensor_id_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Length of each sensor id in code points, via a SQL function usable inline and in SQL."""
    from tidewater.functions.udfs import register_id_length
    r = readings(spark, root)
    fn = register_id_length(spark)
    return r.select("seq", "sensor_id", F.call_function(fn, F.col("sensor_id")).alias("id_len"))


SENSOR_ID_LENGTHS_SQL = "select seq, sensor_id, length(sensor_id)::int as id_len from readings"


def _id_parts(spark: SparkSession, root: str, keep_empty: bool) -> DataFrame:
    r = readings(spark, root).select("seq", "sensor_id")
    out = joins.lateral(r, split_pieces(F.col("sensor_id"), "_"), "part_no", "part", keep_empty)
    return out.select("seq", "sensor_id", F.col("part_no").cast("int").alias("part_no"), "part")


def sensor_id_parts(spark: SparkSession, root: str) -> DataFrame:
    """Each reading with the '_'-separated pieces of its id; ids with no piece drop the reading."""
    return _id_parts(spark, root, keep_empty=False)


def sensor_id_parts_outer(spark: SparkSession, root: str) -> DataFrame:
    """As sensor_id_parts, keeping readings whose id yields no piece with null piece columns."""
    return _id_parts(spark, root, keep_empty=True)


_PARTS_CTE = """
with p as (select seq, sensor_id,
  case when sensor_id = '' then [''] when rtrim(sensor_id, '_') = '' then []::varchar[]
       else string_split(rtrim(sensor_id, '_'), '_') end as parts from readings)
"""
SENSOR_ID_PARTS_SQL = _PARTS_CTE + """
select seq, sensor_id, (i - 1)::int as part_no, parts[i] as part
from p, range(1, len(parts) + 1) t(i)
"""
SENSOR_ID_PARTS_OUTER_SQL = SENSOR_ID_PARTS_SQL + """
union all select seq, sensor_id, null::int, null::varchar from p where len(parts) = 0
"""


def map_with_setup(spark: SparkSession, root: str) -> DataFrame:
    """Readings mapped through a function with per-task setup and teardown (identity here)."""
    from tidewater.functions.udfs import map_partitions_with_setup
    r = readings(spark, root)
    return map_partitions_with_setup(r, setup=lambda: None, fn=lambda state, pdf: pdf, teardown=lambda state: None)


MAP_WITH_SETUP_SQL = "select seq, sensor_id, ts_ms, vc from readings"


ROUTES = {"1": "kafka", "2": "redis"}
DEFAULT_ROUTE = "hbase"


def switch_routed_readings(spark: SparkSession, root: str) -> DataFrame:
    """Route each reading by the control switch in force at its event time."""
    r = readings(spark, root).select("seq", "sensor_id", "ts_ms")
    control = load(spark, root, "route_switches")
    ranges = joins.as_of_ranges(control, "ts_ms", "seq", "mode")
    routed = joins.as_of_join(r, "ts_ms", ranges, "mode", width=3_600_000)
    route = F.lit(DEFAULT_ROUTE)
    for mode, name in ROUTES.items():
        route = F.when(F.col("mode") == F.lit(mode), F.lit(name)).otherwise(route)
    return routed.select("seq", "sensor_id", F.coalesce(route, F.lit(DEFAULT_ROUTE)).alias("route"))


SWITCH_ROUTED_READINGS_SQL = """
select r.seq, r.sensor_id,
  case (select mode from route_switches s where s.ts_ms <= r.ts_ms order by s.ts_ms desc, s.seq desc limit 1)
    when '1' then 'kafka' when '2' then 'redis' else 'hbase' end as route
from readings r
"""


def readings_topic_publish(spark: SparkSession, root: str) -> DataFrame:
    """Every reading as an unkeyed compact JSON message (``seq``, ``value``)."""
    r = readings(spark, root)
    return r.select("seq", reading_json(F.col("sensor_id"), F.col("ts_ms"), F.col("vc")).alias("value"))


def sensor_distinct_sets(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, its distinct readings as JSON set members."""
    r = readings(spark, root).select("sensor_id", "ts_ms", "vc").distinct()
    return r.select("sensor_id", reading_json(F.col("sensor_id"), F.col("ts_ms"), F.col("vc")).alias("member"))


def sensor_latest_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, the latest-arriving reading: what a last-write-wins store ends up holding."""
    r = readings(spark, root)
    return dedup.last_per(r, ["sensor_id"], "seq", ["sensor_id", "seq", "ts_ms", "vc"])


SENSOR_LATEST_UPSERT_SQL = """
select sensor_id, max(seq) as seq, arg_max(ts_ms, seq) as ts_ms, arg_max(vc, seq) as vc
from readings group by sensor_id
"""


def sensor_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Readings of at least 20 cm, as exported to headerless delimited files."""
    return readings(spark, root).where(F.col("vc") >= 20).select("sensor_id", "ts_ms", "vc")


SENSOR_CSV_EXPORT_SQL = "select sensor_id, ts_ms, vc from readings where vc >= 20"


_READING_JSON_SQL = """'{"id":' || to_json(sensor_id) || ',"ts":' || ts_ms || coalesce(',"vc":' || vc, '') || '}'"""
READINGS_TOPIC_PUBLISH_SQL = f"select seq, {_READING_JSON_SQL} as value from readings"
SENSOR_DISTINCT_SETS_SQL = (f"select distinct sensor_id, {_READING_JSON_SQL} as member "
                            "from (select distinct sensor_id, ts_ms, vc from readings)")
