"""Jobs over the raw sensor feed (topic messages before parsing).

Arrival (processing) time is ``arrived_at``; windows over it are half-open and
aligned to the epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import processing_time
from tidewater.operators import timers, windows
from tidewater.session import ensure_utc
from tidewater.sources import feed
from tidewater.sources.tables import load

RELAY_SENSOR = "sensor_1"


def _feed(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return load(spark, root, "sensor_feed")


def _arrival_ms(df: DataFrame) -> DataFrame:
    return df.withColumn("__arr_ms", F.unix_millis("arrived_at"))


def sensor_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings of every feed message that parses (bad ones go to quarantine)."""
    return feed.parsed_readings(feed.classify(_feed(spark, root)))


def feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The feed messages that do not parse, with offset, topic and payload."""
    return feed.quarantined(feed.classify(_feed(spark, root)))


def sensor_streams_union(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings plus well-formed CSV feed messages as one stream, duplicates kept."""
    r = load(spark, root, "readings").select(F.lit("readings").alias("source"), F.col("seq").alias("pos"),
                                             "sensor_id", "ts_ms", "vc")
    f = _feed(spark, root).where(F.col("topic") == "sensor-csv")
    parsed = f.select("msg_offset", feed.well_formed_csv(F.col("payload")).alias("p"))
    ok = parsed.where(F.col("p.id").isNotNull() & F.col("p.ts").isNotNull() & F.col("p.vc").isNotNull())
    fr = ok.select(F.lit("feed").alias("source"), F.col("msg_offset").alias("pos"),
                   F.col("p.id").alias("sensor_id"), F.col("p.ts").alias("ts_ms"), F.col("p.vc").alias("vc"))
    return r.unionByName(fr)


def sensor_topic_relay(spark: SparkSession, root: str) -> DataFrame:
    """Messages of one sensor relayed from the CSV topic as ``'<id>,<ts>,<vc>'``."""
    f = _feed(spark, root).where(F.col("topic") == "sensor-csv")
    out = f.select("msg_offset", feed.relay_value(F.col("payload"), RELAY_SENSOR).alias("value"))
    return out.where(F.col("value").isNotNull())


def ingest_time_stamp(spark: SparkSession, root: str) -> DataFrame:
    """Each feed message stamped with the processing time of the job."""
    return _feed(spark, root).select("msg_offset", processing_time().alias("processed_at"))


def feed_arrival_followups(spark: SparkSession, root: str) -> DataFrame:
    """Per message key, one follow-up five seconds after each distinct arrival time."""
    f = _feed(spark, root).where(F.col("msg_key").isNotNull())
    return timers.follow_ups(f, ["msg_key"], "arrived_at", F.expr("INTERVAL 5 SECONDS"), "fire_at")


FEED_ARRIVAL_FOLLOWUPS_SQL = """
select distinct msg_key, arrived_at::timestamp + interval 5 second as fire_at from sensor_feed where msg_key is not null
"""


def feed_arrival_tumbling_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages per key in fixed ten-second windows of arrival time."""
    return windows.tumbling(_arrival_ms(_feed(spark, root)), ["msg_key"], "__arr_ms", 10_000,
                            [F.count(F.lit(1)).alias("n")])


FEED_ARRIVAL_TUMBLING_COUNTS_SQL = """
select msg_key, make_timestamp((epoch_ms(arrived_at) // 10000 * 10000) * 1000) as window_start,
  make_timestamp((epoch_ms(arrived_at) // 10000 * 10000 + 10000) * 1000) as window_end, count(*)::bigint as n
from sensor_feed group by all
"""


def feed_arrival_sliding_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages per key in six-second windows of arrival time sliding every second."""
    return windows.sliding(_arrival_ms(_feed(spark, root)), ["msg_key"], "__arr_ms", 6000, 1000,
                           [F.count(F.lit(1)).alias("n")])


FEED_ARRIVAL_SLIDING_COUNTS_SQL = """
with w as (select msg_key, s as ws from (select *, epoch_ms(arrived_at) as t from sensor_feed),
  unnest(generate_series((t // 1000 * 1000 - 5000)::bigint, (t // 1000 * 1000)::bigint, 1000)) u(s) where s > t - 6000)
select msg_key, make_timestamp(ws * 1000) as window_start, make_timestamp((ws + 6000) * 1000) as window_end,
  count(*)::bigint as n from w group by msg_key, ws
"""


_WS_CHARS = "' ' || chr(9) || chr(13) || chr(10)"
_INT_RE = "'^[+-]?[0-9]+$'"

SENSOR_FEED_INGEST_SQL = f"""
with f as (
  select msg_offset, topic, payload,
    case when topic = 'sensor-csv' then list_transform(string_split(payload, ','), lambda x: trim(x, {_WS_CHARS}))
         when topic = 'sensor-text' then (case when trim(payload, {_WS_CHARS}) = '' then []::varchar[]
              else list_transform(regexp_split_to_array(trim(payload, {_WS_CHARS}), '[ ' || chr(9) || ']+'),
                                  lambda x: trim(x, {_WS_CHARS})) end)
    end as fl
  from sensor_feed),
d as (
  select msg_offset, topic,
    case when topic = 'sensor-json' and json_valid(payload) then
           (case when json_type(json_extract(payload, '$.id')) = 'VARCHAR' then json_extract_string(payload, '$.id') end)
         when len(fl) = 3 then fl[1] end as sid,
    case when topic = 'sensor-json' and json_valid(payload) then
           (case when json_type(json_extract(payload, '$.ts')) in ('BIGINT', 'UBIGINT')
                 then try_cast(json_extract_string(payload, '$.ts') as bigint) end)
         when len(fl) = 3 and regexp_matches(fl[2], {_INT_RE}) then try_cast(fl[2] as bigint) end as ts,
    case when topic = 'sensor-json' and json_valid(payload) then
           (case when json_type(json_extract(payload, '$.vc')) in ('BIGINT', 'UBIGINT')
                 then try_cast(json_extract_string(payload, '$.vc') as integer) end)
         when len(fl) = 3 and regexp_matches(fl[3], {_INT_RE}) then try_cast(fl[3] as integer) end as vc
  from f
  where topic in ('sensor-csv', 'sensor-text')
     or (topic = 'sensor-json' and json_valid(payload) and json_type(payload) = 'OBJECT'))
select msg_offset, topic, sid as sensor_id, ts as ts_ms, vc from d
where sid is not null and sid <> '' and ts is not null and vc is not null
"""

SENSOR_STREAMS_UNION_SQL = f"""
select 'readings' as source, seq as pos, sensor_id, ts_ms, vc from readings
union all
select 'feed', msg_offset, f[1], try_cast(f[2] as bigint), try_cast(f[3] as integer)
from (select msg_offset, payload, string_split(payload, ',') as f from sensor_feed where topic = 'sensor-csv')
where len(f) = 3 and not regexp_matches(payload, '[ ' || chr(9) || chr(13) || chr(10) || ']') and f[1] <> ''
  and regexp_matches(f[2], {_INT_RE}) and regexp_matches(f[3], {_INT_RE})
  and try_cast(f[2] as bigint) is not null and try_cast(f[3] as integer) is not null
"""

SENSOR_TOPIC_RELAY_SQL = f"""
select msg_offset, 'sensor_1,' || try_cast(trim(f[2]) as bigint) || ',' || try_cast(trim(f[3]) as integer) as value
from (select msg_offset, string_split(payload, ',') as f from sensor_feed where topic = 'sensor-csv')
where len(f) = 3 and f[1] = 'sensor_1' and regexp_matches(trim(f[2]), {_INT_RE})
  and regexp_matches(trim(f[3]), {_INT_RE})
  and try_cast(trim(f[2]) as bigint) is not null and try_cast(trim(f[3]) as integer) is not null
"""

FEED_QUARANTINE_SQL = f"""
select msg_offset, topic, payload from sensor_feed
where msg_offset not in (select msg_offset from ({SENSOR_FEED_INGEST_SQL}))
"""
