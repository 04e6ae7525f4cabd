"""Jobs over the shop click stream, app-marketing events and ad clicks.

Page views are ``behavior = 'pv'`` exactly. Hours are half-open, aligned to
whole UTC hours of the event time (``ts`` seconds). Every row counts, repeated
and late ones included; nothing is dropped as late on a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import aggregates, topn, windows
from tidewater.session import ensure_utc
from tidewater.sources.tables import load

HOUR_S = 3600


def _behavior(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return load(spark, root, "user_behavior")


def page_views(df: DataFrame) -> DataFrame:
    return df.where(F.col("behavior") == F.lit("pv"))


def page_view_count(spark: SparkSession, root: str) -> DataFrame:
    """Total page views in the click stream."""
    return page_views(_behavior(spark, root)).agg(F.count(F.lit(1)).alias("pv"))


PAGE_VIEW_COUNT_SQL = "select count(*)::bigint as pv from user_behavior where behavior = 'pv'"


def unique_visitor_count(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct users with at least one page view."""
    return aggregates.count_distinct(page_views(_behavior(spark, root)), "user_id", "uv")


UNIQUE_VISITOR_COUNT_SQL = "select count(distinct user_id)::bigint as uv from user_behavior where behavior = 'pv'"


def hourly_page_views(spark: SparkSession, root: str) -> DataFrame:
    """Page views per clock hour of event time."""
    return windows.tumbling(page_views(_behavior(spark, root)), [], "ts", HOUR_S,
                            [F.count(F.lit(1)).alias("pv")], unit_ms=1000)


HOURLY_PAGE_VIEWS_SQL = """
select make_timestamp((ts // 3600 * 3600) * 1000000) as window_start,
  make_timestamp((ts // 3600 * 3600 + 3600) * 1000000) as window_end, count(*)::bigint as pv
from user_behavior where behavior = 'pv' group by all
"""


def hourly_unique_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct visitors per clock hour: (hour, user) pairs de-duplicated, then counted."""
    pv = page_views(_behavior(spark, root))
    pairs = pv.select(windows.tumbling_start(F.col("ts"), HOUR_S).alias("__h"), "user_id").distinct()
    out = pairs.groupBy("__h").agg(F.count(F.lit(1)).alias("uv"))
    return out.select(F.timestamp_seconds("__h").alias("window_start"),
                      F.timestamp_seconds(F.col("__h") + HOUR_S).alias("window_end"), "uv")


HOURLY_UNIQUE_VISITORS_SQL = """
select make_timestamp((ts // 3600 * 3600) * 1000000) as window_start,
  make_timestamp((ts // 3600 * 3600 + 3600) * 1000000) as window_end, count(distinct user_id)::bigint as uv
from user_behavior where behavior = 'pv' group by all
"""

# Relative standard deviation of the HyperLogLog++ sketch: about 2^14 registers
# (a few kilobytes per hour), far inside a 5 % error bound.
UV_SKETCH_RSD = 0.01


def hourly_unique_visitors_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct visitors per clock hour with a fixed-size HyperLogLog++ sketch."""
    pv = page_views(_behavior(spark, root))
    return windows.tumbling(pv, [], "ts", HOUR_S,
                            [F.approx_count_distinct("user_id", rsd=UV_SKETCH_RSD).cast("double")
                             .alias("uv_estimate")], unit_ms=1000)


def hourly_most_viewed_items(spark: SparkSession, root: str) -> DataFrame:
    """The three most viewed items per clock hour; ties go to the smaller item id."""
    pv = page_views(_behavior(spark, root))
    counts = (pv.select(windows.tumbling_start(F.col("ts"), HOUR_S).alias("__h"), "item_id")
              .groupBy("__h", "item_id").agg(F.count(F.lit(1)).alias("views")))
    top = topn.top_n_per_group(counts, ["__h"], [F.col("views").desc(), F.col("item_id").asc()], 3)
    return top.select(F.timestamp_seconds("__h").alias("window_start"),
                      F.timestamp_seconds(F.col("__h") + HOUR_S).alias("window_end"),
                      "rank", "item_id", "views")


HOURLY_MOST_VIEWED_ITEMS_SQL = """
with c as (select ts // 3600 * 3600 as h, item_id, count(*)::bigint as views
  from user_behavior where behavior = 'pv' group by all),
r as (select *, row_number() over (partition by h order by views desc, item_id) as rank from c)
select make_timestamp(h * 1000000) as window_start, make_timestamp((h + 3600) * 1000000) as window_end,
  rank::int as rank, item_id, views from r where rank <= 3
"""


def _marketing(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "marketing_events")


def channel_behavior_counts(spark: SparkSession, root: str) -> DataFrame:
    """Marketing events per store channel and behaviour (a null channel is its own group)."""
    return aggregates.count_per(_marketing(spark, root), ["channel", "behavior"])


CHANNEL_BEHAVIOR_COUNTS_SQL = """
select channel, behavior, count(*)::bigint as n from marketing_events group by channel, behavior
"""


def behavior_counts(spark: SparkSession, root: str) -> DataFrame:
    """Marketing events per behaviour over all channels."""
    return aggregates.count_per(_marketing(spark, root), ["behavior"])


BEHAVIOR_COUNTS_SQL = "select behavior, count(*)::bigint as n from marketing_events group by behavior"


def _clicks(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return load(spark, root, "ad_click_log")


def ad_clicks_by_province(spark: SparkSession, root: str) -> DataFrame:
    """Ad clicks per province and ad."""
    return aggregates.count_per(_clicks(spark, root), ["province", "ad_id"], "clicks")


AD_CLICKS_BY_PROVINCE_SQL = """
select province, ad_id, count(*)::bigint as clicks from ad_click_log group by province, ad_id
"""


def ad_clicks_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Ad clicks per province, ad and clock hour of event time."""
    return windows.tumbling(_clicks(spark, root), ["province", "ad_id"], "ts", HOUR_S,
                            [F.count(F.lit(1)).alias("clicks")], unit_ms=1000)


AD_CLICKS_HOURLY_SQL = """
select province, ad_id, make_timestamp((ts // 3600 * 3600) * 1000000) as window_start,
  make_timestamp((ts // 3600 * 3600 + 3600) * 1000000) as window_end, count(*)::bigint as clicks
from ad_click_log group by all
"""


def channel_install_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Users per app-store channel who downloaded, then installed, then removed the app.

    Each step's earliest time per user bounds the next one. The joins are on small
    per-user results of partial aggregates, so a busy user is no hot key.
    """
    events = load(spark, root, "marketing_events").select("channel", "user_id", "behavior", "ts_ms")
    same = lambda a, b: a["channel"].eqNullSafe(b["channel"]) & (a["user_id"] == b["user_id"])
    reached = events.where(F.col("behavior") == "download").groupBy("channel", "user_id").agg(F.min("ts_ms").alias("since"))
    counts = [events.groupBy("channel").agg(F.lit(0).cast("long").alias("n")).withColumn("step", F.lit("none")),
              reached.groupBy("channel").agg(F.count("*").alias("n")).withColumn("step", F.lit("download"))]
    for step in ("install", "uninstall"):
        # One row per user, step and time, so repeated events don't multiply.
        later = events.where(F.col("behavior") == step).select("channel", "user_id", "ts_ms").distinct()
        reached = (later.join(reached, same(later, reached) & (later["ts_ms"] >= reached["since"]))
                   .groupBy(later["channel"], later["user_id"]).agg(F.min("ts_ms").alias("since")))
        counts.append(reached.groupBy("channel").agg(F.count("*").alias("n")).withColumn("step", F.lit(step)))
    steps = counts[0].unionByName(counts[1]).unionByName(counts[2]).unionByName(counts[3])
    return steps.groupBy("channel").agg(*(F.sum(F.when(F.col("step") == step, F.col("n")).otherwise(0)).alias(name) for step, name in
                                          (("download", "downloaders"), ("install", "installers"), ("uninstall", "uninstallers"))))


CHANNEL_INSTALL_FUNNEL_SQL = """
with d as (select *, min(ts_ms) filter (behavior = 'download') over (partition by channel, user_id) as d from marketing_events),
i as (select *, min(ts_ms) filter (behavior = 'install' and ts_ms >= d) over (partition by channel, user_id) as i from d),
u as (select *, min(ts_ms) filter (behavior = 'uninstall' and ts_ms >= i) over (partition by channel, user_id) as u from i)
select channel, count(distinct user_id) filter (d is not null) as downloaders,
  count(distinct user_id) filter (i is not null) as installers, count(distinct user_id) filter (u is not null) as uninstallers
from u group by channel
"""
