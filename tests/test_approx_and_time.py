"""Estimates within their bound, and processing-time stamps that behave like a clock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from testdata import data_root
from tidewater.plans import feed, shop


def test_hourly_visitor_estimate_within_five_percent(spark):
    for name in ["sf0.01", "sf0.1", "odd"]:
        root = data_root(name)
        est = shop.hourly_unique_visitors_approx(spark, root)
        exact = shop.hourly_unique_visitors(spark, root)
        joined = est.join(exact, ["window_start", "window_end"], "full_outer")
        assert joined.where(F.col("uv").isNull() | F.col("uv_estimate").isNull()).count() == 0
        worst = joined.select(F.max(F.abs(F.col("uv_estimate") - F.col("uv")) / F.col("uv")).alias("e")).first().e
        assert worst <= 0.05, (name, worst)


def test_estimate_ignores_order_and_repeats(spark):
    root = data_root("sf0.01")
    base = shop.hourly_unique_visitors_approx(spark, root).orderBy("window_start").collect()
    rows = shop._behavior(spark, root)
    doubled = rows.unionByName(rows).orderBy(F.rand(7))
    from tidewater.operators import windows
    again = windows.tumbling(shop.page_views(doubled), [], "ts", shop.HOUR_S,
                             [F.approx_count_distinct("user_id", rsd=shop.UV_SKETCH_RSD).cast("double")
                              .alias("uv_estimate")], unit_ms=1000).orderBy("window_start").collect()
    assert base == again


def test_processing_time_stamp(spark):
    start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - dt.timedelta(seconds=1)
    rows = feed.ingest_time_stamp(spark, data_root("sf0.01")).collect()
    end = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) + dt.timedelta(seconds=1)
    stamps = {r.processed_at for r in rows}
    assert len(stamps) == 1
    stamp = stamps.pop()
    assert start <= stamp <= end
    assert len(rows) == len({r.msg_offset for r in rows})
