"""Fixed schemas of the event logs and a loader for their Parquet tables.

Schemas are declared, never inferred: a job that expects ``vc int`` fails fast
on a file that holds something else instead of silently changing type.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READINGS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("vc", T.IntegerType()),
])

SENSOR_FEED = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

TEXT_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("line", T.StringType()),
])

USER_BEHAVIOR = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("ts", T.LongType()),
])

MARKETING_EVENTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
])

AD_CLICK_LOG = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("ad_id", T.LongType()),
    T.StructField("province", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("ts", T.LongType()),
])

ORDER_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("tx_id", T.StringType()),
    T.StructField("event_time", T.LongType()),
])

RECEIPTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("tx_id", T.StringType()),
    T.StructField("pay_channel", T.StringType()),
    T.StructField("event_time", T.LongType()),
])

LOGIN_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("ip", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_time", T.LongType()),
])

ROUTE_SWITCHES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("mode", T.StringType()),
])

SCHEMAS = {
    "readings": READINGS,
    "sensor_feed": SENSOR_FEED,
    "text_lines": TEXT_LINES,
    "user_behavior": USER_BEHAVIOR,
    "marketing_events": MARKETING_EVENTS,
    "ad_click_log": AD_CLICK_LOG,
    "order_events": ORDER_EVENTS,
    "receipts": RECEIPTS,
    "login_events": LOGIN_EVENTS,
    "route_switches": ROUTE_SWITCHES,
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one event-log table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def load_stream(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """The same table as a file stream, whether it is one Parquet file or a folder of them."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_path(root, name))


def stream_path(root: str, name: str) -> str:
    """A table's path as a pattern: a file source takes a single file only by pattern."""
    return os.path.join(root, f"{name}[.]parquet")
