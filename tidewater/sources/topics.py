"""Message topics: read raw strings, publish rows as unkeyed JSON or CSV messages.

The Kafka data source is used when its package is on the classpath; the message
DataFrames themselves (``key``, ``value``) are plain columns and can be written
by any other sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def validate_options(servers: str | None, topic: str | None) -> None:
    if not servers:
        raise ValueError("a broker address is required")
    if not topic:
        raise ValueError("a topic name is required")


def topic_source(spark: SparkSession, servers: str, topic: str, starting: str = "latest") -> DataFrame:
    """A topic as a stream of raw strings: ``key``, ``value``, ``topic``, ``offset``, ``timestamp``."""
    validate_options(servers, topic)
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting)
           .load())
    return raw.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
                      "topic", "offset", "timestamp")


def decode(messages: DataFrame, fmt: str, schema: T.StructType) -> DataFrame:
    """Typed rows from message values in ``json`` or ``csv`` format."""
    if fmt == "json":
        parsed = F.from_json(F.col("value"), schema)
    elif fmt == "csv":
        parsed = F.from_csv(F.col("value"), schema.simpleString(), {"sep": ","})
    else:
        raise ValueError(f"unknown format {fmt}")
    return messages.select(parsed.alias("r")).select("r.*")


def unkeyed_messages(df: DataFrame, value) -> DataFrame:
    """Messages with a null key, so the producer spreads them over partitions."""
    return df.select(F.lit(None).cast("string").alias("key"), value.alias("value"))


def publish(messages: DataFrame, servers: str, topic: str, checkpoint: str | None = None):
    """Write ``key``/``value`` messages to a topic, as a batch or as a stream."""
    validate_options(servers, topic)
    if messages.isStreaming:
        return (messages.writeStream.format("kafka")
                .option("kafka.bootstrap.servers", servers).option("topic", topic)
                .option("checkpointLocation", checkpoint).start())
    messages.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    return None
