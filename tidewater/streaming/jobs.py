"""The jobs on Structured Streaming.

Each job reads a replayable source (files here, a topic on a cluster), keeps its
progress and state in a checkpoint below the shared checkpoint folder, and
writes to a sink that tolerates replays: a micro-batch that is run again after a
failure writes the same files again, keyed by its batch id. ``source`` is a folder
or a streaming DataFrame; ``trigger`` is as for :func:`start`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.text import count_words
from tidewater.session import scratch_path
from tidewater.sources import feed, stores
from tidewater.sources.tables import READINGS, SCHEMAS, SENSOR_FEED, load_stream

#: The year 2100: the event time of the row that closes a bounded log.
END_S = 4_102_444_800


def _batch_dir(out: str, batch_id: int) -> str:
    return os.path.join(out, f"batch_id={batch_id}")


def snapshot_sink(out: str):
    """``foreachBatch`` writer for complete-mode aggregates: each batch writes the whole
    result under its own id, overwriting a replay of the same id."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(_batch_dir(out, batch_id))
    return write


def append_sink(out: str, by: str | None = None):
    """``foreachBatch`` writer for appended rows, idempotent per batch id; rows of different
    ``by`` go to different folders."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").partitionBy(*([by] if by else [])).parquet(_batch_dir(out, batch_id))
    return write


def latest_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The result of the last completed batch of a snapshot sink."""
    batches = spark.read.parquet(out)
    newest = batches.agg(F.max("batch_id")).first()[0]
    return batches.where(F.col("batch_id") == F.lit(newest)).drop("batch_id")


def all_batches(spark: SparkSession, out: str, schema) -> DataFrame:
    """Every batch of an append sink, with its ``batch_id``."""
    return spark.read.schema(schema).option("basePath", out).parquet(out)


def start(df: DataFrame, write, checkpoint: str, mode: str = "append", trigger: dict | None = None):
    """Start a stream into ``write(batch, batch_id)``. It takes what is there and stops, unless
    ``trigger`` says otherwise, such as ``{"processingTime": "10 seconds"}`` for a live source."""
    return (df.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def closing_row(spark: SparkSession, schema, time: str, per_second: int) -> DataFrame:
    """The row that closes a log: its event time ``time``, in ``per_second`` parts of a second, is in the year 2100."""
    return spark.range(1).select(*(F.lit(END_S * per_second if f.name == time else 0).cast(f.dataType).alias(f.name) for f in schema))


def run_to_end(spark: SparkSession, root: str, name: str, time: str, per_second: int, job) -> str:
    """Stream the whole table ``name`` through ``job(events, out, checkpoint)`` and close it.

    ``time`` is the event-time column, in ``per_second`` parts of a second. Returns the
    output folder. See :func:`run_all_to_end`.
    """
    return run_all_to_end(spark, root, {name: (time, per_second)}, lambda streams, out, checkpoint: job(streams[name], out, checkpoint))


def run_all_to_end(spark: SparkSession, root: str, tables: dict[str, tuple[str, int]], job) -> str:
    """Stream whole tables through ``job(streams, out, checkpoint)`` and close them.

    After the tables are read, the job is restarted from its checkpoint with one more row
    in each, in the year 2100, so that the watermark passes everything still open.
    """
    base = scratch_path(spark, "-".join(tables) + "-stream")
    last = {name: closing_row(spark, SCHEMAS[name], *time) for name, time in tables.items()}
    for name, row in last.items():
        row.limit(0).write.parquet(f"{base}/closing/{name}")
    for rows in (0, 1):
        streams = {}
        for name, row in last.items():
            if rows:
                row.write.mode("append").parquet(f"{base}/closing/{name}")
            streams[name] = load_stream(spark, root, name).unionByName(spark.readStream.schema(SCHEMAS[name]).parquet(f"{base}/closing/{name}"))
        run_available(job(streams, f"{base}/out", f"{base}/checkpoint"))
    return f"{base}/out"


def run_available(query) -> None:
    """Wait for an ``availableNow`` query to drain its input."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def sensor_counts(spark: SparkSession, source: str | DataFrame, out: str, checkpoint: str, files_per_trigger: int = 1,
                  trigger: dict | None = None):
    """Streaming count of readings per sensor, resumable from ``checkpoint``.

    The counts live in the state store; each micro-batch writes the full result to
    ``out`` under its batch id. Stopping and restarting with the same checkpoint
    continues from the last committed batch: no row is lost or counted twice.
    """
    stream = file_stream(spark, source, READINGS, files_per_trigger)
    counts = stream.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n"))
    return start(counts, snapshot_sink(out), checkpoint, "complete", trigger)


def word_counts(spark: SparkSession, source: str, out: str, checkpoint: str, trigger: dict | None = None):
    """Word counts over a folder of text files read as a stream (one string per line)."""
    lines = spark.readStream.text(source).withColumnRenamed("value", "line")
    return start(count_words(lines), snapshot_sink(out), checkpoint, "complete", trigger)


def tumbling_sums(spark: SparkSession, source: str | DataFrame, out: str, checkpoint: str, size: str = "5 seconds",
                  delay: str = "1 hour", files_per_trigger: int = 1, trigger: dict | None = None):
    """Per sensor count and level sum in fixed event-time windows, finalised by the watermark."""
    stream = file_stream(spark, source, READINGS, files_per_trigger).withColumn("event_ts", F.timestamp_millis("ts_ms"))
    agg = (stream.withWatermark("event_ts", delay)
           .groupBy("sensor_id", F.window("event_ts", size).alias("w"))
           .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("vc").cast("long")).alias("vc_sum"))
           .select("sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                   "n", "vc_sum"))
    return start(agg, append_sink(out), checkpoint, trigger=trigger)


def feed_ingest(spark: SparkSession, source: str | DataFrame, good_out: str, bad_out: str, checkpoint: str,
                files_per_trigger: int = 1, trigger: dict | None = None):
    """Parse the raw feed stream: typed readings to one table, failing messages to a
    quarantine table, both idempotent per batch; resumes from ``checkpoint``."""
    stream = file_stream(spark, source, SENSOR_FEED, files_per_trigger)

    def write(df: DataFrame, batch_id: int) -> None:
        classified = feed.classify(df).persist()  # both tables come from one parse
        feed.parsed_readings(classified).write.mode("overwrite").parquet(_batch_dir(good_out, batch_id))
        feed.quarantined(classified).write.mode("overwrite").parquet(_batch_dir(bad_out, batch_id))
        classified.unpersist()

    return start(stream, write, checkpoint, trigger=trigger)


def topic_relay(spark: SparkSession, source: str | DataFrame, out: str, checkpoint: str, sensor: str = "sensor_1",
                files_per_trigger: int = 1, trigger: dict | None = None):
    """Relay one sensor's well-formed CSV messages as unkeyed ``'<id>,<ts>,<vc>'`` messages.

    ``out`` receives ``msg_offset, key, value`` per batch; on a cluster the same
    DataFrame goes to :func:`tidewater.sources.topics.publish`.
    """
    stream = file_stream(spark, source, SENSOR_FEED, files_per_trigger)
    relayed = (stream.where(F.col("topic") == "sensor-csv")
               .select("msg_offset", F.lit(None).cast("string").alias("key"),
                       feed.relay_value(F.col("payload"), sensor).alias("value"))
               .where(F.col("value").isNotNull()))
    return start(relayed, append_sink(out), checkpoint, trigger=trigger)


def file_stream(spark: SparkSession, source: str | DataFrame, schema, files_per_trigger: int) -> DataFrame:
    """``source`` itself if it is a stream, such as a decoded topic; else the files in that folder."""
    if isinstance(source, DataFrame):
        return source
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source)


def grouped_counts(spark: SparkSession, source: str | DataFrame, schema, keys: list[str], out: str, checkpoint: str,
                   where=None, name: str = "n", files_per_trigger: int = 1, trigger: dict | None = None):
    """Rows per key combination (or in total when ``keys`` is empty) over a file stream,
    optionally after a filter; each batch writes the full, updated result."""
    stream = file_stream(spark, source, schema, files_per_trigger)
    if where is not None:
        stream = stream.where(where)
    counts = (stream.groupBy(*keys) if keys else stream.groupBy()).agg(F.count(F.lit(1)).alias(name))
    return start(counts, snapshot_sink(out), checkpoint, "complete", trigger)


def distinct_count(spark: SparkSession, source: str | DataFrame, schema, col: str, out: str, checkpoint: str,
                   where=None, name: str = "uv", files_per_trigger: int = 1, trigger: dict | None = None):
    """Exact number of distinct values of ``col`` over a file stream: the values are
    de-duplicated in the state store, then counted."""
    stream = file_stream(spark, source, schema, files_per_trigger)
    if where is not None:
        stream = stream.where(where)
    distinct = stream.select(col).where(F.col(col).isNotNull()).dropDuplicates([col])
    counts = distinct.groupBy().agg(F.count(F.lit(1)).alias(name))
    return start(counts, snapshot_sink(out), checkpoint, "complete", trigger)


def sql_on_stream(spark: SparkSession, source: str | DataFrame, schema, view: str, sql: str, out: str, checkpoint: str,
                  files_per_trigger: int = 1, trigger: dict | None = None):
    """Run SQL text against a file stream registered as the temporary view ``view``."""
    file_stream(spark, source, schema, files_per_trigger).createOrReplaceTempView(view)
    return start(spark.sql(sql), append_sink(out), checkpoint, trigger=trigger)


def jdbc_append(spark: SparkSession, source: str | DataFrame, target: stores.BatchTarget, checkpoint: str,
                files_per_trigger: int = 1, trigger: dict | None = None):
    """Append a readings stream to the relational table ``sensor(id, ts, vc)``, each micro-batch
    once even when it is replayed."""
    def write(df: DataFrame, batch_id: int) -> None:
        stores.append_batch(df.select("seq", F.col("sensor_id").alias("id"), F.col("ts_ms").alias("ts"), "vc"), batch_id, target)

    return start(file_stream(spark, source, READINGS, files_per_trigger), write, checkpoint, trigger=trigger)
