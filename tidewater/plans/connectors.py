"""Jobs whose result is what a sink or catalog ends up holding."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import ensure_utc, scratch_path
from tidewater.sources import catalog, stores
from tidewater.sources.tables import load, stream_path
from tidewater.streaming import jobs


def sensor_jdbc_append(spark: SparkSession, root: str) -> DataFrame:
    """Rows appended to the relational table ``sensor(id, ts, vc)``, one insert per reading.

    The write itself is :func:`tidewater.sources.stores.append_batch`; this job
    returns the rows it appends, which is what the table holds after one run.
    """
    return stores.jdbc_rows(load(spark, root, "readings"))


SENSOR_JDBC_APPEND_SQL = "select sensor_id as id, ts_ms as ts, vc from readings"


def readings_catalog_load(spark: SparkSession, root: str) -> DataFrame:
    """Readings loaded into a day-partitioned catalog table and read back by name."""
    ensure_utc(spark)
    r = catalog.with_utc_day(load(spark, root, "readings"), "ts_ms")
    location = scratch_path(spark, "catalog")
    back = catalog.load_partitioned(spark, r, "sensor_store", "readings", "day", location)
    return back.select("seq", "sensor_id", "ts_ms", "vc", "day")


READINGS_CATALOG_LOAD_SQL = """
select seq, sensor_id, ts_ms, vc, (make_timestamp(ts_ms * 1000))::date as day from readings
"""


def resumable_sensor_count(spark: SparkSession, root: str) -> DataFrame:
    """Streaming per-sensor counts with a checkpoint; the result is the sink's final snapshot."""
    base = scratch_path(spark, "sensor-count")
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "checkpoint")
    jobs.run_available(jobs.sensor_counts(spark, stream_path(root, "readings"), out, ckpt, files_per_trigger=1000))
    return jobs.latest_snapshot(spark, out).select("sensor_id", F.col("n").cast("long").alias("n"))


RESUMABLE_SENSOR_COUNT_SQL = "select sensor_id, count(*)::bigint as n from readings group by sensor_id"
