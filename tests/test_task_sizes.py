"""Sorted scans keep their rows spread over the shuffle partitions, so that a task's memory stays small."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewater.plans import live, patterns, sensors

QUERIES = [
    sensors.vc_sum_count_sliding,
    sensors.vc_sum_count_sliding_full,
    patterns.match_greedy,
    patterns.match_optional,
    patterns.match_next,
    patterns.match_within,
    sensors.vc_sum_last3_rows,
    patterns.match_not_next,
    patterns.match_group,
    patterns.match_consecutive,
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """64 sensors with 50 readings each, a second apart; every step of the patterns occurs."""
    path = tmp_path_factory.mktemp("spread")
    levels = F.array(*map(F.lit, (10, 20, 25, 30, 50)))
    (spark.range(0, 3200, 1, 1)
     .select(F.col("id").alias("seq"), F.concat(F.lit("s"), F.col("id") % 64).alias("sensor_id"),
             (F.floor(F.col("id") / 64) * 1000).alias("ts_ms"), F.get(levels, F.floor(F.col("id") / 64) % 5).alias("vc"))
     .write.parquet(f"{path}/readings.parquet"))
    return str(path)


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_task_gets_most_of_the_rows(spark, root, query):
    out = query(spark, root)
    if "a_seqs" in out.columns:
        out = out.where(F.size("a_seqs") > 0)  # single high readings are not looked up
    rows = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(rows) >= 500
    assert max(rows) <= sum(rows) / 2


def test_no_task_writes_most_of_a_live_pattern(spark, root):
    out = live.match_within_stream(spark, root)
    rows = [r["count"] for r in out.groupBy(F.input_file_name()).count().collect()]  # a file for each task
    assert sum(rows) >= 500
    assert max(rows) <= sum(rows) / 2
