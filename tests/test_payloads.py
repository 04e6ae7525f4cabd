"""Decoding of messages and JSON, side outputs and functions over whole windows."""

from __future__ import annotations

import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidewater.functions import payloads
from tidewater.operators import windows
from tidewater.sources import files, topics
from tidewater.sources.tables import READINGS


@pytest.mark.parametrize("fmt,good,bad", [("json", '{"seq": 1, "sensor_id": "é", "ts_ms": 5, "vc": null}', "not json"), ("csv", "1,é,5,", ",,,")])
def test_decoded_messages(spark, fmt, good, bad):
    messages = spark.createDataFrame([(good,), (bad,), (None,)], "value string")
    rows = topics.decode(messages, fmt, READINGS).collect()
    assert [tuple(r) for r in rows] == [(1, "é", 5, None), (None,) * 4, (None,) * 4]
    with pytest.raises(ValueError):
        topics.decode(messages, "xml", READINGS)


def test_json_round_trip(spark):
    rows = spark.createDataFrame([("s,1", 7, None), ('quo"te', None, 3)], "sensor_id string, ts_ms long, vc int")
    text = payloads.reading_json(F.col("sensor_id"), F.col("ts_ms"), F.col("vc"))
    schema = spark.createDataFrame([], "id string, ts long, vc int").schema
    back = rows.select(payloads.json_decode(text, schema).alias("r"), payloads.json_field(text, "$.id").alias("id"))
    assert [tuple(r) for r in back.select("r.*").collect()] == [tuple(r) for r in rows.collect()]
    assert [r.id for r in back.collect()] == ["s,1", 'quo"te']
    assert spark.range(1).select(payloads.json_decode(F.lit("[1"), schema).getField("id").alias("x")).first().x is None


def test_side_output_holds_flagged_rows_only(spark):
    base = tempfile.mkdtemp(prefix="tidewater-side-")
    rows = spark.createDataFrame([(1, True), (2, False), (3, None)], "id int, high boolean")
    files.write_with_side_output(rows, "high", f"{base}/all", f"{base}/high")
    assert {r.id for r in spark.read.parquet(f"{base}/all").collect()} == {1, 2, 3}
    assert {r.id for r in spark.read.parquet(f"{base}/high").collect()} == {1}


def test_function_over_whole_windows(spark):
    rows = spark.createDataFrame([("a", 1, 5), ("a", 9, 7), ("a", 10, 1), ("b", 3, None)], "k string, t long, v int")

    def spread(frame, start, end):
        return pd.DataFrame({"k": [frame["k"].iloc[0]], "start": [start], "end": [end], "n": [len(frame)], "top": [frame["v"].max()]})

    got = windows.window_apply(rows, ["k"], "t", 10, spread, "k string, start long, end long, n long, top double")
    assert {tuple(r) for r in got.collect()} == {("a", 0, 10, 2, 7.0), ("a", 10, 20, 1, 1.0), ("b", 0, 10, 1, None)}
