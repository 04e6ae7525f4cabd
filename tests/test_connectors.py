"""Sinks and sources: files, stores with injected clients, relational batches, catalog."""

from __future__ import annotations

import json
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from testdata import data_root
from tidewater.functions import udfs
from tidewater.plans import connectors, sensors
from tidewater.sources import catalog, files, stores, topics
from tidewater.sources.tables import READINGS


def _tmp():
    return tempfile.mkdtemp(prefix="tidewater-test-", dir="/tmp")


def test_csv_sink_round_trip(spark):
    root = data_root("sf0.001")
    rows = sensors.sensor_csv_export(spark, root)
    for sep in [",", "|"]:
        out = os.path.join(_tmp(), "export")
        files.csv_sink(rows, out, sep=sep)
        lines = []
        for name in sorted(os.listdir(out)):
            if name.startswith("part-"):
                with open(os.path.join(out, name), encoding="utf-8") as fh:
                    lines += fh.read().splitlines()
        want = sorted(f"{r.sensor_id}{sep}{r.ts_ms}{sep}{r.vc}" for r in rows.collect())
        assert sorted(lines) == want
        back = files.csv_scan(spark, out, READINGS.__class__([f for f in READINGS.fields if f.name != "seq"]), sep)
        assert back.count() == len(want)


def test_text_scan_one_string_per_line(spark):
    d = _tmp()
    with open(os.path.join(d, "a.txt"), "w", encoding="utf-8") as fh:
        fh.write("hello world\nhello  spark\n\n")
    assert [r.value for r in files.text_scan(spark, d).collect()] == ["hello world", "hello  spark", ""]


def _file_store(kind: str):
    """A client factory whose calls append JSON lines to files in a fresh folder; the
    store contents are read back from those files."""
    folder = _tmp()

    def factory():
        import json as _json
        import os as _os
        import uuid as _uuid

        path = _os.path.join(folder, f"{kind}-{_uuid.uuid4().hex}.jsonl")

        def put(*args):
            with open(path, "a", encoding="utf-8") as fh:
                fh.write(_json.dumps(args) + "\n")

        class Client:
            def hset_many(self, name, mapping):
                put("hset", name, mapping)

            def sadd_many(self, key, members):
                put("sadd", key, members)

            def bulk_index(self, index, docs):
                put("index", index, docs)

        return Client()

    def contents():
        out: dict = {}
        for name in sorted(os.listdir(folder)):
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                for line in fh:
                    op, target, payload = json.loads(line)
                    if op == "hset":
                        out.setdefault(target, {}).update(payload)
                    elif op == "index":
                        out.setdefault(target, {}).update(dict(payload))
                    else:
                        out.setdefault(target, set()).update(payload)
        return out

    return factory, contents


def test_hash_and_index_upserts_are_idempotent(spark):
    # Stores here are in-process fakes; no live key-value or search service is used.
    root = data_root("odd")
    docs = stores.reading_documents(sensors.readings(spark, root))
    hash_client, hash_contents = _file_store("hash")
    index_client, index_contents = _file_store("index")
    for _ in range(2):
        stores.write_hash(docs, "sensor", hash_client)
        stores.write_index(docs, "sensor", index_client)
    latest = {r.sensor_id: r for r in sensors.sensor_latest_upsert(spark, root).collect()}
    held = hash_contents()["sensor"]
    assert set(held) == set(latest)
    for sid, doc in held.items():
        d = json.loads(doc)
        assert d["id"] == sid and d["ts"] == latest[sid].ts_ms and d.get("vc") == latest[sid].vc
    assert index_contents()["sensor"] == held


def test_set_store_members(spark):
    root = data_root("odd")
    members = sensors.sensor_distinct_sets(spark, root)
    client, contents = _file_store("sets")
    stores.write_sets(members.select(F.col("sensor_id").alias("key"), "member"), client)
    expected = {}
    for r in members.collect():
        expected.setdefault(r.sensor_id, set()).add(r.member)
    assert contents() == expected


class FileTarget:
    """Stands in for a relational table: staged rows are files, a commit is one step.

    Fails once at each of the given points: ``tasks`` (only some rows staged),
    ``before`` the commit, and ``after`` it, when the caller does not learn of it.
    """

    def __init__(self, spark, *failures):
        self.spark, self.failures, self.batches = spark, list(failures), {}

    def fail(self, point):
        if point in self.failures:
            self.failures.remove(point)
            raise OSError(point)

    def done(self, batch_id):
        return batch_id in self.batches

    def stage(self, rows, batch_id):
        path = os.path.join(_tmp(), "staged")
        if "tasks" in self.failures:
            rows.limit(100).write.parquet(path)
        self.fail("tasks")
        rows.write.parquet(path)
        return path

    def commit(self, staged, batch_id):
        self.fail("before")
        assert batch_id not in self.batches
        self.batches[batch_id] = self.spark.read.parquet(staged).collect()
        self.fail("after")


def test_a_batch_lands_once_whatever_fails(spark):
    rows = sensors.readings(spark, data_root("sf0.001"))
    target = FileTarget(spark, "tasks", "before", "after")
    for point in ("tasks", "before", "after"):
        with pytest.raises(OSError, match=point):
            stores.append_batch(rows, 7, target)
    assert not stores.append_batch(rows, 7, target)
    assert sorted(target.batches[7]) == sorted(rows.collect())


def test_relational_commit_is_one_transaction():
    done = []

    class Connection:
        def cursor(self):
            return self

        def execute(self, sql):
            done.append(sql)

        def commit(self):
            done.append("commit")

        def close(self):
            done.append("close")

    stores.RelationalTable("jdbc:test", "sensor", "sensor_batches", Connection).commit("sensor_staged_7", 7)
    assert done == ["insert into sensor (id, ts, vc) select id, ts, vc from (select distinct * from sensor_staged_7) once",
                    "insert into sensor_batches (batch_id) values (7)", "commit", "drop table sensor_staged_7", "commit", "close"]


def test_catalog_load_round_trip(spark):
    root = data_root("sf0.001")
    r = catalog.with_utc_day(sensors.readings(spark, root), "ts_ms")
    loc = os.path.join(_tmp(), "db")
    first = catalog.load_partitioned(spark, r, "test_sensor_store", "readings", "day", loc)
    again = catalog.load_partitioned(spark, r, "test_sensor_store", "readings", "day", loc)
    assert first.count() == again.count() == r.count()
    assert "day" in spark.table("test_sensor_store.readings").columns


def test_map_with_setup_runs_once_per_task(spark):
    root = data_root("sf0.001")
    marks = _tmp()

    def setup():
        path = os.path.join(marks, f"task-{os.getpid()}-{id(object())}")
        with open(path + ".setup", "w"):
            pass
        return path

    def teardown(path):
        with open(path + ".teardown", "w"):
            pass

    df = sensors.readings(spark, root).repartition(3)
    out = udfs.map_partitions_with_setup(df, setup, lambda s, pdf: pdf, teardown)
    assert out.count() == df.count()
    names = os.listdir(marks)
    setups = [n for n in names if n.endswith(".setup")]
    teardowns = [n for n in names if n.endswith(".teardown")]
    assert len(setups) == len(teardowns) == 3


def test_sql_functions(spark):
    name = udfs.register_id_length(spark)
    assert spark.sql(f"SELECT {name}('tank_4_é') AS n").first().n == 8
    udfs.register_id_parts(spark)
    rows = spark.sql("SELECT t.part_no, t.part FROM VALUES ('a__b_') AS v(id), LATERAL id_parts(v.id) t").collect()
    assert [(r.part_no, r.part) for r in rows] == [(0, "a"), (1, ""), (2, "b")]
    udfs.register_mean(spark)
    df = spark.createDataFrame(pd.DataFrame({"k": ["a", "a", "b"], "v": [1.0, 3.0, None]}))
    df.createOrReplaceTempView("means_input")
    got = {r.k: r.m for r in spark.sql("SELECT k, vc_mean(v) AS m FROM means_input GROUP BY k").collect()}
    assert got["a"] == 2.0 and got["b"] is None


def test_topic_messages_have_null_keys(spark):
    root = data_root("sf0.001")
    msgs = topics.unkeyed_messages(sensors.readings_topic_publish(spark, root), F.col("value"))
    assert msgs.where(F.col("key").isNotNull()).count() == 0
    try:
        topics.validate_options("", "t")
        raise AssertionError("missing broker accepted")
    except ValueError:
        pass


def test_relational_stream_lands_each_batch_once(spark):
    from tidewater.streaming import jobs
    root = data_root("sf0.001")
    src = os.path.join(_tmp(), "src")
    sensors.readings(spark, root).repartition(3).write.parquet(src)
    target, ckpt = FileTarget(spark, "after"), os.path.join(_tmp(), "ckpt")
    with pytest.raises(Exception, match="after"):
        jobs.run_available(jobs.jdbc_append(spark, src, target, ckpt))
    jobs.run_available(jobs.jdbc_append(spark, src, target, ckpt))
    written = [(r.id, r.ts, r.vc) for rows in target.batches.values() for r in rows]
    expected = connectors.sensor_jdbc_append(spark, root)
    assert len(target.batches) == 3
    assert sorted(written, key=str) == sorted(map(tuple, expected.collect()), key=str)
