"""Sinks into relational tables, key-value stores and search indexes.

Every writer works per partition with batched requests and is idempotent under
replay, because a retried task or micro-batch writes the same rows again:

* relational append -- rows are staged, then moved and recorded in one transaction;
* key-value hash and search index -- one document per id, the latest row wins,
  so a replay writes the same value;
* set store -- members are distinct values, so adding one twice changes nothing.

Clients are created inside the task through a factory, never shipped from the
driver. The stores' own libraries are imported lazily by those factories.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from contextlib import closing
from typing import Any, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.payloads import reading_json
from tidewater.operators.dedup import last_per


class HashClient(Protocol):
    def hset_many(self, name: str, mapping: dict[str, str]) -> None: ...


class SetClient(Protocol):
    def sadd_many(self, key: str, members: list[str]) -> None: ...


class IndexClient(Protocol):
    def bulk_index(self, index: str, docs: list[tuple[str, str]]) -> None: ...


def _batched(rows: Iterable[Any], size: int) -> Iterable[list[Any]]:
    batch: list[Any] = []
    for r in rows:
        batch.append(r)
        if len(batch) >= size:
            yield batch
            batch = []
    if batch:
        yield batch


def latest_documents(df: DataFrame, key: str, seq: str, fields: dict[str, str]) -> DataFrame:
    """One JSON document per key from its latest row by ``seq`` (``fields``: JSON key -> column)."""
    latest = last_per(df, [key], seq, [key, seq, *[c for c in fields.values() if c not in (key, seq)]])
    doc = F.to_json(F.struct(*[F.col(c).alias(k) for k, c in fields.items()]))
    return latest.select(F.col(key).cast("string").alias("id"), doc.alias("doc"))


def write_hash(docs: DataFrame, name: str, client_factory: Callable[[], HashClient], batch_size: int = 500) -> None:
    """``HSET name id doc`` for every document, pipelined per partition."""
    def run(rows):
        client = client_factory()
        for batch in _batched(rows, batch_size):
            client.hset_many(name, {r["id"]: r["doc"] for r in batch})
    docs.foreachPartition(run)


def write_index(docs: DataFrame, index: str, client_factory: Callable[[], IndexClient],
                batch_size: int = 500) -> None:
    """Index every document with document id = its key, in bulk requests per partition."""
    def run(rows):
        client = client_factory()
        for batch in _batched(rows, batch_size):
            client.bulk_index(index, [(r["id"], r["doc"]) for r in batch])
    docs.foreachPartition(run)


def set_members(df: DataFrame, key: str, member) -> DataFrame:
    """Distinct (key, member) pairs: what a set store holds after adding every row."""
    return df.select(F.col(key).alias("key"), member.alias("member")).distinct()


def write_sets(members: DataFrame, client_factory: Callable[[], SetClient], batch_size: int = 500) -> None:
    """``SADD key member...`` per partition; members are grouped per key within each batch."""
    def run(rows):
        client = client_factory()
        for batch in _batched(rows, batch_size):
            per_key: dict[str, list[str]] = {}
            for r in batch:
                per_key.setdefault(r["key"], []).append(r["member"])
            for k, ms in per_key.items():
                client.sadd_many(k, ms)
    members.foreachPartition(run)


def reading_documents(readings: DataFrame) -> DataFrame:
    """Latest reading per sensor as ``{"id","ts","vc"}`` documents keyed by sensor id."""
    latest = last_per(readings, ["sensor_id"], "seq", ["sensor_id", "seq", "ts_ms", "vc"])
    return latest.select(F.col("sensor_id").alias("id"),
                         reading_json(F.col("sensor_id"), F.col("ts_ms"), F.col("vc")).alias("doc"))


# --- relational append, once per batch ---------------------------------------------

def jdbc_rows(readings: DataFrame) -> DataFrame:
    """Readings shaped for the relational table ``sensor(id, ts, vc)``."""
    return readings.select(F.col("sensor_id").alias("id"), F.col("ts_ms").alias("ts"), F.col("vc"))


class BatchTarget(Protocol):
    def done(self, batch_id: int) -> bool: ...

    def stage(self, rows: DataFrame, batch_id: int) -> str: ...

    def commit(self, staged: str, batch_id: int) -> None: ...


class RelationalTable:
    """A relational table that takes each batch once.

    Spark's tasks write to a staging table made for this attempt. One transaction
    then moves its rows and records the batch in ``guard_table (batch_id)``, so both
    happen or neither does. A task that ran twice staged its rows twice; as every row
    has its arrival position, equal staged rows are one row. ``connect`` opens a
    DB-API connection to the database behind ``url``. An attempt that fails leaves
    its staging table behind.
    """

    def __init__(self, url: str, table: str, guard_table: str, connect: Callable[[], Any],
                 columns: tuple[str, ...] = ("id", "ts", "vc"), properties: dict[str, str] | None = None):
        self.url, self.table, self.guard_table, self.connect = url, table, guard_table, connect
        self.columns, self.properties = ", ".join(columns), properties or {}

    def done(self, batch_id: int) -> bool:
        with closing(self.connect()) as connection:
            cursor = connection.cursor()
            cursor.execute(f"select count(*) from {self.guard_table} where batch_id = {int(batch_id)}")
            return cursor.fetchone()[0] > 0

    def stage(self, rows: DataFrame, batch_id: int) -> str:
        staged = f"{self.table}_staged_{int(batch_id)}_{uuid.uuid4().hex[:12]}"
        rows.write.jdbc(self.url, staged, properties=self.properties)
        return staged

    def commit(self, staged: str, batch_id: int) -> None:
        with closing(self.connect()) as connection:
            cursor = connection.cursor()
            cursor.execute(f"insert into {self.table} ({self.columns}) select {self.columns} from (select distinct * from {staged}) once")
            cursor.execute(f"insert into {self.guard_table} (batch_id) values ({int(batch_id)})")
            connection.commit()
            cursor.execute(f"drop table {staged}")
            connection.commit()


def append_batch(rows: DataFrame, batch_id: int, target: BatchTarget) -> bool:
    """Append a (micro-)batch exactly once per ``batch_id``; returns whether rows were written.

    ``rows`` needs a column that no two rows share, such as ``seq``.
    """
    if target.done(batch_id):
        return False
    target.commit(target.stage(rows, batch_id), batch_id)
    return True
