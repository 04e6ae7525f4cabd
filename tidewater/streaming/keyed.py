"""Keyed state machines on streams.

Rising-level and silence alerts, and break-ins. They need a key's rows in event order,
while a log arrives out of order. :class:`InOrder` therefore keeps rows in the key's state until
the watermark passes them and takes them in order of (time, ``seq``), so files cut
by arrival give the rows of the table form. ``delay`` is the allowance for late rows:
rows further behind the newest one are dropped by Spark.

The state of a key is a handful of numbers and its rows of the last ``delay``. A
bounded log is closed by :func:`tidewater.streaming.jobs.run_to_end`: a last row far in
the future moves the watermark past everything still waiting.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tidewater.plans.orders import LOGIN_GAP_S
from tidewater.sources.tables import READINGS
from tidewater.streaming.jobs import END_S, append_sink, file_stream, start

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: How far each log's rows can arrive behind newer ones.
READING_DELAY, LOGIN_DELAY = "1 hour", "1 minute"

RISE_SCHEMA = "sensor_id string, armed_seq long, fire_ts_ms long"
SILENCE_SCHEMA = "sensor_id string, last_ts_ms long, alert_ts_ms long, back_ts_ms long"
BREAK_IN_SCHEMA = "user_id long, success_seq long, success_time long, ip string, fails long, first_fail_time long"


def _use_rocksdb(spark: SparkSession) -> None:
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", "") != ROCKSDB_PROVIDER:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def _frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")], dtype=object)


class InOrder(StatefulProcessor):
    """Takes the rows of each key in event order, once the watermark has passed them.

    A machine says what it keeps of a row besides its time (ms) and ``seq``
    (``columns``), what it remembers of a key (``memory``) and what it returns
    (``schema``), and has up to three methods. ``take`` handles a row. ``reach``
    handles the news that no row before ``now`` is still to come. ``due`` names the
    time after which ``reach`` has something to do.
    """

    columns: tuple[str, ...] = ()
    memory = ""
    schema = ""

    def take(self, key, known: tuple | None, row: tuple, out: list[tuple]) -> tuple | None:
        raise NotImplementedError

    def reach(self, key, known: tuple | None, now: int, out: list[tuple]) -> tuple | None:
        return known

    def due(self, known: tuple | None) -> int | None:
        return None

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", ", ".join(("time long", "seq long", *self.columns)))
        self.known = handle.getValueState("known", self.memory)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        names, oldest = ["time", "seq", *(c.split()[0] for c in self.columns)], None
        for frame in rows:
            values = [frame[n].astype(object).where(frame[n].notna(), None).tolist() for n in names]
            self.waiting.appendList(list(zip(*values)))
            oldest = min(values[0] if oldest is None else [oldest, *values[0]])
        self.handle.registerTimer(oldest)
        yield _frame([], self.schema)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        passed = timerValues.getCurrentWatermarkInMs()
        rows = sorted(map(tuple, self.waiting.get()), key=lambda r: r[:2])
        ready = [r for r in rows if r[0] <= passed]
        known, out = tuple(self.known.get()) if self.known.exists() else None, []
        for row in ready:
            known = self.take(key[0], self.reach(key[0], known, row[0], out), row, out)
        known = self.reach(key[0], known, passed + 1, out)
        if known is None:
            self.known.clear()
        else:
            self.known.update(known)
        if ready:
            self.waiting.clear()
            if len(ready) < len(rows):
                self.waiting.put(rows[len(ready):])
                self.handle.registerTimer(rows[len(ready)][0])
        if (due := self.due(known)) is not None:
            self.handle.registerTimer(due)
        yield _frame(out, self.schema)

    def close(self) -> None:
        pass


def in_event_order(events: DataFrame, key: str, time_ms: Column, machine: InOrder, delay: str) -> DataFrame:
    """What ``machine`` returns for a stream with ``key`` and ``seq``, at most ``delay`` out of order."""
    _use_rocksdb(events.sparkSession)
    rows = events.select(key, "seq", time_ms.alias("time"), *(c.split()[0] for c in machine.columns),
                         F.timestamp_millis(time_ms).alias("event_ts")).withWatermark("event_ts", delay)
    # The filter on the watermark's own column stays behind it, so a closing row counts as time only.
    return (rows.where(F.col("event_ts") < F.timestamp_seconds(F.lit(END_S))).groupBy(key)
            .transformWithStateInPandas(machine, machine.schema, "Append", "EventTime"))


class RiseAlerts(InOrder):
    """Alert when the value keeps rising for ``duration`` ms.

    A rise arms the deadline ``time + duration`` when none is armed; a flat or lower
    value disarms it (or, with ``restart``, arms it anew at its own time).
    """

    columns, memory, schema = ("vc int",), "prev int, deadline long, armed_seq long", RISE_SCHEMA

    def __init__(self, duration: int, restart: bool) -> None:
        self.duration = duration
        self.restart = restart

    def take(self, key, known, row, out):
        time, seq, vc = row
        prev, deadline, armed = known or (None, None, None)
        rise = prev is None or vc > prev
        if deadline is None and (rise or self.restart) or not rise and self.restart:
            return vc, time + self.duration, seq
        return (vc, deadline, armed) if rise else (vc, None, None)

    def reach(self, key, known, now, out):
        if known and known[1] is not None and known[1] < now:
            out.append((key, known[2], known[1]))
            return known[0], None, None
        return known

    def due(self, known):
        return known and known[1]


def rise_alerts(readings: DataFrame, duration: int = 4999, restart: bool = False,
                delay: str = READING_DELAY) -> DataFrame:
    """Rising-level alerts of a readings stream; rows with a null level are skipped."""
    return in_event_order(readings.where(F.col("vc").isNotNull()), "sensor_id", F.col("ts_ms"),
                          RiseAlerts(duration, restart), delay)


class SilenceAlerts(InOrder):
    """Alert ``wait`` ms after a key's last row. An alert has no return time when it is
    raised, and is given again with it when the key is back."""

    memory, schema = "last long, raised boolean", SILENCE_SCHEMA

    def __init__(self, wait: int) -> None:
        self.wait = wait

    def take(self, key, known, row, out):
        if known and known[1]:
            out.append((key, known[0], known[0] + self.wait, row[0]))
        return row[0], False

    def reach(self, key, known, now, out):
        if known and not known[1] and known[0] + self.wait < now:
            out.append((key, known[0], known[0] + self.wait, None))
            return known[0], True
        return known

    def due(self, known):
        return known[0] + self.wait if known and not known[1] else None


def silence_alerts(readings: DataFrame, wait: int = 5000, delay: str = READING_DELAY) -> DataFrame:
    """Alerts for sensors of a readings stream that sent nothing for ``wait`` ms."""
    return in_event_order(readings, "sensor_id", F.col("ts_ms"), SilenceAlerts(wait), delay)


class BreakIns(InOrder):
    """A success right after a run of failures, two successive ones of which are less than
    ``gap`` seconds apart."""

    columns, memory, schema = (("event_type string", "ip string"), "fails long, first long, last long, burst boolean",
                               BREAK_IN_SCHEMA)

    def __init__(self, gap: int) -> None:
        self.gap = gap * 1000

    def take(self, key, known, row, out):
        time, seq, kind, ip = row
        if kind == "fail":
            fails, first, last, burst = known or (0, time, None, False)
            return fails + 1, first, time, burst or last is not None and time - last < self.gap
        if kind != "success":
            return known
        if known and known[3]:
            out.append((key, seq, time // 1000, ip, known[0], known[1] // 1000))
        return None


def break_ins(events: DataFrame, delay: str = LOGIN_DELAY) -> DataFrame:
    """Successful logins of a login-event stream that directly follow a burst of failures."""
    return in_event_order(events, "user_id", F.col("event_time") * 1000, BreakIns(LOGIN_GAP_S), delay)


def rise_alerts_job(spark: SparkSession, source: str, out: str, checkpoint: str, restart: bool = False,
                    files_per_trigger: int = 1, delay: str = READING_DELAY):
    """Stream the readings folder ``source`` into rising-level alerts: the deadline is
    ``ts + 4999`` ms, or ``ts + 5000`` ms when a non-rise restarts it."""
    readings = file_stream(spark, source, READINGS, files_per_trigger)
    return start(rise_alerts(readings, 5000 if restart else 4999, restart, delay), append_sink(out), checkpoint)
