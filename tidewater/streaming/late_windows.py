"""Fixed windows that wait for late rows, on a stream in arrival order.

A window gives its totals when the watermark passes its end, and again for every row that is
late but not too late. Rows that come when their window has expired go to an output of their
own. The totals of each window that a batch changes are given as well. On a table, :func:`tidewater.operators.lateness.window_firings` gives the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidewater.operators import lateness, scan
from tidewater.streaming.carried import Hold, Tables, latest, start_carrying
from tidewater.streaming.jobs import END_S

#: Windows that can still change: totals so far, and how often each was given.
OPEN = "{key} string, w_start long, n long, vc_sum long, firing int"
FIRINGS = "{key} string, window_start timestamp, window_end timestamp, firing int, n long, vc_sum long"


def window_step(key: str, ts: str, value: str, seq: str, size: int, delay: int, late: int):
    """The step for rows with these columns; windows of ``size`` ms under a watermark ``delay`` ms behind, with ``late`` ms of grace."""
    def step(rows: DataFrame, known: Tables, hold: Hold) -> tuple[Tables, Tables]:
        old = latest(known["clock"])
        rows = rows.select(key, seq, ts, F.col(value).cast("long").alias("v"))
        if old is not None:  # the newest row so far, as if it came just before the batch
            first = rows.sparkSession.range(1).select(F.lit(-1).cast("long").alias(seq), F.lit(old).cast("long").alias(ts))
            rows = rows.unionByName(first, allowMissingColumns=True)
        judged = hold(lateness.classify_late(rows, ts, size, delay, late, seq).where((F.col(seq) >= 0) & (F.col(ts) < END_S * 1000)))
        new = rows.agg(F.max(ts)).first()[0]
        watermark = F.lit(None if new is None else new - delay - 1).cast("long")

        own = scan.window([key], "w_start")
        accepted = (judged.where("not expired").join(known["open"].withColumnsRenamed({"n": "n0", "vc_sum": "sum0", "firing": "firing0"}), [key, "w_start"], "left")
                    .withColumn("n", F.count("*").over(own.orderBy(seq)) + F.coalesce("n0", F.lit(0)))
                    .withColumn("vc_sum", scan.add_partial(F.sum("v").over(own.orderBy(seq)), F.col("sum0")))
                    .withColumn("passed", F.col("watermark_ms") >= F.col("w_end") - 1))
        state = F.struct(seq, "n", "vc_sum")
        touched = accepted.groupBy(key, "w_start").agg(
            F.max(F.when(~F.col("passed"), state)).alias("waiting"), F.max(state).alias("last"), F.count_if("passed").alias("times"))
        windows = hold(known["open"].join(touched, [key, "w_start"], "full")
                   .withColumn("waiting", F.coalesce("waiting", F.when(F.col("firing") == 0, F.struct(F.lit(-1).cast("long").alias(seq), "n", "vc_sum"))))
                   # What came before the window's end passed; it is a row of another window that passes it.
                   .withColumn("alone", F.col("waiting").isNotNull() & (F.coalesce("firing", F.lit(0)) == 0) & (watermark >= F.col("w_start") + size - 1)))
        given = F.coalesce("firing", F.lit(0)) + F.col("alone").cast("int")
        alone = windows.where("alone").select(key, "w_start", F.lit(1).alias("firing"), "waiting.n", "waiting.vc_sum")
        again = (accepted.where("passed").withColumn("i", F.row_number().over(own.orderBy(seq))).join(windows.select(key, "w_start", given.alias("given")), [key, "w_start"])
                 .select(key, "w_start", (F.col("given") + F.col("i")).alias("firing"), "n", "vc_sum"))
        firings = alone.unionByName(again).select(
            key, F.timestamp_millis("w_start").alias("window_start"), F.timestamp_millis(F.col("w_start") + size).alias("window_end"), F.col("firing").cast("int"), "n", "vc_sum")
        still = windows.where(watermark < F.col("w_start") + size - 1 + late).select(
            key, "w_start", F.coalesce("last.n", "n").alias("n"), F.when(F.col("last").isNull(), F.col("vc_sum")).otherwise(F.col("last.vc_sum")).alias("vc_sum"),
            (given + F.coalesce("times", F.lit(0))).cast("int").alias("firing"))
        clock = rows.agg(F.max(ts).alias("newest"))
        totals = windows.where("last is not null").select(key, "w_start", "last.n", "last.vc_sum")
        return {"firings": firings, "totals": totals, "expired": judged.where("expired").select(key, seq, ts, F.col("v").alias(value), "w_start")}, {"open": still, "clock": clock}
    return step


def start_late_windows(rows: DataFrame, out: str, checkpoint: str, key: str = "sensor_id", ts: str = "ts_ms", value: str = "vc", seq: str = "seq",
                       size: int = 5000, delay: int = 3000, late: int = 2000, trigger: dict | None = None):
    """Start ``rows`` into ``firings``, ``totals`` and ``expired`` below ``out``. Batches follow each other in ``seq`` order."""
    memory = {"open": OPEN.format(key=key), "clock": "newest long"}
    return start_carrying(rows, window_step(key, ts, value, seq, size, delay, late), memory, out, checkpoint, trigger=trigger)
