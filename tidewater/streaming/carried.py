"""Streams handled batch by batch with the operators for tables.

A micro-batch is a table. What an operator has to know of earlier batches is a table, too:
totals, the last rows of each key, rows that wait for later ones. :func:`start_carrying`
hands both to a step and keeps what the step wants to remember for the next batch. So the
operators' plans, which spread a busy key over many tasks, serve streams as well, and
all of it runs in the JVM.

Everything a batch writes is filed under its number. A batch that is run again, after a
failure or a restart, reads what the one before it left and writes the same files again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidewater.streaming.jobs import END_S, append_sink, start

Tables = dict[str, DataFrame]
#: Keeps a table that several others are made of at hand until the batch is done.
Hold = Callable[[DataFrame], DataFrame]
#: From a batch and the tables remembered, to the tables to write and the tables to remember.
Step = Callable[[DataFrame, Tables, Hold], tuple[Tables, Tables]]


def _delete(spark: SparkSession, path: str) -> None:
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    file.getFileSystem(spark._jsc.hadoopConfiguration()).delete(file, True)


def start_carrying(stream: DataFrame, step: Step, memory: dict[str, str], out: str, checkpoint: str, mode: str = "append",
                   by: dict[str, str] | None = None, trigger: dict | None = None):
    """Start ``stream`` into ``step``. Each table that it returns goes to a folder of its name below ``out``.

    ``memory`` has the schema of every table to remember; all are empty at first. They should stay
    small next to the log: rows per key or per stretch of time, not per event. ``by`` names
    a column for outputs whose rows go to different folders.
    """
    written: set[int] = set()

    def folder(name: str, batch_id: int) -> str:
        return f"{out}/remembered/{name}/batch_id={batch_id}"

    def write(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        known = {name: spark.read.schema(schema).parquet(folder(name, batch_id - 1)) if batch_id else spark.createDataFrame([], schema)
                 for name, schema in memory.items()}
        held: list[DataFrame] = []

        def hold(df: DataFrame) -> DataFrame:
            held.append(df.persist())
            return held[-1]

        results, keep = step(hold(rows), known, hold)
        for name, df in results.items():
            append_sink(f"{out}/{name}", (by or {}).get(name))(df, batch_id)
        for name, df in keep.items():
            df.select(spark.createDataFrame([], memory[name]).columns).write.mode("overwrite").parquet(folder(name, batch_id))
        for df in held:
            df.unpersist()
        written.add(batch_id)
        if batch_id - 2 in written:  # no batch can need it any more
            written.remove(batch_id - 2)
            for name in memory:
                _delete(spark, folder(name, batch_id - 2))
    return start(stream, write, checkpoint, mode, trigger)


def latest(clock: DataFrame) -> int | None:
    """The newest event time remembered, null before the first row."""
    return clock.agg(F.max("newest")).first()[0]


def start_within_reach(stream: DataFrame, operator: Callable[[DataFrame], DataFrame], schema: str, time: str, at: str, reach: int, delay: int,
                       out: str, checkpoint: str, before: int = 0, per_second: int = 1000, by: str | None = None, trigger: dict | None = None,
                       keep: Callable[[DataFrame], DataFrame] | None = None, sum_up: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
                       pass_on: str | None = None):
    """Start an operator on event time whose results depend on a bounded stretch of it.

    ``operator`` turns a table with the columns ``schema`` into results. Each has a time in
    column ``at`` and depends on no row more than ``before`` earlier or ``reach`` later.
    It is given once, in ``results``, when no such row can come any more: rows are at most
    ``delay`` behind the newest row of an earlier batch, and those that are later still go to
    ``late`` unused. All are numbers in units of the column ``time``, ``per_second`` to a second.
    Between batches, only rows that can still matter are kept. Where results depend on all that came before,
    ``keep`` sums up older rows in rows that stand for them. ``sum_up`` does so with the operator's results for the
    older rows at hand, which are then worked out once; it is for a ``reach`` and ``before`` of 0.
    ``pass_on`` names an output for the rows themselves.
    """
    end = END_S * per_second

    def step(rows: DataFrame, known: Tables, hold: Hold) -> tuple[Tables, Tables]:
        old = latest(known["clock"])
        new = max((t for t in (old, rows.agg(F.max(time)).first()[0]) if t is not None), default=0)
        # Results up to here are final.
        done_before, done = (None if t is None else t - delay - reach - 1 for t in (old, new))
        late = F.lit(False) if old is None else F.col(time) < old - delay
        rows = rows.select(known["recent"].columns).where(F.col(time) < end)
        pool = known["recent"].unionByName(rows.where(~late))
        older = pool.where(F.col(time) <= done - before)
        found = hold(operator(older)) if sum_up else operator(pool)
        results = found.where(F.col(at) <= done)
        if done_before is not None:
            results = results.where(F.col(at) > done_before)
        clock = rows.sparkSession.range(1).select(F.lit(new).cast("long").alias("newest"))
        recent = pool.where(F.col(time) > done - before)
        if keep:
            recent = recent.unionByName(keep(older))
        if sum_up:
            recent = recent.unionByName(sum_up(older, found))
        return {"results": results, "late": rows.where(late)} | ({pass_on: rows} if pass_on else {}), {"recent": recent, "clock": clock}

    return start_carrying(stream, step, {"recent": schema, "clock": "newest long"}, out, checkpoint, by={"results": by} if by else None, trigger=trigger)


def last_rows(keys: Sequence[str], least: int, step: int = 1, seq: str = "seq") -> Callable[[DataFrame], DataFrame]:
    """Picks the last ``least`` rows of each key, and up to ``step`` - 1 more, so that what is left out is whole steps."""
    def pick(rows: DataFrame) -> DataFrame:
        latest_first = rows.withColumn("__i", F.row_number().over(W.partitionBy(*keys).orderBy(F.col(seq).desc())))
        latest_first = latest_first.where(F.col("__i") < least + step)  # Spark cuts each key before the shuffle
        if step > 1:
            total = rows.groupBy(*keys).agg(F.count("*").alias("__n"))
            latest_first = latest_first.join(total, [*keys]).where(F.col("__i") <= least + F.pmod(F.col("__n") - least, F.lit(step))).drop("__n")
        return latest_first.drop("__i")
    return pick


def start_in_arrival_order(stream: DataFrame, operator: Callable[[DataFrame], DataFrame], schema: str, keep: Callable[[DataFrame], DataFrame],
                           out: str, checkpoint: str, at: str = "seq", seq: str = "seq", trigger: dict | None = None):
    """Start an operator on arrival order into ``results`` below ``out``.

    ``operator`` turns a table with the columns ``schema`` into results; column ``at`` of each is the ``seq`` of
    the row that it comes with. ``keep`` picks what later results need of the rows so far, or sums them
    up in rows that stand for them. Batches follow each other in ``seq`` order.
    """
    def step(rows: DataFrame, known: Tables, hold: Hold) -> tuple[Tables, Tables]:
        old = latest(known["clock"])
        pool = known["rows"].unionByName(rows.select(known["rows"].columns))
        results = operator(pool)
        if old is not None:
            results = results.where(F.col(at) > old)
        newest = pool.agg(F.max(seq).cast("long").alias("newest"))
        return {"results": results}, {"rows": keep(pool), "clock": newest}

    return start_carrying(stream, step, {"rows": schema, "clock": "newest long"}, out, checkpoint, trigger=trigger)
