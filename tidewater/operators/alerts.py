"""Rows that stand out from their key's earlier ones, and what became of a sudden rise.

Like all operators on ordered rows, these cut a key's rows into buckets, so a busy key is
spread over many tasks. Rows without a value are skipped.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import udfs
from tidewater.functions.udfs import whole_groups
from tidewater.operators import running, scan
from tidewater.operators.scan import BUCKET, SEQ_BUCKET_WIDTH, TIME_BUCKET_WIDTH_MS, TIME_BUCKET_WIDTH_S

# Sent to Python workers by value, so that executors need not import this package.
for module in (sys.modules[__name__], udfs):
    cloudpickle.register_pickle_by_value(module)


def record_alerts(df: DataFrame, keys: Sequence[str], value: str, n: int = 3, seq: str = "seq", width: int | str = SEQ_BUCKET_WIDTH) -> DataFrame:
    """Rows higher than the ``n``-th highest of all the key's earlier rows, equal values counted apart.

    Adds ``place`` among the earlier ones and ``pushed_out``, the value that was ``n``-th until then.
    """
    kept = [c for c in df.columns if c not in (*keys, seq)]
    top = running.running_top_n(df.where(F.col(value).isNotNull()), keys, value, n + 1, seq, "__top", width, kept)
    at = F.array_position("__top", F.col(value)).cast("int")
    # The highest before the row: those after it, without the row's own value.
    earlier = F.when(at > 0, F.concat(F.slice("__top", 1, at - 1), F.slice("__top", at + 1, F.lit(n)))).otherwise(F.slice("__top", 1, n))
    out = top.withColumn("__top", earlier).withColumn("pushed_out", F.get("__top", F.lit(n - 1)))
    return (out.where(F.col(value) > F.col("pushed_out"))
            .withColumn("place", F.size(F.filter("__top", lambda x: x >= F.col(value))) + 1).drop("__top"))


def outliers(df: DataFrame, keys: Sequence[str], value: str, n: int = 20, times: int = 3, seq: str = "seq", width: int | str = SEQ_BUCKET_WIDTH) -> DataFrame:
    """Rows more than ``times`` standard deviations from the mean of the key's last ``n`` values.

    Decided in whole numbers. Adds the ``mean`` and ``stddev`` of those values; the first ``n`` rows of a key never count.
    """
    rows = scan.prev_rows(scan.with_bucket(df.where(F.col(value).isNotNull()), seq, width), keys, [seq], F.col(value).cast("long"), n, "__last")
    total = F.aggregate("__last", F.lit(0).cast("long"), lambda a, x: a + x)
    squares = F.aggregate("__last", F.lit(0).cast("long"), lambda a, x: a + x * x)
    rows = rows.where(F.size("__last") == n).withColumn("__sum", total).withColumn("__spread", n * squares - F.col("__sum") * F.col("__sum"))
    off = n * F.col(value).cast("long") - F.col("__sum")
    return (rows.where(off * off > times * times * F.col("__spread"))
            .withColumn("mean", F.col("__sum") / n).withColumn("stddev", F.sqrt("__spread") / n).drop("__last", "__sum", "__spread", BUCKET))


def surges(df: DataFrame, key: str, ts: str, value: str, rise: int = 10, span: int = 60_000, seq: str = "seq", width: int | str = TIME_BUCKET_WIDTH_MS) -> DataFrame:
    """Each row more than ``rise`` above the one just before it, and how the key went on from there.

    Both, and all that belongs to the surge, lie less than ``span`` apart. It ends with the first
    row that is back at the value before the rise. Returns the key, start_seq, start_ts,
    base, peak, rows (from the start on, before the end), back_seq and back_ts.

    Every stretch of time also gets the rows up to ``span`` before and after it, so rows move
    once, however many surges they belong to.
    """
    width = scan.resolve(width)
    rows = df.where(F.col(value).isNotNull() & F.col(key).isNotNull()).select(key, F.col(ts).alias("t"), F.col(seq).alias("s"), F.col(value).alias("v"))
    rows = rows.withColumn(BUCKET, F.explode(F.sequence(F.floor((F.col("t") - span) / width), F.floor((F.col("t") + span) / width))))
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    schema = (f"{key} {kinds[key]}, start_seq {kinds['s']}, start_ts {kinds['t']}, base {kinds['v']}, peak {kinds['v']}, rows long, "
              f"back_seq {kinds['s']}, back_ts {kinds['t']}")

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in whole_groups(batches, [key, BUCKET]):
            yield _surges(b, key, rise, span, width)
    return rows.repartition(key, BUCKET).sortWithinPartitions(key, BUCKET, "t", "s").mapInPandas(find, schema)


def _surges(rows: pd.DataFrame, key: str, rise: int, span: int, width: int) -> pd.DataFrame:
    """The surges that begin in the stretches of ``rows``, which are sorted."""
    t, s, v, bucket = (rows[c].to_numpy() for c in ("t", "s", "v", BUCKET))
    same = np.concatenate(([False], (rows[key] == rows[key].shift()).to_numpy()[1:] & (bucket[1:] == bucket[:-1])))
    # Times on one scale, on which the groups lie more than a span apart.
    clock = t - bucket * width + span + (np.cumsum(~same) - 1) * (width + 4 * span)
    at = np.flatnonzero(same & (t // width == bucket))
    at = at[(v[at].astype("int64") > v[at - 1].astype("int64") + rise) & (t[at] - t[at - 1] < span)]
    base, end = v[at - 1], np.searchsorted(clock, clock[at] + span)
    # Lowest and highest of the 1, 2, 4, ... rows from each row on.
    low, high = [v], [v]
    while 2 << len(low) - 1 <= (end - at).max(initial=1):
        half = 1 << len(low) - 1
        low.append(np.minimum(low[-1][:-half], low[-1][half:]))
        high.append(np.maximum(high[-1][:-half], high[-1][half:]))
    stop = at.copy()
    for i in reversed(range(len(low))):
        fits = stop + (1 << i) <= end
        stop += np.where(fits & (low[i][np.where(fits, stop, 0)] > base), 1 << i, 0)
    size = np.log2(stop - at).astype(int)
    peak = np.zeros(len(at), v.dtype)
    for i, best in enumerate(high):
        k = size == i
        peak[k] = np.maximum(best[at[k]], best[stop[k] - (1 << i)])
    back = np.minimum(stop, len(t) - 1)
    return pd.DataFrame({key: rows[key].to_numpy()[at], "start_seq": s[at], "start_ts": t[at], "base": base, "peak": peak, "rows": stop - at,
                         "back_seq": pd.Series(s[back], dtype="Int64").where(stop < end), "back_ts": pd.Series(t[back], dtype="Int64").where(stop < end)})


def silences(df: DataFrame, key: str, ts: str, wait: int, seq: str = "seq", width: int | str = TIME_BUCKET_WIDTH_MS) -> DataFrame:
    """What there is to tell of keys without a row for ``wait``: that one is silent, and later that it is back.

    Returns the key, the time of its last row, the time ``at`` of the news and, if it is back, ``back``.
    """
    rows = scan.next_rows(scan.with_bucket(df.select(key, ts, seq), ts, width), [key], [ts, seq], F.col(ts), 1, "__next")
    following, silent = F.get("__next", F.lit(0)), F.col(ts) + wait
    news = F.array(F.struct(silent.alias("at"), F.lit(None).cast("long").alias("back")), F.struct(following.alias("at"), following.alias("back")))
    return (rows.where(following.isNull() | (following > silent)).select(key, F.col(ts).alias("last"), F.explode(news).alias("n"))
            .select(key, "last", "n.at", "n.back").where("at is not null"))


def failure_runs(logins: DataFrame, gap: int, width: int | str = TIME_BUCKET_WIDTH_S) -> DataFrame:
    """Each user's runs of failed logins, with the success that ended them, if any.

    ``logins`` has user_id, seq, ip, event_type and event_time in seconds; a row may stand for several
    failures, with their number ``fails``, the time ``first`` of the first, and whether they were a ``burst``: two successive
    ones less than ``gap`` seconds apart. The runs have the same, the ``last`` failure and the ``success``.
    """
    order, success, fail = F.struct("event_time", "seq", "event_type", "ip"), F.col("event_type") == "success", F.col("event_type") == "fail"
    rows = scan.with_bucket(logins.where(success | fail), "event_time", width).withColumn("__row", order)
    rows = scan.carry_prefix(rows, ["user_id"], [("__runs", F.count_if(success), "sum"), ("__earlier", F.max("__row"), "last")])
    w = scan.window(["user_id"], BUCKET).orderBy("event_time", "seq")
    before = F.coalesce(F.lag("__row").over(w), "__earlier")
    rows = (rows.withColumn("__run", F.coalesce("__runs", F.lit(0)) + F.count_if(success).over(w.rowsBetween(scan._U, 0)) - success.cast("int"))
            .withColumn("__before", before))
    close = (F.col("__before.event_type") == "fail") & (F.col("first") - F.col("__before.event_time") < gap)
    return rows.groupBy("user_id", "__run").agg(
        F.sum(F.when(fail, F.col("fails"))).alias("fails"), F.min(F.when(fail, F.col("first"))).alias("first"),
        F.coalesce(F.bool_or(F.when(fail, F.col("burst") | F.coalesce(close, F.lit(False)))), F.lit(False)).alias("burst"),
        F.max(F.when(fail, F.col("__row"))).alias("last"), F.max(F.when(success, F.col("__row"))).alias("success")).drop("__run")


def without_repeats(df: DataFrame, mark: str, time: str, seq: str, span: int, width: int) -> DataFrame:
    """Rows whose ``mark`` did not occur up to ``span`` before them, in order of time and ``seq``."""
    out = scan.prev_match(scan.with_bucket(df, time, width), [mark], [time, seq], F.lit(True), F.col(time), "__before")
    return out.where(F.col("__before").isNull() | (F.col(time) - F.col("__before") > span)).drop("__before", BUCKET)


def membership_changes(df: DataFrame, member: str, group: str, seq: str = "seq", width: int | str = SEQ_BUCKET_WIDTH) -> DataFrame:
    """How the number of members of each group changes, if a member belongs to the group of its latest row.

    Returns, for each row and group whose size it changes, ``seq``, the group, and ``old`` and ``new`` size.
    """
    rows = scan.with_bucket(df.where(F.col(group).isNotNull()).select(member, group, seq), seq, width)
    moved = scan.prev_match(rows, [member], [seq], F.lit(True), F.col(group), "__was").where(~F.col(group).eqNullSafe(F.col("__was")))
    steps = F.filter(F.array(F.struct(F.col(group).alias("g"), F.lit(1).alias("by")), F.struct(F.col("__was").alias("g"), F.lit(-1).alias("by"))), lambda x: x["g"].isNotNull())
    sizes = scan.running_totals(moved.select(seq, F.explode(steps).alias("x")).select(seq, F.col("x.g").alias(group), F.col("x.by").alias("by")),
                                [group], [seq], "by", width, sum_name="new", count_name="__n")
    return sizes.select(seq, group, (F.col("new") - F.col("by")).cast("long").alias("old"), F.col("new").cast("long").alias("new"))
