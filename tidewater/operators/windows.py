"""Event-time windows (tumbling, sliding, session) and count windows.

Time windows are half-open ``[start, start + size)`` and aligned to the epoch.
They are computed on integer epoch values and only turned into timestamps at
the end, which keeps the grouping key a plain long and the results exact.
Grouped aggregates are partial on the map side, so a hot key never gathers in
one task. Session and count windows need each key's order and go through the
bucketed scans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators import scan
from tidewater.operators.scan import BUCKET, SEQ_BUCKET_WIDTH, TIME_BUCKET_WIDTH_MS


def _to_ts(epoch: Column, unit_ms: int) -> Column:
    """Epoch in the given unit (1 = milliseconds, 1000 = seconds) to a UTC timestamp."""
    return F.timestamp_millis(epoch * F.lit(unit_ms)) if unit_ms != 1 else F.timestamp_millis(epoch)


def tumbling_start(ts: Column, size: int) -> Column:
    """Start of the fixed window of length ``size`` holding ``ts`` (same unit)."""
    return F.floor(ts / F.lit(size)).cast("long") * F.lit(size)


def tumbling(df: DataFrame, keys: Sequence[str], ts: str, size: int, aggs: Sequence[Column],
             unit_ms: int = 1) -> DataFrame:
    """Aggregates per key and fixed window; one row per window holding rows.

    ``ts`` is an epoch column in milliseconds (``unit_ms=1``) or seconds
    (``unit_ms=1000``); ``size`` is in the same unit.
    """
    start = "__w"
    out = (df.withColumn(start, tumbling_start(F.col(ts), size))
           .groupBy(*keys, start).agg(*aggs))
    return (out.withColumn("window_start", _to_ts(F.col(start), unit_ms))
            .withColumn("window_end", _to_ts(F.col(start) + F.lit(size), unit_ms))
            .select(*keys, "window_start", "window_end", *[c for c in out.columns if c not in (*keys, start)]))


def sliding_starts(ts: Column, size: int, slide: int) -> Column:
    """All window starts ``s`` (multiples of ``slide``) with ``s <= ts < s + size``."""
    last = F.floor(ts / F.lit(slide)).cast("long") * F.lit(slide)
    count = -(-size // slide)
    first = last - F.lit((count - 1) * slide)
    return F.filter(F.sequence(first, last, F.lit(slide).cast("long")), lambda s: s > ts - F.lit(size))


def sliding(df: DataFrame, keys: Sequence[str], ts: str, size: int, slide: int, aggs: Sequence[Column],
            unit_ms: int = 1) -> DataFrame:
    """Aggregates per key and overlapping window of length ``size`` every ``slide``.

    A row is counted in every window that contains it (``ceil(size / slide)`` at
    most), so the size need not be a multiple of the slide.
    """
    start = "__w"
    out = (df.withColumn(start, F.explode(sliding_starts(F.col(ts), size, slide)))
           .groupBy(*keys, start).agg(*aggs))
    return (out.withColumn("window_start", _to_ts(F.col(start), unit_ms))
            .withColumn("window_end", _to_ts(F.col(start) + F.lit(size), unit_ms))
            .select(*keys, "window_start", "window_end", *[c for c in out.columns if c not in (*keys, start)]))


def sessions(df: DataFrame, keys: Sequence[str], ts: str, gap: int, aggs: Sequence[Column],
             unit_ms: int = 1, width: int | str = TIME_BUCKET_WIDTH_MS) -> DataFrame:
    """Session windows: per key, a run of rows each at most ``gap`` after the previous
    one (in time order) is one session ``[first, last + gap)``.

    A row starts a session when no row of its key lies in ``[ts - gap, ts - 1]``; a
    range window over time buckets finds that, with the rows near each bucket's end
    copied into the next bucket so the frame is exact at edges. A row's session is
    the latest start at or before it: within its bucket by a running maximum, else
    carried from earlier buckets. The final ``groupBy(key, session)`` is a partial
    aggregate, so a hot key is not gathered in one task.
    """
    halo = scan.with_halo_back(df, ts, width, gap)
    w_before = scan.window(keys, BUCKET).orderBy(ts).rangeBetween(-gap, -1)
    flagged = halo.withColumn("__start", F.col("_own") & (F.count(F.lit(1)).over(w_before) == 0))
    start_ts = F.when(F.col("__start"), F.col(ts))
    carried = scan.carry_prefix(flagged, keys, [("__p", F.max(start_ts), "max")])
    w_upto = scan.window(keys, BUCKET).orderBy(ts).rangeBetween(scan._U, 0)
    numbered = (carried.where(F.col("_own"))
                .withColumn("__sid", F.coalesce(F.max(start_ts).over(w_upto), F.col("__p"))))
    out = (numbered.groupBy(*keys, "__sid")
           .agg(F.min(ts).alias("__first"), F.max(ts).alias("__last"), *aggs))
    return (out.withColumn("window_start", _to_ts(F.col("__first"), unit_ms))
            .withColumn("window_end", _to_ts(F.col("__last") + F.lit(gap), unit_ms))
            .select(*keys, "window_start", "window_end",
                    *[c for c in out.columns if c not in (*keys, "__sid", "__first", "__last")]))


def count_tumbling(df: DataFrame, keys: Sequence[str], value: str, n: int, seq: str = "seq",
                   width: int | str = SEQ_BUCKET_WIDTH) -> DataFrame:
    """One result per block of ``n`` consecutive rows of a key in ``seq`` order; an
    incomplete last block gives nothing."""
    numbered = scan.running_totals(df, keys, [seq], None, width, rows_name="__n")
    out = (numbered.withColumn("__blk", F.floor((F.col("__n") - 1) / F.lit(n)))
           .groupBy(*keys, "__blk")
           .agg(F.count(F.lit(1)).alias("__rows"), F.min(seq).alias("first_seq"), F.max(seq).alias("last_seq"),
                F.sum(F.col(value).cast("long")).alias("vc_sum")))
    return out.where(F.col("__rows") == n).select(*keys, "first_seq", "last_seq", "vc_sum")


def count_sliding(df: DataFrame, keys: Sequence[str], value: str, size: int, slide: int,
                  full_only: bool, seq: str = "seq", width: int | str = SEQ_BUCKET_WIDTH) -> DataFrame:
    """Every ``slide`` rows of a key, aggregate the last up to ``size`` rows.

    With ``full_only`` a result needs ``size`` rows and they come every ``slide``
    rows from row ``size`` on (table semantics); otherwise results come at rows
    ``slide, 2*slide, ...`` and the first ones are partial (stream semantics).
    """
    numbered = scan.running_totals(df, keys, [seq], None, width, rows_name="__n")
    b = scan.with_bucket(numbered, seq, width)
    prev = scan.prev_rows(b, keys, [seq], F.struct(F.col(seq).alias("s"), F.col(value).alias("v")),
                          size - 1, "__prev")
    rows = F.concat(F.col("__prev"), F.array(F.struct(F.col(seq).alias("s"), F.col(value).alias("v"))))
    if full_only:
        fire = (F.col("__n") >= size) & (((F.col("__n") - size) % slide) == 0)
    else:
        fire = (F.col("__n") % slide) == 0
    vals = F.transform(rows, lambda r: r["v"])
    nn = F.filter(vals, lambda x: x.isNotNull())
    total = F.when(F.size(nn) > 0, F.aggregate(nn, F.lit(0).cast("long"), lambda acc, x: acc + x.cast("long")))
    return (prev.where(fire)
            .select(*keys, rows[0]["s"].alias("first_seq"), F.col(seq).alias("last_seq"),
                    F.size(rows).cast("long").alias("n"), total.alias("vc_sum")))


def window_lists(df: DataFrame, keys: Sequence[str], ts: str, seq: str, value: str, size: int,
                 unit_ms: int = 1) -> DataFrame:
    """All values of each key's fixed window, ordered by time then ``seq``, with its bounds.

    Memory per group is one window of one key, bounded by the window length.
    """
    rows = F.array_sort(F.collect_list(F.struct(F.col(ts).alias("t"), F.col(seq).alias("s"),
                                                F.col(value).alias("v"))))
    out = tumbling(df, keys, ts, size, [F.count(F.lit(1)).alias("n"), rows.alias("__rows")], unit_ms)
    return out.withColumn("vcs", F.transform("__rows", lambda r: r["v"])).drop("__rows")


def window_apply(df: DataFrame, keys: Sequence[str], ts: str, size: int, fn, schema) -> DataFrame:
    """Apply a pandas function to all rows of each key's fixed window at once.

    ``fn(pdf, start, end)`` receives the window's rows and bounds and returns a
    pandas DataFrame matching ``schema``. Each group is one window of one key, so
    its size is bounded by the window length; prefer built-in aggregates where
    they exist.
    """
    start = "__w"

    def run(pdf):
        s = int(pdf[start].iloc[0])
        return fn(pdf.drop(columns=[start]), s, s + size)

    return (df.withColumn(start, tumbling_start(F.col(ts), size))
            .groupBy(*keys, start).applyInPandas(run, schema))
