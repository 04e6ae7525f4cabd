"""Event-sequence matching per key, in event order (time, ties by arrival position).

A pattern is a short list of steps whose conditions are Spark ``Column``s; there
is no pattern language to parse. Every match is returned, overlapping ones
included. Each shape is planned natively:

* "next" steps (strict contiguity) look at the key's very next row;
* "followed by" steps (relaxed contiguity) look at the first later row that
  meets the condition;
* loops and "followed by any" within a time span collect the rows up to ``span``
  later through a range frame over time buckets with a halo, so a hot key is
  spread over buckets and the frame is exact at bucket edges.

All neighbour lookups are the bucketed scans of :mod:`tidewater.operators.scan`.
The contiguity modes follow Agrawal et al., "Efficient Pattern Matching over
Event Streams" (SIGMOD 2008).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators import scan
from tidewater.operators.scan import BUCKET, TIME_BUCKET_WIDTH_MS


def _ev() -> Column:
    """The (time, position) struct that orders a key's rows."""
    return F.struct(F.col("ts").alias("t"), F.col("seq").alias("s"))


class Stream:
    """A keyed event log prepared for matching: ``key``, time ``ts`` and position ``seq``."""

    def __init__(self, df: DataFrame, key: str, ts: str, seq: str, width: int | str = TIME_BUCKET_WIDTH_MS):
        self.key, self.width = key, width
        self.df = df.withColumnRenamed(ts, "ts").withColumnRenamed(seq, "seq")
        self.ts_name, self.seq_name = ts, seq

    def bucketed(self, df: DataFrame | None = None) -> DataFrame:
        return scan.with_bucket(self.df if df is None else df, "ts", self.width)

    def restore(self, df: DataFrame) -> DataFrame:
        return df.withColumnRenamed("ts", self.ts_name).withColumnRenamed("seq", self.seq_name)

    def with_next(self, df: DataFrame, payload: Column, name: str) -> DataFrame:
        """Add the very next row's ``payload`` (null at the end of the key)."""
        out = scan.next_rows(self.bucketed(df), [self.key], ["ts", "seq"], payload, 1, "__next_arr")
        return out.withColumn(name, F.get(F.col("__next_arr"), 0)).drop("__next_arr", BUCKET)

    def with_next_where(self, df: DataFrame, cond: Column, payload: Column, name: str) -> DataFrame:
        """Add ``payload`` of the first later row where ``cond`` holds."""
        out = scan.next_match(self.bucketed(df), [self.key], ["ts", "seq"], cond, payload, name)
        return out.drop(BUCKET)

    def following_within(self, df: DataFrame, span: int, name: str) -> DataFrame:
        """Add the (time, position) of every later row of ``df`` at most ``span`` later, in order."""
        halo = scan.with_halo(df, "ts", self.width, span)
        w = scan.window([self.key], BUCKET).orderBy("ts").rangeBetween(0, span)
        later = F.filter(F.array_sort(F.collect_list(_ev()).over(w)),
                         lambda e: (e["t"] > F.col("ts")) | ((e["t"] == F.col("ts")) & (e["s"] > F.col("seq"))))
        return halo.withColumn(name, later).where(F.col("_own")).drop("_own", BUCKET)


def _out_single(st: Stream, df: DataFrame) -> DataFrame:
    return st.restore(df).select(st.seq_name, st.key, st.ts_name, "vc")


def match_where(st: Stream, cond: Column) -> DataFrame:
    """One-step pattern: each row meeting ``cond`` is a match."""
    return _out_single(st, st.df.where(cond))


def _matches(key: str, a_seqs: Column, first_ts: Column, last_ts: Column, **extra: Column) -> list[Column]:
    return [F.col(key), a_seqs.alias("a_seqs"), *[v.alias(k) for k, v in extra.items()],
            first_ts.alias("first_ts_ms"), last_ts.alias("last_ts_ms")]


def match_times(st: Stream, cond: Column, n: int) -> DataFrame:
    """``cond`` exactly ``n`` times, other rows allowed between (relaxed contiguity)."""
    hits = st.df.where(cond)
    out = scan.next_rows(st.bucketed(hits), [st.key], ["ts", "seq"], _ev(), n - 1, "__nx")
    out = out.where(F.size("__nx") == n - 1)
    evs = F.concat(F.array(_ev()), F.col("__nx"))
    return out.select(*_matches(st.key, F.transform(evs, lambda e: e["s"]), F.col("ts"),
                                F.element_at(evs, -1)["t"]))


def match_times_range(st: Stream, cond: Column, lo: int, hi: int) -> DataFrame:
    """``cond`` from ``lo`` to ``hi`` times: a match for every length in range from every start."""
    hits = st.df.where(cond)
    out = scan.next_rows(st.bucketed(hits), [st.key], ["ts", "seq"], _ev(), hi - 1, "__nx")
    evs = F.concat(F.array(_ev()), F.col("__nx"))
    lengths = F.sequence(F.lit(lo), F.greatest(F.size(evs), F.lit(lo)))
    out = out.where(F.size(evs) >= lo).select("*", F.explode(lengths).alias("__len"))
    part = F.slice(evs, 1, F.col("__len"))
    return out.select(*_matches(st.key, F.transform(part, lambda e: e["s"]), F.col("ts"),
                                F.element_at(part, -1)["t"]))


def match_loop_within(st: Stream, cond: Column, min_len: int, span: int, stop: Column | None = None) -> DataFrame:
    """``cond`` ``min_len`` or more times, last time minus first below ``span + 1``.

    With ``stop``, the first later row meeting ``stop`` ends each start's loop.
    """
    base = st.df
    if stop is not None:
        base = st.with_next_where(base, stop, _ev(), "__stop")
    hits = base.where(cond)
    out = st.following_within(hits, span, "__f")
    if stop is not None:
        out = out.withColumn("__f", F.filter("__f", lambda e: F.col("__stop").isNull() |
                                             (e["t"] < F.col("__stop.t")) |
                                             ((e["t"] == F.col("__stop.t")) & (e["s"] < F.col("__stop.s")))))
    evs = F.concat(F.array(_ev()), F.col("__f"))
    out = out.where(F.size(evs) >= min_len).select("*", F.explode(F.sequence(F.lit(min_len), F.size(evs)))
                                                     .alias("__len"))
    part = F.slice(evs, 1, F.col("__len"))
    return out.select(*_matches(st.key, F.transform(part, lambda e: e["s"]), F.col("ts"),
                                F.element_at(part, -1)["t"]))


def match_pairs_within(st: Stream, first: Column, second: Column, span: int) -> DataFrame:
    """Every pair (a row meeting ``first``, a later row meeting ``second``) at most ``span`` apart."""
    marked = st.df.withColumn("__a", first).withColumn("__b", second)
    cand = marked.where(F.col("__a") | F.col("__b"))
    halo = scan.with_halo(cand, "ts", st.width, span)
    w = scan.window([st.key], BUCKET).orderBy("ts").rangeBetween(0, span)
    later = F.filter(F.array_sort(F.collect_list(F.when(F.col("__b"), _ev())).over(w)),
                     lambda e: (e["t"] > F.col("ts")) | ((e["t"] == F.col("ts")) & (e["s"] > F.col("seq"))))
    out = (halo.withColumn("__f", later).where(F.col("_own") & F.col("__a"))
           .select("*", F.explode("__f").alias("__b_ev")))
    return out


def match_combinations(st: Stream, cond: Column, span: int) -> DataFrame:
    """``cond`` twice where any rows may be skipped: every pair within ``span``."""
    out = match_pairs_within(st, cond, cond, span)
    return out.select(*_matches(st.key, F.array(F.col("seq"), F.col("__b_ev.s")), F.col("ts"),
                                F.col("__b_ev.t")))


def match_followed_by_any(st: Stream, a: Column, b: Column, span: int) -> DataFrame:
    """Each ``a`` row with every later ``b`` row at most ``span`` later."""
    out = match_pairs_within(st, a, b, span)
    return out.select(*_matches(st.key, F.array(F.col("seq")), F.col("ts"), F.col("__b_ev.t"),
                                b_seq=F.col("__b_ev.s")))


def match_next(st: Stream, a: Column, b: Column, max_gap: int | None = None) -> DataFrame:
    """Each ``a`` row whose very next row meets ``b`` (strict contiguity), optionally within
    ``max_gap`` of time."""
    out = st.with_next(st.df.withColumn("__b", b), F.struct(F.col("ts").alias("t"), F.col("seq").alias("s"),
                                                            F.col("__b").alias("ok")), "__nx")
    out = out.where(a & F.col("__nx.ok"))
    if max_gap is not None:
        out = out.where(F.col("__nx.t") - F.col("ts") <= max_gap)
    return out.select(*_matches(st.key, F.array(F.col("seq")), F.col("ts"), F.col("__nx.t"),
                                b_seq=F.col("__nx.s")))


def match_not_next(st: Stream, a: Column, b: Column) -> DataFrame:
    """Each ``a`` row whose very next row exists and does not meet ``b``."""
    out = st.with_next(st.df.withColumn("__b", F.coalesce(b, F.lit(False))),
                       F.struct(F.col("seq").alias("s"), F.col("__b").alias("ok")), "__nx")
    out = out.where(a & F.col("__nx").isNotNull() & ~F.col("__nx.ok"))
    return out.select(st.key, F.col("seq").alias("a_seq"), F.col("__nx.s").alias("next_seq"))


def match_consecutive(st: Stream, cond: Column, n: int = 2) -> DataFrame:
    """``cond`` ``n`` times with no other row in between."""
    if n != 2:
        raise ValueError("consecutive loops are planned for two steps")
    out = st.with_next(st.df.withColumn("__c", F.coalesce(cond, F.lit(False))),
                       F.struct(F.col("ts").alias("t"), F.col("seq").alias("s"), F.col("__c").alias("ok")), "__nx")
    out = out.where(F.col("__c") & F.col("__nx.ok"))
    return out.select(*_matches(st.key, F.array(F.col("seq"), F.col("__nx.s")), F.col("ts"), F.col("__nx.t")))


def match_followed_by(st: Stream, a: Column, b: Column, veto: Column | None = None) -> DataFrame:
    """Each ``a`` row with the first later ``b`` row; with ``veto``, only when no row strictly
    between them meets ``veto``."""
    out = st.with_next_where(st.df, F.coalesce(b, F.lit(False)), _ev(), "__b_ev")
    if veto is not None:
        out = st.with_next_where(out, F.coalesce(veto, F.lit(False)), _ev(), "__veto")
        out = out.where(F.col("__veto").isNull() | (F.col("__veto") > F.col("__b_ev")))
    out = out.where(a & F.col("__b_ev").isNotNull())
    return out.select(*_matches(st.key, F.array(F.col("seq")), F.col("ts"), F.col("__b_ev.t"),
                                b_seq=F.col("__b_ev.s")))


def match_group_twice(st: Stream, a: Column, b: Column) -> DataFrame:
    """The group (``a`` then directly ``b``) twice: each such pair with the first pair after it."""
    pairs = st.with_next(st.df.withColumn("__b", F.coalesce(b, F.lit(False))),
                         F.struct(F.col("ts").alias("t"), F.col("seq").alias("s"), F.col("__b").alias("ok")),
                         "__nx")
    pairs = pairs.where(a & F.col("__nx.ok")).select(st.key, "ts", "seq", F.col("__nx").alias("__pb"))
    out = scan.next_rows(st.bucketed(pairs), [st.key], ["ts", "seq"],
                         F.struct(F.col("seq").alias("a"), F.col("__pb.s").alias("b"), F.col("__pb.t").alias("t")),
                         1, "__np")
    out = out.where(F.size("__np") == 1).withColumn("__np", F.get(F.col("__np"), 0))
    return out.select(F.col(st.key), F.array(F.col("seq"), F.col("__np.a")).alias("a_seqs"),
                      F.array(F.col("__pb.s"), F.col("__np.b")).alias("b_seqs"),
                      F.col("ts").alias("first_ts_ms"), F.col("__np.t").alias("last_ts_ms"))


def match_optional_pair_then_next(st: Stream, a: Column, b: Column) -> DataFrame:
    """Optionally ``a`` twice (relaxed), then directly ``b``: every ``b`` row alone, plus each
    ``a`` row with the next ``a`` row when the row right after that one meets ``b``."""
    ok_b = F.coalesce(b, F.lit(False))
    alone = st.df.where(ok_b).select(*_matches(st.key, F.array().cast("array<bigint>"), F.col("ts"), F.col("ts"),
                                               b_seq=F.col("seq")))
    nx = st.with_next(st.df.withColumn("__b", ok_b), F.struct(F.col("ts").alias("t"), F.col("seq").alias("s"),
                                                            F.col("__b").alias("ok")), "__nx")
    hits = nx.where(a).select(st.key, "ts", "seq", "__nx")
    out = scan.next_rows(st.bucketed(hits), [st.key], ["ts", "seq"],
                         F.struct(F.col("seq").alias("s"), F.col("__nx").alias("nx")), 1, "__na")
    out = out.where((F.size("__na") == 1) & F.coalesce(F.get(F.col("__na"), 0)["nx"]["ok"], F.lit(False)))
    a2 = F.get(F.col("__na"), 0)
    pairs = out.select(*_matches(st.key, F.array(F.col("seq"), a2["s"]), F.col("ts"), a2["nx"]["t"],
                                 b_seq=a2["nx"]["s"]))
    return alone.unionByName(pairs)


def match_greedy_loop_then(st: Stream, cond: Column, lo: int, hi: int, end: Column) -> DataFrame:
    """``cond`` ``lo`` to ``hi`` times (relaxed), greedy, then directly an ``end`` row.

    Greedy: a row meeting both ``cond`` and ``end`` extends the loop while the loop
    can still grow; the ``end`` step is the row right after the loop's last row,
    and it must not be taken by the loop. From every ``cond`` row, the loop takes
    the following ``cond`` rows in order; the longest admissible length whose next
    row meets ``end`` and which stops growing there is the match.
    """
    ok_end = F.coalesce(end, F.lit(False))
    nx = st.with_next(st.df.withColumn("__e", ok_end),
                      F.struct(F.col("ts").alias("t"), F.col("seq").alias("s"), F.col("__e").alias("ok")), "__nx")
    hits = nx.where(cond).withColumn("__is_c", F.lit(True))
    out = scan.next_rows(st.bucketed(hits), [st.key], ["ts", "seq"],
                         F.struct(F.col("ts").alias("t"), F.col("seq").alias("s"), F.col("__nx").alias("nx")),
                         hi - 1, "__more")
    evs = F.concat(F.array(F.struct(F.col("ts").alias("t"), F.col("seq").alias("s"), F.col("__nx").alias("nx"))),
                   F.col("__more"))
    # Candidate lengths: the loop's last row is directly followed by an end row that is
    # not itself the loop's next element (a row fitting both goes to the loop).
    lengths = F.filter(F.sequence(F.lit(lo), F.greatest(F.least(F.size(evs), F.lit(hi)), F.lit(lo))),
                       lambda n: (n <= F.size(evs)) &
                       F.coalesce(F.element_at(evs, n)["nx"]["ok"], F.lit(False)) &
                       ((n == F.lit(hi)) | (n == F.size(evs)) |
                        (F.element_at(evs, n + 1)["s"] != F.element_at(evs, n)["nx"]["s"])))
    out = out.withColumn("__lens", lengths).where(F.size("__lens") > 0)
    n_best = F.array_max("__lens")
    part = F.slice(evs, 1, n_best)
    last = F.element_at(part, -1)
    return out.select(*_matches(st.key, F.transform(part, lambda e: e["s"]), F.col("ts"), last["nx"]["t"],
                                b_seq=last["nx"]["s"]))
