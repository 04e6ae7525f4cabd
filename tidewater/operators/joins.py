"""Joins: two-stream reconciliation, control-stream routing (as-of) and lateral joins."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators import scan
from tidewater.operators.scan import BUCKET

# Largest control table that is sent whole to every task. Above it the routing
# join is a shuffled equi-join on time buckets instead.
BROADCAST_MAX_ROWS = 100_000


def fits(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1`` of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when its size is checked to be small; otherwise ``df`` unchanged,
    which leaves the join strategy to Spark."""
    return F.broadcast(df) if fits(df, max_rows) else df


def first_per_key(df: DataFrame, key: str, order: str, cols: Sequence[str]) -> DataFrame:
    """The earliest row per key by ``order`` (a partial aggregate: safe for hot keys)."""
    best = F.min_by(F.struct(*cols), F.col(order))
    return df.groupBy(key).agg(best.alias("__r")).select(key, *[F.col(f"__r.{c}").alias(c) for c in cols])


def reconcile(left: DataFrame, right: DataFrame, key: str, left_order: str, right_order: str,
              left_cols: Sequence[str], right_cols: Sequence[str]) -> DataFrame:
    """Match two event streams on ``key``, either side arriving first.

    A key present on both sides gives one row: the earliest-arriving row of each
    side. Unmatched rows give nothing. Each side is reduced to one row per key with
    a partial aggregate before the join, so repeated keys cannot multiply rows and
    the join itself is one-to-one.
    """
    l1 = first_per_key(left, key, left_order, left_cols)
    r1 = first_per_key(right, key, right_order, right_cols)
    return l1.join(r1, on=key, how="inner")


def as_of_ranges(control: DataFrame, ts: str, seq: str, value: str) -> DataFrame:
    """Turn a control stream into validity ranges ``[start, end)`` of its latest value.

    At equal times the row with the largest ``seq`` wins. ``end`` is the next
    distinct control time (null for the last range).
    """
    per_time = control.groupBy(ts).agg(F.max_by(F.col(value), F.col(seq)).alias(value))
    b = scan.with_bucket(per_time, ts, scan.TIME_BUCKET_WIDTH_MS)
    nxt = scan.next_match(b, [], [ts], F.lit(True), F.col(ts), "__end")
    return nxt.select(F.col(ts).alias("start"), F.col("__end").alias("end"), value)


def as_of_join(data: DataFrame, ts: str, ranges: DataFrame, value: str, width: int,
               max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Attach to each data row the control ``value`` in force at its time (null before the first).

    Bounded ranges are cut at time buckets of ``width`` so the join is an equi-join
    on the bucket plus a range filter, with at most one range per row. The cut
    ranges are broadcast after a size check; beyond it the join is shuffled. The
    open-ended last range is a single row and is applied as a literal.
    """
    width = scan.resolve(width)
    last = ranges.where(F.col("end").isNull()).select("start", value).first()
    cut = (ranges.where(F.col("end").isNotNull())
           .withColumn(BUCKET, F.explode(F.sequence(F.floor(F.col("start") / width).cast("long"),
                                                   F.floor((F.col("end") - 1) / width).cast("long"))))
           .select(BUCKET, "start", "end", value))
    side = broadcast_if_small(cut, max_broadcast_rows)
    b = scan.with_bucket(data, ts, width)
    cond = (b[BUCKET] == side[BUCKET]) & (b[ts] >= side["start"]) & (b[ts] < side["end"])
    joined = b.join(side, cond, "left")
    found = side["start"].isNotNull()
    if last is None:
        in_force = side[value]
    else:
        tail = F.when(b[ts] >= F.lit(last["start"]), F.lit(last[value]))
        in_force = F.when(found, side[value]).otherwise(tail)
    return joined.select(*[b[c] for c in data.columns], in_force.alias(value))


def lateral(df: DataFrame, items: Column, pos_name: str, item_name: str, keep_empty: bool) -> DataFrame:
    """Pair each row with the elements of an array it yields (a table function).

    Rows yielding no element are dropped, or kept with nulls when ``keep_empty``.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    out = df.select("*", explode(items).alias(pos_name, item_name))
    return out


def connect(left: DataFrame, right: DataFrame, left_map: Callable[[DataFrame], DataFrame],
            right_map: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Map two differently shaped streams to one shape and merge them."""
    return left_map(left).unionByName(right_map(right))
