"""Per-key ordered scans that stay parallel when one key is hot.

A running value "per key, in arrival order" is naturally written as a window
``partitionBy(key).orderBy(seq)``. On a cluster that puts every row of a key in
one task, and a key can hold a third of a table. These helpers split each key's
rows into buckets of a fixed width of the ordering column, so no (key, bucket)
partition can exceed ``width`` distinct positions, and carry what a bucket needs
from the buckets before (or after) it through a small per-bucket summary table:

1. ``groupBy(key, bucket)`` reduces each bucket to a few values (partial
   aggregation runs map-side, so a hot key costs one row per bucket and task);
2. a window over that summary table, ordered by bucket, accumulates them; it
   has one row per (key, bucket), not per event;
3. the accumulated values join back on ``(key, bucket)``, the same columns the
   final window partitions by, so the rows are shuffled once.

Adaptive execution broadcasts the summary when it measures it small and falls
back to a shuffled join when it is not. The rows themselves are always spread over
all shuffle partitions (:func:`spread`), so that no task sorts a large part of a log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



class BucketWidths:
    """Bucket widths used when an operator is given a named width.

    ``seq``: arrival-order scans, in units of the position column. Positions are
    unique, so a (key, bucket) partition never holds more than this many rows.
    ``log``: the same for scans over a whole log, where a bucket is a task of its own.
    ``time_ms`` / ``time_s``: event-time scans over millisecond / second times.
    Jobs read these at plan time, so a deployment can size them to its data.
    """

    seq = 1 << 26
    log = 1 << 20
    time_ms = 3_600_000
    time_s = 3_600


WIDTHS = BucketWidths()
# Named widths, resolved through WIDTHS when a plan is built.
SEQ_BUCKET_WIDTH = "seq"
LOG_BUCKET_WIDTH = "log"
TIME_BUCKET_WIDTH_MS = "time_ms"
TIME_BUCKET_WIDTH_S = "time_s"


def resolve(width: int | str) -> int:
    """A bucket width in units of the ordering column."""
    return getattr(WIDTHS, width) if isinstance(width, str) else int(width)

BUCKET = "_bkt"
_U = Window.unboundedPreceding
_UF = Window.unboundedFollowing


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def window(keys: Sequence[str], *more: str) -> Window:
    """``Window.partitionBy`` over keys and extra columns (possibly none)."""
    return Window.partitionBy(*keys, *more)


def with_bucket(df: DataFrame, order_col: str, width: int | str, name: str = BUCKET) -> DataFrame:
    """Add the bucket number ``floor(order_col / width)``; monotone in the order column."""
    return df.withColumn(name, F.floor(F.col(order_col) / F.lit(resolve(width))).cast("long"))


def spread(df: DataFrame, keys: Sequence[str], bucket: str = BUCKET) -> DataFrame:
    """Bring the rows of each (key, bucket) together, over all of ``spark.sql.shuffle.partitions``.

    Adaptive execution merges the partitions of an ordinary shuffle by their compressed
    size. Event logs compress so well that a task would then sort many millions of rows; a number
    of partitions that is asked for is kept.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys, bucket)


def add_partial(a: Column, b: Column) -> Column:
    """Sum of two partial sums, null only when both are null (as SQL ``sum``)."""
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))


_COMBINE = {
    "sum": lambda c: F.sum(c),
    "max": lambda c: F.max(c),
    "min": lambda c: F.min(c),
    "last": lambda c: F.last(c, ignorenulls=True),
}


def carry_prefix(df: DataFrame, keys: Sequence[str], specs: Sequence[tuple[str, Column, str]],
                 bucket: str = BUCKET) -> DataFrame:
    """Join each row with aggregates over all earlier buckets of its key.

    ``specs`` holds ``(name, per_bucket_aggregate, combine)``, where ``combine`` is
    ``sum``, ``max``, ``min`` or ``last`` (the latest non-null value of an earlier
    bucket). A row in a key's first bucket gets null.
    """
    summary = df.groupBy(*keys, bucket).agg(*[agg.alias(name) for name, agg, _ in specs])
    w = window(keys).orderBy(bucket).rowsBetween(_U, -1)
    prefix = summary.select(*keys, bucket, *[_COMBINE[how](F.col(name)).over(w).alias(name)
                                             for name, _, how in specs])
    return spread(df, keys, bucket).join(prefix, on=[*keys, bucket], how="left")


def carry_suffix_first(df: DataFrame, keys: Sequence[str], specs: Sequence[tuple[str, Column]],
                       bucket: str = BUCKET) -> DataFrame:
    """Join each row with the first non-null per-bucket value of a later bucket of its key."""
    summary = df.groupBy(*keys, bucket).agg(*[agg.alias(name) for name, agg in specs])
    w = window(keys).orderBy(F.col(bucket).desc()).rowsBetween(_U, -1)
    suffix = summary.select(*keys, bucket, *[F.last(F.col(name), ignorenulls=True).over(w).alias(name)
                                             for name, _ in specs])
    return spread(df, keys, bucket).join(suffix, on=[*keys, bucket], how="left")


def next_match(df: DataFrame, keys: Sequence[str], order: Sequence[str], cond: Column, value: Column,
               name: str, bucket: str = BUCKET) -> DataFrame:
    """For each row, ``value`` of the first later row (in ``order``) of its key where ``cond`` holds.

    Within a bucket a reversed window finds it; across buckets the first such
    value of each bucket is carried back from later buckets.
    """
    ord_struct = F.struct(*_cols(order))
    carried = f"{name}__later"
    out = carry_suffix_first(df, keys, [(carried, F.min_by(F.when(cond, value), F.when(cond, ord_struct)))],
                             bucket)
    w_rev = window(keys, bucket).orderBy(*[F.col(c).desc() for c in order]).rowsBetween(_U, -1)
    inside = F.last(F.when(cond, value), ignorenulls=True).over(w_rev)
    return out.withColumn(name, F.coalesce(inside, F.col(carried))).drop(carried)


def prev_match(df: DataFrame, keys: Sequence[str], order: Sequence[str], cond: Column, value: Column,
               name: str, bucket: str = BUCKET) -> DataFrame:
    """For each row, ``value`` of the latest earlier row (in ``order``) of its key where ``cond`` holds."""
    ord_struct = F.struct(*_cols(order))
    carried = f"{name}__earlier"
    out = carry_prefix(df, keys, [(carried, F.max_by(F.when(cond, value), F.when(cond, ord_struct)), "last")],
                       bucket)
    w = window(keys, bucket).orderBy(*order).rowsBetween(_U, -1)
    inside = F.last(F.when(cond, value), ignorenulls=True).over(w)
    return out.withColumn(name, F.coalesce(inside, F.col(carried))).drop(carried)


def _neighbours(df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Column, k: int, name: str, bucket: str, back: bool) -> DataFrame:
    """The ``payload`` of the ``k`` rows next to each row on one side, in order.

    Most rows find them in their own bucket. The first and last ``k`` rows of every bucket are
    looked at once more, side by side: what the last ones miss are the first ones of the buckets that follow.
    """
    ahead, behind = (F.lag, F.lead) if back else (F.lead, F.lag)

    def near(w: Window) -> Column:
        found = F.array_compact(F.array(*(ahead("__p", i).over(w) for i in (range(k, 0, -1) if back else range(1, k + 1)))))
        return F.transform(found, lambda x: x["p"])

    w = window(keys, bucket).orderBy(*order)
    rows = (spread(df, keys, bucket).withColumn("__p", F.struct(payload.alias("p"))).withColumn(name, near(w))
            .withColumn("__few", ahead("__p", k).over(w).isNull()).withColumn("__edge", behind("__p", k).over(w).isNull()))
    edges = rows.where("__few or __edge").withColumn(name, near(window(keys).orderBy(*order))).where("__few")
    return rows.where("not __few").unionByName(edges).drop("__p", "__few", "__edge")


def next_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Column, k: int,
              name: str, bucket: str = BUCKET) -> DataFrame:
    """For each row, an array of the ``payload`` of the next ``k`` rows of its key, in order;
    fewer near the end of a key."""
    return _neighbours(df, keys, order, payload, k, name, bucket, back=False)


def with_halo(df: DataFrame, ts: str, width: int | str, span: int, bucket: str = BUCKET,
              own: str = "_own") -> DataFrame:
    """Give each row its time bucket, plus a copy in the previous bucket when it lies
    within ``span`` of that bucket's end.

    A window over ``(key, bucket)`` then sees, for every row it owns, all rows up to
    ``span`` later, so forward range frames are exact at bucket edges. Needs
    ``span < width``; the copies are at most the rows within ``span`` of an edge.
    """
    width = resolve(width)
    if span >= width:
        raise ValueError("span must be smaller than the bucket width")
    b = F.floor(F.col(ts) / F.lit(width)).cast("long")
    lead_in = (F.col(ts) - b * F.lit(width)) <= F.lit(span)
    copies = F.when(lead_in, F.array(F.struct(b.alias("b"), F.lit(True).alias("o")),
                                     F.struct((b - 1).alias("b"), F.lit(False).alias("o")))
                    ).otherwise(F.array(F.struct(b.alias("b"), F.lit(True).alias("o"))))
    return (df.withColumn("__copy", F.explode(copies))
            .withColumn(bucket, F.col("__copy.b")).withColumn(own, F.col("__copy.o")).drop("__copy"))


def prev_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Column, k: int,
              name: str, bucket: str = BUCKET) -> DataFrame:
    """For each row, an array of the ``payload`` of the ``k`` rows of its key just before it,
    oldest first; fewer near the start of a key."""
    return _neighbours(df, keys, order, payload, k, name, bucket, back=True)


def with_halo_back(df: DataFrame, ts: str, width: int | str, span: int, bucket: str = BUCKET,
                   own: str = "_own") -> DataFrame:
    """Mirror of :func:`with_halo`: rows within ``span`` of the next bucket's start are
    copied into it, so backward range frames are exact at bucket edges."""
    width = resolve(width)
    if span >= width:
        raise ValueError("span must be smaller than the bucket width")
    b = F.floor(F.col(ts) / F.lit(width)).cast("long")
    lead_out = ((b + 1) * F.lit(width) - F.col(ts)) <= F.lit(span)
    copies = F.when(lead_out, F.array(F.struct(b.alias("b"), F.lit(True).alias("o")),
                                      F.struct((b + 1).alias("b"), F.lit(False).alias("o")))
                    ).otherwise(F.array(F.struct(b.alias("b"), F.lit(True).alias("o"))))
    return (df.withColumn("__copy", F.explode(copies))
            .withColumn(bucket, F.col("__copy.b")).withColumn(own, F.col("__copy.o")).drop("__copy"))


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str | None,
                   width: int | str, bucket_of: str | None = None, frame: str = "rows",
                   sum_name: str = "sum", count_name: str = "cnt", rows_name: str | None = None) -> DataFrame:
    """Cumulative sum and non-null count of ``value`` (and optionally the row number)
    per key in ``order``, exact across buckets.

    ``frame="rows"`` counts up to the current row; ``frame="range"`` gives rows with
    an equal first order column the same result (a ``RANGE`` frame).
    """
    bucket_col = bucket_of or order[0]
    out = with_bucket(df, bucket_col, width)
    specs = []
    if value is not None:
        specs += [("__p_sum", F.sum(value).cast("long"), "sum"), ("__p_cnt", F.count(value), "sum")]
    if rows_name:
        specs.append(("__p_rows", F.count(F.lit(1)), "sum"))
    out = carry_prefix(out, keys, specs)
    if frame == "rows":
        w = window(keys, BUCKET).orderBy(*order).rowsBetween(_U, 0)
    else:
        w = window(keys, BUCKET).orderBy(order[0]).rangeBetween(_U, 0)
    if value is not None:
        out = (out.withColumn(sum_name, add_partial(F.sum(F.col(value).cast("long")).over(w), F.col("__p_sum")))
               .withColumn(count_name, F.count(value).over(w) + F.coalesce(F.col("__p_cnt"), F.lit(0))))
    if rows_name:
        wr = window(keys, BUCKET).orderBy(*order)
        out = out.withColumn(rows_name, F.row_number().over(wr) + F.coalesce(F.col("__p_rows"), F.lit(0)))
    return out.drop("__p_sum", "__p_cnt", "__p_rows", BUCKET)
