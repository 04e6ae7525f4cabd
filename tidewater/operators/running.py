"""Running (per-row) aggregates per key, in arrival or event order.

Streams emit an updated result for every input row; on a table the same answer
is a cumulative window. Every operator here goes through the bucketed scans of
:mod:`tidewater.operators.scan`, so a hot key is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators import scan
from tidewater.operators.scan import BUCKET, SEQ_BUCKET_WIDTH, TIME_BUCKET_WIDTH_MS


def running_sum(df: DataFrame, keys: Sequence[str], value: str, seq: str = "seq",
                name: str = "vc_sum", width: int | str = SEQ_BUCKET_WIDTH) -> DataFrame:
    """The key's total of non-null ``value`` after each row in ``seq`` order (null while all null)."""
    return scan.running_totals(df, keys, [seq], value, width, sum_name=name, count_name="__cnt").drop("__cnt")


def running_avg(df: DataFrame, keys: Sequence[str], value: str, seq: str = "seq",
                name: str = "vc_avg", width: int | str = SEQ_BUCKET_WIDTH) -> DataFrame:
    """The key's mean of non-null ``value`` after each row, as a double; null while all null."""
    out = scan.running_totals(df, keys, [seq], value, width, sum_name="__sum", count_name="__cnt")
    return (out.withColumn(name, F.when(F.col("__cnt") > 0, F.col("__sum") / F.col("__cnt")).cast("double"))
            .drop("__sum", "__cnt"))


def running_count(df: DataFrame, keys: Sequence[str], seq: str = "seq", name: str = "n",
                  width: int | str = SEQ_BUCKET_WIDTH) -> DataFrame:
    """1-based position of each row among its key's rows by ``seq`` (all rows when ``keys`` is empty)."""
    return scan.running_totals(df, keys, [seq], None, width, rows_name=name)


def cumulative_rows(df: DataFrame, keys: Sequence[str], ts: str, seq: str, value: str,
                    sum_name: str = "sum_vc", count_name: str = "cnt",
                    width: int | str = TIME_BUCKET_WIDTH_MS) -> DataFrame:
    """Cumulative sum and non-null count in event order (``ts``, ties by ``seq``), row by row."""
    return scan.running_totals(df, keys, [ts, seq], value, width, sum_name=sum_name, count_name=count_name)


def cumulative_range(df: DataFrame, keys: Sequence[str], ts: str, value: str, sum_name: str = "sum_vc",
                     width: int | str = TIME_BUCKET_WIDTH_MS) -> DataFrame:
    """Cumulative sum up to each row's time: rows with equal ``ts`` share one result."""
    return scan.running_totals(df, keys, [ts], value, width, frame="range",
                               sum_name=sum_name, count_name="__cnt").drop("__cnt")


def _sum_array(arr: Column) -> Column:
    """Sum of the non-null ints of an array as a long; null when there are none."""
    nn = F.filter(arr, lambda x: x.isNotNull())
    return F.when(F.size(nn) > 0, F.aggregate(nn, F.lit(0).cast("long"), lambda acc, x: acc + x.cast("long")))


def sum_last_rows(df: DataFrame, keys: Sequence[str], ts: str, seq: str, value: str, rows: int,
                  name: str = "sum_vc", width: int | str = TIME_BUCKET_WIDTH_MS) -> DataFrame:
    """Sum of ``value`` over each row and the ``rows - 1`` rows before it in event order."""
    out = scan.with_bucket(df, ts, width)
    out = scan.prev_rows(out, keys, [ts, seq], F.col(value), rows - 1, "__prev")
    return (out.withColumn(name, _sum_array(F.concat(F.col("__prev"), F.array(F.col(value)))))
            .drop("__prev", BUCKET))


def sum_last_span(df: DataFrame, keys: Sequence[str], ts: str, value: str, span: int,
                  name: str = "sum_vc", width: int | str = TIME_BUCKET_WIDTH_MS) -> DataFrame:
    """Sum of ``value`` over the key's rows with time in ``[ts - span, ts]``, both ends included."""
    out = scan.with_halo_back(df, ts, width, span)
    w = scan.window(keys, BUCKET).orderBy(ts).rangeBetween(-span, 0)
    return (out.withColumn(name, F.sum(F.col(value).cast("long")).over(w))
            .where(F.col("_own")).drop("_own", BUCKET))


def jump_alerts(df: DataFrame, keys: Sequence[str], value: str, threshold: int, inclusive: bool,
                seq: str = "seq", prev_name: str = "prev_vc", width: int | str = SEQ_BUCKET_WIDTH) -> DataFrame:
    """Rows whose ``value`` differs from the key's previous non-null value (0 before the first)
    by more than ``threshold`` (or at least, when ``inclusive``). Null values are skipped."""
    nn = scan.with_bucket(df.where(F.col(value).isNotNull()), seq, width)
    out = scan.prev_match(nn, keys, [seq], F.lit(True), F.col(value), prev_name)
    out = out.withColumn(prev_name, F.coalesce(F.col(prev_name), F.lit(0)).cast(T.IntegerType()))
    diff = F.abs(F.col(value) - F.col(prev_name))
    return out.where(diff >= threshold if inclusive else diff > threshold).drop(BUCKET)


def sum_changelog(df: DataFrame, keys: Sequence[str], value: str, seq: str = "seq",
                  name: str = "vc_sum", width: int | str = SEQ_BUCKET_WIDTH) -> DataFrame:
    """Retract/add change log of a key's running total, as a retracting stream emits it.

    The key's first row adds its total; a later row that changes the total retracts
    the old one and adds the new one; a row that leaves it unchanged emits nothing.
    """
    out = scan.running_totals(df, keys, [seq], value, width, sum_name="__new", count_name="__cnt",
                              rows_name="__n")
    before = F.col("__cnt") - F.when(F.col(value).isNotNull(), 1).otherwise(0)
    old = F.when((F.col("__n") == 1) | (before == 0), F.lit(None).cast("long")).otherwise(
        F.col("__new") - F.coalesce(F.col(value).cast("long"), F.lit(0)))
    out = out.withColumn("__old", old)
    changed = ~F.col("__old").eqNullSafe(F.col("__new"))
    msgs = F.when(F.col("__n") == 1, F.array(F.struct(F.lit(True).alias("is_add"), F.col("__new").alias("s")))
                  ).when(changed, F.array(F.struct(F.lit(False).alias("is_add"), F.col("__old").alias("s")),
                                          F.struct(F.lit(True).alias("is_add"), F.col("__new").alias("s")))
                         ).otherwise(F.array().cast("array<struct<is_add:boolean,s:bigint>>"))
    return (out.select(*keys, seq, F.explode(msgs).alias("m"))
            .select(*keys, seq, F.col("m.is_add").alias("is_add"), F.col("m.s").alias(name)))


def _highest(df: DataFrame, order: WindowSpec, value: str, n: int, name: str, before: bool = False) -> DataFrame:
    """Add the ``n`` highest values up to each row (or before it) in ``order``.

    What a row does not keep as the highest value so far, the smaller of its value and
    the maximum before it, competes for second place, and so on: one running maximum
    per place, all over one sort.
    """
    value_at, places = F.col(value), []
    for i in range(n):
        out, top = f"__out{i}", f"__top{i}"
        df = df.withColumn(out, value_at).withColumn(top, F.max(out).over(order.rowsBetween(scan._U, -1)))
        places.append(F.col(top) if before else F.greatest(top, out))
        value_at = F.when(F.col(out).isNotNull() & F.col(top).isNotNull(), F.least(out, top))
    return df.withColumn(name, F.array_compact(F.array(*places))).drop(*(f"__{c}{i}" for c in ("out", "top") for i in range(n)))


def running_top_n(df: DataFrame, keys: Sequence[str], value: str, n: int, seq: str = "seq",
                  name: str = "top3", width: int | str = SEQ_BUCKET_WIDTH, keep: Sequence[str] = ()) -> DataFrame:
    """After each row, the key's ``n`` largest non-null values so far, descending, duplicates kept.
    The row's columns ``keep`` stay.

    Each (key, bucket) is one sorted pass of running maxima. What earlier buckets held
    comes from a summary of at most ``n`` values a bucket: a rank filter, which Spark
    applies per task before the shuffle, so no bucket's values are gathered whole.
    """
    b = scan.with_bucket(df, seq, width)
    best = scan.window(keys, BUCKET).orderBy(F.col(value).desc_nulls_last())
    summary = b.select(*keys, BUCKET, value).withColumn("__rk", F.row_number().over(best)).where(F.col("__rk") <= n)
    earlier = (_highest(summary, scan.window(keys).orderBy(BUCKET, "__rk"), value, n, "__earlier", before=True)
               .where("__rk = 1").select(*keys, BUCKET, "__earlier"))
    out = _highest(b.join(earlier, [*keys, BUCKET], "left"), scan.window(keys, BUCKET).orderBy(seq), value, n, "__own")
    both = F.concat("__own", F.coalesce("__earlier", F.array().cast(T.ArrayType(df.schema[value].dataType))))
    return out.select(seq, *keys, *keep, F.slice(F.sort_array(both, asc=False), 1, n).alias(name))
