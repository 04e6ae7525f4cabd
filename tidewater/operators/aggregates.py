"""Keyed aggregates with a final result per key.

All of these are hash aggregates with partial aggregation on the map side, so a
hot key costs one partial row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def grouped_sum(df: DataFrame, keys: Sequence[str], value: str, name: str = "sum") -> DataFrame:
    """Sum per key as a 64-bit integer (null when all values are null)."""
    return df.groupBy(*keys).agg(F.sum(F.col(value).cast("long")).alias(name))


def grouped_count(df: DataFrame, keys: Sequence[str], col: str | None = None, name: str = "n") -> DataFrame:
    """Rows per key, or non-null values of ``col`` per key."""
    c = F.count(F.col(col)) if col else F.count(F.lit(1))
    return df.groupBy(*keys).agg(c.alias(name))


def grouped_mean(df: DataFrame, keys: Sequence[str], value: str, name: str = "avg") -> DataFrame:
    """Mean per key as a double (null when all values are null)."""
    return df.groupBy(*keys).agg(F.avg(value).cast("double").alias(name))


def keyed_max(df: DataFrame, keys: Sequence[str], value: str, seq: str, carried: Sequence[str],
              name: str = "max") -> DataFrame:
    """The key's maximum ``value``, carried on the other fields of the key's first row by ``seq``."""
    first = F.min_by(F.struct(*carried), F.col(seq))
    out = df.groupBy(*keys).agg(first.alias("__first"), F.max(value).alias(name))
    return out.select(*keys, *[F.col(f"__first.{c}").alias(c) for c in carried], name)


def keyed_max_by(df: DataFrame, keys: Sequence[str], value: str, seq: str, cols: Sequence[str],
                 newest_wins: bool = True) -> DataFrame:
    """The whole row holding the key's maximum ``value``; ties go to the newest (or oldest) row.

    Rows with a null value are never chosen; a key with only nulls gives no row.
    """
    tie = F.col(seq) if newest_wins else -F.col(seq)
    best = F.max_by(F.struct(*cols), F.struct(F.col(value), tie))
    out = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(best.alias("__best"))
    return out.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in cols if c not in keys])


def keyed_reduce(df: DataFrame, keys: Sequence[str], value: str, seq: str, carried: str,
                 keep: str = "first", name: str = "vc_sum") -> DataFrame:
    """Sum of ``value`` per key, carrying ``carried`` of the key's first or last row by ``seq``."""
    pick = F.min_by if keep == "first" else F.max_by
    return df.groupBy(*keys).agg(pick(F.col(carried), F.col(seq)).alias(carried),
                                 F.sum(F.col(value).cast("long")).alias(name))


def count_per(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per key combination; null keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_distinct(df: DataFrame, col: str, name: str) -> DataFrame:
    """Exact number of distinct non-null ``col``: de-duplicated per value first, then counted."""
    return df.select(col).where(F.col(col).isNotNull()).distinct().agg(F.count(F.lit(1)).alias(name))
