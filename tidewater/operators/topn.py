"""Top-n per group.

Values are first counted per (group, value): a partial aggregate that reduces a
hot group to its distinct values before anything is ranked. Ranking then runs
over those counts, whose size is bounded by the number of distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_two(df: DataFrame, key: str, value: str, dense_ties: bool) -> DataFrame:
    """A group's two highest values as rows ``(pos, value, rank)``, duplicates counting.

    ``pos`` is 1 and 2; ``rank`` is ``pos`` or, with ``dense_ties``, 1 for a second
    value equal to the first. A group with one value gives one row; none gives none.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy(key).orderBy(F.col(value).desc())
    top = counts.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= 2)
    per_key = top.groupBy(key).agg(
        F.max(F.when(F.col("__r") == 1, F.struct(F.col(value).alias("v"), F.col("__c").alias("c")))).alias("__first"),
        F.max(F.when(F.col("__r") == 2, F.col(value))).alias("__second"))
    first = F.col("__first.v")
    second = F.when(F.col("__first.c") >= 2, first).otherwise(F.col("__second"))
    rows = F.array(F.struct(F.lit(1).alias("pos"), first.alias("vc"), F.lit(1).alias("rank")),
                   F.struct(F.lit(2).alias("pos"), second.alias("vc"),
                            (F.when(second == first, 1).otherwise(2) if dense_ties else F.lit(2)).alias("rank")))
    out = per_key.select(key, F.explode(rows).alias("__o")).where(F.col("__o.vc").isNotNull())
    return out.select(key, F.col("__o.pos").cast("int").alias("pos"), F.col("__o.vc").alias(value),
                      F.col("__o.rank").cast("int").alias("rank"))


def top_n_per_group(counts: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order`` (ties broken by the order itself).

    Spark plans ``row_number() <= n`` with a group limit before the shuffle, so
    each task sends at most ``n`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return counts.withColumn(rank_name, F.row_number().over(w).cast("int")).where(F.col(rank_name) <= n)
