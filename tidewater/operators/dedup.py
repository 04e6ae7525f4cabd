"""De-duplication: keep the first (or last) arrival per key combination.

``min_by`` / ``max_by`` over a struct of the wanted columns is a partial
aggregate, so repeated and hot keys are reduced on the map side; nothing is ever
forgotten, and null is one value of its own in the grouping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per(df: DataFrame, keys: Sequence[str], seq: str, cols: Sequence[str]) -> DataFrame:
    """The row with the smallest ``seq`` per key combination."""
    rest = [c for c in cols if c not in keys]
    best = F.min_by(F.struct(*rest), F.col(seq))
    out = df.groupBy(*keys).agg(best.alias("__r"))
    return out.select(*[F.col(c) if c in keys else F.col(f"__r.{c}").alias(c) for c in cols])


def last_per(df: DataFrame, keys: Sequence[str], seq: str, cols: Sequence[str]) -> DataFrame:
    """The row with the largest ``seq`` per key combination."""
    rest = [c for c in cols if c not in keys]
    best = F.max_by(F.struct(*rest), F.col(seq))
    out = df.groupBy(*keys).agg(best.alias("__r"))
    return out.select(*[F.col(c) if c in keys else F.col(f"__r.{c}").alias(c) for c in cols])
