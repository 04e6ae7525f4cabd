"""User-defined functions: scalar, table, aggregate and per-task mapping.

Built-in expressions come first. Where a caller wants a named function usable
from SQL, a SQL function (``CREATE TEMPORARY FUNCTION ... RETURN``) keeps the
work in the JVM; Python appears only as Arrow-batched pandas code.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf, udtf


def register_id_length(spark: SparkSession, name: str = "id_length") -> str:
    """Register ``name(s STRING) -> INT``: length of a string in Unicode code points.

    A SQL function, so it runs inside whole-stage code generation and is callable
    both inline (``F.call_function``) and from SQL text.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT RETURN char_length(s)")
    return name


@udtf(returnType="part_no: int, part: string")
class IdParts:
    """Table function: the '_'-separated pieces of an id, empty trailing pieces dropped."""

    def eval(self, sensor_id: str):
        if sensor_id is None:
            return
        if sensor_id == "":
            yield 0, ""
            return
        pieces = sensor_id.split("_")
        while pieces and pieces[-1] == "":
            pieces.pop()
        for i, p in enumerate(pieces):
            yield i, p


def register_id_parts(spark: SparkSession, name: str = "id_parts") -> str:
    """Register :class:`IdParts` for SQL ``LATERAL`` use."""
    spark.udtf.register(name, IdParts)
    return name


@pandas_udf(T.DoubleType())
def mean_udaf(v: pd.Series) -> float:
    """Grouped-aggregate mean of non-null values (null when there are none)."""
    v = v.dropna()
    return float(v.mean()) if len(v) else None


def register_mean(spark: SparkSession, name: str = "vc_mean") -> str:
    """Register the mean as an aggregate function callable from SQL.

    Pandas aggregates are not partial: a group's rows meet in one task. For
    large or skewed groups the built-in ``avg`` is the one to use.
    """
    spark.udf.register(name, mean_udaf)
    return name


def map_partitions_with_setup(df: DataFrame, setup: Callable[[], Any],
                              fn: Callable[[Any, pd.DataFrame], pd.DataFrame],
                              teardown: Callable[[Any], None], schema: T.StructType | None = None) -> DataFrame:
    """Map each task's rows through ``fn`` with ``setup`` run once before its first batch and
    ``teardown`` once after its last, also when the task fails (a connection, a model)."""
    out_schema = schema or df.schema

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = setup()
        try:
            for pdf in batches:
                yield fn(state, pdf)
        finally:
            teardown(state)

    return df.mapInPandas(run, out_schema)


def table_aggregate(df: DataFrame, keys: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                    schema: T.StructType | str) -> DataFrame:
    """Many rows in, many rows out per group (a table aggregate), as ``applyInPandas``.

    A group's rows meet in one task: reduce them first (for example count values
    per group) when a group can be large.
    """
    return df.groupBy(*keys).applyInPandas(fn, schema)


def top_two_pandas(value: str, dense_ties: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A table-aggregate function giving a group's two highest values with positions and ranks."""
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        vals = sorted((int(v) for v in pdf[value].dropna()), reverse=True)[:2]
        rows = []
        for pos, v in enumerate(vals, start=1):
            rank = 1 if (pos == 1 or (dense_ties and v == vals[0])) else 2
            rows.append({"pos": pos, value: v, "rank": rank})
        out = pd.DataFrame(rows, columns=["pos", value, "rank"])
        for k in pdf.columns:
            if k != value and k not in out.columns:
                out.insert(0, k, pdf[k].iloc[0] if len(pdf) else None)
        return out
    return fn


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Sorted batches of a task, cut anew so that rows with equal ``keys`` stay together."""
    held: list[pd.DataFrame] = []
    for b in batches:
        if not len(b):
            continue
        # The last group may go on in the next batch.
        change = (b[keys] != b[keys].shift(-1)).any(axis=1).to_numpy()[:-1].nonzero()[0]
        if held and not held[-1][keys].iloc[-1].equals(b[keys].iloc[0]):
            yield pd.concat(held, ignore_index=True)
            held = []
        if len(change):
            yield pd.concat([*held, b.iloc[:change[-1] + 1]], ignore_index=True)
            held = []
        held.append(b.iloc[change[-1] + 1:] if len(change) else b)
    if held:
        yield pd.concat(held, ignore_index=True)
