"""Helpers that several training-data operators use."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import scratch_path
from tidewater.sources.tables import table_path

#: A word is a run of characters other than these six (space, tab, line breaks).
WORD = "[^\\x20\\x09-\\x0D]+"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts lineage in a way that outlives executors, and lets several later
    steps read a result that is computed once.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_remainder(doc_id: Column | str, parts: int = 4) -> Column:
    """crc32 of the id as text, modulo ``parts``: a stable split of documents."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % parts


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> pd.DataFrame:
    """Texts and labels (0 or 1) of up to ``most`` labelled documents, for fitting on the driver.

    The documents of smallest hashed id are taken, so a rerun learns the same.
    """
    ids = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min(label).alias("label"))
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").toPandas()
    return rows.sort_values("doc_id").drop_duplicates("doc_id").fillna({"text": ""})


def word_count(text: Column) -> Column:
    """Number of words in a text; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def span_list(spans: Column, kinds: list[str], kind_first: bool) -> Column:
    """``kind:start:end`` of the given kinds, comma-joined.

    Sorted by start and then by place in ``kinds``, or the other way round.
    """
    names = F.array(*map(F.lit, kinds))

    def key(s: Column) -> Column:
        rank = F.array_position(names, s["kind"]).cast("long")
        start = s["start"].cast("long")
        return F.struct((rank if kind_first else start).alias("a"), (start if kind_first else rank).alias("b"),
                        F.concat_ws(":", s["kind"], s["start"], s["end"]).alias("text"))

    chosen = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(F.array_sort(F.transform(chosen, key)), lambda s: s["text"]), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def components(edges: DataFrame, name: str) -> DataFrame:
    """Connected components of an undirected graph of long ids.

    ``edges`` has columns a and b. Returns (node, root): every node that has an
    edge, with the smallest id it can reach. Each round links every neighbour of
    a node to the smallest id next to it, first over larger and then over
    smaller neighbours, until the links no longer change; the number of rounds
    grows with the logarithm of the longest chain.
    """
    links = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), name)
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Now every link points from a larger to a smaller id.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        links = stored(small, name)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
