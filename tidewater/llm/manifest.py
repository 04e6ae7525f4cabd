"""A Merkle manifest of documents: one root hash, and for every row a proof that it belongs to it.

Each row is a leaf. A source's leaves stand in order of doc_id; every three neighbours are
hashed into a node, and so on up to one hash per source, over which the same is done once
more. Of all these levels only every sixth is written down. A proof needs the nodes in
between as well: the task that holds the written nodes of a subtree hashes them again, hands
out each node's siblings and forgets them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidewater.llm.shared import row_remainder, stored, table

#: The columns of a document that its leaf covers.
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
FAN = 3
#: Levels between two that are written: a task rebuilds subtrees of 3 to the 6th nodes.
LEVELS = 6
SPAN = FAN ** LEVELS


def leaf_hash(*columns: Column) -> Column:
    """SHA-256 of the columns' values, each ``length in bytes:value``, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def climb(nodes: list[str], total: int) -> Iterator[list[str]]:
    """The levels of a subtree, from ``nodes`` up to its root.

    ``total`` is the number of nodes on the whole level. If they are one subtree, it ends
    with a single node; if not, it is as high as its neighbours.
    """
    yield nodes
    for _ in range(LEVELS):
        if total <= SPAN and len(nodes) == 1:
            return
        nodes = [hashlib.sha256("".join(nodes[i:i + FAN]).encode()).hexdigest() for i in range(0, len(nodes), FAN)]
        yield nodes


def numbered(nodes: DataFrame) -> DataFrame:
    """Adds ``place``, from 0 by key and hash within a node's tree, and ``total``, the tree's size.

    Rows are sorted across all tasks, so that a tree may spread over any number of them. A
    place is the row's number in its task, after the tree's rows in the tasks before.
    """
    order = ("tree", "key", "hash")
    rows = stored(nodes.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id())
                  .withColumn("task", F.shiftright("row", 33)), "manifest-nodes")
    # A tree has at most one row for each task here.
    starts = rows.groupBy("tree", "task").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(W.partitionBy("tree").orderBy("task").rowsBetween(W.unboundedPreceding, -1))
    starts = starts.select("tree", "task", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                           F.sum("n").over(W.partitionBy("tree")).alias("total"))
    return rows.join(starts, ["tree", "task"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "task", "shift")


def subtrees(nodes: DataFrame) -> DataFrame:
    """One row per subtree: tree, place (its root's on the next written level), total, and its nodes' columns as arrays."""
    own = [c for c in nodes.columns if c not in ("tree", "place", "total")]
    return (nodes.groupBy("tree", F.expr(f"place div {SPAN}").alias("up"))
            .agg(F.max("total").alias("total"), F.sort_array(F.collect_list(F.struct("place", *own))).alias("nodes"))
            .select("tree", F.col("up").alias("place"), "total", *(F.col(f"nodes.{c}").alias(c) for c in own)))


def written_levels(leaves: DataFrame) -> list[DataFrame]:
    """The levels of all trees that are kept, from the leaves to one root per tree."""
    def roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            tops = [list(climb(list(nodes), total))[-1][0] for nodes, total in zip(b["hash"], b["total"])]
            yield b[["tree", "place"]].assign(total=-(-b["total"] // SPAN), hash=tops)

    out = [numbered(leaves)]
    while True:
        level = subtrees(out[-1].select("tree", "place", "total", "hash")).mapInPandas(roots, "tree string, place long, total long, hash string")
        out.append(stored(level, "manifest-level"))
        if (out[-1].agg(F.max("total")).first()[0] or 0) <= 1:
            return out


def proofs(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """For every leaf its siblings on each level, from its own upwards.

    ``tops`` has a row for each tree: top (its root), and before and after (the root's own
    siblings, if the trees' roots are leaves of another tree). Returns the leaves' columns,
    top, before and after: on each level the nodes to the left and to the right, joined.
    """
    above = tops.withColumn("place", F.lit(0).cast("long"))
    for nodes in reversed(levels[:-1]):
        own = [f for f in nodes.schema if f.name not in ("tree", "place", "total")]
        names = [f.name for f in own]

        def hand_out(batches: Iterator[pd.DataFrame], names=names) -> Iterator[pd.DataFrame]:
            for b in batches:
                for r in b.itertuples(index=False):
                    n, left, right = len(r.hash), [], []
                    for level in list(climb(list(r.hash), r.total))[:-1]:
                        runs = [(i - i % FAN, i) for i in range(len(level))]
                        left.append(["".join(level[start:i]) for start, i in runs])
                        right.append(["".join(level[i + 1:start + FAN]) for start, i in runs])
                    yield pd.DataFrame({
                        "tree": r.tree, "place": range(SPAN * r.place, SPAN * r.place + n), "top": r.top, **{c: list(getattr(r, c)) for c in names},
                        "before": [[s[i // FAN ** k] for k, s in enumerate(left)] + list(r.before) for i in range(n)],
                        "after": [[s[i // FAN ** k] for k, s in enumerate(right)] + list(r.after) for i in range(n)]})

        schema = ", ".join(["tree string", "place long", "top string", *(f"{f.name} {f.dataType.simpleString()}" for f in own),
                            "before array<string>", "after array<string>"])
        above = subtrees(nodes).join(above.select("tree", "place", "top", "before", "after"), ["tree", "place"]).mapInPandas(hand_out, schema)
    return above.drop("place")


def fold(leaf: Column, before: Column, after: Column) -> Column:
    """The root that a leaf leads to with these siblings."""
    return F.aggregate(F.arrays_zip(before.alias("b"), after.alias("a")), leaf, lambda node, s: F.sha2(F.concat(s["b"], node, s["a"]), 256))


def siblings(before: Column, after: Column) -> Column:
    """All of a proof's nodes from left to right, level by level, joined."""
    return F.array_join(F.zip_with(before, after, lambda b, a: F.concat(b, a)), "")


def manifest(docs: DataFrame, presented: Column | None = None) -> DataFrame:
    """Leaf, root and proof of every document.

    ``docs`` has the columns of ``LEAF_COLUMNS``; nulls are values like any other, further
    columns play no part. ``presented`` is the leaf of the row as somebody hands it in for
    checking, by default the row's own. Repeated rows are leaves of their own; rows of one
    doc_id stand in order of their hashes. No rows give no manifest. Returns doc_id, leaf,
    presented, subroot (of its source), root, before and after (see :func:`proofs`).
    """
    leaf = leaf_hash(*map(F.col, LEAF_COLUMNS))
    # The null source comes first and has a tree of its own.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = stored(docs.select(tree.alias("tree"), F.col("doc_id").alias("key"), leaf.alias("hash"),
                                (leaf if presented is None else presented).alias("presented")), "manifest-leaves")
    levels = written_levels(leaves)
    upper = written_levels(levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "hash"))
    none = F.array().cast("array<string>")
    sources = proofs(upper, upper[-1].select("tree", F.col("hash").alias("top"), none.alias("before"), none.alias("after")))
    # One row per source, read again for every level of their trees.
    sources = stored(sources.select(F.col("key").alias("tree"), F.col("hash").alias("top"), "before", "after", F.col("top").alias("root")), "manifest-sources")
    root = sources.select("root").first()
    found = proofs(levels, sources.drop("root"))
    return found.select(F.col("key").alias("doc_id"), F.col("hash").alias("leaf"), "presented", F.col("top").alias("subroot"),
                        F.lit(root and root[0]).cast("string").alias("root"), "before", "after")


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of all documents, and whether it notices line breaks that were deleted from half of them."""
    docs = table(spark, root, "documents")
    text = F.when(row_remainder("doc_id", 2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    found = manifest(docs, leaf_hash(*(text if c == "text" else F.col(c) for c in LEAF_COLUMNS)))
    folded = fold(F.col("presented"), F.col("before"), F.col("after"))
    return (found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("before"), F.col("after")), 256).alias("proof_sha256"), folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
