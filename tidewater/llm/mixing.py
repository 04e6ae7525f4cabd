"""Mixing sources to target weights by Sainte-Laguë apportionment.

Each source's documents are dealt to shards and put in a seeded random order,
which is cut into blocks of equally many words. Sources get whole numbers of
blocks by the highest quotients of their targets, shards share their source's
blocks the same way, and a shard takes that many blocks from the head of its
random order, starting over where a source is repeated.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidewater.llm.shared import stored, table, word_count

#: A mix names its sources, so there are few; beyond this the plan would not fit the driver.
MAX_SOURCES = 100_000


def sainte_lague(votes: Sequence[float], seats: int, most: Sequence[int]) -> list[int]:
    """Give ``seats`` by highest quotients votes / (2 * given + 1), at most ``most[i]`` each.

    A common divisor gives almost all seats at once; the last ones go one by
    one. Ties go to the earlier party.
    """
    v, cap = np.asarray(votes, float), np.asarray(most, np.int64)
    seats = min(seats, int(cap[v > 0].sum()))

    def given(divisor: float) -> np.ndarray:
        return np.minimum(np.maximum(np.ceil(v / divisor - 0.5), 0), cap).astype(np.int64)

    if seats <= 0:
        return [0] * len(v)
    low, high = v[v > 0].min() / (2.0 * seats + 2), 4 * v.max()
    for _ in range(200):  # ``high`` always gives too few seats or just enough
        mid = (low + high) / 2
        low, high = (low, mid) if given(mid).sum() <= seats else (mid, high)
    out = given(high)
    heap = [(-x / (2 * int(n) + 1), i) for i, (x, n) in enumerate(zip(v, out)) if x > 0 and n < cap[i]]
    heapq.heapify(heap)
    for _ in range(seats - int(out.sum())):
        _, i = heapq.heappop(heap)
        out[i] += 1
        if out[i] < cap[i]:
            heapq.heappush(heap, (-v[i] / (2 * int(out[i]) + 1), i))
    return out.tolist()


def targets(sizes: Sequence[int], weights: Sequence[float], repeats: int) -> list[float]:
    """Share the sum of ``sizes`` by weight; no target passes ``repeats`` times its size.

    What a full source leaves over is shared again among the others.
    """
    out, left, open_ = [0.0] * len(sizes), float(sum(sizes)), [i for i, s in enumerate(sizes) if s > 0]
    while open_:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / total > repeats * sizes[i]]
        if not full:
            for i in open_:
                out[i] = left * weights[i] / total
            break
        for i in full:
            out[i] = float(repeats * sizes[i])
        left -= sum(out[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return out


def mix(rows: DataFrame, weights: Sequence[float] = (1, 2, 3), repeats: int = 3, block: int = 32,
        shard_words: int = 1_000_000, seed: int = 17) -> DataFrame:
    """Decide how many words of each row a mix takes.

    ``rows`` has doc_id, source and size (a long), and any other columns, which
    are carried along (those named like an added one are replaced). Sources in code point order, null last, take the weights
    in turn. Adds source_size, target (words wanted from the row's source) and
    taken (words taken, repeats counted, at most ``repeats`` times size). Equal
    rows may share their words out either way; rows of size 0 take none.
    """
    spark = rows.sparkSession
    own = [c for c in rows.columns if c not in ("source_size", "target", "taken")]
    rows = rows.select(F.struct(*own).alias("row"), "doc_id", "source", "size")
    sums = rows.groupBy("source").agg(F.sum("size").alias("size")).limit(MAX_SOURCES + 1).collect()
    if len(sums) > MAX_SOURCES:
        raise ValueError(f"a mix can weigh at most {MAX_SOURCES} sources")
    sums.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = [r["size"] for r in sums]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], repeats)
    # No more shards than the driver can apportion, however large the corpus.
    shard_words = max(shard_words, sum(sizes) // MAX_SOURCES)
    plan = spark.createDataFrame(
        [(r.source, i, sizes[i], wanted[i], -(-sizes[i] // shard_words) or 1) for i, r in enumerate(sums)],
        "name string, part int, source_size long, target double, shards long")
    order = F.xxhash64(F.lit(seed), "doc_id")
    dealt = (rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name"))).drop("name")
             .withColumn("shard", F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), "shards")).drop("shards"))

    blocks = sainte_lague(wanted, round(sum(sizes) / block), [-(-repeats * s // block) for s in sizes])
    shards: dict[int, list] = {}
    for r in dealt.groupBy("part", "shard").agg(F.sum("size").alias("size")).collect():
        shards.setdefault(r.part, []).append((r.shard, r["size"]))
    quotas = []
    for part, own in sorted(shards.items()):
        own.sort()
        got = sainte_lague([s for _, s in own], blocks[part], [-(-repeats * s // block) for _, s in own])
        quotas += [(part, k, size, min(n * block, repeats * size)) for (k, size), n in zip(own, got)]
    quota = spark.createDataFrame(quotas, "part int, shard long, shard_size long, quota long")

    before = F.sum("size").over(W.partitionBy("part", "shard").orderBy(order, "doc_id", "size")
                                .rowsBetween(W.unboundedPreceding, W.currentRow)) - F.col("size")
    whole = F.expr("quota div greatest(shard_size, 1)")
    rest = F.least("size", F.greatest(F.lit(0), F.expr("quota % greatest(shard_size, 1)") - F.col("before")))
    return (dealt.join(F.broadcast(quota), ["part", "shard"]).withColumn("before", before)
            .withColumn("taken", (whole * F.col("size") + rest).cast("long"))
            .select("row.*", "source_size", "target", "taken"))


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus, with the columns of ``docs``.

    A document appears once for each time it is taken, always whole: where a shard's
    last block ends inside a document, that copy stays if at least half of it was taken.
    """
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    taken = mix(rows, **settings).where("taken > 0")
    copies = F.expr("cast((2 * taken + size) div (2 * size) as int)")  # rounded, a half up
    return taken.select("doc", F.explode(F.array_repeat(F.lit(0), copies))).select("doc.*").select(docs.columns)


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a 1 : 2 : 3 mix of the sources takes from every document."""
    sizes = stored(table(spark, root, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    return mix(sizes).select("doc_id", "size", "source_size", "target", "taken")
