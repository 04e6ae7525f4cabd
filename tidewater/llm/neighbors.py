"""Exact top-k search by inner product as a Voronoi join.

Queries and data are grouped by their nearest pivot. Summaries of the groups
give, for each query group, a score that all its queries are sure to reach k
times, and a bound on what a data group or a single vector can score with any of
them. A vector is sent only to the query groups where it may still matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidewater.llm.shared import stored, table

ROW = "id long, v array<long>"


def matrix(vectors: pd.Series | list, width: int) -> np.ndarray:
    """Vectors as rows; missing last components are zero."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products of the rows of ``a`` and ``b``.

    Doubles hold them exactly up to 2**53; larger ones are worked out in whole
    numbers and kept within the range of a long.
    """
    if a.size and b.size and np.abs(a).max() * np.abs(b).max() * a.shape[1] >= 2.0 ** 53:
        whole = np.array([[int(x) for x in row] for row in a], object) @ np.array([[int(x) for x in row] for row in b], object).T
        return np.clip(whole, -2 ** 63, 2 ** 63 - 1).astype(np.int64)
    return (a @ b.T).astype(np.int64)


def best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, data: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's k highest scores among ``data`` without its own id; ties to smaller ids."""
    found = []
    for at in range(0, len(queries), 256):
        own = query_ids[at:at + 256]
        top = pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")
        for j in range(0, len(data), 16384):
            scores = products(queries[at:at + 256], data[j:j + 16384])
            other = own[:, None] != ids[None, j:j + 16384]
            scores = np.where(other, scores, np.iinfo(np.int64).min)
            least = np.partition(scores, -k, axis=1)[:, -k, None] if scores.shape[1] > k else np.iinfo(np.int64).min
            q, d = np.nonzero((scores >= least) & other)
            more = pd.DataFrame({"query_id": own[q], "id": ids[j + d], "score": scores[q, d]})
            top = pd.concat([top, more]).sort_values(["query_id", "score", "id"], ascending=[True, False, True]).groupby("query_id").head(k)
        found.append(top)
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")


def nearest_pivot(rows: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest pivot of each row, and the distance to it."""
    d2 = (rows ** 2).sum(1)[:, None] - 2 * rows @ pivots.T + (pivots ** 2).sum(1)[None, :]
    cell = d2.argmin(1)
    return cell, np.linalg.norm(rows - pivots[cell], axis=1)


def top_k(data: DataFrame, queries: DataFrame, k: int = 10, pivots: int = 32, group_queries: int = 2048,
          chunk_rows: int = 100_000) -> DataFrame:
    """Each query's ``k`` highest inner products over ``data``: (query_id, rank, id, score).

    Both tables have id (long) and v (array of whole numbers as long). Rows
    without id or vector take no part; a query never finds its own id; equal
    scores go to the smaller id; shorter vectors count as zero beyond their end.
    Rows that repeat a query id are one query. Fewer candidates give fewer ranks.

    A query group of over ``group_queries`` queries is split, and its data is
    solved in chunks of about ``chunk_rows`` vectors, so no task holds a whole group.
    """
    data = data.where("id is not null and v is not null").select("id", "v")
    queries = queries.where("id is not null and v is not null").groupBy("id").agg(F.min("v").alias("v"))
    chosen = data.orderBy(F.xxhash64("id"), "id").limit(pivots).collect()
    if not chosen:
        return data.sparkSession.createDataFrame([], "query_id long, rank int, id long, score long")
    size = data.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("width")).first()
    width = max(1, size.width)
    pivot_ids, points = np.array([r.id for r in chosen]), matrix([r.v for r in chosen], width)

    def group_data(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = matrix(b["v"], width)
            cell, away = nearest_pivot(rows, points)
            yield b.assign(cell=cell.astype("int32"), away=away, norm=np.linalg.norm(rows, axis=1))

    def group_queries_(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = matrix(b["v"], width)
            cell, away = nearest_pivot(rows, points)
            # The pivots are data, so a query is sure to reach its k-th best score among them.
            scores = np.where(b["id"].to_numpy()[:, None] == pivot_ids[None, :], -np.inf, rows @ points.T)
            sure = np.sort(scores, axis=1)[:, -k] if len(points) >= k else np.full(len(rows), -np.inf)
            yield b.assign(cell=cell.astype("int32"), away=away, sure=sure)

    held = stored(data.mapInPandas(group_data, f"{ROW}, cell int, away double, norm double"), "knn-data")
    asked = stored(queries.mapInPandas(group_queries_, f"{ROW}, cell int, away double, sure double"), "knn-queries")
    # One row per pivot from either side.
    cells = {r.cell: r for r in held.groupBy("cell").agg(F.max("away").alias("away"), F.max("norm").alias("norm")).collect()}
    groups = asked.groupBy("cell").agg(F.max("away").alias("away"), F.min("sure").alias("sure"), F.count("*").alias("n")).collect()
    chunks = -(-size.n // chunk_rows)
    slack = 1e-9 * (1 + max((c.norm for c in cells.values()), default=0)) ** 2 + 1  # of rounding in doubles

    # q.s = p.s + (q - p).s <= p.s + |q - p| |s|, and the same again for s around its own pivot.
    def reach(g, c) -> float:
        p = points[g.cell]
        return p @ points[c.cell] + np.linalg.norm(p) * c.away + g.away * c.norm + slack

    wanted = {c: [g for g in groups if reach(g, cells[c]) >= g.sure] for c in cells}
    splits = {g.cell: -(-g.n // group_queries) for g in groups}

    def replicate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = matrix(b["v"], width)
            for cell in np.unique(b["cell"]):
                own = np.flatnonzero(b["cell"].to_numpy() == cell)
                for g in wanted[int(cell)]:
                    near = own[rows[own] @ points[g.cell] + g.away * b["norm"].to_numpy()[own] + slack >= g.sure]
                    for part in range(splits[g.cell]):
                        yield b.iloc[near][["id", "v", "chunk"]].assign(cell=np.int32(g.cell), part=np.int32(part))

    sent = (held.withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int"))
            .mapInPandas(replicate, f"{ROW}, chunk int, cell int, part int"))
    split = F.create_map(*(F.lit(x) for kv in splits.items() for x in kv)) if splits else F.create_map(F.lit(0), F.lit(1))
    asking = asked.select("id", "v", "cell", F.pmod(F.xxhash64("id"), split[F.col("cell")]).cast("int").alias("part"),
                          F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"))

    def solve(q: pd.DataFrame, d: pd.DataFrame) -> pd.DataFrame:
        return best(q["id"].to_numpy(np.int64), matrix(q["v"], width), d["id"].to_numpy(np.int64), matrix(d["v"], width), k)

    keys = ["cell", "part", "chunk"]
    local = asking.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInPandas(solve, "query_id long, id long, score long")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return local.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def embedding_neighbors(spark: SparkSession, root: str) -> DataFrame:
    """The 10 best neighbours of every hundredth embedding, over all others.

    Components count as floor(1024 * x); vectors with a null or non-finite component take no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table(spark, root, "embeddings").where(F.col("embedding").isNotNull() & finite)
    rows = rows.select(F.col("vec_id").cast("long").alias("id"),
                       F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("v"))
    found = top_k(rows, rows.where("id % 100 = 0"), k=10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
