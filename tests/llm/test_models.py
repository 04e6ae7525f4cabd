"""Learned operators by held-out accuracy; passages and neighbours by brute force."""

from __future__ import annotations

import os
import random

import numpy as np
import pandas as pd
import pytest

from tidewater.llm import language, line_quality, neighbors, quality_rules


def root() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def labelled(spark, scored: pd.DataFrame) -> pd.DataFrame:
    labels = spark.read.parquet(os.path.join(root(), "labels.parquet")).toPandas()
    return scored.merge(labels.dropna(subset=["quality"]), on="doc_id")


def test_line_quality_on_held_out_documents(spark):
    rows = labelled(spark, line_quality.document_quality(spark, root()).toPandas())
    apart = rows[rows.held_out]
    assert len(apart) > 50 and (apart.predicted == apart.quality).mean() >= 0.95


def test_chain_marginals_match_all_labellings():
    rng = np.random.default_rng(3)
    sizes, good, pairs = np.array([3, 1, 4]), rng.normal(size=8), rng.normal(size=(2, 2))
    got, moved = line_quality.marginals(good, sizes, pairs)
    want, at, edges = [], 0, np.zeros((2, 2))
    for n in sizes:
        labels = np.array([[i >> k & 1 for k in range(n)] for i in range(2 ** n)])
        p = np.exp([good[at:at + n] @ y + sum(pairs[a, b] for a, b in zip(y, y[1:])) for y in labels])
        p /= p.sum()
        want += list(p @ labels)
        for y, w in zip(labels, p):
            for a, b in zip(y, y[1:]):
                edges[a, b] += w
        at += n
    assert got == pytest.approx(want) and moved == pytest.approx(edges)


def test_quality_rules_keep_good_and_reject_bad(spark):
    rows = labelled(spark, quality_rules.document_rules(spark, root()).toPandas())
    fair = rows[~rows.base_failed]
    assert (fair.kept == (fair.quality == 1)).mean() >= 0.97


def test_languages_of_held_out_documents(spark):
    rows = language.document_languages(spark, root()).toPandas()
    docs = spark.read.parquet(os.path.join(root(), "documents.parquet")).select("doc_id", "lang").toPandas()
    apart = rows[rows.held_out].merge(docs, on="doc_id")
    assert len(apart) > 100 and (apart.lang_pred == apart.lang).mean() >= 0.97


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [int(x) for x in rng.integers(-50, 50, 6 if i % 9 else 4)]) for i in range(900)]
    rows += [(i, [7, 7, 7, 7, 7, 7]) for i in range(900, 1200)] + [(None, [1]), (5000, None), (30, rows[30][1]), (1201, [])]
    data = spark.createDataFrame(rows, "id long, v array<long>").repartition(3)
    queries = data.where("id % 30 = 0")
    got = neighbors.top_k(data, queries, 10, pivots=12, group_queries=5, chunk_rows=300).collect()
    vectors = [(i, np.array((v + [0] * 6)[:6])) for i, v in rows if i is not None and v is not None]
    want = set()
    for q, qv in {i: v for i, v in vectors if i % 30 == 0}.items():
        best = sorted((-int(qv @ v), i) for i, v in vectors if i != q)[:10]
        want |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(best)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_few_candidates_and_huge_components(spark):
    data = spark.createDataFrame([(0, [2 ** 40, 1]), (1, [2 ** 40, 3]), (2, [-1, 0])], "id long, v array<long>")
    got = neighbors.top_k(data, data.where("id = 0")).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2 ** 63 - 1), (0, 2, 2, -(2 ** 40))]
    assert neighbors.top_k(data.limit(0), data).count() == 0
