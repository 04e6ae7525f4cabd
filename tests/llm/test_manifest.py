"""The manifest against a plain tree over few and over many rows, and against changed rows."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidewater.llm import manifest


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    values = [None if row[c] is None else str(row[c]) for c in manifest.LEAF_COLUMNS]
    return sha(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root, and the siblings of each node from its own level upwards."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, path in enumerate(paths):
            start = at[i] // 3 * 3
            path += [n for k, n in enumerate(nodes[start:start + 3], start) if k != at[i]]
            at[i] //= 3
        nodes = [sha(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def brute(rows) -> list[tuple]:
    sources = defaultdict(list)
    for r in rows:
        sources[r.source].append((r.doc_id is not None, r.doc_id or 0, leaf(r), r.doc_id))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([x[2] for x in sorted(sources[s], key=lambda x: x[:3])]) for s in names}
    root, upper = tree([trees[s][0] for s in names])
    return sorted((str(x[3]), x[2], trees[s][0], root, sha(*path, *upper[k])) for k, s in enumerate(names)
                  for x, path in zip(sorted(sources[s], key=lambda x: x[:3]), trees[s][1]))


def got(found) -> list[tuple]:
    siblings = manifest.siblings(F.col("before"), F.col("after"))
    return sorted(tuple(r) for r in found.select(F.col("doc_id").cast("string"), "leaf", "subroot", "root", F.sha2(siblings, 256)).fillna("None", "doc_id").collect())


@pytest.mark.parametrize("hot, sources", [(2300, 3), (729, 1), (730, 800)])
def test_subtrees_meet(spark, hot, sources):
    """A source of more rows than one task rebuilds, and more sources than that."""
    docs = spark.range(hot + sources).selectExpr(
        "id * 7 % 5003 as doc_id", "concat('text ', id) as text", "'en' as lang", f"if(id < {hot}, 'hot', concat('s', id)) as source", "id as n_chars")
    assert got(manifest.manifest(docs.repartition(5))) == brute(docs.collect())
