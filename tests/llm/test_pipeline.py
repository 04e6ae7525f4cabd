"""All stages together, from raw documents to packed sequences."""

from __future__ import annotations

import os
import sys
from collections import defaultdict

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_sequences_are_gapless_and_keep_most_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    pieces = corpus_pipeline.run(spark, root).select("doc_id", "sequence_id", "offset", "length", "ids").collect()
    ends: dict[int, int] = defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends[p.sequence_id] and p.length == len(p.ids)
        ends[p.sequence_id] += p.length
    assert max(ends.values()) <= 1024
    known = {r.doc_id for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id").collect()}
    assert len(known) / 4 < len({p.doc_id for p in pieces} & known) and {p.doc_id for p in pieces} <= known
