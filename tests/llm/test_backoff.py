"""The backoff model against a plain one with the same rules, and its probabilities' sums."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from brute import WORD
from pyspark.sql import functions as F

from tidewater.llm import backoff


def tokens(text: str | None) -> list[str]:
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in WORD.findall(text or "")] + [" end"]


class Plain:
    """Counts in dictionaries, and every probability from its definition."""

    def __init__(self, texts: list) -> None:
        self.words, self.pairs = Counter(), Counter()
        for t in map(tokens, texts):
            self.words.update(t)
            self.pairs.update(zip([" end", *t], t))
        self.total = sum(self.words.values())
        self.word_factor, self.pair_factor = (backoff.discounts([sum(n == r for n in c.values()) for r in range(1, 7)]) for c in (self.words, self.pairs))

    def share(self, counts: dict, factor, whole: int) -> tuple[dict, float]:
        kept = {w: factor[min(n, 6)] * n for w, n in counts.items()}
        left = whole - sum(kept.values())
        if left < 1e-9:
            whole, left = whole + 1, 1
        return {w: k / whole for w, k in kept.items()}, left / whole

    def chances(self, first: str) -> dict:
        alone, unknown = self.share(self.words, self.word_factor, self.total)
        alone[None] = unknown
        seen, left = self.share({b: n for (a, b), n in self.pairs.items() if a == first}, self.pair_factor, self.words[first])
        open_ = sum(p for w, p in alone.items() if w not in seen)
        return seen | {w: left * p / open_ for w, p in alone.items() if w not in seen}

    def score(self, text: str | None) -> tuple:
        t, out = tokens(text), 0.0
        for a, b in zip([" end", *t], t):
            chances = self.chances(a)
            out += math.log10(chances.get(b, chances[None]))
        base = sum(math.log10((self.words[w] + 1) / (self.total + len(self.words) + 1)) for w in t)
        return len(t), sum(self.words[w] > 0 for w in t), self.total, base, out


def compare(spark, rows: list[tuple]) -> None:
    docs = spark.createDataFrame(rows, "doc_id long, text string, train boolean, chunk string").repartition(3)
    model = Plain([t for _, t, train, _ in rows if train])
    got = sorted(((r.doc_id is None, r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in backoff.score_texts(docs, F.col("train")).collect()))
    want = sorted((i is None, i or 0, *model.score(t)) for i, t, _, _ in rows)
    assert [g[:5] for g in got] == [w[:5] for w in want]
    assert np.allclose([g[5:] for g in got], [w[5:] for w in want], rtol=1e-9)


@pytest.fixture
def small_parts(monkeypatch):
    """Many chunks and parts, and some common words, on few rows."""
    monkeypatch.setattr(backoff, "CHUNK_WORDS", 60)
    monkeypatch.setattr(backoff, "PART", 100)
    monkeypatch.setattr(backoff, "COMMON", 0.05)


def zipf(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(("W", "w")) + str(int(r.paretovariate(0.8))) for _ in range(n))


def test_against_plain_model(spark, small_parts):
    rows = [(i, zipf(i, 40), i % 4 > 0, "x") for i in range(60)]
    rows += [(i, zipf(1, 40), True, "x") for i in range(60, 64)] + [(1, zipf(1, 40), True, "x"), (None, "no id", True, "x"), (70, None, True, "x"), (71, " \n", False, "x"), (72, "unseen words only", None, "x")]
    compare(spark, rows)


def test_probabilities_add_up_to_one():
    model = Plain([zipf(i, 50) for i in range(20)])
    assert all(abs(sum(model.chances(w).values()) - 1) < 1e-9 for w in [*model.words, "never seen"])


@pytest.mark.parametrize("rows", [[], [(1, "a b", False, "x")], [(1, None, True, "x")], [(1, "a a a a", True, "x"), (2, "a b", False, "x")]])
def test_little_to_learn_from(spark, rows):
    compare(spark, rows)


def test_pairs_tell_more_than_words(spark):
    rows = backoff.document_scores(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).toPandas()
    assert (rows[rows.held_out].score.sum() > rows[rows.held_out].base_score.sum()) and np.isfinite(rows.score).all()
