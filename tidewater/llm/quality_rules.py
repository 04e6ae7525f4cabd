"""Quality rules: counts with fixed limits, and a hashed n-gram classifier.

The classifier is a logistic regression over hashed words, word pairs and
character n-grams, fitted to labelled documents and calibrated on others, so that
its output can be held against a fixed probability.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.hashes import code_points, run_hashes, runs, white, window_hashes
from tidewater.llm.shared import labelled_texts, table

SLOT_BITS = 18
SPACES, SYMBOLS = " \t\n\v\f\r", "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Documents less likely than this to be good are rejected.
MIN_PROBABILITY = 0.5
VERDICT = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, probability double, kept boolean"


class Model(NamedTuple):
    weights: np.ndarray
    slope: float  # of the calibration
    shift: float


def repeated_words(words: np.ndarray, width: int = 3) -> int:
    """How many words lie in a window of ``width`` words that the text has twice or more."""
    _, place, times = np.unique(window_hashes(words, width), return_inverse=True, return_counts=True)
    twice, covered = times[place] > 1, np.zeros(len(words), bool)
    for k in range(width):
        covered[k:k + len(twice)] |= twice
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


class Text(NamedTuple):
    """A text's code points and the 64-bit hashes of its words."""

    codes: np.ndarray
    words: np.ndarray
    word_chars: int


def read(text: str) -> Text:
    codes = code_points(text)
    starts, ends = runs(~white(codes))
    return Text(codes, run_hashes(codes, starts, ends), int((ends - starts).sum()))


def slots(text: Text) -> list[np.ndarray]:
    """Hashed features by kind: words, word pairs, and character n-grams of 2 and 4."""
    hashes = [text.words, window_hashes(text.words, 2), window_hashes(text.codes, 2), window_hashes(text.codes, 4)]
    return [(h >> np.uint64(64 - SLOT_BITS)).astype(np.int64) for h in hashes if len(h)]


def margin(text: Text, weights: np.ndarray) -> float:
    """The classifier's raw score: the mean weight of each kind of feature, summed."""
    return float(sum(weights[s].mean() for s in slots(text)))


def features(text: Text) -> tuple[np.ndarray, np.ndarray]:
    """Slots and values whose product with the weights is ``margin``."""
    kinds = slots(text) or [np.zeros(0, np.int64)]
    distinct, place = np.unique(np.concatenate(kinds), return_inverse=True)
    return distinct, np.bincount(place, np.concatenate([np.full(len(k), 1 / max(1, len(k))) for k in kinds]), len(distinct))


def descend(rows: np.ndarray, slots: np.ndarray, values: np.ndarray, labels: np.ndarray, size: int, steps: int, ridge: float) -> np.ndarray:
    """Logistic regression by Adam over all rows at once."""
    w, m, v = np.zeros(size), np.zeros(size), np.zeros(size)
    balance = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (1 - labels).sum()))
    for t in range(1, steps + 1):
        z = np.bincount(rows, w[slots] * values, len(labels))
        error = balance * (1 / (1 + np.exp(-z)) - labels)
        g = np.bincount(slots, error[rows] * values, size) + ridge * w
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w -= 0.3 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-9)
    return w


def fit(docs: DataFrame, labels: DataFrame, sample: int = 2000) -> Model:
    """Fit to ``labels.quality`` on up to ``sample`` documents; a quarter of them calibrates.

    Documents that the counts reject anyway are left out. Without labels of both
    kinds every document gets probability one half.
    """
    known = labelled_texts(docs, labels, "quality", sample)
    texts = list(map(read, known["text"]))
    fair = [i for i, t in enumerate(texts) if not base_failed(len(t.words), repeated_words(t.words))]
    y = known["label"].to_numpy(float)[fair]
    if len(set(y)) < 2:
        return Model(np.zeros(1 << SLOT_BITS, np.float32), 1.0, 0.0)
    made = [features(texts[i]) for i in fair]
    apart = np.arange(len(y)) % 4 == 3
    learn = np.flatnonzero(~apart)
    rows = np.repeat(np.arange(len(learn)), [len(made[i][0]) for i in learn])
    w = descend(rows, np.concatenate([made[i][0] for i in learn]), np.concatenate([made[i][1] for i in learn]), y[learn], 1 << SLOT_BITS, 40, 1e-6)
    check = np.flatnonzero(apart)
    z = np.array([w[made[i][0]] @ made[i][1] for i in check])
    k = np.arange(len(check))
    # A line through the scores of documents the weights have not seen.
    scale = float(np.abs(z).max() or 1)
    slope, shift = descend(np.concatenate((k, k)), np.repeat([0, 1], len(k)), np.concatenate((z / scale, np.ones(len(k)))), y[check], 2, 200, 1e-4)
    return Model(w.astype(np.float32), float(slope) / scale, float(shift))


def base_failed(n_words: int, n_repeat_words: int) -> bool:
    return n_words < MIN_WORDS or 100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words


def judge(model: Model):
    """Column function from a text (null: empty) to its counts, probability and verdict."""
    @F.pandas_udf(VERDICT)
    def of(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            text = text or ""
            seen = read(text)
            repeated = repeated_words(seen.words)
            failed = base_failed(len(seen.words), repeated)
            good = float(1 / (1 + np.exp(-(model.slope * margin(seen, model.weights) + model.shift))))
            out.append((len(seen.words), seen.word_chars, sum(map(text.count, SYMBOLS)), repeated_lines(text), repeated,
                        failed, good, not failed and good >= MIN_PROBABILITY))
        return pd.DataFrame(out, columns=[c.split()[0] for c in VERDICT.split(", ")])
    # Spark would otherwise run it again for each filter on its result.
    return of.asNondeterministic()


def keep_good(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs`` that the rules keep, all columns unchanged."""
    return (docs.select(F.struct("*").alias("doc"), judge(model)("text").alias("verdict"))
            .where("verdict.kept").select("doc.*"))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    model = fit(docs, table(spark, root, "labels"))
    return docs.select("doc_id", judge(model)("text").alias("verdict")).select("doc_id", "verdict.*")
