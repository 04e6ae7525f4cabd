"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad, judged by its own looks, its neighbours' looks and its
neighbours' labels. The marginal chance that a line is good, from a forward and a
backward pass and weighted by line length, adds up to the document's quality.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.shared import labelled_texts, row_remainder, table

GOOD_SCORE = 0.7
BATCH_CHARS = 2_000_000
UPPER, LOWER, DIGIT, SPACE, POINT, SIGN = range(6)
#: Class of each ASCII character; all others count as lower-case letters.
CLASSES = np.full(128, SIGN, np.uint8)
for _kind, _chars in ((UPPER, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"), (LOWER, "abcdefghijklmnopqrstuvwxyz"), (DIGIT, "0123456789"),
                      (SPACE, " \t\n\v\f\r"), (POINT, ".,;:?'\"()-")):
    CLASSES[[ord(c) for c in _chars]] = _kind


class Field(NamedTuple):
    """Weights of a line's features for "good" over "bad", and of pairs of labels."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    pairs: np.ndarray


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines, the lines' lengths, and the number of lines of each text."""
    lines = [line for text in texts for line in text.split("\n")]
    sizes = np.array([text.count("\n") + 1 for text in texts])
    codes = np.frombuffer("\n".join(lines).encode("utf-32-le", "replace"), "<u4")
    kinds = np.where(codes < 128, CLASSES[np.minimum(codes, 127)], LOWER)
    kinds = np.append(kinds, SPACE)  # every line now ends with one line break
    length = np.array([len(line) for line in lines])
    starts = np.concatenate(([0], np.cumsum(length + 1)[:-1]))
    n = {k: np.add.reduceat((kinds == k).astype(np.int32), starts) for k in range(6)}
    words = [line.split() for line in lines]
    n_words = np.array([len(w) for w in words])
    distinct = np.array([len(set(w)) for w in words])
    seen_before = np.zeros(len(lines))
    at = 0
    for size in sizes:
        seen: set[str] = set()
        for i in range(at, at + size):
            seen_before[i] = bool(lines[i]) and lines[i] in seen
            seen.add(lines[i])
        at += size
    all_, some = np.maximum(length, 1), np.maximum(n_words, 1)
    own = np.stack([np.log1p(length), n[UPPER] / all_, n[DIGIT] / all_, np.sqrt(n[SIGN] / all_), n[POINT] / all_,
                    np.minimum(length / some, 30), np.log(np.maximum(distinct, 1) / some), seen_before, n_words == 0], 1)
    # Neighbours' features; beyond either end of a text there is nothing.
    first = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[first], after[first + sizes - 1] = 0, 0
    return np.concatenate((own, before, after), 1), length + 1.0, sizes


def marginals(good: np.ndarray, sizes: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance that each line is good, and the expected counts of label pairs.

    ``good`` has the lines' weight of good over bad. All texts take one step together,
    the ones with most lines first.
    """
    order = np.argsort(-sizes, kind="stable")
    starts, steps = (np.cumsum(sizes) - sizes)[order], sizes[order]
    active = [int(np.searchsorted(-steps, -t, "left")) for t in range(steps[0] if len(steps) else 0)]
    emit = np.stack((np.zeros(len(good)), good), 1)
    ahead, behind, moved = emit.copy(), np.zeros_like(emit), np.zeros((2, 2))
    for t in range(1, len(active)):
        i = starts[:active[t]] + t
        a = ahead[i - 1]
        ahead[i] += np.logaddexp(a[:, :1] + pairs[0], a[:, 1:] + pairs[1])
    for t in range(len(active) - 1, 0, -1):
        i = starts[:active[t]] + t
        b = emit[i] + behind[i]
        behind[i - 1] = np.logaddexp(b[:, :1] + pairs[:, 0], b[:, 1:] + pairs[:, 1])
        both = ahead[i - 1][:, :, None] + pairs + b[:, None, :]
        both = np.exp(both - both.max((1, 2), keepdims=True))
        moved += (both / both.sum((1, 2), keepdims=True)).sum(0)
    total = ahead + behind
    return 1 / (1 + np.exp(np.clip(total[:, 0] - total[:, 1], -500, 500))), moved


def fit(docs: DataFrame, labels: DataFrame, sample: int = 3000, steps: int = 120) -> Field:
    """Fit to ``labels.quality`` of up to ``sample`` documents; a label holds for all lines."""
    known = labelled_texts(docs, labels, "quality", sample)
    x, _, sizes = line_features(known["text"].tolist() or [""])
    mean, scale = x.mean(0), x.std(0) + 1e-6
    x = np.concatenate(((x - mean) / scale, np.ones((len(x), 1))), 1)
    w, pairs = np.zeros(x.shape[1]), np.zeros((2, 2))
    if known["label"].nunique() < 2:
        return Field(mean, scale, w, pairs)
    y = known["label"].to_numpy(int)
    per_line = np.repeat(y, sizes)
    steady = np.array([[(sizes[y == 0] - 1).sum(), 0], [0, (sizes[y == 1] - 1).sum()]], float)
    m = v = np.zeros(len(w) + 4)
    for t in range(1, steps + 1):
        p, moved = marginals(x @ w, sizes, pairs)
        # Towards the labels' counts, away from the expected ones; large weights are held back.
        g = np.concatenate((x.T @ (p - per_line), (moved - steady).ravel())) / len(x) + 1e-3 * np.concatenate((w, 10 * pairs.ravel()))
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        step = 0.1 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-9)
        w, pairs = w - step[:-4], pairs - step[-4:].reshape(2, 2)
    return Field(mean, scale, w, pairs)


def score_texts(field: Field, texts: list[str]) -> np.ndarray:
    """Quality of each text from 0 to 1: mean chance of its lines to be good, by length."""
    x, length, sizes = line_features(texts)
    p, _ = marginals((x - field.mean) / field.scale @ field.weights[:-1] + field.weights[-1], sizes, field.pairs)
    starts = np.cumsum(sizes) - sizes
    return np.add.reduceat(p * length, starts) / np.add.reduceat(length, starts)


def quality(field: Field):
    """Column function from a text (null: empty, one empty line) to its quality."""
    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        out, some, chars = [], [], 0
        for text in texts:
            some.append(text or "")
            chars += len(some[-1])
            if chars > BATCH_CHARS:  # bounded memory
                out.append(score_texts(field, some))
                some, chars = [], 0
        if some:
            out.append(score_texts(field, some))
        return pd.Series(np.concatenate(out) if out else [], dtype=float)
    return of


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    held_out = row_remainder("doc_id") == 2
    field = fit(docs, table(spark, root, "labels").where(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), quality(field)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))
