"""Language identification by known words first, shorter and shorter n-grams else."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidewater.llm.hashes import code_points, run_hashes, runs, scramble, spread
from tidewater.llm.shared import row_remainder, table

LETTERS = re.compile(r"[^\W\d_]+")
LONGEST = 5
#: Groups of input tasks whose samples are ranked apart first.
GROUPS = 64


class LanguageModel(NamedTuple):
    """What is known by length of n-gram, length 0 being whole words: sorted hashes,
    and the log frequency of each, one row per language."""

    languages: list[str]
    hashes: list[np.ndarray]
    logs: list[np.ndarray]


def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, Counter] = {}
    for b in batches:
        for text, lang in zip(b["text"], b["lang"]):
            counts.setdefault(lang, Counter()).update(LETTERS.findall((text or "").lower()))
    for lang, c in counts.items():
        yield pd.DataFrame({"lang": lang, "word": list(c), "n": list(c.values())})


def fit(docs: DataFrame, sample: int = 1000, vocabulary: int = 10_000) -> LanguageModel:
    """Learn from ``docs`` (doc_id, text, lang).

    At most ``sample`` documents of each language are read, those of smallest
    hashed id, and the ``vocabulary`` most frequent words of each are kept, so
    the model's size does not depend on the corpus.
    """
    known = docs.where("lang is not null")
    chosen = known.select("doc_id", "lang", F.pmod(F.spark_partition_id(), F.lit(GROUPS)).alias("group"))
    for keys in (["lang", "group"], ["lang"]):  # so that no task ranks what all others send of a common language
        rank = F.row_number().over(W.partitionBy(*keys).orderBy(F.xxhash64("doc_id"), "doc_id"))
        chosen = chosen.withColumn("r", rank).where(F.col("r") <= sample).drop("r")
    chosen = chosen.select("doc_id", "lang")
    texts = known.join(F.broadcast(chosen.distinct()), ["doc_id", "lang"]).select("text", "lang")
    counted = texts.mapInPandas(count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    top = F.row_number().over(W.partitionBy("lang").orderBy(F.desc("n"), "word"))
    rows = counted.withColumn("r", top).where(F.col("r") <= vocabulary).select("lang", "word", "n").toPandas()

    languages = sorted(rows["lang"].unique().tolist())
    codes, (starts, ends) = code_points(" " + " ".join(rows["word"]) + " "), (np.zeros(0, int),) * 2
    if len(rows):
        lengths = rows["word"].str.len().to_numpy()
        starts = np.cumsum(lengths + 1) - lengths
        ends = starts + lengths
    lang, n = rows["lang"].map(languages.index).to_numpy(int), rows["n"].to_numpy(float)
    hashes, logs = [], []
    for size in range(LONGEST + 1):
        found, word = (run_hashes(codes, starts, ends), np.arange(len(rows))) if size == 0 else grams(codes, starts, ends, size)
        known, place = np.unique(found, return_inverse=True)
        counts = np.full((len(known), len(languages)), 0.5)
        np.add.at(counts, (place, lang[word]), n[word])
        hashes.append(known)
        logs.append(np.ascontiguousarray(np.log(counts / counts.sum(0)).T))
    return LanguageModel(languages, hashes, logs)


def grams(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of each word with one character either side, and the word of each."""
    count = np.maximum(ends - starts + 3 - size, 0)
    at, _, _ = spread(starts - 1, count)
    out = np.full(len(at), size, np.uint64)
    for k in range(size):
        out = scramble(out + codes[at + k])
    return out, np.repeat(np.arange(len(starts)), count)


def look_up(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Row of each wanted hash in the sorted ``known``, -1 where it is missing."""
    if not len(known):
        return np.full(len(wanted), -1)
    row = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return np.where(known[row] == wanted, row, -1)


def word_scores(model: LanguageModel, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Log frequency of each word in every language: its own if the word is known, else
    the mean over its known n-grams of the greatest length that has any."""
    out = np.zeros((len(starts), len(model.languages)))
    row = look_up(model.hashes[0], run_hashes(codes, starts, ends))
    out[row >= 0] = model.logs[0][:, row[row >= 0]].T
    open_ = np.flatnonzero(row < 0)
    for size in range(LONGEST, 0, -1):
        found, word = grams(codes, starts[open_], ends[open_], size)
        row = look_up(model.hashes[size], found)
        row, word = row[row >= 0], word[row >= 0]
        times = np.bincount(word, minlength=len(open_))
        for k in range(len(model.languages)):
            sums = np.bincount(word, model.logs[size][k][row], len(open_))
            out[open_, k] = np.where(times > 0, sums / np.maximum(times, 1), out[open_, k])
        open_ = open_[times == 0]
    return out


def identify(model: LanguageModel):
    """Column function from a text to (lang_pred, score).

    The score is the chosen language's share of the likelihood of an average
    word. Null texts and texts without a letter are ``und`` with score 0.
    """
    @F.pandas_udf("lang_pred string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        letter = np.array([chr(c).isalpha() for c in range(0x10000)])
        out = []
        for text in texts:
            codes = code_points(f" {text or ''} ".lower())
            inside = letter[np.minimum(codes, 0xFFFF)]
            for c in np.unique(codes[codes > 0xFFFF]):
                inside[codes == c] = chr(c).isalpha()
            starts, ends = runs(inside)
            if not len(starts) or not model.languages:
                out.append(("und", 0.0))
                continue
            mean = word_scores(model, np.where(inside, codes, np.uint64(32)), starts, ends).mean(0)
            share = np.exp(mean - mean.max())
            best = int(share.argmax())
            out.append((model.languages[best], float(share[best] / share.sum())))
        return pd.DataFrame(out, columns=["lang_pred", "score"])
    return of


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = row_remainder("doc_id") == 2
    model = fit(docs.where(~held_out))
    return (docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), identify(model)("text").alias("p"))
            .select("doc_id", "held_out", "p.lang_pred", "p.score"))
