"""Log probability of texts under a word-pair model with Katz backoff.

A word pair seen in training has its Good-Turing discounted frequency. What discounting
takes from the pairs of a first word is shared among the words never seen behind it, in
proportion to their own discounted frequency, and an unknown word takes what is left there.

The model is as large as the texts, so no task ever holds it. Documents are packed into
chunks of about two million words. A chunk sends each of its different words, and later each
of its different pairs, once to the task that counts a range of hashes, and gets the counts
over all chunks back; pairs lie with their first word, whose backoff weight they make up.
A first word so common that its pairs would crowd one range has them spread over all.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.hashes import scramble, word_hashes
from tidewater.llm.shared import row_remainder, stored, table
from tidewater.session import scratch_path

CHUNK_WORDS = 2_000_000
#: Words or pairs that one task counts at a time.
PART = 1_000_000
#: A word of more than this part of all words is common; there are at most 1,000 of them.
COMMON = 0.001
#: Counts above this are reliable and not discounted.
RELIABLE = 5
#: Stands behind a document's last word, and so before the first one of the next.
END = np.uint64(0x5851F42D4C957F2D)

#: A second word is told from the others behind one first word by so many bytes of its hash.
SECOND_BYTES = 6

CHUNK = "chunk long, docs array<long>, named array<boolean>, trained array<boolean>, sizes array<int>, words array<long>, tokens binary"
WORDS_ASKED = "part int, chunk long, words array<long>, n binary"
WORDS_TOLD = "chunk long, part int, counts binary, tally array<long>, common array<long>"
PAIRS_ASKED = "part int, chunk long, firsts array<long>, followers binary, seconds binary, n binary, second_counts binary"
PAIRS_TOLD = ("chunk long, part int, counts binary, tallies binary, lower array<double>, tally array<long>, "
              "common array<long>, common_tallies array<int>, common_lower array<double>")
SCORED = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def pack(values: np.ndarray) -> bytes:
    """Whole numbers, mostly small ones: bytes of equal weight stand together and are compressed."""
    planes = np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8).T
    return zlib.compress(planes[:8 - int(planes.any(1)[::-1].argmax()) if planes.any() else 1].tobytes(), 1)


def unpack(packed: list[bytes], sizes: list[int]) -> np.ndarray:
    """The numbers of several packed stretches of these sizes, in one."""
    out = np.zeros((sum(sizes), 8), np.uint8)
    at = 0
    for data, n in zip(packed, sizes):
        if n:
            planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(-1, n)
            out[at:at + n, :len(planes)] = planes.T
        at += n
    return out.view("<i8").ravel()


def pack_parts(values: np.ndarray, starts: np.ndarray) -> list[bytes]:
    return [pack(v) for v in np.split(values, starts)]


def discounts(tally: list[int]) -> np.ndarray:
    """Good-Turing factors of the counts 0 to ``RELIABLE`` and of all higher ones.

    ``tally`` has the number of different items seen once, twice and so on, up to one more than
    ``RELIABLE``. A count keeps its full weight where these numbers give no factor between 0
    and 1, as they may in small corpora.
    """
    out = np.ones(RELIABLE + 2)
    k = RELIABLE
    if tally[0]:
        cut = (k + 1) * tally[k] / tally[0]
        for r in range(1, k + 1):
            if tally[r - 1] and cut < 1:
                d = ((r + 1) * tally[r] / (r * tally[r - 1]) - cut) / (1 - cut)
                out[r] = d if 0 < d < 1 else 1
    return out


def shares(counts: np.ndarray, totals: np.ndarray | int, tallies: np.ndarray, factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of items of these counts, and what is left for unseen ones.

    ``tallies`` has, along its last axis, how many of the items that make up a total were seen once, twice, to
    ``RELIABLE`` times. Where discounting leaves nothing, one unseen event more is counted.
    """
    r = np.arange(1, RELIABLE + 1)
    taken = (tallies * (r * (1 - factor[1:-1]))).sum(-1)
    whole = totals + (taken <= 0)
    return factor[np.minimum(counts, RELIABLE + 1)] * counts / whole, np.where(taken > 0, taken, 1) / whole


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Ranges of hashes, so that sorted hashes are sorted by part."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def tallied(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, RELIABLE + 2), minlength=RELIABLE + 3)[1:RELIABLE + 2]


def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents as numbers of words, with the hashes of these words once per chunk."""
    from pyspark import TaskContext

    number, rows, words = TaskContext.get().partitionId() << 32, [], []

    def packed() -> pd.DataFrame:
        unique, tokens = np.unique(np.concatenate(words), return_inverse=True)
        docs, trained = zip(*rows)
        return pd.DataFrame({"chunk": [number], "docs": [[0 if pd.isna(d) else int(d) for d in docs]], "named": [[not pd.isna(d) for d in docs]],
                             "trained": [list(trained)], "sizes": [[len(w) for w in words]], "words": [unique.view(np.int64)], "tokens": [pack(tokens)]})

    size = 0
    for b in batches:
        for doc, trained, text in zip(b["doc_id"], b["trained"], b["text"]):
            rows.append((doc, bool(trained)))
            words.append(np.append(word_hashes(text), END))
            size += len(words[-1])
            if size >= CHUNK_WORDS:
                yield packed()
                number, size, rows, words = number + 1, 0, [], []
    if rows:
        yield packed()


class Chunk:
    """A chunk's words and pairs; both come in the order in which their counts are told."""

    def __init__(self, row) -> None:
        self.row = row
        self.words = np.asarray(row.words, np.int64).view(np.uint64)
        self.sizes = np.asarray(row.sizes, np.int64)
        self.tokens = unpack([row.tokens], [int(self.sizes.sum())])
        self.trained = np.repeat(np.asarray(row.trained, bool), self.sizes)

    @staticmethod
    def sizes_of(part: np.ndarray) -> list[int]:
        """How many entries each part was asked for, in order."""
        return np.unique(part, return_counts=True)[1].tolist()

    def word_counts(self, told: pd.DataFrame, parts: int) -> np.ndarray:
        return unpack(told.sort_values("part")["counts"], self.sizes_of(part_of(self.words, parts)))

    def pairs(self, common: np.ndarray, parts: int) -> None:
        """Find the different pairs: first and second word, and the pair of each token."""
        n = len(self.words)
        before = np.append(np.searchsorted(self.words, END), self.tokens[:-1])
        pairs, self.pair = np.unique(before * n + self.tokens, return_inverse=True)
        first, second = pairs // n, pairs % n
        self.spread = np.isin(self.words, common)
        route = np.where(self.spread[first], scramble(self.words[first] + scramble(self.words[second])), self.words[first])
        order = np.argsort(route, kind="stable")
        self.first, self.second, self.part = first[order], second[order], part_of(route[order], parts)
        self.pair = np.argsort(order)[self.pair]
        # Where the first word or the part changes: the pairs from there on are told the word's sums once.
        self.runs = np.flatnonzero((np.diff(self.first, prepend=-1) != 0) | (np.diff(self.part, prepend=-1) != 0))


def ask_words(parts: int):
    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for row in b.itertuples(index=False):
                c = Chunk(row)
                n = np.bincount(c.tokens[c.trained], minlength=len(c.words))
                part = part_of(c.words, parts)
                starts = np.flatnonzero(np.diff(part, prepend=-1))
                yield pd.DataFrame({"part": part[starts], "chunk": row.chunk, "words": np.split(c.words.view(np.int64), starts[1:]), "n": pack_parts(n, starts[1:])})
    return ask


def first_row(n: int, values: dict) -> dict:
    """Columns that hold a value in the first of ``n`` rows only: sums over a whole part."""
    return {name: [v, *[None] * (n - 1)] for name, v in values.items()}


def count_words(total: int):
    def count(rows: pd.DataFrame) -> pd.DataFrame:
        sizes = rows["words"].map(len).to_list()
        unique, at = np.unique(np.concatenate(rows["words"].to_list()), return_inverse=True)
        counts = np.bincount(at, unpack(rows["n"], sizes)).astype(np.int64)
        common = counts > COMMON * total
        return pd.DataFrame({"chunk": rows["chunk"], "part": rows["part"], "counts": pack_parts(counts[at], np.cumsum(sizes)[:-1]),
                             **first_row(len(rows), {"tally": np.append(tallied(counts), (counts > 0).sum()), "common": unique[common]})})
    return count


def ask_pairs(word_parts: int, parts: int, common: np.ndarray):
    def ask(chunk: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
        c = Chunk(next(chunk.itertuples(index=False)))
        counts = c.word_counts(told, word_parts)
        c.pairs(common, parts)
        n = np.bincount(c.pair[c.trained], minlength=len(c.first))
        starts = np.flatnonzero(np.diff(c.part, prepend=-1))
        inner = np.searchsorted(c.runs, starts[1:])
        return pd.DataFrame({
            "part": c.part[starts], "chunk": c.row.chunk, "firsts": np.split(c.words[c.first[c.runs]].view(np.int64), inner),
            "followers": pack_parts(np.diff(np.append(c.runs, len(c.first))), inner),
            "seconds": [x.tobytes() for x in np.split(c.words[c.second].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :SECOND_BYTES], starts[1:])],
            "n": pack_parts(n, starts[1:]), "second_counts": pack_parts(counts[c.second], starts[1:])})
    return ask


def count_pairs(common: np.ndarray, total: int, word_tally: list[int]):
    factor, tally = discounts(word_tally), np.array(word_tally[:RELIABLE])

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        runs, sizes = rows["firsts"].map(len).to_list(), [len(x) // SECOND_BYTES for x in rows["seconds"]]
        firsts, run = np.unique(np.concatenate(rows["firsts"].to_list()).view(np.uint64), return_inverse=True)
        first = np.repeat(run, unpack(rows["followers"], runs))
        second = np.zeros((len(first), 8), np.uint8)
        second[:, :SECOND_BYTES] = np.frombuffer(b"".join(rows["seconds"]), np.uint8).reshape(-1, SECOND_BYTES)
        pairs = scramble(firsts[first] + scramble(second.view("<u8").ravel().astype(np.uint64)))
        _, one, at = np.unique(pairs, return_index=True, return_inverse=True)
        counts = np.bincount(at, unpack(rows["n"], sizes)).astype(np.int64)
        seen = counts > 0
        owner = first[one[seen]]
        lower, _ = shares(unpack(rows["second_counts"], sizes)[one[seen]], total, tally, factor)
        sums = np.bincount(owner, lower, len(firsts))
        tallies = np.stack([np.bincount(owner[counts[seen] == r], minlength=len(firsts)) for r in range(1, RELIABLE + 1)], 1).astype(np.int32)
        spread, ends = np.isin(firsts, common), np.cumsum(runs)[:-1]
        return pd.DataFrame({
            "chunk": rows["chunk"], "part": rows["part"], "counts": pack_parts(counts[at], np.cumsum(sizes)[:-1]),
            "tallies": [pack(t.ravel()) for t in np.split(tallies[run], ends)], "lower": np.split(sums[run], ends),
            **first_row(len(rows), {"tally": tallied(counts), "common": firsts[spread].view(np.int64), "common_tallies": tallies[spread].ravel(), "common_lower": sums[spread]})})
    return count


def score_chunks(word_parts: int, parts: int, total: int, word_tally: list[int], pair_tally: list[int], common: dict[int, tuple]):
    words, pairs = discounts(word_tally), discounts(pair_tally)
    tally, different = np.array(word_tally[:RELIABLE]), word_tally[-1]
    spread = np.array(sorted(common), np.int64).view(np.uint64)

    def score(chunk: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
        c = Chunk(next(chunk.itertuples(index=False)))
        c.pairs(spread, parts)
        counts = c.word_counts(told[told["lower"].isna()], word_parts)
        of_pairs = told[told["lower"].notna()].sort_values("part")
        together = unpack(of_pairs["counts"], c.sizes_of(c.part))
        tallies = unpack(of_pairs["tallies"], [RELIABLE * len(x) for x in of_pairs["lower"]]).reshape(-1, RELIABLE)
        lower = np.concatenate(of_pairs["lower"].to_list())
        own = c.first[c.runs]
        for i in np.flatnonzero(c.spread[own]):
            tallies[i], lower[i] = common[int(c.words[own[i]].view(np.int64))]
        run = np.repeat(np.arange(len(c.runs)), np.diff(np.append(c.runs, len(c.first))))
        alone, unknown = shares(counts, total, tally, words)
        alone = np.where(counts > 0, alone, unknown)
        seen, left = shares(together, counts[c.first], tallies[run], pairs)
        chance = np.where(together > 0, seen, left / (1 - lower[run]) * alone[c.second])
        ends = np.cumsum(c.sizes) - c.sizes
        base = np.log10((counts + 1) / (total + different + 1))
        return pd.DataFrame({
            "doc_id": pd.Series(c.row.docs, dtype="Int64").where(np.asarray(c.row.named, bool)),
            "n_tokens": c.sizes, "n_known": np.add.reduceat((counts > 0)[c.tokens].astype(np.int64), ends),
            "base_score": np.add.reduceat(base[c.tokens], ends), "score": np.add.reduceat(np.log10(chance)[c.pair], ends)})
    return score


def summed(told: DataFrame, column: str) -> list:
    """Sum of an array column, place by place."""
    return [r["n"] for r in told.select(F.posexplode(column).alias("i", "n")).groupBy("i").agg(F.sum("n").alias("n")).orderBy("i").collect()]


def score_texts(docs: DataFrame, trained: Column) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) under the pairs of the rows where ``trained`` holds.

    Words are runs of characters other than white space, A-Z counting as a-z; each text is
    followed by an end, which counts as a word, so null and empty texts are an end alone.
    Repeated rows are scored, and learned, each on its own; further columns are left out.
    Where ``trained`` is null, a row is not learned. Without any row to learn from, every
    probability is 1. Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (every word on its own, one added to each count) and score, both log10.
    """
    spark, name = docs.sparkSession, f"word_chunks_{uuid.uuid4().hex[:12]}"
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(trained, F.lit(False)).alias("trained"), "text")
    # In buckets, the chunks stay where they are when their counts come back to them.
    (rows.mapInPandas(chunks, CHUNK).write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "chunk")
     .option("path", scratch_path(spark, "word-chunks")).saveAsTable(name))
    try:
        packed = spark.table(name)
        sizes = F.aggregate(F.zip_with("trained", "sizes", lambda t, n: F.when(t, n).otherwise(0)), F.lit(0).cast("long"), lambda a, n: a + n)
        entries, tokens, total = (x or 0 for x in packed.agg(F.sum(F.size("words")), F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n)), F.sum(sizes)).first())
        word_parts, parts = -(-entries // PART), -(-tokens // PART)
        words = stored(packed.mapInPandas(ask_words(word_parts), WORDS_ASKED).groupBy("part").applyInPandas(count_words(total), WORDS_TOLD), "word-counts")
        word_tally = summed(words, "tally") or [0] * (RELIABLE + 2)
        common = np.array([r[0] for r in words.select(F.explode("common")).collect()], np.int64).view(np.uint64)
        told = words.select("chunk", "part", "counts")
        asked = packed.groupBy("chunk").cogroup(told.groupBy("chunk")).applyInPandas(ask_pairs(word_parts, parts, common), PAIRS_ASKED)
        pairs = stored(asked.groupBy("part").applyInPandas(count_pairs(common, total, word_tally), PAIRS_TOLD), "pair-counts")
        sums: dict[int, tuple] = {}
        spread = pairs.where(F.size("common") > 0).select(F.posexplode("common").alias("i", "word"), "common_tallies", "common_lower")
        spread = spread.select("word", F.col("common_lower")[F.col("i")].alias("lower"), *(F.col("common_tallies")[F.col("i") * RELIABLE + r].alias(f"n{r}") for r in range(RELIABLE)))
        for r in spread.groupBy("word").agg(F.sum("lower"), *(F.sum(f"n{r}") for r in range(RELIABLE))).collect():
            sums[r[0]] = (r[2:], r[1])
        told = told.unionByName(pairs.select("chunk", "part", "counts", "tallies", "lower"), allowMissingColumns=True)
        scored = packed.groupBy("chunk").cogroup(told.groupBy("chunk")).applyInPandas(
            score_chunks(word_parts, parts, total, word_tally, summed(pairs, "tally") or [0] * (RELIABLE + 1), sums), SCORED)
        return stored(scored, "text-scores").withColumn("train_tokens", F.lit(total).cast("long"))
    finally:
        spark.sql(f"drop table if exists {name}")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them."""
    docs = table(spark, root, "documents")
    held_out = row_remainder("doc_id", 7) == 2
    scored = score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
