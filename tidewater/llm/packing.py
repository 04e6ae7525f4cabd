"""Packing tokenised documents into fixed-length sequences with best-two-fit.

A sequence is filled greedily with the longest pieces that fit. Then its smallest
piece may give way to two unpacked ones that fill the gap more tightly.
"""

from __future__ import annotations

import base64
import os
import re
import sys
import zlib
from array import array
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.shared import stored, table

#: How the vocabulary's merges see a text: contractions, words, numbers, signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The vocabulary's own mark for the end of a text. A text that holds it gets its id there.
MARKS = {"<|endoftext|>": 50256}
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Pieces handed to Spark together, so that their ids take little memory.
PIECES_AT_ONCE = 1000


class TokenBytes(dict):
    """Token ids of a text chunk as little-endian 32-bit numbers, encoded once per chunk."""

    def __init__(self, path: str):
        import tiktoken

        super().__init__()
        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=MARKS)

    def __missing__(self, chunk: str) -> bytes:
        if len(self) > 300_000:  # bounded memory
            self.clear()
        ids = self[chunk] = self.whole(chunk)
        return ids

    def whole(self, text: str) -> bytes:
        ids = array("I", self.encoding.encode(text, allowed_special="all"))
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of the whole text. A single space between two other characters always
        starts a token, so such a text can be encoded word by word."""
        if re.search(r"\s\s", f" {text} "):
            return self.whole(text)
        first, *rest = text.split(" ")
        return b"".join([self[first], *[self[" " + word] for word in rest]])


def cut(ids: bytes, most: int) -> Iterator[tuple[int, bytes]]:
    """Pieces of at most ``most`` ids: (ids before it, its bytes). Only the first may be shorter."""
    n = len(ids) // 4
    at = 0
    for end in range((n - 1) % most + 1, n + 1, most):
        yield at, ids[4 * at:4 * end]
        at = end


def tokenize(docs: DataFrame, ranks: str, length: int = 1024, end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """Cut each document's token ids, closed by ``end_id``, into pieces of at most ``length``.

    ``docs`` has doc_id and text (null: empty); ``ranks`` is a tiktoken vocabulary
    file that every executor can open. Returns doc_id, piece (from 0), start (ids
    before it), length, ids_crc32 and, if asked for, the ids themselves.
    """
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, end = TokenBytes(ranks), np.array([end_id], "<u4").tobytes()
        for b in batches:
            found = ((doc, k, at, len(ids) // 4, zlib.crc32(ids), ids) for doc, text in zip(b["doc_id"], b["text"])
                     for k, (at, ids) in enumerate(cut(tokens.encode(text or "") + end, length)))
            while out := list(islice(found, PIECES_AT_ONCE)):
                frame = pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])
                if with_ids:
                    frame["ids"] = [np.frombuffer(x, "<u4").astype(np.int32) for x in frame["ids"]]
                yield frame if with_ids else frame.drop(columns="ids")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(pieces, PIECES + ", ids array<int>" * with_ids)


def best_two_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces of the given lengths (1 to ``size``): (bin, offset) of each piece."""
    stacks: list[list[int]] = [[] for _ in range(size + 1)]
    for i, n in enumerate(lengths.tolist()):
        stacks[n].append(i)
    left = np.array([len(s) for s in stacks])
    there = sum(1 << n for n in range(1, size + 1) if stacks[n])  # lengths that are left, as bits
    back = sum(1 << (size - n) for n in range(1, size + 1) if stacks[n])  # the same in reverse order
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)

    def change(n: int, by: int) -> None:
        nonlocal there, back
        had = left[n] > 0
        left[n] += by
        if had != (left[n] > 0):
            there ^= 1 << n
            back ^= 1 << (size - n)

    number = 0
    while there:
        filled, gap = [], size
        while fits := there & ((2 << gap) - 1):
            n = fits.bit_length() - 1
            filled.append(n)
            change(n, -1)
            gap -= n
        if gap and there and len(filled) > 1:
            smallest = filled[-1]  # the greedy fill takes ever smaller pieces
            for total in range(smallest + gap, smallest, -1):
                # Lengths a that are left and for which total - a is left, too.
                both = there & (back >> (size - total))
                if both and both == 1 << (total // 2) and total % 2 == 0 and left[total // 2] < 2:
                    both = 0
                if both:
                    a = both.bit_length() - 1
                    if 2 * a == total and left[a] < 2:
                        a = (both ^ (1 << a)).bit_length() - 1
                    change(a, -1)
                    change(total - a, -1)
                    change(smallest, 1)
                    filled[-1:] = [a, total - a]
                    break
        at = 0
        for n in filled:
            i = stacks[n].pop()
            bins[i], offsets[i] = number, at
            at += n
        number += 1
    return bins, offsets


def pack(pieces: DataFrame, length: int = 1024, shard_sequences: int = 20_000) -> DataFrame:
    """Place every piece in a sequence of at most ``length`` ids; adds sequence_id and offset.

    ``pieces`` has a column length and is read twice. Shards of about
    ``shard_sequences`` sequences are packed on their own; each wastes at most a
    few sequences' ends.
    """
    total = pieces.agg(F.sum("length")).first()[0] or 0
    shards = max(1, round(total / (length * shard_sequences)))
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        rows = list(batches)
        if rows:
            bins, offsets = best_two_fit(np.concatenate([b["length"].to_numpy() for b in rows]), length)
            at = 0
            for b in rows:
                own = slice(at, at := at + len(b))
                yield b.assign(sequence_id=(TaskContext.get().partitionId() << 40) + bins[own], offset=offsets[own])

    dealt = pieces.repartition(shards, F.xxhash64("doc_id", "piece"))
    return dealt.mapInPandas(place, schema)


def pack_documents(docs: DataFrame, ranks: str, length: int = 1024, with_ids: bool = True) -> DataFrame:
    """Tokenise and pack ``docs`` (doc_id, text): one row per piece with its place and its token ids.

    The ids of a sequence's pieces, by offset, are the sequence. Without them, a
    piece has only their checksum.
    """
    pieces = tokenize(docs.select("doc_id", "text"), ranks, length, with_ids=with_ids)
    if not with_ids:
        return pack(stored(pieces, "pieces"), length)
    # A task places all pieces of a shard at once, so their ids stay out of it.
    pieces = stored(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    return pack(pieces.drop("ids"), length).join(pieces.select("row", "ids").hint("merge"), "row").drop("row")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Places of all documents in sequences of 1,024 tokens, with the vocabulary in TOKENIZER_DIR."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(table(spark, root, "documents"), ranks, with_ids=False)
