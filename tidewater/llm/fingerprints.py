"""SimHash near-duplicates by tiled exact comparison.

Each text gets a 64-bit fingerprint from its word shingles. Distinct
fingerprints are laid out in tiles by the number of ones in their upper and
lower half. Fingerprints that differ in few bits have nearly equal counts, so
only tiles with counts within the radius are compared, and those completely:
exclusive-or and bit counts over whole blocks, no candidate is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.shared import components, stored, table


def simhash(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """Fingerprint of a text's word shingles, as a signed 64-bit integer.

    A-Z count as a-z; a text of fewer words than a shingle is one shingle; a
    text without words has fingerprint 0. A bit is set if it is set in over half
    the shingles' XXH64 hashes, repeated shingles counted each time.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    k, ones = min(shingle, len(words)), np.zeros(64, np.int64)
    n = len(words) - k + 1
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(k))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(seed))
    for i in range(0, n, 32768):  # bounded memory for very long texts, and counts that fit 16 bits
        some = np.fromiter(islice(hashes, 32768), ">u8", min(32768, n - i))
        ones += np.unpackbits(some.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprint(shingle: int = 3, seed: int = 42):
    """Column function from a text to its fingerprint."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle, seed) for t in texts], dtype="int64")
    return of


def link(left: np.ndarray, right: np.ndarray, radius: int, rows: int = 32) -> tuple[np.ndarray, np.ndarray]:
    """Compare two blocks completely; return links that connect what is within ``radius``.

    A group of n fingerprints close to each other gives n - 1 links, not all its pairs.
    """
    values = np.concatenate((left, right))
    root = np.arange(len(values))
    for at in range(0, len(left), rows):
        # A few rows at a time stay in the processor's cache; places are found faster in one dimension than in two.
        i, j = np.divmod(np.flatnonzero(np.bitwise_count(left[at:at + rows, None] ^ right[None, :]) <= radius), len(right))
        i, j = i + at, j + len(left)
        while len(i):
            a, b = root[i], root[j]
            apart = a != b
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (up := root[root]).tolist() != root.tolist() if len(root) < 64 else not np.array_equal(up := root[root], root):
                root = up
    moved = np.flatnonzero(root != np.arange(len(root)))
    return values[moved], values[root[moved]]


def near_links(prints: DataFrame, radius: int, block: int = 16384) -> DataFrame:
    """Links (a, b) that connect all distinct ``prints.print`` within ``radius`` bits.

    A tile's counts of ones differ by at most the bits that differ, so tile
    pairs further apart than ``radius`` are skipped. Tiles are cut into blocks of
    about ``block`` fingerprints, and each pair of blocks is a piece of work.
    """
    upper, lower = F.bit_count(F.shiftrightunsigned("print", 32)), F.bit_count(F.col("print").bitwiseAND(0xFFFFFFFF))
    tiles = prints.select("print", upper.alias("u"), lower.alias("l"))
    parts = tiles.groupBy("u", "l").agg(F.ceil(F.count("*") / block).alias("parts"))  # 33 * 33 rows at most
    blocks = stored(tiles.join(F.broadcast(parts), ["u", "l"])
                    .groupBy("u", "l", F.pmod(F.xxhash64("print"), "parts").alias("part"))
                    .agg(F.collect_list("print").alias("block")), "simhash-blocks")
    # Half of the neighbourhood, so that each pair of tiles meets once.
    near = [(du, dl) for du in range(radius + 1) for dl in range(-radius, radius + 1)
            if du + abs(dl) <= radius and (du, dl) >= (0, 0)]
    steps = F.explode(F.array(*(F.struct(F.lit(a).alias("du"), F.lit(b).alias("dl")) for a, b in near)))
    left = blocks.select("u", "l", F.col("part").alias("left_part"), F.col("block").alias("left"), steps.alias("step"))
    left = left.select((F.col("u") + F.col("step.du")).alias("u"), (F.col("l") + F.col("step.dl")).alias("l"), "left_part", "left",
                       ((F.col("step.du") == 0) & (F.col("step.dl") == 0)).alias("own"))
    pairs = left.join(blocks, ["u", "l"]).where("not own or left_part <= part").select("left", "block")
    # Few but heavy rows: deal them out evenly.
    pairs = pairs.repartition(F.xxhash64(F.element_at("left", 1), F.element_at("block", 1)))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a, b in zip(batch["left"], batch["block"]):
                x, y = link(np.asarray(a, np.int64), np.asarray(b, np.int64), radius)
                yield pd.DataFrame({"a": x, "b": y})

    return pairs.mapInPandas(compare, "a long, b long").where("a != b")


def near_duplicates(docs: DataFrame, radius: int = 3, shingle: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    ``docs`` has doc_id and text. Returns doc_id, print (the fingerprint as a
    signed long) and component_id, the smallest doc_id of the group; a document
    alike to none is its own group. Null and empty texts have fingerprint 0 and
    link like any other. Repeated rows stay.
    """
    prints = stored(docs.select("doc_id", fingerprint(shingle)("text").alias("print")), "simhash")
    return prints.join(print_groups(prints, radius), "print").select("doc_id", "print", "component_id")


def print_groups(prints: DataFrame, radius: int) -> DataFrame:
    """(print, root, component_id) for each distinct fingerprint of ``prints`` (doc_id, print).

    ``root`` is the group's smallest fingerprint, component_id its smallest doc_id.
    """
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    roots = components(near_links(distinct, radius), "simhash-links")
    grouped = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    least = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    return grouped.join(least, "root").select("print", "root", "component_id")


def keep_one(docs: DataFrame, radius: int = 3, shingle: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, one of smallest doc_id.

    Repeated rows are duplicates of each other; a null doc_id comes last.
    """
    rows = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"),
                              fingerprint(shingle)("text").alias("print")), "simhash-rows")
    ids = rows.select("row", "print", F.col("doc.doc_id").alias("doc_id"))
    rank = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row")
    kept = (ids.join(print_groups(ids, radius).select("print", "root"), "print")
            .groupBy("root").agg(F.min(rank).alias("first")).select("first.row"))
    return rows.join(kept, "row", "left_semi").select("doc.*")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles, at most 3 differing bits."""
    found = near_duplicates(table(spark, root, "documents").select("doc_id", "text"), radius=3, shingle=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
