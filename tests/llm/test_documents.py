"""Scanning, rules, near-duplicates, mixing and packing against brute force."""

from __future__ import annotations

import os
import time
import zlib
from collections import Counter, defaultdict

import brute
import numpy as np
import pytest

from tidewater.llm import fingerprints, mixing, packing, private_data, secrets
from tidewater.llm.shared import components, word_count
from tidewater.session import scratch_path


def rows_of(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def expected(docs, of) -> Counter:
    return Counter((r.doc_id, *of(r.text or "")) for r in docs.collect())


def test_ledger_scans_only_unseen_blobs_and_rules(spark):
    ledger = scratch_path(spark, "ledger")
    first = spark.createDataFrame([("a", "token=abcdefgh"), ("b", "token=abcdefgh"), ("c", "nothing")], "path string, text string")
    one = secrets.BASE_RULES[:1]
    secrets.scan_unseen(first, ledger, one)
    assert secrets.read_ledger(spark, ledger).count() == 2  # the copy is scanned once
    secrets.scan_unseen(first, ledger, one)
    assert secrets.read_ledger(spark, ledger).count() == 2
    newer = (one[0]._replace(version=2, least=100),)
    found = secrets.scan_secrets(first, ledger, newer)  # the changed rule sees every blob again
    assert secrets.read_ledger(spark, ledger).count() == 4
    assert [len(r.spans) for r in found.collect()] == [0, 0, 0]
    assert sorted(len(r.spans) for r in secrets.scan_secrets(first, ledger, one).collect()) == [0, 1, 1]


def test_account_numbers_need_their_checksum_and_context_raises_scores(spark):
    docs = spark.createDataFrame([(1, "GB82 WEST 1234 5698 7654 32"), (2, "GB83 WEST 1234 5698 7654 32"), (3, "write to a@b.co"), (4, "so a@b.co")], "doc_id int, text string")
    found = {r.doc_id: [(s.kind, s.score) for s in r.spans] for r in private_data.find_private_data(docs).collect()}
    assert found == {1: [("account", 0.9)], 2: [], 3: [("email", 1.0)], 4: [("email", 0.9)]}


def test_words_on_either_side_support_a_span(spark):
    near = ["reach me: a@b.co", "a@b.co is my mail", "so a@b.co", "x" * 60 + " a@b.co " + "y" * 40 + " mail"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(near)], "doc_id int, text string, spans string")
    found = private_data.find_private_data(docs).collect()
    assert {r.doc_id: [s.score for s in r.spans] for r in found} == {0: [0.9], 1: [1.0], 2: [0.9], 3: [0.9]}


def test_places_of_very_many_matches(spark):
    """The time grows with the text, not with its square; the addresses are made up."""
    text = " and ".join(f"é{i} user{i}@mail.example.org" for i in range(60_000))
    docs = spark.createDataFrame([(1, text)], "doc_id int, text string")
    began = time.monotonic()
    (row,) = private_data.find_private_data(docs).collect()
    assert time.monotonic() - began < 60
    assert len(row.spans) == 60_000 and all(text[s.start:s.end].startswith("user") and text[s.end - 3:s.end] == "org" for s in row.spans)


def test_fingerprints_of_odd_and_very_long_texts():
    long = " ".join(str(i * i % 9973) for i in range(70_000))
    for text in ("", " \n", "One", "one  TWO", "a a a a a", "\u00c4 \u00d6 x\x1cy \x0b z", long, "same " * 66_000):
        assert fingerprints.simhash(text) % 2 ** 64 == brute.simhash(text)
    assert fingerprints.simhash(None) == 0


@pytest.mark.parametrize("left, right", [(1, 1), (33, 7), (100, 64), (0, 5)])
def test_blocks_of_any_size_are_compared_completely(left, right):
    rng = np.random.default_rng(left)
    a = rng.integers(-2 ** 63, 2 ** 63, left)
    b = np.concatenate((a ^ 0b1011, a ^ 0b1111, rng.integers(-2 ** 63, 2 ** 63, right)))[-right:]
    values = np.concatenate((a, b)).tolist()
    same = {v: i for i, v in reversed([*enumerate(values)])}
    pairs = {(i, j) for i, x in enumerate(values[:left]) for j, y in enumerate(values[left:], left) if (x ^ y).bit_count() <= 3}
    links = {(same[x], same[y]) for x, y in zip(*(v.tolist() for v in fingerprints.link(a, b, 3)))}

    def connected(edges):
        root = [*range(len(values))]
        for _ in root:
            for i, j in edges:
                root[i] = root[j] = min(root[i], root[j])
        return root
    assert connected(links) == connected(pairs)


def test_links_connect_random_fingerprints_as_all_pairs_do(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(-2 ** 63, 2 ** 63, 40)
    values = [int(b) ^ (1 << int(k)) for b in base for k in rng.integers(0, 62, 4)] + [0, -1, -2 ** 63]
    prints = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "doc_id long, print long")
    got = {r["print"]: r.component_id for r in fingerprints.print_groups(prints, 3).collect()}
    want = brute.groups(list(range(len(values))), [v % 2 ** 64 for v in values], 3)
    assert [got[v] for v in values] == want


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    assert {r.node: r.root for r in components(edges, "chain").collect()} == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


@pytest.mark.parametrize("seats", [0, 1, 7, 100, 12345])
def test_seats_go_to_the_highest_quotients(seats):
    votes, most = [53.0, 24.0, 23.0, 0.0, 1.5], [10 ** 6, 10 ** 6, 5, 9, 10 ** 6]
    want = [0] * 5
    for _ in range(seats):
        best = max((i for i in range(5) if votes[i] and want[i] < most[i]), key=lambda i: votes[i] / (2 * want[i] + 1))
        want[best] += 1
    assert mixing.sainte_lague(votes, seats, most) == want


def test_mix_meets_targets_within_a_block(spark):
    rows = [(i, "abc"[i % 3] if i % 7 else None, i % 90) for i in range(3000)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mixing.mix(sizes, block=32, shard_words=5000)
    got = mixed.collect()
    assert len(got) == 3000 and all(0 <= r.taken <= 3 * r["size"] for r in got)
    taken, target = defaultdict(int), {}
    for r in got:
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(sum(s for *_, s in rows))
    assert all(abs(taken[s] - target[s]) <= 64 for s in target)
    assert rows_of(mixed) == rows_of(mixing.mix(sizes, block=32, shard_words=5000))


def test_small_sources_stop_at_three_times_their_size():
    assert mixing.targets([10, 1000, 0], [1, 1, 5], 3) == [30, 980, 0]


@pytest.mark.parametrize("seed", range(4))
def test_packing_is_gapless_and_tight(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(1, (65, 30, 65, 64)[seed], (500, 2000, 3, 1000)[seed])
    bins, offsets = packing.best_two_fit(lengths, 64)
    fill: dict[int, int] = defaultdict(int)
    for b, at, n in sorted(zip(bins.tolist(), offsets.tolist(), lengths.tolist())):
        assert at == fill[b]
        fill[b] += n
    assert max(fill.values()) <= 64
    assert len(fill) <= 1.03 * max(-(-lengths.sum() // 64), (lengths > 32).sum()) + 1
