"""Words and character n-grams of a text as 64-bit hashes, many at a time."""

from __future__ import annotations

import numpy as np

MIX = np.uint64(0x9E3779B97F4A7C15)


def scramble(x: np.ndarray) -> np.ndarray:
    x = x * MIX
    return (x ^ (x >> np.uint64(32))) * MIX


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)


def white(codes: np.ndarray) -> np.ndarray:
    """Which code points part words: the space and the five controls from tab to return."""
    return (codes == 32) | ((codes >= 9) & (codes <= 13))


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches where ``inside`` holds."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False]))))
    return edges[::2], edges[1::2]


def spread(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions from each start on, their place in the stretch, and where each stretch begins in these."""
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    return np.repeat(starts, lengths) + place, place, first


def run_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the characters of each stretch, which may not be empty."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    at, place, first = spread(starts, ends - starts)
    return scramble(np.add.reduceat(scramble(codes[at] + (place.astype(np.uint64) << np.uint64(32))), first))


def word_hashes(text: str | None) -> np.ndarray:
    """Hash of every word, A-Z counting as a-z."""
    codes = code_points(text or "")
    codes[(codes >= 65) & (codes <= 90)] += np.uint64(32)
    return run_hashes(codes, *runs(~white(codes)))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` neighbouring values."""
    n = max(0, len(values) - width + 1)
    out = np.full(n, width, np.uint64)
    for k in range(width):
        out = scramble(out + values[k:k + n])
    return out
