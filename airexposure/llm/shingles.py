"""Hashes of words and of runs of words, for whole texts at a time."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from xxhash import xxh3_64_intdigest

BASE = np.uint64(0x9E3779B97F4A7C15 | 2)  # odd, so that it has an inverse


def word_hashes(text: str, lower: bool = False) -> np.ndarray:
    """One number for each word; words are parted by ASCII white space."""
    data = text.encode("utf-8", "surrogatepass")
    words = (data.lower() if lower else data).split()  # bytes: A-Z only, ASCII white space only
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit numbers over all bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(log_size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    up, down = np.full(1 << log_size, BASE), np.full(1 << log_size, inverse)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def run_hashes(words: np.ndarray, starts: np.ndarray | None, lengths: np.ndarray | int) -> np.ndarray:
    """A hash of the run of so many words at each start; None: at every start that has a full run."""
    up, down = _powers(max(16, len(words).bit_length()))
    sums = np.append(np.uint64(0), np.cumsum(words * up[:len(words)]))
    if starts is None:
        starts = np.arange(max(0, len(words) - int(lengths) + 1))
    return mixed((sums[starts + lengths] - sums[starts]) * down[starts])
