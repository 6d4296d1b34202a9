"""SetSketch registers of word shingles: small, mergeable summaries of sets whose likeness can be estimated.

Register i holds the least of the set's exponentially distributed i-th hashes on a logarithmic scale with base `BASE`,
cut to 16 bits. The sketch of a union is the register-wise maximum. Registers of similar sets are often equal, so runs of
them serve as keys for candidate search.
"""

from __future__ import annotations

import numpy as np

#: Rows of a band must all be equal for two sets to become candidates. At a similarity of 0.85 a pair is missed by all
#: bands with a probability below 0.00001.
BANDS, ROWS = 20, 5
REGISTERS = BANDS * ROWS
BASE = 1.02
ODD = np.uint64(0x9E3779B97F4A7C15)
FACTORS, SHIFTS = np.random.default_rng(5).integers(1, 2**63, (2, REGISTERS, 1), np.uint64) | np.uint64(1)
#: Shingles that are hashed at once, to bound memory.
BLOCK = 4096


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * ODD
    x = (x ^ (x >> np.uint64(29))) * ODD
    return x ^ (x >> np.uint64(32))


#: Factors for the bytes of a word by place; longer words go on with them from the start.
PLACES = mixed(np.arange(1, 4097, dtype=np.uint64)) | np.uint64(1)


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit digests of all runs of `size` words, with A-Z in lower case; of the whole sequence if it is
    shorter. Space, tab, line feed, vertical tab, form feed and carriage return separate words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths) - lengths
    raw = np.frombuffer(b"".join(words), np.uint8)
    place = np.arange(len(raw)) - np.repeat(starts, lengths)
    digests = mixed(np.add.reduceat(mixed((raw.astype(np.uint64) + np.uint64(1)) * PLACES[place % len(PLACES)] + (place // len(PLACES)).astype(np.uint64)), starts))
    size = min(size, len(words))
    joined = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        joined = mixed(joined * ODD + digests[i : i + len(joined)])
    return np.unique(joined)


def registers(digests: np.ndarray) -> np.ndarray:
    """The REGISTERS register values of a set of 64-bit digests; all 0 for the empty set."""
    if not len(digests):
        return np.zeros(REGISTERS, np.uint16)
    least = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for at in range(0, len(digests), BLOCK):
        np.minimum(least, (digests[at : at + BLOCK] * FACTORS + SHIFTS).min(1), out=least)
    exponential = -np.log1p(-(least.astype(float) + 1) / 2.0**64.000001)
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)) + 2**8, 1, 2**16 - 1).astype(np.uint16)


def similarity_estimates(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarities of pairs of sets, from their registers (one row per set) and their sizes.

    Given the sizes, the chances that a register of one set exceeds the other's follow from the similarity; the likelihood
    of the counts of greater, less and equal registers is highest at the estimate (on a grid of hundredths).
    """
    greater, less = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    share = (size_a / (size_a + size_b))[:, None]
    grid = np.linspace(0, 1, 101)[None] * np.minimum(share / (1 - share), (1 - share) / share)
    chance = lambda x: np.clip(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)
    more, fewer = chance(share - (1 - share) * grid), chance(1 - share - share * grid)
    fit = greater * np.log(more) + less * np.log(fewer) + (a.shape[1] - greater - less) * np.log(np.clip(1 - more - fewer, 1e-9, 1))
    return grid[np.arange(len(grid)), fit.argmax(1)]
