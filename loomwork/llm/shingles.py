"""Word shingles of whole texts as 64-bit hashes, computed for many texts at once.

Words are runs of bytes other than the six ASCII white-space characters, with
A-Z lower-cased. All work is on NumPy arrays over the joined bytes of a block
of texts, so the cost per word is a few nanoseconds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BLOCK_BYTES = 1 << 20

_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True


def _random_table(seed: int, size: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(seed)).integers(0, 2**64, size, dtype=np.uint64)


_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE_VALUES = _random_table(11, 256)[_LOWER]

# The inverse makes the hash of a word independent of its place in the block.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_CHAIN = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of a number modulo 2**64, extended when a longer block needs them."""

    def __init__(self, base: int):
        self.base = np.uint64(base)
        self.values = np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            steps = np.full(max(n, BLOCK_BYTES), self.base)
            steps[0] = 1
            self.values = np.multiply.accumulate(steps)
        return self.values[:n]


_POWERS, _INVERSES = _Powers(_BASE), _Powers(_INVERSE)


def blocks(texts: Sequence[bytes], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``limit`` bytes; a longer text is a range of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and the number of words of each text."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    space = _SPACES[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    sums = np.cumsum(_BYTE_VALUES[data] * _POWERS.upto(len(data)), dtype=np.uint64)
    hashes = mix((sums[ends - 1] - sums[starts - 1]) * _INVERSES.upto(len(data))[starts])
    edges = np.cumsum([1] + [len(t) + 1 for t in texts])
    return hashes, np.diff(np.searchsorted(starts, edges))


def shingle_sets(texts: Sequence[bytes], words: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles of ``words`` words.

    A text with fewer words has one shingle, its whole sequence; a text
    without words has none.
    """
    hashes, counts = word_hashes(texts)
    n = max(0, len(hashes) - words + 1)
    joined = hashes[:n].copy()
    for k in range(1, words):
        joined = joined * _CHAIN + hashes[k : k + n]
    joined = mix(joined)
    out, at = [], 0
    for count in counts.tolist():
        if count >= words:
            found = np.sort(joined[at : at + count - words + 1])
            keep = np.empty(len(found), bool)
            keep[0] = True
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            out.append(found[keep])
        elif count:
            whole = hashes[at : at + 1]
            for k in range(1, count):
                whole = whole * _CHAIN + hashes[at + k : at + k + 1]
            out.append(mix(whole + np.uint64(count)))
        else:
            out.append(np.empty(0, np.uint64))
        at += count
    return out
