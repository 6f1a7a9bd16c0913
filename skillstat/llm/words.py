"""Hashes of words and word shingles for a whole batch of texts at once, as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Letters, digits and every byte of a non-ASCII character belong to words.
_IN_WORD = np.zeros(256, bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True


def text_blocks(offsets: np.ndarray, size: int = _BLOCK) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts that hold about ``size`` bytes; a longer text is a range of its own."""
    first = 0
    while first < len(offsets) - 1:
        last = max(int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1, first + 1)
        yield first, last
        first = last


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        values = np.full(_BLOCK + 1, base, np.uint64)
        values[0] = 1
        return np.multiply.accumulate(values)
    return powers(_BASE), powers(pow(_BASE, -1, 1 << 64))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(32))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, ignoring ASCII case and punctuation, and each text's first word number.

    ``offsets`` has one entry more than there are texts, and so has the second result.
    """
    low = _LOWER[data]
    inside = _IN_WORD[low]
    change = np.empty(len(low) + 1, bool)
    change[0] = change[-1] = True
    np.not_equal(inside[1:], inside[:-1], out=change[1:-1])
    change[offsets] = True
    edges = np.flatnonzero(change)
    if len(low) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    is_word = inside[edges[:-1]]
    starts, ends = edges[:-1][is_word], edges[1:][is_word]
    hashes = np.zeros(len(starts), np.uint64)
    up, down = _powers()
    # Prefix sums of a polynomial; dividing by the power of the start makes a word's hash independent of its place.
    at = 0
    while at < len(starts):
        base = starts[at]
        until = max(int(np.searchsorted(ends, base + _BLOCK, side="right")), at + 1)
        piece = low[base:min(ends[until - 1], base + _BLOCK)]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * up[:len(piece)], out=sums[1:])
        left, right = starts[at:until] - base, np.minimum(ends[at:until] - base, len(piece))
        hashes[at:until] = (sums[right] - sums[left]) * down[left]
        at = until
    return mixed(hashes), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; entry i begins at word i."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - size + 1, np.uint64)
    for place in range(size):
        total *= np.uint64(_BASE)
        total += words[place:len(words) - size + 1 + place]
    return mixed(total)
