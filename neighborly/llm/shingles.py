"""Hashed word shingles of a text.

Words are the runs of bytes other than ASCII white space, with A-Z in lower
case.  A text's shingles are its distinct runs of ``WIDTH`` words; a text with
fewer words has its whole sequence as its only shingle, and a text without
words has none.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

WIDTH = 5
_FACTORS = np.random.default_rng(11).integers(0, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").lower().split()


def shingle_hashes(text: str | None, width: int = WIDTH) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``text``."""
    found = words(text)
    if not found:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(width, len(found))
    count = len(found) - width + 1
    mixed = np.full(count, width, np.uint64)
    for k in range(width):
        mixed += codes[k : k + count] * _FACTORS[k]
    mixed ^= mixed >> np.uint64(32)
    mixed *= _FACTORS[-1]
    mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)
