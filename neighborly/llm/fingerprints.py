"""Document fingerprints as threshold-scaled sketches.

A fingerprint keeps every shingle hash below a fixed fraction of the hash
range.  The kept share is the same for every text, so the sketch of a short
text can be looked up in the sketch of a very long one, and the sketch of a
union is made from the sketches of its parts.  A text with few hashes below
the threshold keeps its ``FLOOR`` smallest ones instead, so short texts stay
comparable.

The fingerprint is a string of 16 hex digits for each hash, in rising order.
It depends only on the shingles: equal texts have equal fingerprints, and a
text without words has an empty one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from neighborly.llm.shingles import shingle_hashes

FRACTION = 1 / 16
FLOOR = 64
_BELOW = np.uint64(int(FRACTION * 2**64))
_ALL = np.uint64(2**64 - 1)


def trim(hashes: np.ndarray) -> np.ndarray:
    """The part of sorted distinct hashes that a sketch keeps."""
    return hashes[: max(FLOOR, int(np.searchsorted(hashes, _BELOW)))]


def pack(sketch: np.ndarray) -> str:
    return sketch.astype(">u8").tobytes().hex()


def unpack(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), ">u8").astype(np.uint64)


def merge(a: str, b: str) -> str:
    """The fingerprint of all shingles of both texts."""
    return pack(trim(np.union1d(unpack(a), unpack(b))))


def known_up_to(sketch: np.ndarray) -> np.uint64:
    """The hash up to which the sketch holds all hashes of its text."""
    if len(sketch) < FLOOR:
        return _ALL
    return max(_BELOW - np.uint64(1), sketch[-1])


def share_found(a: str, b: str) -> float:
    """Estimated share of the shingles of ``a`` that ``b`` has too (0 to 1).

    Two texts without words are alike (1); one without and one with words are
    not (0).
    """
    if a == b:
        return 1.0
    left, right = unpack(a), unpack(b)
    limit = min(known_up_to(left), known_up_to(right))
    left, right = (x[: int(np.searchsorted(x, limit, side="right"))] for x in (left, right))
    if not len(left) or not len(right):
        return 0.0
    return len(np.intersect1d(left, right, assume_unique=True)) / len(left)


def fingerprint_of(text: str | None) -> str:
    return pack(trim(shingle_hashes(text)))


@F.pandas_udf(StringType())
def fingerprint(text: pd.Series) -> pd.Series:
    """Fingerprint of each whole text; null counts as empty."""
    return pd.Series(list(map(fingerprint_of, text)), dtype=object)


@F.pandas_udf(DoubleType())
def containment(a: pd.Series, b: pd.Series) -> pd.Series:
    """``share_found`` of each pair of fingerprints."""
    return pd.Series([share_found(x or "", y or "") for x, y in zip(a, b, strict=True)], dtype=float)
