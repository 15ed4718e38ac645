"""Column expressions: scores, content overlap and text parsing."""

from neighborly.functions.content import N_FLAGS, flag_overlap, genre_overlap
from neighborly.functions.scores import cosine, pearson, ratio_or_zero, rounded

__all__ = [
    "N_FLAGS",
    "cosine",
    "flag_overlap",
    "genre_overlap",
    "pearson",
    "ratio_or_zero",
    "rounded",
]
