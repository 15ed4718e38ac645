"""Content overlap between two movies, as array expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of genre flags in the pipe catalogue.
N_FLAGS = 19


def flag_overlap(a: Column, b: Column, first: int = 0, last: int = N_FLAGS - 1) -> Column:
    """Number of positions ``first..last`` (0-based, inclusive) set to 1 in both.

    A missing flag list (a movie absent from the catalogue) scores 0.
    """
    positions = F.sequence(F.lit(first), F.lit(last))
    hits = F.transform(
        positions,
        lambda i: F.when(
            (F.get(a, i) == 1) & (F.get(b, i) == 1), F.lit(1)
        ).otherwise(F.lit(0)),
    )
    total = F.aggregate(hits, F.lit(0).cast("bigint"), lambda acc, v: acc + v)
    return F.coalesce(total, F.lit(0).cast("bigint"))


def genre_overlap(a: Column, b: Column) -> Column:
    """Number of (i, j) with a[i] == b[j]; repeated names count each time.

    Comparison is exact and case-sensitive; a missing list scores 0.
    """
    total = F.aggregate(
        a,
        F.lit(0).cast("bigint"),
        lambda acc, g: acc + F.size(F.filter(b, lambda h: h == g)).cast("bigint"),
    )
    return F.coalesce(total, F.lit(0).cast("bigint"))
