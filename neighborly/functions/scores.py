"""Similarity scores as column expressions over per-pair sums.

All scores are built from the sufficient sums of a pair (support n and the
sums of x, y, x², y² and xy over its co-raters), so one aggregation serves
every measure and the arithmetic stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDING = 1e-12


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ratio_or_zero(num: Column | str, den: Column | str) -> Column:
    """``num / den``, or 0.0 when the denominator is zero."""
    num, den = _c(num), _c(den)
    return F.when(den == 0, F.lit(0.0)).otherwise(F.try_divide(num, den))


def cosine(sum_xy: Column | str, sum_xx: Column | str, sum_yy: Column | str) -> Column:
    """Σxy / (√Σx² · √Σy²) over co-raters; 0 for a zero denominator."""
    return ratio_or_zero(_c(sum_xy), F.sqrt(_c(sum_xx)) * F.sqrt(_c(sum_yy)))


def pearson(
    n: Column | str,
    sum_x: Column | str,
    sum_y: Column | str,
    sum_xx: Column | str,
    sum_yy: Column | str,
    sum_xy: Column | str,
) -> Column:
    """Pearson correlation over co-raters from the sums.

    (nΣxy − ΣxΣy) / (√(nΣx² − (Σx)²) · √(nΣy² − (Σy)²)); 0 when the
    denominator is zero or a variance term is negative through rounding, so
    the score is never null or NaN.  A variance term that is tiny beside its
    parts is a rounding error and counts as zero.
    """
    n = _c(n).cast("double")
    sx, sy, sxx, syy, sxy = (_c(c) for c in (sum_x, sum_y, sum_xx, sum_yy, sum_xy))
    var_x = n * sxx - sx * sx
    var_y = n * syy - sy * sy
    score = ratio_or_zero(n * sxy - sx * sy, F.sqrt(var_x) * F.sqrt(var_y))
    constant = (var_x <= ROUNDING * n * sxx) | (var_y <= ROUNDING * n * syy)
    return F.when(constant, F.lit(0.0)).otherwise(score)


def rounded(score: Column | str, digits: int | None) -> Column:
    """Round a score half-up to ``digits`` decimals; ``None`` keeps it."""
    score = _c(score)
    return score if digits is None else F.round(score, digits)
