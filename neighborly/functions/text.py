"""Text helpers for the line-oriented file exports, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base-10 integer, optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Finite decimal number: 4, 3.5, 4., .5, with an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Largest whole number of seconds whose microseconds still fit in 64 bits.
MAX_EPOCH_SECONDS = 9_223_372_036_854


def whitespace_fields(line: Column) -> Column:
    """Split on runs of space, tab, CR and LF, ignoring them at both ends."""
    return F.regexp_extract_all(line, F.lit(r"[^ \t\r\n]+"), 0)


def literal_fields(line: Column, separator: str) -> Column:
    """Split on a literal separator, keeping empty fields (also trailing ones)."""
    escaped = "".join("\\" + ch if not ch.isalnum() else ch for ch in separator)
    return F.split(line, escaped, -1)


def strip_ws(value: Column) -> Column:
    """Remove surrounding space, tab, CR and LF."""
    return F.regexp_replace(value, r"^[ \t\r\n]+|[ \t\r\n]+$", "")


def rstrip_ws(value: Column) -> Column:
    """Remove trailing white space, CR included."""
    return F.regexp_replace(value, r"\s+$", "")


def ascii_only(value: Column) -> Column:
    """Delete every character outside 7-bit ASCII and change nothing else."""
    return F.regexp_replace(value, r"[^\x00-\x7F]", "")


def is_long(value: Column) -> Column:
    """True when the text is a base-10 integer that fits 64 bits."""
    return F.coalesce(
        value.rlike(INTEGER_PATTERN) & value.try_cast("bigint").isNotNull(),
        F.lit(False),
    )


def is_finite_decimal(value: Column) -> Column:
    """True when the text is a finite decimal number (no NaN, no infinity)."""
    as_double = value.try_cast("double")
    return F.coalesce(
        value.rlike(DECIMAL_PATTERN) & as_double.isNotNull() & (F.abs(as_double) < float("inf")),
        F.lit(False),
    )


def epoch_seconds_or_null(value: Column) -> Column:
    """Read an integer field as epoch seconds; anything else gives null."""
    seconds = value.try_cast("bigint")
    return F.when(
        is_long(value) & (F.abs(seconds) <= MAX_EPOCH_SECONDS), F.timestamp_seconds(seconds)
    )
