"""Typed ratings from line-oriented rating exports, with a quarantine.

Two layouts exist: fields separated by runs of white space
(``user item rating [timestamp]``) and fields separated by ``::``.  Lines are
read as text with a declared schema, never inferred; every line ends up in
exactly one of the two outputs, so good rows plus quarantine equal the input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from neighborly.functions.text import (
    epoch_seconds_or_null,
    is_finite_decimal,
    is_long,
    literal_fields,
    strip_ws,
    whitespace_fields,
)

LINES_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType(), False), T.StructField("line", T.StringType(), True)]
)
TYPED_COLUMNS = ["line_no", "user_id", "item_id", "rating", "rated_at"]


@dataclass
class Parsed:
    """Good rows and the quarantined lines (line_no, line, reason).

    ``lines`` holds both in one frame, one row per input line: ``reason`` and
    ``quarantined`` say which side a line is on, ``line`` is kept for
    quarantined lines and the typed columns for good ones.  Writing it once
    with :func:`store_parsed` parses the text a single time.
    """

    good: DataFrame
    bad: DataFrame
    lines: DataFrame | None = None
    columns: tuple[str, ...] = ()


def split_parsed(staged: DataFrame, reason: str, typed: dict[str, Column]) -> Parsed:
    """Build good rows, quarantine and the combined frame from staged lines."""
    ok = F.col(reason).isNull()
    good = staged.where(ok).select("line_no", *[e.alias(n) for n, e in typed.items()])
    bad = staged.where(~ok).select("line_no", "line", F.col(reason).alias("reason"))
    combined = staged.select(
        "line_no",
        F.when(~ok, F.col("line")).alias("line"),
        F.col(reason).alias("reason"),
        *[F.when(ok, e).alias(n) for n, e in typed.items()],
        (~ok).alias("quarantined"),
    )
    return Parsed(good, bad, combined, tuple(typed))


def store_parsed(parsed: Parsed, table_path: str) -> Parsed:
    """Write good rows and quarantine as one table, partitioned by side.

    The text is parsed once; both sides are read back from the stored
    version, and each read touches only its own partition.
    """
    from neighborly.sources.tables import publish

    version = publish(parsed.lines, table_path, partition_by=["quarantined"])
    stored = parsed.lines.sparkSession.read.schema(parsed.lines.schema).parquet(version)
    good = stored.where(~F.col("quarantined")).select("line_no", *parsed.columns)
    bad = stored.where(F.col("quarantined")).select("line_no", "line", "reason")
    return Parsed(good, bad, stored, parsed.columns)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain text export (any Hadoop file system or object store URI).

    Each line gets a ``line_no`` that is unique and follows file order within
    each file, without a global sort.
    """
    text = spark.read.text(path)
    return text.select(
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line")
    )


def read_lines_in_place(spark: SparkSession, path: str) -> DataFrame:
    """Read text files with ``line_no`` telling the place of each line, however the files are split.

    It is the file's path, where the task's part of the file starts, and a number
    that rises within the part, so it sorts lines as the files hold them, files by
    name.  LF, CR and CRLF end a line.  A line that is not valid UTF-8 is read
    with one character for each byte.
    """
    text = spark.read.text(path)
    place = F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("row"))
    value = F.col("value")
    readable = F.when(F.is_valid_utf8(value), value).otherwise(F.decode(value.cast("binary"), "ISO-8859-1"))
    return text.select(place.alias("line_no"), readable.alias("line"))


def _typed(lines: DataFrame, fields: Column, min_fields: int = 3) -> Parsed:
    f = fields
    f0, f1, f2, f3 = (F.get(f, i) for i in range(4))
    reason = (
        F.when(F.size(f) < min_fields, F.lit("too_few_fields"))
        .when(~is_long(f0), F.lit("bad_user_id"))
        .when(~is_long(f1), F.lit("bad_item_id"))
        .when(~is_finite_decimal(f2), F.lit("bad_rating"))
    )
    staged = lines.select(
        "line_no",
        "line",
        f0.alias("f0"),
        f1.alias("f1"),
        f2.alias("f2"),
        f3.alias("f3"),
        F.when(F.col("line").isNull(), F.lit("null_line")).otherwise(reason).alias("reason"),
    )
    typed = {
        "user_id": F.col("f0").try_cast("bigint"),
        "item_id": F.col("f1").try_cast("bigint"),
        "rating": F.col("f2").try_cast("double"),
        "rated_at": epoch_seconds_or_null(F.col("f3")),
    }
    return split_parsed(staged, "reason", typed)


def parse_whitespace_ratings(lines: DataFrame) -> Parsed:
    """``user item rating [epoch seconds] [junk…]`` split on runs of white space."""
    return _typed(lines, whitespace_fields(F.col("line")))


def parse_colon_ratings(lines: DataFrame) -> Parsed:
    """``user::item::rating::epoch seconds``; each field is trimmed of white space."""
    fields = F.transform(literal_fields(F.col("line"), "::"), strip_ws)
    return _typed(lines, fields)


RATING_LINES_GOOD_SQL = r"""
WITH s AS (
  SELECT line_no, line, regexp_extract_all(line, '[^ \t\r\n]+') AS f FROM rating_lines
)
SELECT line_no, CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS item_id,
       CAST(f[3] AS DOUBLE) AS rating,
       CASE WHEN regexp_full_match(coalesce(f[4], ''), '[+-]?[0-9]+')
            THEN to_timestamp(CAST(f[4] AS BIGINT)) END AS rated_at
FROM s
WHERE len(f) >= 3
  AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(TRY_CAST(f[3] AS DOUBLE))
"""

RATING_DAT_LINES_GOOD_SQL = r"""
WITH s AS (
  SELECT line_no, list_transform(string_split(line, '::'), lambda v: trim(v, ' ' || chr(9) || chr(10) || chr(13))) AS f
  FROM rating_dat_lines
)
SELECT line_no, CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS item_id,
       CAST(f[3] AS DOUBLE) AS rating,
       CASE WHEN regexp_full_match(coalesce(f[4], ''), '[+-]?[0-9]+')
            THEN to_timestamp(CAST(f[4] AS BIGINT)) END AS rated_at
FROM s
WHERE len(f) >= 3
  AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(TRY_CAST(f[3] AS DOUBLE))
"""
