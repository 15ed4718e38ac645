"""Movie catalogues from their line-oriented exports.

* Pipe form: 24 fields — id, title, release date, (empty), link, then nineteen
  genre flags 0/1.
* ``::`` form: id, title, and the genre names joined by pipes.

Titles keep only ASCII characters.  A line that does not parse goes to a
quarantine with a reason.  When an id appears on several good lines, the line
with the largest ``line_no`` wins; :func:`duplicate_ids` reports all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neighborly.functions.content import N_FLAGS
from neighborly.functions.text import ascii_only, is_long, literal_fields, rstrip_ws, strip_ws
from neighborly.sources.text_ratings import Parsed, split_parsed

# Genre names of the nineteen flag positions of the pipe catalogue, in order.
FLAG_GENRES = [
    "Unlisted", "Action", "Adventure", "Animated", "Family", "Comedy", "Crime",
    "Documentary", "Drama", "Fantasy", "Noir", "Horror", "Musical", "Mystery",
    "Romance", "Sci-Fi", "Thriller", "War", "Western",
]

FLAG_FIELDS_START = 5
PIPE_FIELDS = FLAG_FIELDS_START + N_FLAGS


def parse_pipe_catalog(lines: DataFrame) -> Parsed:
    """Good lines as (line_no, item_id, title, flags array<int>) plus quarantine."""
    f = literal_fields(F.col("line"), "|")
    flag_texts = F.transform(
        F.sequence(F.lit(FLAG_FIELDS_START), F.lit(PIPE_FIELDS - 1)), lambda i: strip_ws(F.get(f, i))
    )
    id_text = strip_ws(F.get(f, 0))
    reason = (
        F.when(F.col("line").isNull(), F.lit("null_line"))
        .when(F.size(f) < PIPE_FIELDS, F.lit("too_few_fields"))
        .when(~is_long(id_text), F.lit("bad_item_id"))
        .when(~F.forall(flag_texts, lambda v: v.isin("0", "1")), F.lit("bad_flag"))
    )
    staged = lines.select(
        "line_no",
        "line",
        id_text.alias("id_text"),
        ascii_only(F.get(f, 1)).alias("title"),
        flag_texts.alias("flag_texts"),
        reason.alias("reason"),
    )
    typed = {
        "item_id": F.col("id_text").try_cast("bigint"),
        "title": F.col("title"),
        "flags": F.transform("flag_texts", lambda v: v.try_cast("int")),
    }
    return split_parsed(staged, "reason", typed)


def parse_colon_catalog(lines: DataFrame) -> Parsed:
    """Good lines as (line_no, item_id, title, genres array<string>) plus quarantine.

    Genres come from the third ``::`` field split on pipes, each name with
    trailing white space removed, in file order with repeats kept; an empty
    field gives one empty name.  Later fields are ignored.
    """
    f = literal_fields(F.col("line"), "::")
    id_text = strip_ws(F.get(f, 0))
    reason = (
        F.when(F.col("line").isNull(), F.lit("null_line"))
        .when(F.size(f) < 3, F.lit("too_few_fields"))
        .when(~is_long(id_text), F.lit("bad_item_id"))
    )
    staged = lines.select(
        "line_no",
        "line",
        id_text.alias("id_text"),
        ascii_only(F.get(f, 1)).alias("title"),
        F.transform(literal_fields(F.get(f, 2), "|"), rstrip_ws).alias("genres"),
        reason.alias("reason"),
    )
    typed = {"item_id": F.col("id_text").try_cast("bigint"), "title": F.col("title"), "genres": F.col("genres")}
    return split_parsed(staged, "reason", typed)


def latest_per_item(good: DataFrame, value_cols: list[str]) -> DataFrame:
    """One row per item_id: the good line with the largest line_no."""
    latest = F.max_by(F.struct(*value_cols), F.col("line_no")).alias("v")
    return good.groupBy("item_id").agg(latest, F.max("line_no").alias("line_no")).select(
        "item_id", *[F.col(f"v.{c}").alias(c) for c in value_cols], "line_no"
    )


def pipe_catalog(lines: DataFrame) -> DataFrame:
    """item_id, title, flags, line_no — one row per movie of the pipe catalogue."""
    return latest_per_item(parse_pipe_catalog(lines).good, ["title", "flags"])


def colon_catalog(lines: DataFrame) -> DataFrame:
    """item_id, title, genres, line_no — one row per movie of the ``::`` catalogue."""
    return latest_per_item(parse_colon_catalog(lines).good, ["title", "genres"])


def duplicate_ids(good: DataFrame, catalog: str) -> DataFrame:
    """Ids on more than one good line, with their titles in line order.

    The titles of one id are gathered into an array; the number of lines per
    id is small by nature (a catalogue lists a movie a handful of times), and
    the groups are built after a partial count so only repeated ids move.
    """
    counts = good.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_lines")).where(
        F.col("n_lines") > 1
    )
    repeated = good.join(counts, "item_id", "left_semi")
    return repeated.groupBy("item_id").agg(
        F.lit(catalog).alias("catalog"),
        F.count(F.lit(1)).alias("n_lines"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
        F.transform(
            F.array_sort(F.collect_list(F.struct("line_no", "title"))), lambda s: s["title"]
        ).alias("titles"),
    ).select("catalog", "item_id", "n_lines", "first_line_no", "last_line_no", "titles")


# DuckDB forms of the catalogue readers (good lines, one row per movie).
PIPE_GOOD_LINES_SQL = r"""
SELECT line_no, CAST(trim(f[1], ' ' || chr(9) || chr(10) || chr(13)) AS BIGINT) AS item_id,
       regexp_replace(f[2], '[^\x00-\x7F]', '', 'g') AS title,
       list_transform(f[6:24], lambda v: CAST(trim(v, ' ' || chr(9) || chr(10) || chr(13)) AS INTEGER)) AS flags
FROM (SELECT line_no, string_split(line, '|') AS f FROM movie_lines)
WHERE len(f) >= 24
  AND regexp_full_match(trim(f[1], ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+')
  AND TRY_CAST(trim(f[1], ' ' || chr(9) || chr(10) || chr(13)) AS BIGINT) IS NOT NULL
  AND list_bool_and(list_transform(f[6:24], lambda v: trim(v, ' ' || chr(9) || chr(10) || chr(13)) IN ('0', '1')))
"""

COLON_GOOD_LINES_SQL = r"""
SELECT line_no, CAST(trim(f[1], ' ' || chr(9) || chr(10) || chr(13)) AS BIGINT) AS item_id,
       regexp_replace(f[2], '[^\x00-\x7F]', '', 'g') AS title,
       list_transform(string_split(f[3], '|'), lambda g: regexp_replace(g, '[ \t\n\r\x0b\x0c]+$', '')) AS genres
FROM (SELECT line_no, string_split(line, '::') AS f FROM movie_dat_lines)
WHERE len(f) >= 3
  AND regexp_full_match(trim(f[1], ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+')
  AND TRY_CAST(trim(f[1], ' ' || chr(9) || chr(10) || chr(13)) AS BIGINT) IS NOT NULL
"""

PIPE_CATALOG_SQL = f"""
SELECT item_id, arg_max(title, line_no) AS title, arg_max(flags, line_no) AS flags, max(line_no) AS line_no
FROM ({PIPE_GOOD_LINES_SQL}) GROUP BY item_id
"""

COLON_CATALOG_SQL = f"""
SELECT item_id, arg_max(title, line_no) AS title, arg_max(genres, line_no) AS genres, max(line_no) AS line_no
FROM ({COLON_GOOD_LINES_SQL}) GROUP BY item_id
"""

CATALOG_DUPLICATE_IDS_SQL = f"""
SELECT catalog, item_id, count(*) AS n_lines, min(line_no) AS first_line_no, max(line_no) AS last_line_no,
       list(title ORDER BY line_no) AS titles
FROM (SELECT 'pipe' AS catalog, item_id, line_no, title FROM ({PIPE_GOOD_LINES_SQL})
      UNION ALL
      SELECT 'colons' AS catalog, item_id, line_no, title FROM ({COLON_GOOD_LINES_SQL}))
GROUP BY catalog, item_id HAVING count(*) > 1
"""
