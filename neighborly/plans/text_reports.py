"""The similar-movie reports, straight from text files.

Ratings and catalogues are files or folders of text on any file system that
Spark reads (``file://``, ``hdfs://``, ``s3a://``).  Each file is parsed once: typed
rows and bad lines, with the reason, are stored, and all reports read the typed rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neighborly.operators import content
from neighborly.operators.neighbors import target_candidates, thresholded, top_k
from neighborly.operators.similarity import target_similarity
from neighborly.session import storage_root
from neighborly.sources.catalogs import latest_per_item, parse_colon_catalog, parse_pipe_catalog
from neighborly.sources.tables import publish_and_read
from neighborly.sources.text_ratings import (
    Parsed,
    parse_colon_ratings,
    parse_whitespace_ratings,
    read_lines_in_place,
    store_parsed,
)

USER_PARTITIONS = 100


@dataclass(frozen=True)
class Report:
    """One report: whose neighbours, by which measure, and what reorders them.

    ``flags`` is the first and last genre flag that counts.  Reports by
    ``genres`` read the ``::`` files, all others the whitespace and pipe files.
    """

    name: str
    measure: str
    target: int
    min_score: float
    min_support: int
    flags: tuple[int, int] | None = None
    genres: bool = False


REPORTS = (
    Report("pearson", "pearson", 50, 0.5, 10),
    Report("cosine_flags", "cosine", 50, 0.97, 50, flags=(0, 17)),
    Report("half_centered_flags", "half_centered", 50, 0.7, 50, flags=(1, 17)),
    Report("cosine_genres", "cosine", 260, 0.96, 1000, genres=True),
)


def report_rows(report: Report, ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The rows of one report from typed ratings and one row per movie."""
    pairs = target_similarity(ratings, report.target, report.measure)
    top = top_k(thresholded(target_candidates(pairs, report.target), report.min_score, report.min_support), k)
    if report.genres:
        top = content.rerank(content.genre_scores(top, movies))
    elif report.flags:
        top = content.rerank(content.flag_scores(top, movies, *report.flags))
    else:
        top = top.withColumns({"content_score": F.lit(None).cast("long"), "final_rank": F.lit(None).cast("int")})
    return content.with_titles(top, movies, target_title=True).select(
        F.lit(report.name).alias("report"),
        "target_id",
        "target_title",
        "sim_rank",
        "final_rank",
        "item_id",
        "title",
        "score",
        "support",
        "content_score",
    )


def reports_from_text_files(
    spark: SparkSession,
    ratings: str,
    catalog: str,
    colon_ratings: str,
    colon_catalog: str,
    reports: Iterable[Report] = REPORTS,
    k: int = 10,
    user_partitions: int = USER_PARTITIONS,
) -> DataFrame:
    """Write all reports as one table and return it.

    ``ratings`` (fields between white space) and ``catalog`` (fields between
    pipes) are paths, and so are the two with fields between ``::``.  A movie on
    several catalogue lines has the title and genres of the last.  Ratings are
    dealt to ``user_partitions`` tasks by user before movies are paired; their
    order, and how files are split, changes nothing.
    """
    root = storage_root(spark)

    def parsed(path: str, parse, name: str) -> Parsed:
        return store_parsed(parse(read_lines_in_place(spark, path)), f"{root}/text_reports_{name}")

    reports, sources = list(reports), {}
    if not all(report.genres for report in reports):
        movies = latest_per_item(parsed(catalog, parse_pipe_catalog, "catalog").good, ["title", "flags"])
        sources[False] = parsed(ratings, parse_whitespace_ratings, "ratings").good, movies
    if any(report.genres for report in reports):
        movies = latest_per_item(parsed(colon_catalog, parse_colon_catalog, "colon_catalog").good, ["title", "genres"])
        sources[True] = parsed(colon_ratings, parse_colon_ratings, "colon_ratings").good, movies
    rows = None
    for report in reports:
        rated, movies = sources[report.genres]
        dealt = rated.select("user_id", "item_id", "rating").repartition(user_partitions, "user_id")
        found = report_rows(report, dealt, movies, k)
        rows = found if rows is None else rows.unionByName(found)
    return publish_and_read(rows, f"{root}/text_reports")
