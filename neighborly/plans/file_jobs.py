"""Jobs over the line-oriented file exports: ingestion and the whole jobs.

The exports arrive as text lines (``line_no``, ``line``).  Ingestion types
the good lines, quarantines the rest with a reason, and writes both as
tables.  The whole jobs go from the rating and catalogue files straight to a
neighbour report; on these files every good line counts, repeats included,
so a user who rates a movie twice pairs both rows (bag semantics).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from neighborly.operators import content as content_ops
from neighborly.operators.neighbors import target_candidates, thresholded, top_k
from neighborly.operators.similarity import target_similarity
from neighborly.session import storage_root
from neighborly.sources.catalogs import (
    duplicate_ids,
    latest_per_item,
    parse_colon_catalog,
    parse_pipe_catalog,
)
from neighborly.sources.tables import publish, publish_and_read, read_table
from neighborly.sources.text_ratings import (
    Parsed,
    store_parsed,
    parse_colon_ratings,
    parse_whitespace_ratings,
    read_text_lines,
)


def _lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name).select("line_no", "line")


def _store_parsed(spark: SparkSession, parsed: Parsed, name: str) -> DataFrame:
    """Write typed rows and quarantine (one parse, one table); return the typed rows."""
    return store_parsed(parsed, f"{storage_root(spark)}/{name}").good


# --- ingestion ----------------------------------------------------------------------------


def ingest_rating_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ratings of the whitespace file; bad lines quarantined."""
    parsed = parse_whitespace_ratings(_lines(spark, folder, "rating_lines"))
    return _store_parsed(spark, parsed, "rating_lines_typed")


def ingest_rating_dat_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ratings of the ``::`` file; bad lines quarantined."""
    parsed = parse_colon_ratings(_lines(spark, folder, "rating_dat_lines"))
    return _store_parsed(spark, parsed, "rating_dat_lines_typed")


def _store_catalog(spark: SparkSession, parsed: Parsed, values: list[str], name: str, kind: str):
    root = storage_root(spark)
    stored = store_parsed(parsed, f"{root}/{name}_lines")
    publish(duplicate_ids(stored.good, kind), f"{root}/{name}_duplicate_ids")
    return publish_and_read(latest_per_item(stored.good, values), f"{root}/{name}")


def ingest_movie_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pipe catalogue: one row per movie with ASCII title and nineteen flags."""
    parsed = parse_pipe_catalog(_lines(spark, folder, "movie_lines"))
    return _store_catalog(spark, parsed, ["title", "flags"], "movies_pipe", "pipe")


def ingest_movie_dat_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """``::`` catalogue: one row per movie with ASCII title and genre names."""
    parsed = parse_colon_catalog(_lines(spark, folder, "movie_dat_lines"))
    return _store_catalog(spark, parsed, ["title", "genres"], "movies_colons", "colons")


def catalog_duplicate_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ids on more than one good line of either catalogue."""
    pipe = duplicate_ids(parse_pipe_catalog(_lines(spark, folder, "movie_lines")).good, "pipe")
    colons = duplicate_ids(
        parse_colon_catalog(_lines(spark, folder, "movie_dat_lines")).good, "colons"
    )
    return pipe.unionByName(colons)


# --- whole jobs ---------------------------------------------------------------------------


def _neighbors(ratings: DataFrame, target: int, measure: str, min_score: float, min_support: int, k: int):
    sims = target_similarity(ratings, target, measure)
    return top_k(thresholded(target_candidates(sims, target), min_score, min_support), k)


def _whitespace_inputs(spark: SparkSession, folder: str, name: str):
    """Parse the whitespace ratings and the pipe catalogue once each, storing
    typed rows and quarantine; later steps read the stored typed rows."""
    root = storage_root(spark)
    ratings = store_parsed(parse_whitespace_ratings(_lines(spark, folder, "rating_lines")), f"{root}/{name}_ratings")
    catalog = store_parsed(parse_pipe_catalog(_lines(spark, folder, "movie_lines")), f"{root}/{name}_catalog")
    return ratings.good, latest_per_item(catalog.good, ["title", "flags"])


def pearson_neighbors_report_job(
    spark: SparkSession,
    folder: str,
    target: int = 50,
    min_score: float = 0.5,
    min_support: int = 10,
    k: int = 10,
) -> DataFrame:
    """The ten movies whose co-rater Pearson score with the target is highest."""
    ratings, movies = _whitespace_inputs(spark, folder, "pearson_report")
    top = _neighbors(ratings, target, "pearson", min_score, min_support, k)
    report = content_ops.with_titles(top, movies, target_title=True).select(
        "target_id", "target_title", "sim_rank", "item_id", "title", "score", "support"
    )
    return publish_and_read(report, f"{storage_root(spark)}/pearson_neighbors_report")


def cosine_flags_reranked_report_job(
    spark: SparkSession,
    folder: str,
    target: int = 50,
    min_score: float = 0.97,
    min_support: int = 50,
    k: int = 10,
) -> DataFrame:
    """Cosine top ten of the target, re-ranked by shared flags 0 to 17."""
    ratings, movies = _whitespace_inputs(spark, folder, "cosine_flags_report")
    top = _neighbors(ratings, target, "cosine", min_score, min_support, k)
    scored = content_ops.flag_scores(top, movies, 0, 17)
    report = content_ops.with_titles(content_ops.rerank(scored), movies).select(
        "target_id", "final_rank", "item_id", "title", "content_score", "sim_rank", "score", "support"
    )
    return publish_and_read(report, f"{storage_root(spark)}/cosine_flags_reranked_report")


def half_centered_flags_reranked_report_job(
    spark: SparkSession,
    folder: str,
    target: int = 50,
    min_score: float = 0.7,
    min_support: int = 50,
    k: int = 10,
) -> DataFrame:
    """Half-centred top ten of the target and its re-ranking by flags 1 to 17.

    User means cover all of a user's good lines and are computed before the
    target's raters are picked.
    """
    ratings, movies = _whitespace_inputs(spark, folder, "half_centered_report")
    top = _neighbors(ratings, target, "half_centered", min_score, min_support, k)
    scored = content_ops.flag_scores(top, movies, 1, 17)
    report = content_ops.with_titles(content_ops.rerank(scored), movies).select(
        "target_id", "sim_rank", "final_rank", "item_id", "title", "score", "support", "content_score"
    )
    return publish_and_read(report, f"{storage_root(spark)}/half_centered_flags_reranked_report")


def cosine_genres_reranked_report_job(
    spark: SparkSession,
    folder: str,
    target: int = 260,
    min_score: float = 0.96,
    min_support: int = 1000,
    k: int = 10,
) -> DataFrame:
    """Cosine top ten of the target from the ``::`` files, re-ranked by genres."""
    root = storage_root(spark)
    parsed = store_parsed(parse_colon_ratings(_lines(spark, folder, "rating_dat_lines")), f"{root}/cosine_genres_report_ratings")
    catalog = store_parsed(parse_colon_catalog(_lines(spark, folder, "movie_dat_lines")), f"{root}/cosine_genres_report_catalog")
    movies = latest_per_item(catalog.good, ["title", "genres"])
    top = _neighbors(parsed.good, target, "cosine", min_score, min_support, k)
    scored = content_ops.genre_scores(top, movies)
    report = content_ops.with_titles(content_ops.rerank(scored), movies).select(
        "target_id", "final_rank", "item_id", "title", "content_score", "sim_rank", "score", "support"
    )
    return publish_and_read(report, f"{root}/cosine_genres_reranked_report")


def ratings_from_text(spark: SparkSession, path: str, layout: str = "whitespace") -> Parsed:
    """Parse a rating export at any Hadoop or object-store path (s3a://, hdfs://)."""
    lines = read_text_lines(spark, path)
    if layout == "whitespace":
        return parse_whitespace_ratings(lines)
    if layout == "colons":
        return parse_colon_ratings(lines)
    raise ValueError(f"unknown layout {layout!r}")

