"""Jobs over the rating event feed: current ratings, pairs, scores, neighbours.

Each job takes a session and the folder holding the input tables and returns
a lazy DataFrame; parameters default to the values the jobs are run with.
Jobs whose output is a table for later lookups also write it below the
shared storage folder (``spark.checkpoint.dir``) and return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neighborly.functions.scores import cosine
from neighborly.functions.time import utc_year
from neighborly.operators import content as content_ops
from neighborly.operators.current import (
    current_ratings,
    duplicate_events,
    rating_event_validation,
)
from neighborly.operators.neighbors import (
    both_directions,
    mutual_neighbors,
    neighbor_coverage,
    target_candidates,
    thresholded,
    top_k,
)
from neighborly.operators.normalize import centered_ratings, user_means
from neighborly.operators.pairs import co_ratings, dealt_co_ratings, pair_moments, user_pair_load
from neighborly.operators.similarity import (
    item_similarity,
    jaccard_similarity,
    target_similarity,
)
from neighborly.session import storage_root
from neighborly.sources.catalogs import colon_catalog, pipe_catalog
from neighborly.sources.tables import publish_and_read, read_table

TARGET = 50
MIN_SCORE = 0.5
MIN_SUPPORT = 10
K = 10


def events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ratings")


def current(spark: SparkSession, folder: str) -> DataFrame:
    """The current ratings: one valid, latest rating per user and movie."""
    return current_ratings(events(spark, folder))


def ratings_view(spark: SparkSession, folder: str) -> DataFrame:
    """user_id, item_id, rating of the current ratings."""
    return current(spark, folder).select("user_id", "item_id", "rating")


def pipe_movies(spark: SparkSession, folder: str) -> DataFrame:
    return pipe_catalog(read_table(spark, folder, "movie_lines"))


def colon_movies(spark: SparkSession, folder: str) -> DataFrame:
    return colon_catalog(read_table(spark, folder, "movie_dat_lines"))


# --- current ratings and their direct products -------------------------------------------


def current_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the current ratings as a stored table and return it."""
    path = f"{storage_root(spark)}/current_ratings"
    return publish_and_read(current(spark, folder), path)


def user_means_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_means(ratings_view(spark, folder))


def centered_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    return centered_ratings(ratings_view(spark, folder))


def rating_event_validation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the event quarantine as a stored table and return it."""
    path = f"{storage_root(spark)}/rating_event_quarantine"
    return publish_and_read(rating_event_validation(events(spark, folder)), path)


def duplicate_events_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_events(events(spark, folder))


# --- pairs and scores ---------------------------------------------------------------------


def co_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    return co_ratings(ratings_view(spark, folder))


def co_ratings_half_centered_job(spark: SparkSession, folder: str) -> DataFrame:
    return co_ratings(centered_ratings(ratings_view(spark, folder)), "rating", "centered")


def user_pair_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many co-ratings each user adds to the pairing stage."""
    return user_pair_load(ratings_view(spark, folder))


def pair_moments_job(spark: SparkSession, folder: str) -> DataFrame:
    return pair_moments(dealt_co_ratings(ratings_view(spark, folder)))


def similarity_cosine_job(spark: SparkSession, folder: str) -> DataFrame:
    return item_similarity(ratings_view(spark, folder), "cosine")


def similarity_pearson_job(spark: SparkSession, folder: str) -> DataFrame:
    return item_similarity(ratings_view(spark, folder), "pearson")


def similarity_half_centered_job(spark: SparkSession, folder: str) -> DataFrame:
    return item_similarity(ratings_view(spark, folder), "half_centered")


def similarity_adjusted_cosine_job(spark: SparkSession, folder: str) -> DataFrame:
    return item_similarity(ratings_view(spark, folder), "adjusted")


def similarity_jaccard_job(spark: SparkSession, folder: str) -> DataFrame:
    return jaccard_similarity(ratings_view(spark, folder))


def thresholded_pairs_job(
    spark: SparkSession, folder: str, min_score: float = MIN_SCORE, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Cosine-scored pairs beyond both thresholds; movies with too few raters are never paired."""
    return thresholded(item_similarity(ratings_view(spark, folder), min_support=min_support), min_score, min_support)


# --- neighbours of one target --------------------------------------------------------------


def target_pairs_job(spark: SparkSession, folder: str, target: int = TARGET) -> DataFrame:
    """All cosine-scored pairs with the target, via the anchored join."""
    return target_candidates(target_similarity(ratings_view(spark, folder), target), target)


def top_k_neighbors_job(
    spark: SparkSession,
    folder: str,
    target: int = TARGET,
    measure: str = "cosine",
    min_score: float = MIN_SCORE,
    min_support: int = MIN_SUPPORT,
    k: int = K,
) -> DataFrame:
    sims = target_similarity(ratings_view(spark, folder), target, measure)
    return top_k(thresholded(target_candidates(sims, target), min_score, min_support), k)


def content_flag_scores_job(
    spark: SparkSession, folder: str, first: int = 0, last: int = 18
) -> DataFrame:
    top = top_k_neighbors_job(spark, folder)
    scored = content_ops.flag_scores(top, pipe_movies(spark, folder), first, last)
    return scored.select("target_id", "item_id", "sim_rank", "content_score")


def content_genre_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    top = top_k_neighbors_job(spark, folder)
    scored = content_ops.genre_scores(top, colon_movies(spark, folder))
    return scored.select("target_id", "item_id", "sim_rank", "content_score")


def rerank_by_flags_job(spark: SparkSession, folder: str) -> DataFrame:
    return content_ops.rerank(content_flag_scores_job(spark, folder)).select(
        "target_id", "final_rank", "item_id", "sim_rank", "content_score"
    )


def rerank_by_genres_job(spark: SparkSession, folder: str) -> DataFrame:
    return content_ops.rerank(content_genre_scores_job(spark, folder)).select(
        "target_id", "final_rank", "item_id", "sim_rank", "content_score"
    )


def report_similarity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbour list with titles and a printable line; written as a table."""
    top = top_k_neighbors_job(spark, folder)
    titled = content_ops.with_titles(top, pipe_movies(spark, folder), target_title=True)
    report = titled.select(
        "target_id",
        "target_title",
        "sim_rank",
        "item_id",
        "title",
        "score",
        "support",
        content_ops.similarity_line(F.col("title"), F.col("score"), F.col("support")).alias("line"),
    )
    return publish_and_read(report, f"{storage_root(spark)}/report_similarity")


def report_reranked_job(spark: SparkSession, folder: str) -> DataFrame:
    """Re-ranked list with titles and a printable line; written as a table."""
    ranked = rerank_by_flags_job(spark, folder)
    titled = content_ops.with_titles(ranked, pipe_movies(spark, folder))
    report = titled.select(
        "target_id",
        "final_rank",
        "item_id",
        "title",
        "content_score",
        content_ops.reranked_line(F.col("title"), F.col("content_score")).alias("line"),
    )
    return publish_and_read(report, f"{storage_root(spark)}/report_reranked")


# --- neighbours of every movie -------------------------------------------------------------


def top_k_all(ratings: DataFrame, min_score: float = MIN_SCORE, min_support: int = MIN_SUPPORT, k: int = K):
    """Neighbour lists of all movies from ratings with one row per user and movie."""
    sims = thresholded(item_similarity(ratings, min_support=min_support), min_score, min_support)
    return top_k(both_directions(sims), k)


def top_k_all_items_job(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten of every movie, written as the serving lookup table."""
    table = top_k_all(ratings_view(spark, folder))
    return publish_and_read(table, f"{storage_root(spark)}/neighbor_table")


def mutual_neighbors_job(spark: SparkSession, folder: str) -> DataFrame:
    return mutual_neighbors(top_k_all(ratings_view(spark, folder)))


def neighbor_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    return neighbor_coverage(item_similarity(ratings_view(spark, folder)), MIN_SCORE, MIN_SUPPORT)


def target_similarity_by_year_job(spark: SparkSession, folder: str, target: int = TARGET) -> DataFrame:
    """Cosine neighbours of the target within each UTC year of rated_at.

    The year joins the user in the join key, so one anchored join covers all
    years at once: a user's ratings pair only with ratings of the same year.
    """
    cur = current(spark, folder).select(
        "user_id", "item_id", "rating", utc_year("rated_at").alias("year")
    )
    return _by_year(cur, target)


def _by_year(cur: DataFrame, target: int) -> DataFrame:
    t = cur.where(F.col("item_id") == target).select("year", "user_id", F.col("rating").alias("t_r"))
    others = cur.where(F.col("item_id") != target)
    joined = t.join(others, ["year", "user_id"])
    return (
        joined.groupBy("year", "item_id")
        .agg(
            F.count(F.lit(1)).alias("support"),
            F.sum(F.col("t_r") * F.col("rating")).alias("sxy"),
            F.sum(F.col("t_r") * F.col("t_r")).alias("stt"),
            F.sum(F.col("rating") * F.col("rating")).alias("soo"),
        )
        .select(
            F.col("year").cast("int").alias("year"),
            "item_id",
            cosine("sxy", "stt", "soo").alias("score"),
            "support",
        )
    )
