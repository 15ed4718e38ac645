"""Similarity jobs over the stand-in ratings built from order tables.

Customers rate part groups (see ``sources.derived``).  Scores are rounded to
six decimals before any threshold or ordering, so ties and cut-offs do not
depend on the last bits of floating-point sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from neighborly.operators import content as content_ops
from neighborly.operators.neighbors import both_directions, target_candidates, thresholded, top_k
from neighborly.operators.similarity import item_similarity, target_similarity
from neighborly.session import storage_root
from neighborly.sources.derived import derived_items, derived_ratings
from neighborly.sources.tables import publish_and_read, read_table

TARGET = 50
DIGITS = 6
MIN_SUPPORT = 3
# Score thresholds: cosine scores sit high on these ratings, the centred ones low.
MIN_SCORE = {"cosine": 0.82, "pearson": 0.02, "half_centered": 0.02, "adjusted": 0.02}
K = 10


def derived_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    return derived_ratings(read_table(spark, folder, "orders"), read_table(spark, folder, "lineitem"))


def derived_items_job(spark: SparkSession, folder: str) -> DataFrame:
    return derived_items(read_table(spark, folder, "part"))


def derived_all_pairs_cosine_job(spark: SparkSession, folder: str) -> DataFrame:
    return item_similarity(derived_ratings_job(spark, folder), "cosine", digits=DIGITS)


def derived_top10(spark: SparkSession, folder: str, measure: str, target: int = TARGET) -> DataFrame:
    sims = target_similarity(derived_ratings_job(spark, folder), target, measure, digits=DIGITS)
    return top_k(thresholded(target_candidates(sims, target), MIN_SCORE[measure], MIN_SUPPORT), K)


def derived_cosine_top10_job(spark: SparkSession, folder: str) -> DataFrame:
    return derived_top10(spark, folder, "cosine")


def derived_pearson_top10_job(spark: SparkSession, folder: str) -> DataFrame:
    return derived_top10(spark, folder, "pearson")


def derived_half_centered_top10_job(spark: SparkSession, folder: str) -> DataFrame:
    return derived_top10(spark, folder, "half_centered")


def derived_adjusted_cosine_top10_job(spark: SparkSession, folder: str) -> DataFrame:
    return derived_top10(spark, folder, "adjusted")


def derived_flags_rerank_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cosine top ten of item 50 re-ranked by shared flags 0 to 17."""
    top = derived_cosine_top10_job(spark, folder)
    scored = content_ops.flag_scores(top, derived_items_job(spark, folder), 0, 17)
    return content_ops.rerank(scored).select(
        "target_id", "final_rank", "item_id", "sim_rank", "content_score"
    )


def derived_genres_rerank_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cosine top ten of item 50 re-ranked by equal genre names."""
    top = derived_cosine_top10_job(spark, folder)
    scored = content_ops.genre_scores(top, derived_items_job(spark, folder))
    return content_ops.rerank(scored).select(
        "target_id", "final_rank", "item_id", "sim_rank", "content_score"
    )


def derived_top_k_all_items_job(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten cosine neighbours of every derived item, written as a table."""
    sims = thresholded(
        derived_all_pairs_cosine_job(spark, folder), MIN_SCORE["cosine"], MIN_SUPPORT
    )
    table = top_k(both_directions(sims), K)
    return publish_and_read(table, f"{storage_root(spark)}/derived_neighbor_table")

