"""Approximate, graph and model jobs over the current ratings.

The time-based hold-out splits the current ratings at rated_at 2026-10-01
00:00 UTC: earlier rows train, later rows test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neighborly.functions.time import utc_date
from neighborly.operators.approx import (
    approx_distinct_raters,
    approx_quantiles,
    minhash_pairs,
    monthly_heavy_hitters,
    rater_sketches,
    sampled_cosine_pairs,
)
from neighborly.operators.current import is_valid_event, valid_distinct_events
from neighborly.operators.graph import connected_components
from neighborly.operators.models import (
    best_unrated,
    bias_table,
    factor_predictions,
    fit_biases,
    fit_numbered,
    knn_predictions,
    knn_user_top_n,
)
from neighborly.operators.neighbors import thresholded
from neighborly.operators.similarity import item_similarity
from neighborly.plans.similarity_jobs import current, events
from neighborly.session import storage_root
from neighborly.sources.tables import publish_and_read

SPLIT = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def _split(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Training and test rows, from ratings stored once because the models read them several times."""
    cur = current(spark, folder).select("user_id", "item_id", "rating", "rated_at")
    cur = publish_and_read(cur, f"{storage_root(spark)}/model_ratings")
    cut = F.lit(SPLIT).cast("timestamp")
    return cur.where(F.col("rated_at") < cut), cur.where(F.col("rated_at") >= cut)


# --- approximate ------------------------------------------------------------------------------


def approx_distinct_raters_per_item_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raters per movie, merged from one sketch a day."""
    valid = events(spark, folder).where(is_valid_event())
    return approx_distinct_raters(rater_sketches(valid, utc_date("rated_at").alias("day")))


def approx_rating_quantiles_per_item_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_quantiles(current(spark, folder))


def approx_heavy_hitter_items_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_heavy_hitters(valid_distinct_events(events(spark, folder)))


def minhash_similar_items_job(spark: SparkSession, folder: str) -> DataFrame:
    raters = current(spark, folder).select("user_id", "item_id")
    return minhash_pairs(raters)


def approx_cosine_pairs_sampled_job(spark: SparkSession, folder: str) -> DataFrame:
    return sampled_cosine_pairs(current(spark, folder))


def similarity_graph_components_job(spark: SparkSession, folder: str) -> DataFrame:
    storage_root(spark)
    sims = item_similarity(current(spark, folder).select("user_id", "item_id", "rating"))
    return connected_components(thresholded(sims, 0.95, 20).select("item_a", "item_b"))


# --- models -----------------------------------------------------------------------------------


def bias_baseline_model_job(spark: SparkSession, folder: str) -> DataFrame:
    train, _ = _split(spark, folder)
    mu, b_u, b_i = fit_biases(train)
    return bias_table(mu, b_u, b_i)


def item_knn_rating_prediction_job(spark: SparkSession, folder: str) -> DataFrame:
    train, test = _split(spark, folder)
    sims = item_similarity(train)
    return knn_predictions(train, test, sims)


def item_knn_holdout_rmse_job(spark: SparkSession, folder: str) -> DataFrame:
    p = item_knn_rating_prediction_job(spark, folder)
    err = F.col("prediction") - F.col("actual")
    return p.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count("prediction").alias("n_predicted"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
    )


def item_knn_user_top_n_job(spark: SparkSession, folder: str) -> DataFrame:
    train, _ = _split(spark, folder)
    return knn_user_top_n(train, item_similarity(train))


def als_test_predictions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings from 2026-10-01 on as the baseline and the factors fitted to earlier ones predict them."""
    return factor_predictions(*_split(spark, folder)).select("user_id", "item_id", "actual", "prediction")


def als_holdout_rmse_job(spark: SparkSession, folder: str) -> DataFrame:
    """How far the factor model and the baseline alone are from the ratings they should predict."""

    def rmse(name: str):
        return F.sqrt(F.avg(F.pow(F.col(name) - F.col("actual"), 2)))

    return factor_predictions(*_split(spark, folder)).agg(
        F.count(F.lit(1)).alias("n"), rmse("prediction").alias("rmse"), rmse("baseline").alias("baseline_rmse")
    )


def als_user_top_n_job(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Ten unrated movies per user with the highest predicted rating."""
    train, test = _split(spark, folder)
    model, user_numbers, item_numbers = fit_numbered(train)
    users = user_numbers.join(model.userFactors, F.col("user_number") == F.col("id")).select("user_id", "features")
    items = item_numbers.join(model.itemFactors, F.col("item_number") == F.col("id")).select("item_id", "features")
    return best_unrated(users, items, train.unionByName(test).select("user_id", "item_id"), n)


def implicit_feedback_factors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Factors fitted to who rated what (values ignored): kind, id and features.

    A user's vector times a movie's tells how well the movie fits the user, and
    two movies' vectors tell how far their raters overlap.
    """
    who = current(spark, folder).select("user_id", "item_id", F.lit(1.0).alias("rating"))
    model, user_numbers, item_numbers = fit_numbered(who, implicit=True)
    users = user_numbers.join(model.userFactors, F.col("user_number") == F.col("id"))
    items = item_numbers.join(model.itemFactors, F.col("item_number") == F.col("id"))
    return users.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), "features").unionByName(
        items.select(F.lit("item").alias("kind"), F.col("item_id").alias("id"), "features")
    )
