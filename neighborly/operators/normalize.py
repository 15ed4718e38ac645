"""Per-user means and centred ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUNDING = 1e-12  # a difference this small beside a rating is a rounding error


def user_means(ratings: DataFrame) -> DataFrame:
    """Mean rating of each user over all of the user's rows.

    A grouped aggregation with a partial step before the shuffle, so a user
    holding a large share of all rows costs one row per map task.
    """
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating")
    )


def centered() -> Column:
    """``rating`` minus ``mean_rating``; a mere rounding error counts as 0."""
    difference = F.col("rating") - F.col("mean_rating")
    return F.when(F.abs(difference) > ROUNDING * F.abs("rating"), difference).otherwise(0.0)


def centered_ratings(ratings: DataFrame) -> DataFrame:
    """Each rating with its user's mean (over all the user's rows) subtracted.

    The mean is a window over the user's rows: they are shuffled once, and not at
    all if they come partitioned by user.

    A user who rates everything alike has a mean that may be off by a rounding
    error; such differences count as 0.
    """
    mean = F.avg("rating").over(Window.partitionBy("user_id"))
    return ratings.where("user_id IS NOT NULL").withColumn("mean_rating", mean).select(
        "user_id",
        "item_id",
        "rating",
        "mean_rating",
        centered().alias("centered"),
    )


USER_MEANS_SQL = """
SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM current GROUP BY user_id
"""

CENTERED_RATINGS_SQL = """
SELECT c.user_id, c.item_id, c.rating, m.mean_rating, c.rating - m.mean_rating AS centered
FROM current c JOIN (SELECT user_id, avg(rating) AS mean_rating FROM current GROUP BY user_id) m
  USING (user_id)
"""
