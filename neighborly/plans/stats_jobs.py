"""Descriptive statistics over the current ratings, the feed and the catalogues.

All are grouped aggregations with partial (map-side) steps; joins to the
catalogue use the catalogue's id as key and leave the strategy to Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from neighborly.functions.time import utc_date
from neighborly.operators.content import genre_disagreements, genre_neighbors
from neighborly.operators.current import distinct_events, recency_key, valid_distinct_events
from neighborly.operators.normalize import centered_ratings
from neighborly.plans.similarity_jobs import colon_movies, current, events, pipe_movies

MIN_RATINGS_FOR_TOP = 50
LATE_AFTER_SECONDS = 3600


def _distinct_genres(movies: DataFrame) -> DataFrame:
    """(item_id, genre) with each movie's names made distinct."""
    return movies.select("item_id", F.explode(F.array_distinct("genres")).alias("genre"))


def item_rating_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    cur = current(spark, folder)
    return cur.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
        F.coalesce(F.stddev_pop("rating"), F.lit(0.0)).alias("sd_rating"),
        F.sum("n_events").alias("n_events"),
    )


def user_activity_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: current ratings, their mean, all valid events and their span.

    The current ratings carry each pair's event count; the first and last
    rated_at over all valid events come from the same distinct-event pass.
    """
    ev = valid_distinct_events(events(spark, folder)).withColumn("key", recency_key())
    per_pair = ev.groupBy("user_id", "item_id").agg(
        F.max_by("rating", "key").alias("rating"),
        F.count(F.lit(1)).alias("n_events"),
        F.min("rated_at").alias("first_at"),
        F.max("rated_at").alias("last_at"),
    )
    return per_pair.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
        F.sum("n_events").alias("n_events"),
        F.min("first_at").alias("first_rated_at"),
        F.max("last_at").alias("last_rated_at"),
    )


def genre_rating_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    genres = _distinct_genres(colon_movies(spark, folder))
    per_item = current(spark, folder).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )
    joined = genres.join(per_item, "item_id", "left")
    return joined.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_ratings"),
        F.try_divide(F.sum("s"), F.sum("n")).alias("mean_rating"),
    )


def genre_cooccurrence_job(spark: SparkSession, folder: str) -> DataFrame:
    """Movies per pair of different genre names given together.

    Pairs are formed within one movie's (short, distinct) genre list.
    """
    g = colon_movies(spark, folder).select("item_id", F.array_sort(F.array_distinct("genres")).alias("g"))
    pairs = g.select(
        F.explode(
            F.flatten(
                F.transform(
                    "g",
                    lambda a, i: F.transform(
                        F.slice("g", i + 2, F.greatest(F.size("g") - i - 1, F.lit(0))),
                        lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")),
                    ),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy(F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b")).agg(
        F.count(F.lit(1)).alias("n_movies")
    )


def top_items_per_genre_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    movies = colon_movies(spark, folder)
    stats = current(spark, folder).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating")
    ).where(F.col("n_ratings") >= MIN_RATINGS_FOR_TOP)
    cand = _distinct_genres(movies).join(stats, "item_id").join(
        movies.select("item_id", "title"), "item_id"
    )
    order = Window.partitionBy("genre").orderBy(
        F.col("mean_rating").desc(), F.col("n_ratings").desc(), F.col("item_id").asc()
    )
    return (
        cand.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("genre", "rank", "item_id", "title", "mean_rating", "n_ratings")
    )


def daily_item_rating_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    ev = valid_distinct_events(events(spark, folder))
    return ev.groupBy("item_id", utc_date("rated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_events"), F.avg("rating").alias("mean_rating")
    )


def user_genre_affinity_job(spark: SparkSession, folder: str) -> DataFrame:
    cen = centered_ratings(current(spark, folder).select("user_id", "item_id", "rating"))
    genres = _distinct_genres(colon_movies(spark, folder))
    return cen.join(genres, "item_id").groupBy("user_id", "genre").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("centered").alias("affinity")
    )


def ingestion_lag_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    ev = distinct_events(
        events(spark, folder).where(F.col("rated_at").isNotNull()).select(
            "event_id", "rated_at", "ingested_at"
        )
    )
    lag = F.unix_micros("ingested_at").cast("double") / 1e6 - F.unix_micros("rated_at").cast("double") / 1e6
    return (
        ev.select(utc_date("ingested_at").alias("day"), lag.alias("lag"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.max("lag").alias("max_lag_s"),
            F.count(F.when(F.col("lag") > LATE_AFTER_SECONDS, 1)).alias("n_late"),
        )
    )


def catalog_genre_agreement_job(spark: SparkSession, folder: str) -> DataFrame:
    """Movies whose pipe-catalogue flags and ``::`` genre names disagree."""
    return genre_disagreements(pipe_movies(spark, folder), colon_movies(spark, folder))


def content_neighbors_cold_start_job(
    spark: SparkSession, folder: str, max_ratings: int = 5, k: int = 10
) -> DataFrame:
    """Genre-based fallback neighbours for movies with fewer than five ratings."""
    movies = colon_movies(spark, folder).select("item_id", "genres")
    popularity = current(spark, folder).groupBy("item_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    targets = (
        movies.join(popularity, "item_id", "left")
        .where(F.coalesce(F.col("n_ratings"), F.lit(0)) < max_ratings)
        .select("item_id")
    )
    return genre_neighbors(movies, popularity, targets, k)


def orphan_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rated movies that the catalogue lacks; ratings are counted before the join, one row a movie."""
    counts = current(spark, folder).groupBy("item_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    return counts.join(pipe_movies(spark, folder).select("item_id"), "item_id", "left_anti")


def unrated_catalog_items_job(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue movies without a current rating."""
    rated = current(spark, folder).select("item_id").distinct()
    return pipe_movies(spark, folder).join(rated, "item_id", "left_anti").select("item_id", "title")


def rating_value_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rating values with count and share of all current ratings.

    The total is a one-row aggregate, so broadcasting it is bounded by
    construction.
    """
    counts = current(spark, folder).groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("total")).withColumn("one", F.lit(1))
    return (
        counts.withColumn("one", F.lit(1))
        .join(F.broadcast(total), "one")
        .select("rating", "n", (F.col("n") / F.col("total")).alias("share"))
    )


# DuckDB forms, over ``current`` (the current ratings) and ``colon_movies``.
ITEM_RATING_STATS_SQL = """
SELECT item_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
       coalesce(stddev_pop(rating), 0.0) AS sd_rating, sum(n_events) AS n_events
FROM current GROUP BY item_id
"""

RATING_VALUE_HISTOGRAM_SQL = """
SELECT rating, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM current GROUP BY rating
"""

DAILY_ITEM_RATING_COUNTS_SQL = """
SELECT item_id, CAST(timezone('UTC', rated_at) AS DATE) AS day, count(*) AS n_events, avg(rating) AS mean_rating
FROM (SELECT DISTINCT event_id, item_id, rating, rated_at FROM ratings
      WHERE item_id IS NOT NULL AND rating IS NOT NULL AND isfinite(rating) AND rated_at IS NOT NULL)
GROUP BY 1, 2
"""

INGESTION_LAG_DAILY_SQL = """
SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS day, count(*) AS n_events,
       max(epoch_us(ingested_at) / 1e6 - epoch_us(rated_at) / 1e6) AS max_lag_s,
       count(*) FILTER (WHERE epoch_us(ingested_at) / 1e6 - epoch_us(rated_at) / 1e6 > 3600) AS n_late
FROM (SELECT DISTINCT event_id, rated_at, ingested_at FROM ratings WHERE rated_at IS NOT NULL)
GROUP BY 1
"""

USER_ACTIVITY_STATS_SQL = """
SELECT c.user_id, c.n_ratings, c.mean_rating, e.n_events, e.first_rated_at, e.last_rated_at
FROM (SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM current GROUP BY user_id) c
JOIN (SELECT user_id, count(*) AS n_events, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
      FROM (SELECT DISTINCT event_id, user_id, rated_at FROM ratings
            WHERE item_id IS NOT NULL AND rating IS NOT NULL AND isfinite(rating) AND rated_at IS NOT NULL)
      GROUP BY user_id) e USING (user_id)
"""
