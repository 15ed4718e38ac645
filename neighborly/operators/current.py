"""From the rating event feed to one current rating per user and movie.

The feed repeats whole rows when an event is re-delivered, carries nulls and
non-finite values, and re-rates (user, movie) pairs later with new events.
Every other query on ratings starts from the current ratings built here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EVENT_COLUMNS = ["event_id", "user_id", "item_id", "rating", "rated_at", "ingested_at"]
CURRENT_COLUMNS = ["user_id", "item_id", "rating", "rated_at", "event_id", "n_events"]


def is_finite(value: Column) -> Column:
    """Not null, not NaN, not infinite."""
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf"))


def is_valid_event() -> Column:
    """Events usable as ratings: movie, finite rating and time all present.

    Out-of-range values such as 0 or 45 stay valid.
    """
    return (
        F.col("item_id").isNotNull()
        & is_finite(F.col("rating"))
        & F.col("rated_at").isNotNull()
    )


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id; copies of a re-delivered event are identical.

    Planned as an aggregation with a map-side partial step, so even an event
    copied into a third of all rows collapses before the shuffle.
    """
    return events.dropDuplicates(["event_id"])


def valid_distinct_events(events: DataFrame) -> DataFrame:
    """Distinct valid events, superseded re-ratings included."""
    cols = ["event_id", "user_id", "item_id", "rating", "rated_at"]
    return distinct_events(events.where(is_valid_event()).select(*cols))


# Offset that maps every 64-bit event id to a non-negative number below 10^20.
_ID_OFFSET = 2**63


def recency_key(rated_at: Column | str = "rated_at", event_id: Column | str = "event_id") -> Column:
    """One number ordered like (rated_at, event_id): micros·10^20 + shifted id.

    A single decimal key keeps "latest event, ties to the larger id" a plain
    ``max_by`` that Spark runs as a hash aggregation with a map-side step; a
    struct-valued key would force a sort-based aggregation.
    """
    rated_at = F.col(rated_at) if isinstance(rated_at, str) else rated_at
    event_id = F.col(event_id) if isinstance(event_id, str) else event_id
    micros = F.unix_micros(rated_at).cast("decimal(38,0)")
    shifted = event_id.cast("decimal(38,0)") + F.lit(str(_ID_OFFSET)).cast("decimal(38,0)")
    return (micros * F.lit(str(10**20)).cast("decimal(38,0)") + shifted).cast("decimal(38,0)")


def latest_columns(key: Column) -> list[Column]:
    """rating, rated_at and event_id of the row with the largest recency key."""
    return [
        F.max_by("rating", key).alias("rating"),
        F.max_by("rated_at", key).alias("rated_at"),
        F.max_by("event_id", key).alias("event_id"),
    ]


def current_ratings(events: DataFrame) -> DataFrame:
    """One row per (user_id, item_id): the valid event with the latest rated_at.

    Ties go to the larger event_id.  ``n_events`` counts the pair's distinct
    valid events.  Row order and ``ingested_at`` never matter.

    The rows come partitioned by user, so means, lists and joins per user need
    no shuffle of their own.
    """
    return (
        valid_distinct_events(events)
        .repartition("user_id")
        .withColumn("key", recency_key())
        .groupBy("user_id", "item_id")
        .agg(*latest_columns(F.col("key")), F.count(F.lit(1)).alias("n_events"))
        .select(*CURRENT_COLUMNS)
    )


def merge_current(stored: DataFrame, batch_events: DataFrame) -> DataFrame:
    """Upsert a batch of events into stored current ratings.

    Per (user_id, item_id) the stored row is replaced when the batch holds a
    later valid event (ties to the larger event_id); ``n_events`` adds the
    batch's distinct valid events not already counted.  The batch must not
    contain events already merged; callers keep that by merging disjoint
    slices of the feed (see ``plans.maintenance``).
    """
    return combine_current(stored.select(*CURRENT_COLUMNS).unionByName(current_ratings(batch_events)))


def combine_current(parts: DataFrame) -> DataFrame:
    """Fold partial current ratings of disjoint event sets into one table.

    Current ratings merge associatively: per (user, movie) the row with the
    latest (rated_at, event_id) wins and the event counts add.  Any split of
    the feed into disjoint parts, combined in any order, gives the same
    table; a grouped aggregation with a map-side step does the fold.
    """
    keyed = parts.select(*CURRENT_COLUMNS).withColumn("key", recency_key())
    return (
        keyed.groupBy("user_id", "item_id")
        .agg(*latest_columns(F.col("key")), F.sum("n_events").cast("bigint").alias("n_events"))
        .select(*CURRENT_COLUMNS)
    )


# Reasons for unusable or suspicious events, in the order they are checked.
REASONS = ["null_item_id", "null_rating", "non_finite_rating", "null_rated_at", "out_of_range"]


def rating_event_validation(events: DataFrame, low: float = 0.5, high: float = 5.0) -> DataFrame:
    """Quarantine of the event feed: one row per distinct flagged event.

    ``reason`` is the first of ``REASONS`` that applies; ``kept`` is true only
    for out-of-range values, which the current ratings keep.
    """
    rating = F.col("rating")
    reason = (
        F.when(F.col("item_id").isNull(), "null_item_id")
        .when(rating.isNull(), "null_rating")
        .when(~is_finite(rating), "non_finite_rating")
        .when(F.col("rated_at").isNull(), "null_rated_at")
        .when((rating < low) | (rating > high), "out_of_range")
    )
    flagged = events.select("event_id", "user_id", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
    return distinct_events(flagged).select(
        "event_id", "user_id", "reason", (F.col("reason") == "out_of_range").alias("kept")
    )


def duplicate_events(events: DataFrame) -> DataFrame:
    """Events delivered more than once, with their number of copies."""
    return (
        events.groupBy("event_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


# DuckDB form of the current ratings, used to check the Spark plan.
CURRENT_RATINGS_SQL = """
WITH ev AS (
  SELECT DISTINCT event_id, user_id, item_id, rating, rated_at
  FROM ratings
  WHERE item_id IS NOT NULL AND rating IS NOT NULL AND isfinite(rating)
    AND rated_at IS NOT NULL
), ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY user_id, item_id
                            ORDER BY rated_at DESC, event_id DESC) AS rn,
         count(*) OVER (PARTITION BY user_id, item_id) AS n_events
  FROM ev
)
SELECT user_id, item_id, rating, rated_at, event_id, n_events
FROM ranked WHERE rn = 1
"""

RATING_EVENT_VALIDATION_SQL = """
SELECT DISTINCT event_id, user_id, reason, reason = 'out_of_range' AS kept
FROM (
  SELECT event_id, user_id,
         CASE WHEN item_id IS NULL THEN 'null_item_id'
              WHEN rating IS NULL THEN 'null_rating'
              WHEN NOT isfinite(rating) THEN 'non_finite_rating'
              WHEN rated_at IS NULL THEN 'null_rated_at'
              WHEN rating < 0.5 OR rating > 5 THEN 'out_of_range' END AS reason
  FROM ratings
) WHERE reason IS NOT NULL
"""

DUPLICATE_EVENTS_SQL = """
SELECT event_id, count(*) AS copies FROM ratings GROUP BY event_id HAVING count(*) > 1
"""
