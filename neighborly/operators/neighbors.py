"""Thresholds, candidate neighbours and top-k selection.

Top-k uses ``row_number`` over a window partitioned by target.  Spark plans a
partial group limit before the shuffle and a final one after it, so a target
with candidates in every map task still moves at most k rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NEIGHBOR_COLUMNS = ["target_id", "sim_rank", "item_id", "score", "support"]


def thresholded(pairs: DataFrame, min_score: float = 0.5, min_support: int = 10) -> DataFrame:
    """Pairs with score > min_score and support > min_support (both strict)."""
    return pairs.where((F.col("score") > min_score) & (F.col("support") > min_support))


def target_candidates(pairs: DataFrame, target: int) -> DataFrame:
    """Pairs containing ``target``, as (target_id, item_id = the other member)."""
    t = F.lit(target).cast("bigint")
    return pairs.where((F.col("item_a") == t) | (F.col("item_b") == t)).select(
        t.alias("target_id"),
        F.when(F.col("item_a") == t, F.col("item_b")).otherwise(F.col("item_a")).alias("item_id"),
        "score",
        "support",
    )


def both_directions(pairs: DataFrame) -> DataFrame:
    """Each pair as a candidate for both of its members."""
    fwd = pairs.select(
        F.col("item_a").alias("target_id"), F.col("item_b").alias("item_id"), "score", "support"
    )
    back = pairs.select(
        F.col("item_b").alias("target_id"), F.col("item_a").alias("item_id"), "score", "support"
    )
    return fwd.unionByName(back)


def top_k(candidates: DataFrame, k: int = 10, rank_col: str = "sim_rank") -> DataFrame:
    """Best k candidates per target: score desc, support desc, item_id asc."""
    order = Window.partitionBy("target_id").orderBy(
        F.col("score").desc(), F.col("support").desc(), F.col("item_id").asc()
    )
    return (
        candidates.withColumn(rank_col, F.row_number().over(order))
        .where(F.col(rank_col) <= k)
        .select("target_id", rank_col, "item_id", "score", "support")
    )


def neighbor_coverage(pairs: DataFrame, min_score: float = 0.5, min_support: int = 10) -> DataFrame:
    """Per movie: pairs it is in, trustworthy neighbours, and the best score."""
    ok = (F.col("score") > min_score) & (F.col("support") > min_support)
    return both_directions(pairs).groupBy(F.col("target_id").alias("item_id")).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count(F.when(ok, F.lit(1))).alias("n_neighbors"),
        F.max(F.when(ok, F.col("score"))).alias("best_score"),
    )


def mutual_neighbors(top: DataFrame) -> DataFrame:
    """Pairs where each movie is in the other's top list."""
    fwd = top.where(F.col("target_id") < F.col("item_id")).select(
        F.col("target_id").alias("item_a"),
        F.col("item_id").alias("item_b"),
        "score",
        "support",
        F.col("sim_rank").alias("rank_ab"),
    )
    back = top.where(F.col("item_id") < F.col("target_id")).select(
        F.col("item_id").alias("item_a"),
        F.col("target_id").alias("item_b"),
        F.col("sim_rank").alias("rank_ba"),
    )
    return fwd.join(back, ["item_a", "item_b"]).select(
        "item_a", "item_b", "score", "support", "rank_ab", "rank_ba"
    )


def top_k_sql(candidates_sql: str, k: int = 10) -> str:
    """DuckDB form of :func:`top_k` over a candidate query."""
    return f"""
SELECT target_id, CAST(sim_rank AS INTEGER) AS sim_rank, item_id, score, support FROM (
  SELECT *, row_number() OVER (PARTITION BY target_id
                               ORDER BY score DESC, support DESC, item_id ASC) AS sim_rank
  FROM ({candidates_sql})
) WHERE sim_rank <= {k}
"""


def target_candidates_sql(pairs_sql: str, target: int) -> str:
    return f"""
SELECT CAST({target} AS BIGINT) AS target_id,
       CASE WHEN item_a = {target} THEN item_b ELSE item_a END AS item_id, score, support
FROM ({pairs_sql}) WHERE item_a = {target} OR item_b = {target}
"""


def both_directions_sql(pairs_sql: str) -> str:
    return f"""
SELECT item_a AS target_id, item_b AS item_id, score, support FROM ({pairs_sql})
UNION ALL
SELECT item_b AS target_id, item_a AS item_id, score, support FROM ({pairs_sql})
"""
