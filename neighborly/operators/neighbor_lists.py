"""Neighbour lists of every movie under several measures, and what they are good for."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from neighborly.operators.similarity import MEASURES

DIGITS = 6  # scores are rounded before they are compared


def neighbor_lists(
    scores: DataFrame,
    measures: Sequence[str] = MEASURES,
    min_score: float = 0.5,
    min_support: int = 10,
    k: int = 10,
) -> DataFrame:
    """measure, target_id, sim_rank, item_id, score, support: the best ``k`` neighbours of every movie.

    ``scores`` has one row per movie pair with a column for each measure, so
    all lists come from one table.  Thresholds are strict; ties go to the larger
    support and then to the smaller movie id.
    """
    measured = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.round(m, DIGITS).alias("score")) for m in measures]))
    pairs = (
        scores.where(F.col("support") > min_support)
        .select("item_a", "item_b", "support", measured.alias("m"))
        .where(F.col("m.score") > min_score)
    )
    ends = F.array(
        F.struct(F.col("item_a").alias("target_id"), F.col("item_b").alias("item_id")),
        F.struct(F.col("item_b").alias("target_id"), F.col("item_a").alias("item_id")),
    )
    order = Window.partitionBy("measure", "target_id").orderBy(F.desc("score"), F.desc("support"), "item_id")
    return (
        pairs.select("m.*", "support", F.explode(ends).alias("pair"))
        .select("measure", "score", "support", "pair.*")
        .withColumn("sim_rank", F.row_number().over(order))
        .where(F.col("sim_rank") <= k)
        .select("measure", "target_id", "sim_rank", "item_id", "score", "support")
    )


def list_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per movie, how many neighbours left its list and how many entered it.

    Both inputs have target_id and item_id.  A movie with a list on one side
    only has a length of 0 on the other.
    """
    both = old.select("target_id", "item_id", F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(
        new.select("target_id", "item_id", F.lit(0).alias("old"), F.lit(1).alias("new"))
    )
    listed = both.groupBy("target_id", "item_id").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    return listed.groupBy(F.col("target_id").alias("item_id")).agg(
        F.sum("old").alias("n_old"),
        F.sum("new").alias("n_new"),
        F.count_if(F.col("new") == 0).alias("n_left"),
        F.count_if(F.col("old") == 0).alias("n_entered"),
    )


def hit_rates(train: DataFrame, test: DataFrame, lists: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """How well each measure's neighbour lists foresee the movies that users rate next.

    ``train`` and ``test`` have user_id and item_id, one row per user and
    movie.  A user's suggestions are the movies on the lists of the movies rated
    in ``train``, without those movies themselves.  Only users on both sides
    count.  One row per measure; a ratio with divisor 0 is null.
    """
    train, test = train.select("user_id", "item_id"), test.select("user_id", "item_id")
    rated = train.join(test, "user_id", "left_semi")
    asked = test.join(train, "user_id", "left_semi")
    suggested = (
        rated.withColumnRenamed("item_id", "target_id")
        .join(lists.select("measure", "target_id", "item_id"), "target_id")
        .select("measure", "user_id", "item_id")
        .distinct()
        .join(rated, ["user_id", "item_id"], "left_anti")
    )
    hits = suggested.join(asked.withColumn("hit", F.lit(1)), ["user_id", "item_id"], "left")
    counts = hits.groupBy("measure").agg(F.count(F.lit(1)).alias("n_suggested"), F.count("hit").alias("n_hits"))
    whole = asked.agg(F.count_distinct("user_id").alias("n_users"), F.count(F.lit(1)).alias("n_test"))
    named = whole.withColumn("measure", F.explode(F.array(*map(F.lit, measures)))).join(counts, "measure", "left")
    n_suggested, n_hits = (F.coalesce(name, F.lit(0)).alias(name) for name in ("n_suggested", "n_hits"))
    return named.select("measure", "n_users", "n_test", n_suggested, n_hits).select(
        "*", F.try_divide("n_hits", "n_test").alias("recall"), F.try_divide("n_hits", "n_suggested").alias("precision")
    )


def neighbor_lists_sql(scores_sql: str, measures: Sequence[str] = MEASURES) -> str:
    """DuckDB form of :func:`neighbor_lists` with its default thresholds."""
    ends = " UNION ALL ".join(
        f"SELECT '{m}' AS measure, {a} AS target_id, {b} AS item_id, round({m}, {DIGITS}) AS score, support FROM scores"
        for m in measures
        for a, b in (("item_a", "item_b"), ("item_b", "item_a"))
    )
    return f"""
SELECT * FROM (WITH scores AS ({scores_sql})
SELECT measure, target_id, CAST(sim_rank AS INTEGER) AS sim_rank, item_id, score, support FROM (
  SELECT *, row_number() OVER (PARTITION BY measure, target_id ORDER BY score DESC, support DESC, item_id) AS sim_rank
  FROM ({ends}) WHERE score > 0.5 AND support > 10
) WHERE sim_rank <= 10)
"""


def list_changes_sql(old_sql: str, new_sql: str) -> str:
    """DuckDB form of :func:`list_changes`."""
    return f"""
SELECT coalesce(o.target_id, n.target_id) AS item_id, count(o.item_id) AS n_old, count(n.item_id) AS n_new,
       count(o.item_id) FILTER (n.item_id IS NULL) AS n_left, count(n.item_id) FILTER (o.item_id IS NULL) AS n_entered
FROM ({old_sql}) o FULL JOIN ({new_sql}) n ON o.target_id = n.target_id AND o.item_id = n.item_id
GROUP BY 1
"""


def hit_rates_sql(lists_sql: str, measures: Sequence[str] = MEASURES) -> str:
    """DuckDB form of :func:`hit_rates` over relations named train and test."""
    names = ", ".join(f"('{m}')" for m in measures)
    return f"""
SELECT * FROM (WITH lists AS ({lists_sql}),
rated AS (SELECT user_id, item_id FROM train WHERE user_id IN (SELECT user_id FROM test)),
asked AS (SELECT user_id, item_id FROM test WHERE user_id IN (SELECT user_id FROM train)),
suggested AS (
  SELECT DISTINCT l.measure, r.user_id, l.item_id FROM rated r JOIN lists l ON l.target_id = r.item_id
  WHERE NOT EXISTS (SELECT 1 FROM rated x WHERE x.user_id = r.user_id AND x.item_id = l.item_id)
),
counted AS (
  SELECT v.measure, (SELECT count(DISTINCT user_id) FROM asked) AS n_users, (SELECT count(*) FROM asked) AS n_test,
         (SELECT count(*) FROM suggested s WHERE s.measure = v.measure) AS n_suggested,
         (SELECT count(*) FROM suggested s JOIN asked a USING (user_id, item_id) WHERE s.measure = v.measure) AS n_hits
  FROM (VALUES {names}) v(measure)
)
SELECT *, n_hits / nullif(n_test, 0) AS recall, n_hits / nullif(n_suggested, 0) AS precision FROM counted)
"""
