"""Item-pair similarity measures over co-raters.

Every measure is column arithmetic over the sums of one ``groupBy(item_a,
item_b)``, so no Python runs per row and a single self-join feeds all four
rating-based measures at once (:func:`similarity_table`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neighborly.functions.scores import cosine, pearson, rounded
from neighborly.operators.normalize import centered, centered_ratings
from neighborly.operators.pairs import (
    anchored_co_ratings,
    by_pair,
    dealt_co_ratings,
    of_users,
    pair_moments,
    with_enough_raters,
)
from neighborly.session import storage_root

MEASURES = ("cosine", "pearson", "half_centered", "adjusted")
SCORE_COLUMNS = ["item_a", "item_b", "score", "support"]


def score_moments(moments: DataFrame, measure: str = "cosine", digits: int | None = None) -> DataFrame:
    """Turn pair sums into ``item_a, item_b, score, support``.

    ``cosine`` uses Σxy, Σx², Σy²; ``pearson`` uses all sums.  The centred
    measures are cosine over centred inputs, so they share the cosine formula.
    """
    if measure == "pearson":
        score = pearson("support", "sum_x", "sum_y", "sum_xx", "sum_yy", "sum_xy")
    elif measure in ("cosine", "half_centered", "adjusted"):
        score = cosine("sum_xy", "sum_xx", "sum_yy")
    else:
        raise ValueError(f"unknown measure {measure!r}; pick one of {MEASURES}")
    return moments.select("item_a", "item_b", rounded(score, digits).alias("score"), "support")


def _inputs(ratings: DataFrame, measure: str) -> tuple[DataFrame, Column, Column, list[str]]:
    """Rows, the x / y values a measure pairs, and the columns alike in all rows of a user."""
    raw = F.col("rating")
    if measure in ("cosine", "pearson"):
        return ratings.select("user_id", "item_id", "rating"), raw, raw, []
    if measure in ("half_centered", "adjusted"):
        rows = centered_ratings(ratings).drop("centered")
        return rows, raw if measure == "half_centered" else centered(), centered(), ["mean_rating"]
    raise ValueError(f"unknown measure {measure!r}; pick one of {MEASURES}")


def item_similarity(
    ratings: DataFrame,
    measure: str = "cosine",
    digits: int | None = None,
    min_support: int = 0,
) -> DataFrame:
    """Score every co-rated pair item_a < item_b of ``ratings``.

    ``ratings`` has ``user_id, item_id, rating``.  For ``half_centered`` the
    lower id is raw and the higher id centred by the user's mean; for
    ``adjusted`` both sides are centred.  Means always cover all of a user's
    rows, never a subset.

    With ``min_support``, only pairs with more co-raters than that are scored,
    and movies with too few ratings are never paired.  This needs ratings with
    one row per user and movie.
    """
    rows, x, y, per_user = _inputs(ratings, measure)
    if min_support:
        storage_root(rows.sparkSession)
        rows = with_enough_raters(rows.checkpoint(), min_support)
    moments = pair_moments(dealt_co_ratings(rows, x, y, per_user=per_user))
    return score_moments(moments.where(F.col("support") > min_support) if min_support else moments, measure, digits)


def target_similarity(
    ratings: DataFrame, target: int, measure: str = "cosine", digits: int | None = None
) -> DataFrame:
    """Scores of the pairs containing ``target`` only, via the anchored join.

    User means are computed over all ratings before the target's raters are
    picked, so the rows equal those of :func:`item_similarity`.
    """
    rows, x, y, _ = _inputs(ratings, measure)
    moments = pair_moments(anchored_co_ratings(rows, target, x, y))
    return score_moments(moments, measure, digits)


SUM_COLUMNS = [
    "support", "sum_x", "sum_y", "sum_xx", "sum_yy", "sum_xy",
    "sum_x_cy", "sum_cx_cx", "sum_cy_cy", "sum_cx_cy", "nz_cx", "nz_cy",
]


def pair_sums(
    ratings: DataFrame,
    materialize: bool = False,
    replaced: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """All per-pair sums the four measures need, from one self-join.

    ``ratings`` is normally a stored table, cheap to read twice, so the
    co-rating input is not checkpointed again unless ``materialize`` asks.

    ``nz_cx`` / ``nz_cy`` count co-raters with a non-zero centred value, so a
    centred sum of squares that is zero term by term stays exactly zero when
    the sums are later updated by differences.

    ``tasks`` is how many tasks sum up the pairs; by default their number decides.

    The sums over the ratings ``replaced`` are subtracted; their users count
    apart from those of ``ratings``, each with a mean of their own.
    """
    rows = centered_ratings(ratings.select("user_id", "item_id", "rating")).drop("centered")
    times = F.lit(1)
    if replaced is not None:
        old = centered_ratings(replaced.select("user_id", "item_id", "rating")).drop("centered")
        rows = of_users(rows, 1).unionByName(of_users(old, -1))
        times = F.col("user_id.times")
    co = dealt_co_ratings(
        rows,
        extra={"c": (centered(), centered())},
        per_user=["mean_rating"],
        materialize=materialize,
        tasks=tasks,
    )
    x, y, cx, cy = F.col("x"), F.col("y"), F.col("c_a"), F.col("c_b")
    summed = {
        "support": F.lit(1),
        "sum_x": x, "sum_y": y, "sum_xx": x * x, "sum_yy": y * y, "sum_xy": x * y,
        "sum_x_cy": x * cy, "sum_cx_cx": cx * cx, "sum_cy_cy": cy * cy, "sum_cx_cy": cx * cy,
        "nz_cx": (cx != 0).cast("int"), "nz_cy": (cy != 0).cast("int"),
    }
    return by_pair(co).agg(*[F.sum(value * times).alias(name) for name, value in summed.items()]).drop("share")


def scores_from_sums(sums: DataFrame) -> DataFrame:
    """The four measures from the sums; also keeps the sums for later updates."""
    sq_cx = F.when(F.col("nz_cx") == 0, F.lit(0.0)).otherwise(F.col("sum_cx_cx"))
    sq_cy = F.when(F.col("nz_cy") == 0, F.lit(0.0)).otherwise(F.col("sum_cy_cy"))
    return sums.select(
        "item_a",
        "item_b",
        "support",
        cosine("sum_xy", "sum_xx", "sum_yy").alias("cosine"),
        pearson("support", "sum_x", "sum_y", "sum_xx", "sum_yy", "sum_xy").alias("pearson"),
        cosine("sum_x_cy", "sum_xx", sq_cy).alias("half_centered"),
        cosine("sum_cx_cy", sq_cx, sq_cy).alias("adjusted"),
        *[c for c in SUM_COLUMNS if c != "support"],
    )


def similarity_table(ratings: DataFrame) -> DataFrame:
    """All four measures of every co-rated pair from one self-join.

    Columns: item_a, item_b, support, cosine, pearson, half_centered, adjusted.
    """
    sums = pair_sums(ratings, materialize=True)
    return scores_from_sums(sums).select(
        "item_a", "item_b", "support", "cosine", "pearson", "half_centered", "adjusted"
    )


def jaccard_similarity(ratings: DataFrame) -> DataFrame:
    """Overlap of the rater sets of every co-rated pair.

    support = |U(a) ∩ U(b)|, raters_a/raters_b = |U(a)|, |U(b)| and
    score = support / |U(a) ∪ U(b)|.  Values are ignored.
    """
    raters = ratings.select("user_id", "item_id").distinct()
    counts = raters.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    co = dealt_co_ratings(raters.withColumn("rating", F.lit(1.0)))
    support = by_pair(co).agg(F.count(F.lit(1)).alias("support")).drop("share")
    ca = counts.select(F.col("item_id").alias("item_a"), F.col("n").alias("raters_a"))
    cb = counts.select(F.col("item_id").alias("item_b"), F.col("n").alias("raters_b"))
    return (
        support.join(ca, "item_a")
        .join(cb, "item_b")
        .select(
            "item_a",
            "item_b",
            "support",
            "raters_a",
            "raters_b",
            (
                F.col("support")
                / (F.col("raters_a") + F.col("raters_b") - F.col("support"))
            ).alias("score"),
        )
    )


def _pair_sql(x_a: str, y_b: str, src: str) -> str:
    return f"""
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS support,
       sum(a.{x_a}) AS sum_x, sum(b.{y_b}) AS sum_y,
       sum(a.{x_a} * a.{x_a}) AS sum_xx, sum(b.{y_b} * b.{y_b}) AS sum_yy,
       sum(a.{x_a} * b.{y_b}) AS sum_xy
FROM {src} a JOIN {src} b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id
"""


_COSINE_SCORE = (
    "CASE WHEN sqrt(sum_xx) * sqrt(sum_yy) = 0 THEN 0.0 "
    "ELSE sum_xy / (sqrt(sum_xx) * sqrt(sum_yy)) END"
)
_PEARSON_SCORE = (
    "CASE WHEN support * sum_xx - sum_x * sum_x < 0 OR support * sum_yy - sum_y * sum_y < 0 THEN 0.0 "
    "WHEN sqrt(support * sum_xx - sum_x * sum_x) * sqrt(support * sum_yy - sum_y * sum_y) = 0 THEN 0.0 "
    "ELSE (support * sum_xy - sum_x * sum_y) / "
    "(sqrt(support * sum_xx - sum_x * sum_x) * sqrt(support * sum_yy - sum_y * sum_y)) END"
)
_CENTERED_SRC = (
    "(SELECT c.user_id, c.item_id, c.rating, c.rating - m.mean_rating AS centered "
    "FROM current c JOIN (SELECT user_id, avg(rating) AS mean_rating FROM current GROUP BY user_id) m "
    "USING (user_id))"
)

# DuckDB forms of the four measures over a relation named ``current``.
SIMILARITY_COSINE_SQL = (
    f"SELECT item_a, item_b, {_COSINE_SCORE} AS score, support "
    f"FROM ({_pair_sql('rating', 'rating', 'current')})"
)
SIMILARITY_PEARSON_SQL = (
    f"SELECT item_a, item_b, {_PEARSON_SCORE} AS score, support "
    f"FROM ({_pair_sql('rating', 'rating', 'current')})"
)
SIMILARITY_HALF_CENTERED_SQL = (
    f"SELECT item_a, item_b, {_COSINE_SCORE} AS score, support "
    f"FROM ({_pair_sql('rating', 'centered', _CENTERED_SRC)})"
)
SIMILARITY_ADJUSTED_COSINE_SQL = (
    f"SELECT item_a, item_b, {_COSINE_SCORE} AS score, support "
    f"FROM ({_pair_sql('centered', 'centered', _CENTERED_SRC)})"
)
SIMILARITY_JACCARD_SQL = """
SELECT p.item_a, p.item_b, p.support, na.n AS raters_a, nb.n AS raters_b,
       p.support / (na.n + nb.n - p.support) AS score
FROM (SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS support
      FROM (SELECT DISTINCT user_id, item_id FROM current) a
      JOIN (SELECT DISTINCT user_id, item_id FROM current) b
        ON a.user_id = b.user_id AND a.item_id < b.item_id
      GROUP BY 1, 2) p
JOIN (SELECT item_id, count(DISTINCT user_id) AS n FROM current GROUP BY item_id) na ON na.item_id = p.item_a
JOIN (SELECT item_id, count(DISTINCT user_id) AS n FROM current GROUP BY item_id) nb ON nb.item_id = p.item_b
"""
