"""Rating models on the current ratings: biases, item-neighbour prediction, factors.

* The bias baseline ``mu + b_u + b_i`` is fitted by conjugate gradients,
  two grouped aggregations a pass; per-pass tables are checkpointed so
  lineage stays short.
* The item-neighbour predictor averages a user's own training ratings of
  the target movie's most similar movies, weighted by similarity.
* The factor model is MLlib's ALS, whose regulariser scales each vector's
  penalty by its number of ratings.  It explains what the biases leave over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from neighborly.operators.neighbors import both_directions, thresholded, top_k
from neighborly.session import storage_root


# Most movies whose biases are sent to all tasks; beyond, they are joined by a shuffle.
MAX_BROADCAST_ITEMS = 5_000_000
# Ratings in one of the blocks that the factor model is fitted in.
RATINGS_PER_BLOCK = 2_000_000
# Users and movies that are scored against each other at once, and movies whose scores are held at a time.
USERS_PER_BLOCK = 4096
ITEMS_PER_BLOCK = 131_072
ITEMS_PER_STEP = 2048


def fit_biases(train: DataFrame, reg: float = 10.0, tol: float = 1e-6, max_passes: int = 1000) -> tuple[float, DataFrame, DataFrame]:
    """Minimise Σ (r − mu − b_u − b_i)² + reg·(Σ b_u² + Σ b_i²).

    For given movie biases the best user biases are known, so only the movie
    biases are searched, by conjugate gradients.  Each pass sends a direction to
    the users and their answers back.  Passes stop when an exact update would
    move no movie's bias by more than ``tol``.  Returns (mu, user biases, item biases).
    """
    mu = train.agg(F.avg("rating")).collect()[0][0]
    # Stored by user, the ratings stay where they are in every pass.
    r = train.select("user_id", "item_id", (F.col("rating") - F.lit(mu)).alias("res")).repartition("user_id").checkpoint()
    n = F.count(F.lit(1)) + F.lit(reg)
    alone = r.groupBy("user_id").agg((F.sum("res") / n).alias("b_u"))
    items = (
        r.join(alone.hint("shuffle_hash"), "user_id")
        .groupBy("item_id")
        .agg(n.alias("n"), F.sum(F.col("res") - F.col("b_u")).alias("left"))
        .select("item_id", "n", F.lit(0.0).alias("b_i"), "left", (F.col("left") / F.col("n")).alias("step"))
        .checkpoint()
    )
    few = items.count() <= MAX_BROADCAST_ITEMS

    def of_items(*columns: str) -> DataFrame:
        """The ratings with columns of their movies."""
        side = items.select("item_id", *columns)
        return r.join(F.broadcast(side) if few else side, "item_id")

    size = F.sum(F.col("left") * F.col("left") / F.col("n"))
    moved, before = items.agg(F.max(F.abs(F.col("left") / F.col("n"))), size).first()
    for _ in range(max_passes):
        if moved is None or moved < tol:
            b_u = of_items("b_i").groupBy("user_id").agg((F.sum(F.col("res") - F.col("b_i")) / n).alias("b_u"))
            return mu, b_u.checkpoint(), items.select("item_id", "b_i")
        answers = of_items("step").groupBy("user_id").agg((F.sum("step") / n).alias("answer"))
        back = r.join(answers.hint("shuffle_hash"), "user_id").groupBy("item_id").agg(F.sum("answer").alias("back"))
        tried = items.join(back, "item_id").withColumn("change", F.col("n") * F.col("step") - F.col("back")).checkpoint()
        length = before / tried.agg(F.sum(F.col("step") * F.col("change"))).first()[0]
        tried = tried.withColumn("b_i", F.col("b_i") + length * F.col("step")).withColumn(
            "left", F.col("left") - length * F.col("change")
        )
        moved, after = tried.agg(F.max(F.abs(F.col("left") / F.col("n"))), size).first()
        step = F.col("left") / F.col("n") + after / before * F.col("step")
        items, before = tried.select("item_id", "n", "b_i", "left", step.alias("step")), after
    raise RuntimeError(f"the biases still move by {moved:.2g} after {max_passes} passes")


def bias_table(mu: float, b_u: DataFrame, b_i: DataFrame) -> DataFrame:
    """Rows (kind, id, bias) for users, items and the global mean."""
    spark = b_u.sparkSession
    glob = spark.createDataFrame([("global", 0, float(mu))], "kind string, id bigint, bias double")
    users = b_u.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), F.col("b_u").alias("bias"))
    items = b_i.select(F.lit("item").alias("kind"), F.col("item_id").alias("id"), F.col("b_i").alias("bias"))
    return users.unionByName(items).unionByName(glob)


def baseline_predictions(rows: DataFrame, mu: float, b_u: DataFrame, b_i: DataFrame) -> DataFrame:
    """Add ``baseline = mu + b_u + b_i`` (missing biases count as 0)."""
    return (
        rows.join(b_u, "user_id", "left")
        .join(b_i, "item_id", "left")
        .withColumn(
            "baseline", F.lit(mu) + F.coalesce(F.col("b_u"), F.lit(0.0)) + F.coalesce(F.col("b_i"), F.lit(0.0))
        )
        .drop("b_u", "b_i")
    )


def knn_predictions(
    train: DataFrame,
    test: DataFrame,
    similarities: DataFrame,
    min_score: float = 0.0,
    min_support: int = 10,
    k: int = 20,
) -> DataFrame:
    """Predict each test rating from the user's training ratings of neighbours.

    Neighbours of movie i for user u are movies j ≠ i that u rates in train
    with s(i, j) > min_score and support > min_support; the k best by s, then
    support desc, then j asc, are kept; prediction = Σ s·r_uj / Σ s.
    """
    t = test.select("user_id", "item_id", F.col("rating").alias("actual"))
    tr = train.select("user_id", F.col("item_id").alias("nb"), F.col("rating").alias("r_nb"))
    # Pair each test row with the user's own training ratings first (a user
    # rates few movies), then look the pairs up among the similar pairs;
    # starting from the similar pairs would multiply every test row of a
    # popular movie by all of its neighbours.
    own = t.join(tr, "user_id").where(F.col("item_id") != F.col("nb"))
    sims = thresholded(similarities, min_score, min_support).select("item_a", "item_b", "score", "support")
    joined = own.join(
        sims,
        (F.least("item_id", "nb") == F.col("item_a")) & (F.greatest("item_id", "nb") == F.col("item_b")),
    ).select("user_id", "item_id", "nb", "r_nb", "score", "support")
    order = Window.partitionBy("user_id", "item_id").orderBy(
        F.col("score").desc(), F.col("support").desc(), F.col("nb").asc()
    )
    kept = joined.withColumn("rn", F.row_number().over(order)).where(F.col("rn") <= k)
    agg = kept.groupBy("user_id", "item_id").agg(
        (F.sum(F.col("score") * F.col("r_nb")) / F.sum("score")).alias("prediction"),
        F.count(F.lit(1)).cast("int").alias("n_neighbors"),
    )
    return t.join(agg, ["user_id", "item_id"], "left").select(
        "user_id",
        "item_id",
        "actual",
        "prediction",
        F.coalesce(F.col("n_neighbors"), F.lit(0)).alias("n_neighbors"),
    )


def knn_user_top_n(train: DataFrame, similarities: DataFrame, n: int = 10) -> DataFrame:
    """Recommend unrated movies from the top-10 lists of the movies a user rates."""
    lists = top_k(both_directions(thresholded(similarities, 0.5, 10)), 10).select(
        F.col("target_id").alias("src"), F.col("item_id"), "score"
    )
    rated = train.select("user_id", F.col("item_id").alias("src"), F.col("rating").alias("r"))
    cand = rated.join(lists, "src").join(
        train.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti"
    )
    scored = cand.groupBy("user_id", "item_id").agg(
        (F.sum(F.col("score") * F.col("r")) / F.sum("score")).alias("score"),
        F.count(F.lit(1)).alias("n_sources"),
    )
    order = Window.partitionBy("user_id").orderBy(
        F.col("score").desc(), F.col("n_sources").desc(), F.col("item_id").asc()
    )
    return (
        scored.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select("user_id", "rank", "item_id", "score", "n_sources")
    )


def numbered(rows: DataFrame, column: str, number: str) -> DataFrame:
    """The distinct values of ``column`` with whole numbers from 0 on, as ``number``.

    Values are dealt to parts by hash and counted there; only the parts'
    sizes, one row each, are added up in one place.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values = rows.select(column).distinct().withColumn("part", F.pmod(F.xxhash64(column), F.lit(parts)))
    sizes = values.groupBy("part").agg(F.count(F.lit(1)).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(column)) - 1
    return values.withColumn("place", place).join(offsets, "part").select(
        column, (F.col("place") + F.col("offset")).cast("int").alias(number)
    )


def factor_predictions(train: DataFrame, test: DataFrame, reg: float = 0.4, rank: int = 10) -> DataFrame:
    """user_id, item_id, actual, baseline and prediction for test rows whose user and movie occur in train.

    baseline = mu + b_u + b_i, and prediction adds the product of the user's
    and the movie's vector, fitted to what the baseline leaves of the training
    ratings.  Ids may be any 64-bit integers: MLlib sees numbers given to them
    here, of which there can be 2^31 for each side.
    """
    mu, b_u, b_i = fit_biases(train)
    left = baseline_predictions(train.select("user_id", "item_id", "rating"), mu, b_u, b_i)
    model, users, items = fit_numbered(left.withColumn("rating", F.col("rating") - F.col("baseline")), rank=rank, reg=reg)
    p = users.join(model.userFactors.select(F.col("id").alias("user_number"), F.col("features").alias("p")), "user_number")
    q = items.join(model.itemFactors.select(F.col("id").alias("item_number"), F.col("features").alias("q")), "item_number")
    product = F.aggregate(F.zip_with("p", "q", lambda x, y: x.cast("double") * y), F.lit(0.0), lambda total, x: total + x)
    rows = test.select("user_id", "item_id", F.col("rating").alias("actual"))
    known = rows.join(p.select("user_id", "p"), "user_id").join(q.select("item_id", "q"), "item_id")
    return baseline_predictions(known, mu, b_u, b_i).select(
        "user_id", "item_id", "actual", "baseline", (F.col("baseline") + product).alias("prediction")
    )


def fit_numbered(train: DataFrame, **settings):
    """The factor model of ``train`` and the numbers it knows users and movies by.

    Returns (model, users with user_id and user_number, items with item_id and item_number).
    """
    storage_root(train.sparkSession)
    train = train.select("user_id", "item_id", "rating").checkpoint()
    users = numbered(train, "user_id", "user_number").checkpoint()
    items = numbered(train, "item_id", "item_number").checkpoint()
    rows = train.join(users, "user_id").join(items, "item_id").select(
        F.col("user_number").alias("user_id"), F.col("item_number").alias("item_id"), "rating"
    )
    return fit_als(rows.checkpoint(), **settings), users, items


def fit_als(train: DataFrame, rank: int = 10, reg: float = 0.1, iterations: int = 15, seed: int = 3, implicit: bool = False):
    """MLlib ALS with per-vector regularisation scaled by rating counts."""
    from pyspark.ml.recommendation import ALS

    blocks = max(10, train.count() // RATINGS_PER_BLOCK)
    als = ALS(
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        rank=rank,
        regParam=reg,
        maxIter=iterations,
        userCol="user_id",
        itemCol="item_id",
        ratingCol="rating",
        implicitPrefs=implicit,
        coldStartStrategy="drop",
        nonnegative=False,
        seed=seed,
        checkpointInterval=5,
    )
    return als.fit(train)


def best_unrated(users: DataFrame, items: DataFrame, rated: DataFrame, n: int = 10) -> DataFrame:
    """user_id, rank, item_id, score: the ``n`` movies with the highest score that a user has not rated.

    ``users`` and ``items`` have an id and ``features``; a score is the product
    of two vectors.  Every user is scored against every movie, in blocks of
    bounded size.  A block of users brings along what they rated, so each pair of
    blocks leaves at most ``n`` movies per user, however many the user rated.
    """
    own = rated.groupBy("user_id").agg(F.collect_set("item_id").alias("rated"))
    who = users.join(own, "user_id", "left").select("user_id", "features", F.coalesce("rated", F.array()).alias("rated"))
    user_blocks = _blocks(who, "user_id", USERS_PER_BLOCK).agg(
        F.collect_list(F.struct("user_id", "features", "rated")).alias("users")
    )
    item_blocks = _blocks(items, "item_id", ITEMS_PER_BLOCK).agg(
        F.sort_array(F.collect_list(F.struct("item_id", "features"))).alias("items")
    )
    user_blocks = user_blocks.select("users").repartition(users.count() // USERS_PER_BLOCK + 1)
    pairs = user_blocks.checkpoint().crossJoin(item_blocks.select("items").checkpoint())

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                yield _best_of_blocks(batch.column(0)[k].values, batch.column(1)[k].values, n)

    found = pairs.select("users", "items").mapInArrow(best, "user_id long, item_id long, score double")
    order = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("item_id").asc())
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select("user_id", "rank", "item_id", "score")


def _blocks(rows: DataFrame, column: str, size: int):
    """``rows`` grouped into blocks of about ``size``."""
    blocks = rows.count() // size + 1
    return rows.groupBy(F.pmod(F.xxhash64(column), F.lit(blocks)).alias("block"))


def _best_of_blocks(users: pa.StructArray, items: pa.StructArray, n: int) -> pa.RecordBatch:
    """The ``n`` best unrated movies of one block for each user of another; ``items`` are in order of id."""
    user_ids, item_ids = users.field("user_id").to_numpy(), items.field("item_id").to_numpy()
    p, q = (side.field("features").flatten().to_numpy().reshape(len(side), -1) for side in (users, items))
    rated = users.field("rated")
    owner = np.repeat(np.arange(len(users)), rated.value_lengths().to_numpy())
    seen = rated.flatten().to_numpy()
    place = np.minimum(np.searchsorted(item_ids, seen), len(item_ids) - 1)
    here = item_ids[place] == seen
    owner, place = owner[here], place[here]
    by_place = np.argsort(place, kind="stable")
    owner, place = owner[by_place], place[by_place]
    # What is kept so far: rows of users, places of movies and scores; a score below ``least`` can't get in.
    row, at, score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float32)
    least = np.full(len(users), np.finfo(np.float32).min)
    for start in range(0, len(items), ITEMS_PER_STEP):
        scores = p @ q[start : start + ITEMS_PER_STEP].T
        first, last = np.searchsorted(place, (start, start + ITEMS_PER_STEP))
        scores[owner[first:last], place[first:last] - start] = -np.inf
        if start == 0 and scores.shape[1] > n:
            least = np.maximum(least, np.partition(scores, -n, axis=1)[:, -n])
        more, column = np.nonzero(scores >= least[:, None])
        row, at, score = np.r_[row, more], np.r_[at, column + start], np.r_[score, scores[more, column]]
        best = np.lexsort((item_ids[at], -score, row))
        rank = np.arange(len(best)) - np.searchsorted(row[best], row[best])
        least[row[best[rank == n - 1]]] = score[best[rank == n - 1]]
        best = best[rank < n]
        row, at, score = row[best], at[best], score[best]
    return pa.RecordBatch.from_arrays(
        [pa.array(user_ids[row]), pa.array(item_ids[at]), pa.array(score.astype(np.float64))],
        names=["user_id", "item_id", "score"],
    )
