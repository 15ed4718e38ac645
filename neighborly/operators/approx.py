"""Approximate operators: sketches and sampling in place of exact passes.

* distinct raters per movie from HyperLogLog sketches that merge across days;
* per-movie quantiles with Spark's Greenwald–Khanna summaries;
* MinHash signatures with LSH banding for rater-set overlap;
* a two-phase cosine search that scores a user sample first and verifies
  only the surviving candidate pairs exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neighborly.functions.scores import cosine
from neighborly.functions.time import utc_month
from neighborly.operators.pairs import co_ratings, pair_moments


SKETCH_BITS = 13  # 2^13 registers: a standard error of about 1 %


def rater_sketches(events: DataFrame, *by: Column) -> DataFrame:
    """One HyperLogLog sketch (``raters``) of user_ids per item_id and ``by``, say a day.

    Sketches ignore repeats, so events need no de-duplication.  They can be
    stored as they are and merged later.
    """
    return events.groupBy("item_id", *by).agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("raters"))


def approx_distinct_raters(sketches: DataFrame) -> DataFrame:
    """Estimated distinct raters per item_id from any set of ``rater_sketches``."""
    return sketches.groupBy("item_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("raters")).cast("bigint").alias("approx_raters")
    )


def approx_quantiles(ratings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 and p90 of each item's ratings (actual rating values)."""
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_ratings"), q.alias("q")).select(
        "item_id", "n_ratings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def monthly_heavy_hitters(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Items drawing at least ``share`` of a month's events, found with bounded memory.

    Each task keeps one frequent-items sketch per month, of a size that depends
    on ``share`` alone, and only sketches are shuffled and merged.  A count is
    never too low, and too high by less than half of ``share`` of the month's
    events.  So no item that reaches ``share`` is missed, and none below half of
    it gets in.  ``n_month_events`` is exact.
    """
    # The sketch errs by at most 3.5 events in as many as it has places, and fills three quarters of them.
    tracked = math.ceil(8 / share)
    found = F.expr(f"approx_top_k(item_id, {math.ceil(2 / share)}, {tracked})")
    months = events.groupBy(utc_month("rated_at").alias("month")).agg(
        found.alias("items"), F.count(F.lit(1)).alias("n_month_events")
    )
    return (
        months.select("month", F.explode("items").alias("found"), "n_month_events")
        .select(
            "month", F.col("found.item").alias("item_id"), F.col("found.count").alias("approx_events"), "n_month_events"
        )
        .where(F.col("approx_events") >= F.lit(share) * F.col("n_month_events"))
    )


def minhash_signatures(pairs_ui: DataFrame, n_hashes: int = 200, seed: int = 7) -> DataFrame:
    """item_id → array of ``n_hashes`` min-hashes of its rater set.

    Each min is an ordinary aggregate, so a popular item folds map-side.
    """
    mins = [F.min(F.xxhash64(F.col("user_id"), F.lit(seed * 1000 + j))).alias(f"h{j}") for j in range(n_hashes)]
    sig = pairs_ui.groupBy("item_id").agg(*mins)
    return sig.select("item_id", F.array(*[F.col(f"h{j}") for j in range(n_hashes)]).alias("sig"))


def minhash_pairs(
    pairs_ui: DataFrame,
    n_hashes: int = 200,
    band_rows: int = 4,
    min_estimate: float = 0.45,
    seed: int = 7,
) -> DataFrame:
    """Pairs item_a < item_b whose estimated Jaccard overlap is ≥ ``min_estimate``.

    Bands of ``band_rows`` hashes are bucketed; items sharing a bucket in any
    band become candidates, and the share of equal hashes estimates overlap.
    """
    sig = minhash_signatures(pairs_ui, n_hashes, seed)
    n_bands = n_hashes // band_rows
    bands = sig.select(
        "item_id",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(n_bands - 1)),
                lambda b: F.xxhash64(F.slice("sig", b * band_rows + 1, band_rows)),
            )
        ).alias("band", "bucket"),
    )
    a, b = bands.alias("a"), bands.alias("b")
    cand = (
        a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket"))
               & (F.col("a.item_id") < F.col("b.item_id")))
        .select(F.col("a.item_id").alias("item_a"), F.col("b.item_id").alias("item_b"))
        .distinct()
    )
    sa = sig.select(F.col("item_id").alias("item_a"), F.col("sig").alias("sa"))
    sb = sig.select(F.col("item_id").alias("item_b"), F.col("sig").alias("sb"))
    agree = F.aggregate(
        F.zip_with("sa", "sb", lambda p, q: (p == q).cast("int")), F.lit(0), lambda acc, v: acc + v
    )
    return (
        cand.join(sa, "item_a")
        .join(sb, "item_b")
        .select("item_a", "item_b", (agree / F.lit(float(n_hashes))).alias("jaccard_est"))
        .where(F.col("jaccard_est") >= min_estimate)
    )


# Largest candidate-pair table that is broadcast to the verifying join.
MAX_BROADCAST_CANDIDATES = 5_000_000


def sampled_cosine_pairs(
    ratings: DataFrame,
    sample_rate: float = 0.3,
    candidate_score: float = 0.85,
    min_score: float = 0.9,
    min_support: int = 50,
    seed: int = 11,
    max_broadcast: int = MAX_BROADCAST_CANDIDATES,
) -> DataFrame:
    """High-cosine pairs found from a user sample, then verified exactly.

    Phase 1 pairs only the ratings of a hashed sample of users and keeps the
    pairs whose sampled cosine reaches ``candidate_score``.  Phase 2 runs the
    user-keyed self-join again but drops every co-rating of a non-candidate
    pair inside the join stage, before anything is shuffled; only candidate
    pairs are shuffled and summed, so their support and score are exact.
    The candidate table is counted and broadcast when small enough.
    """
    r = ratings.select("user_id", "item_id", "rating")
    cut = int(sample_rate * 10_000)
    sample = r.where(F.pmod(F.xxhash64("user_id", F.lit(seed)), F.lit(10_000)) < cut)
    sampled = pair_moments(co_ratings(sample, materialize=False))
    cand = (
        sampled.where(cosine("sum_xy", "sum_xx", "sum_yy") >= candidate_score)
        .select("item_a", "item_b")
        .checkpoint()
    )
    side = F.broadcast(cand) if cand.count() <= max_broadcast else cand
    verified = co_ratings(r).join(side, ["item_a", "item_b"], "left_semi")
    scored = pair_moments(verified).select(
        "item_a", "item_b", cosine("sum_xy", "sum_xx", "sum_yy").alias("score_est"), "support"
    )
    return scored.where((F.col("score_est") >= min_score) & (F.col("support") > min_support))
