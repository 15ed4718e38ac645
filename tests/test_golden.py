"""Hand-computed values on a five-user, five-movie rating matrix.

Movie 40 has constant ratings, user 4 centres to zeros, movie 50 has one
rater and user 5 forms no pair, so zero denominators, one-rater pairs and
missing pairs are all exercised.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from neighborly.functions.content import flag_overlap, genre_overlap
from neighborly.operators import content as content_ops
from neighborly.operators.neighbors import both_directions, target_candidates, thresholded, top_k
from neighborly.operators.pairs import co_ratings, pair_moments
from neighborly.operators.similarity import item_similarity, similarity_table, target_similarity

RATINGS = [
    (1, 10, 5.0), (1, 20, 4.0), (1, 30, 1.0), (1, 40, 3.0),
    (2, 10, 4.0), (2, 20, 5.0), (2, 30, 2.0), (2, 40, 3.0),
    (3, 10, 1.0), (3, 20, 2.0), (3, 30, 5.0), (3, 40, 3.0),
    (4, 10, 3.0), (4, 20, 3.0), (4, 50, 3.0),
    (5, 30, 4.0),
]

# (item_a, item_b): support, cosine, pearson, half-centred, adjusted
EXPECTED = {
    (10, 20): (4, 0.971825, 0.831522, 0.685994, 0.727607),
    (10, 30): (3, 0.507093, -1.0, -0.657952, -0.971061),
    (10, 40): (3, 0.890871, 0.0, -0.755929, -0.727607),
    (10, 50): (1, 1.0, 0.0, 0.0, 0.0),
    (20, 30): (3, 0.653197, -0.838628, -0.508513, -0.870388),
    (20, 40): (3, 0.946729, 0.0, -0.730297, -1.0),
    (20, 50): (1, 1.0, 0.0, 0.0, 0.0),
    (30, 40): (3, 0.843274, 0.0, 0.0, 0.870388),
}

FLAGS = {10: {0, 1, 18}, 20: {18}, 30: {0, 1}, 40: {0}, 50: set()}
GENRES = {10: ["Action", "War"], 20: ["Drama"], 30: ["Action", "War", "War"], 40: ["Action"], 50: ["Comedy"]}
TITLES = {10: "Alpha", 20: "Bravo", 30: "Charlie", 40: "Delta", 50: "Echo"}


@pytest.fixture(scope="module")
def ratings(spark):
    return spark.createDataFrame(RATINGS, "user_id long, item_id long, rating double")


@pytest.fixture(scope="module")
def catalog(spark):
    rows = [
        (i, TITLES[i], [1 if f in FLAGS[i] else 0 for f in range(19)], GENRES[i]) for i in TITLES
    ]
    return spark.createDataFrame(rows, "item_id long, title string, flags array<int>, genres array<string>")


@pytest.mark.parametrize("measure,col", [("cosine", 1), ("pearson", 2), ("half_centered", 3), ("adjusted", 4)])
def test_all_pair_scores(ratings, measure, col):
    got = {(r.item_a, r.item_b): (r.support, r.score) for r in item_similarity(ratings, measure, digits=6).collect()}
    assert set(got) == set(EXPECTED), "pairs (30, 50) and (40, 50) have no co-rater"
    for pair, exp in EXPECTED.items():
        assert got[pair][0] == exp[0]
        assert got[pair][1] == pytest.approx(exp[col], abs=1e-6), (measure, pair)


def test_similarity_table_matches_each_measure(ratings):
    rows = {(r.item_a, r.item_b): r for r in similarity_table(ratings).collect()}
    for pair, (support, cos, pea, half, adj) in EXPECTED.items():
        r = rows[pair]
        assert r.support == support
        assert (r.cosine, r.pearson, r.half_centered, r.adjusted) == pytest.approx((cos, pea, half, adj), abs=1e-6)


@pytest.mark.parametrize("measure", ["cosine", "pearson", "half_centered", "adjusted"])
@pytest.mark.parametrize("target", [10, 30, 50])
def test_anchored_equals_all_pairs(ratings, measure, target):
    full = item_similarity(ratings, measure)
    want = sorted(
        (r.item_a, r.item_b, round(r.score, 12), r.support)
        for r in full.where((F.col("item_a") == target) | (F.col("item_b") == target)).collect()
    )
    got = sorted(
        (r.item_a, r.item_b, round(r.score, 12), r.support) for r in target_similarity(ratings, target, measure).collect()
    )
    assert got == want


def test_blocked_self_join_equals_plain(ratings):
    plain = sorted(tuple(r) for r in pair_moments(co_ratings(ratings)).collect())
    blocked = sorted(tuple(r) for r in pair_moments(co_ratings(ratings, block_size=1)).collect())
    assert blocked == plain
    # Too many heavy users to broadcast: the block counts arrive by a shuffle join.
    shuffled = sorted(tuple(r) for r in pair_moments(co_ratings(ratings, block_size=1, max_broadcast=0)).collect())
    assert shuffled == plain
    for bs in (1, 100):
        fixed = sorted(tuple(r) for r in pair_moments(co_ratings(ratings, block_size=bs, partitions=3)).collect())
        assert fixed == plain
    assert co_ratings(ratings, block_size=1).count() == 6 + 6 + 6 + 3


def _neighbors(ratings, target, min_support, k=10):
    sims = item_similarity(ratings, "cosine", digits=6)
    return top_k(thresholded(target_candidates(sims, target), 0.5, min_support), k)


@pytest.mark.parametrize(
    "target,min_support,expected",
    [(10, 2, [20, 40, 30]), (10, 3, [20]), (30, 2, [40, 20, 10])],
)
def test_top_neighbors(ratings, target, min_support, expected):
    rows = _neighbors(ratings, target, min_support).orderBy("sim_rank").collect()
    assert [r.item_id for r in rows] == expected
    assert [r.sim_rank for r in rows] == list(range(1, len(expected) + 1))


@pytest.mark.parametrize(
    "first,last,expected",
    [(0, 17, [(30, 2), (40, 1), (20, 0)]), (1, 17, [(30, 1), (20, 0), (40, 0)]), (0, 18, [(30, 2), (20, 1), (40, 1)])],
)
def test_flag_rerank(ratings, catalog, first, last, expected):
    top = _neighbors(ratings, 10, 2)
    ranked = content_ops.rerank(content_ops.flag_scores(top, catalog, first, last)).orderBy("final_rank").collect()
    assert [(r.item_id, r.content_score) for r in ranked] == expected


def test_genre_rerank_counts_repeats_and_cuts_first(ratings, catalog):
    top = _neighbors(ratings, 10, 2)
    ranked = content_ops.rerank(content_ops.genre_scores(top, catalog)).orderBy("final_rank").collect()
    assert [(r.item_id, r.content_score) for r in ranked] == [(30, 3), (40, 1), (20, 0)]
    top2 = _neighbors(ratings, 10, 2, k=2)
    ranked2 = content_ops.rerank(content_ops.genre_scores(top2, catalog)).orderBy("final_rank").collect()
    assert [(r.item_id, r.content_score) for r in ranked2] == [(40, 1), (20, 0)]


def test_missing_catalogue_entry_scores_zero(spark):
    df = spark.createDataFrame([(None, [1, 1]), ([1, 1], None)], "a array<int>, b array<int>")
    assert [r.s for r in df.select(flag_overlap(F.col("a"), F.col("b"), 0, 1).alias("s")).collect()] == [0, 0]
    g = spark.createDataFrame([([""], [""]), (["A"], None)], "a array<string>, b array<string>")
    assert [r.s for r in g.select(genre_overlap(F.col("a"), F.col("b")).alias("s")).collect()] == [1, 0]


def test_no_candidate_gives_empty_result_with_schema(ratings):
    out = _neighbors(ratings, 10, 100)
    assert out.count() == 0
    assert out.columns == ["target_id", "sim_rank", "item_id", "score", "support"]


def test_all_items_lists_agree_with_single_target(ratings):
    sims = item_similarity(ratings, "cosine", digits=6)
    all_lists = top_k(both_directions(thresholded(sims, 0.5, 2)), 10)
    for t in (10, 20, 30, 40):
        single = [(r.item_id, r.sim_rank) for r in _neighbors(ratings, t, 2).collect()]
        many = [(r.item_id, r.sim_rank) for r in all_lists.where(F.col("target_id") == t).collect()]
        assert sorted(single) == sorted(many)


def test_genre_disagreements(spark):
    from neighborly.operators.content import genre_disagreements
    from neighborly.sources.catalogs import FLAG_GENRES

    def flags(*names):
        return [1 if g in names else 0 for g in FLAG_GENRES]

    pipe = spark.createDataFrame(
        [(1, flags("Action", "War")), (2, flags("Drama")), (3, flags("Comedy")), (9, flags("Noir"))],
        "item_id long, flags array<int>",
    )
    colons = spark.createDataFrame(
        [(1, ["War", "Action", "War"]), (2, ["Drama", "Horror"]), (3, [""]), (8, ["Noir"])],
        "item_id long, genres array<string>",
    )
    got = {r.item_id: (r.only_flags, r.only_names) for r in genre_disagreements(pipe, colons).collect()}
    assert got == {2: ([], ["Horror"]), 3: (["Comedy"], [])}
