"""Generated ratings: the plan shapes agree with a brute-force computation."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from neighborly.operators.pairs import co_ratings, dealt_co_ratings, lists_by_share, pair_moments, with_enough_raters
from neighborly.operators.similarity import item_similarity, target_similarity

ratings_strategy = st.lists(
    st.tuples(st.integers(1, 6), st.integers(1, 8), st.sampled_from([0.5, 1.0, 2.5, 3.0, 4.0, 5.0])),
    min_size=1,
    max_size=40,
)


def brute_cosine(rows):
    by_user = defaultdict(list)
    for u, i, r in rows:
        by_user[u].append((i, r))
    sums = defaultdict(lambda: [0, 0.0, 0.0, 0.0])
    for items in by_user.values():
        for i, x in items:
            for j, y in items:
                if i < j:
                    s = sums[(i, j)]
                    s[0] += 1
                    s[1] += x * y
                    s[2] += x * x
                    s[3] += y * y
    out = {}
    for pair, (n, sxy, sxx, syy) in sums.items():
        den = math.sqrt(sxx) * math.sqrt(syy)
        out[pair] = (0.0 if den == 0 else sxy / den, n)
    return out


SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(ratings_strategy)
def test_cosine_equals_brute_force_with_repeats(spark, rows):
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    got = {(r.item_a, r.item_b): (r.score, r.support) for r in item_similarity(df).collect()}
    want = brute_cosine(rows)
    assert set(got) == set(want)
    for k, (s, n) in want.items():
        assert got[k][1] == n and abs(got[k][0] - s) < 1e-9
        assert -1 - 1e-9 <= got[k][0] <= 1 + 1e-9


def test_pairs_dealt_by_movie_are_the_same(spark):
    rows = [(u, i, (u * i % 9 + 1) / 2) for u in range(4) for i in range(1, 9) if (u + i) % 3]
    rows += [(1, 3, 2.0), (2, 5_000_000_000, 0.1), (None, 1, 1.0), (1, None, 1.0)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    want = sorted(tuple(r) for r in co_ratings(df).collect())
    for block_size in (2, 2000):
        assert sorted(tuple(r) for r in co_ratings(df, block_size=block_size, by_movie=True).collect()) == want


def test_a_user_of_many_movies_sends_one_list_to_each_share(spark):
    rows = [(1, i, float(i % 5)) for i in range(300)] + [(2, i, 1.0) for i in (7, 8)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    lists = lists_by_share(df, [], 4)
    assert lists.where("user_id = 1").count() == 4
    assert lists.where("user_id = 2").count() <= 2
    got = sorted(tuple(r) for r in pair_moments(dealt_co_ratings(df, tasks=4)).collect())
    assert got == sorted(tuple(r) for r in pair_moments(co_ratings(df)).collect()) and len(got) == 300 * 299 // 2


@SETTINGS
@given(ratings_strategy, st.integers(1, 3))
def test_blocking_and_anchoring_do_not_change_results(spark, rows, block_size):
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    plain = sorted(tuple(r) for r in pair_moments(co_ratings(df)).collect())
    blocked = sorted(tuple(r) for r in pair_moments(co_ratings(df, block_size=block_size)).collect())
    assert blocked == plain
    for measure in ("cosine", "half_centered"):
        full = {(r.item_a, r.item_b): (round(r.score, 9), r.support) for r in item_similarity(df, measure).collect()}
        anchored = {
            (r.item_a, r.item_b): (round(r.score, 9), r.support) for r in target_similarity(df, 3, measure).collect()
        }
        assert anchored == {k: v for k, v in full.items() if 3 in k}


@pytest.mark.parametrize("measure", ["cosine", "adjusted"])
def test_movies_with_too_few_raters_are_left_out_before_pairing(spark, measure):
    # Movie m is rated by the users up to m, so movies 1 to 4 have at most four raters.
    rows = [(u, m, float(1 + (u * m) % 5)) for m in range(1, 9) for u in range(1, m + 1)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    kept = with_enough_raters(df, 4)
    assert {r.item_id for r in kept.select("item_id").distinct().collect()} == {5, 6, 7, 8}
    assert co_ratings(kept).count() < co_ratings(df).count()
    full = {(r.item_a, r.item_b, round(r.score, 9), r.support) for r in item_similarity(df, measure).collect()}
    found = {(r.item_a, r.item_b, round(r.score, 9), r.support) for r in item_similarity(df, measure, min_support=4).collect()}
    assert found == {row for row in full if row[3] > 4} and len(found) == 6
