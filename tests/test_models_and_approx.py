"""Approximate, graph, content-fallback and model operators against brute force.

All inputs are small invented tables built by the tests.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from neighborly.operators.approx import (
    approx_distinct_raters,
    approx_quantiles,
    minhash_pairs,
    monthly_heavy_hitters,
    rater_sketches,
    sampled_cosine_pairs,
)
from neighborly.operators.content import genre_neighbors
from neighborly.operators.graph import connected_components
from neighborly.operators.models import fit_biases, knn_predictions
from neighborly.operators.similarity import item_similarity
from neighborly.session import storage_root


def test_connected_components_match_union_find(spark):
    rnd = random.Random(5)
    # A long path, a star, a cycle and random edges, so several passes are needed.
    edges = [(i, i + 1) for i in range(100, 140)]
    edges += [(200, j) for j in range(201, 220)]
    edges += [(300, 301), (301, 302), (302, 300)]
    edges += [(rnd.randint(400, 480), rnd.randint(400, 480)) for _ in range(40)]
    edges = [(min(a, b), max(a, b)) for a, b in edges if a != b]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for node in {n for e in edges for n in e}:
        groups[find(node)].append(node)
    want = sorted((n, min(g), len(g)) for g in groups.values() for n in g)
    df = spark.createDataFrame(edges, "item_a long, item_b long")
    got = sorted(tuple(r) for r in connected_components(df).collect())
    assert got == want


def test_bias_model_matches_normal_equations(spark):
    rnd = random.Random(3)
    rows = [(u, i, float(rnd.randint(1, 5))) for u in range(30) for i in range(12) if rnd.random() < 0.4]
    train = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    mu, b_u, b_i = fit_biases(train, reg=10.0, tol=1e-9)
    users = sorted({r[0] for r in rows})
    items = sorted({r[1] for r in rows})
    n = len(users) + len(items)
    a = np.zeros((n, n))
    rhs = np.zeros(n)
    m = sum(r[2] for r in rows) / len(rows)
    for u, i, r in rows:
        x = np.zeros(n)
        x[users.index(u)] = 1
        x[len(users) + items.index(i)] = 1
        a += np.outer(x, x)
        rhs += x * (r - m)
    a += 10.0 * np.eye(n)
    sol = np.linalg.solve(a, rhs)
    assert mu == pytest.approx(m)
    got_u = {r.user_id: r.b_u for r in b_u.collect()}
    got_i = {r.item_id: r.b_i for r in b_i.collect()}
    for k, u in enumerate(users):
        assert got_u[u] == pytest.approx(sol[k], abs=1e-6)
    for k, i in enumerate(items):
        assert got_i[i] == pytest.approx(sol[len(users) + k], abs=1e-6)


def test_knn_prediction_matches_brute_force(spark):
    rnd = random.Random(9)
    train_rows = [(u, i, float(rnd.randint(1, 5))) for u in range(40) for i in range(10) if rnd.random() < 0.6]
    test_rows = [(u, 10 + (u % 3), float(rnd.randint(1, 5))) for u in range(40)]
    test_rows += [(u, i, r) for (u, i, r) in train_rows[:5]]
    train = spark.createDataFrame(train_rows, "user_id long, item_id long, rating double")
    test = spark.createDataFrame([(u, i, r) for u, i, r in test_rows if i < 10], "user_id long, item_id long, rating double")
    sims = item_similarity(train)
    got = {(r.user_id, r.item_id): (r.prediction, r.n_neighbors) for r in knn_predictions(train, test, sims, 0.0, 3, 4).collect()}
    s = {(r.item_a, r.item_b): (r.score, r.support) for r in sims.collect()}
    by_user = defaultdict(dict)
    for u, i, r in train_rows:
        by_user[u][i] = r
    for u, i, _ in [(u, i, r) for u, i, r in test_rows if i < 10]:
        cands = []
        for j, r in by_user[u].items():
            if j == i:
                continue
            sc, sup = s.get((min(i, j), max(i, j)), (None, None))
            if sc is not None and sc > 0 and sup > 3:
                cands.append((-sc, -sup, j, r, sc))
        cands.sort()
        kept = cands[:4]
        pred = sum(c[4] * c[3] for c in kept) / sum(c[4] for c in kept) if kept else None
        gp, gn = got[(u, i)]
        assert gn == len(kept)
        assert (gp is None and pred is None) or gp == pytest.approx(pred)


def test_cold_start_neighbors_match_brute_force(spark):
    rnd = random.Random(4)
    names = ["Action", "Drama", "War", "", "drama"]
    movies = [(i, [rnd.choice(names) for _ in range(rnd.randint(1, 3))]) for i in range(1, 60)]
    pop = {i: rnd.randint(0, 8) for i, _ in movies}
    mdf = spark.createDataFrame(movies, "item_id long, genres array<string>")
    pdf = spark.createDataFrame([(i, n) for i, n in pop.items() if n > 0], "item_id long, n_ratings long")
    targets = mdf.join(pdf, "item_id", "left").where(F.coalesce("n_ratings", F.lit(0)) < 3).select("item_id")
    got = sorted(tuple(r) for r in genre_neighbors(mdf, pdf, targets, 10).collect())
    want = []
    g = dict(movies)
    for t in g:
        if pop[t] >= 3:
            continue
        cands = sorted(
            (-s, -pop[c], c)
            for c in g
            if c != t and (s := sum(1 for a in g[t] for b in g[c] if a == b)) > 0
        )
        want += [(t, k, c, -ns, -nn) for k, (ns, nn, c) in enumerate(cands[:10], 1)]
    assert got == sorted(want)


def test_sketches_stay_within_bounds(spark):
    rnd = random.Random(1)
    rows = [(u, i, float(rnd.choice([1, 2, 3, 4, 5, 3.5]))) for i in range(5) for u in range(rnd.randint(50, 3000))]
    rows += rows[:200]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    exact = defaultdict(set)
    vals = defaultdict(list)
    for u, i, r in rows:
        exact[i].add(u)
        vals[i].append(r)
    whole = approx_distinct_raters(rater_sketches(df)).collect()
    assert len(whole) == len(exact)
    for r in whole:
        n = len(exact[r.item_id])
        assert abs(r.approx_raters - n) <= max(50, 0.05 * n)
    # Sketches of parts merge to about the same estimate.
    parts = approx_distinct_raters(rater_sketches(df, (F.col("user_id") % 7).alias("part"))).collect()
    for r in parts:
        n = len(exact[r.item_id])
        assert abs(r.approx_raters - n) <= max(50, 0.05 * n)
    for r in approx_quantiles(df).collect():
        v = sorted(vals[r.item_id])
        n = len(v)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            lo, hi = int(np.floor((q - 0.01) * n)), int(np.ceil((q + 0.01) * n))
            ranks = [k + 1 for k, x in enumerate(v) if x == got]
            assert got in v and any(lo <= k <= hi for k in ranks)


def test_heavy_hitters_are_exactly_the_frequent_items(spark):
    import datetime as dt

    rows = [(i % 7 if i % 3 else 1, dt.datetime(2025, 1 + i % 2, 5)) for i in range(3000)]
    df = spark.createDataFrame(rows, "item_id long, rated_at timestamp")
    got = {(r.month, r.item_id): r.approx_events for r in monthly_heavy_hitters(df, 0.2).collect()}
    counts = defaultdict(int)
    totals = defaultdict(int)
    for i, t in rows:
        counts[(t.date().replace(day=1), i)] += 1
        totals[t.date().replace(day=1)] += 1
    want = {k: c for k, c in counts.items() if c >= 0.2 * totals[k[0]]}
    assert got == want


def test_heavy_hitters_keep_their_bounds_with_more_items_than_the_sketch_holds(spark):
    import datetime as dt

    rng = random.Random(2)
    # Items 0 to 7 are frequent, some close to the limit; 20,000 others occur about twice.
    shares = [0.2, 0.1, 0.06, 0.052, 0.05, 0.048, 0.026, 0.024]
    items = [k for k, share in enumerate(shares) for _ in range(int(share * 90_000))]
    items += [rng.randrange(100, 20_100) for _ in range(90_000 - len(items))]
    rng.shuffle(items)
    df = spark.createDataFrame([(i, dt.datetime(2025, 3, 5)) for i in items], "item_id long, rated_at timestamp")
    found = monthly_heavy_hitters(df.repartition(5), 0.05).collect()
    counts = Counter(items)
    assert {i for i, c in counts.items() if c >= 0.05 * len(items)} <= {r.item_id for r in found}
    for r in found:
        assert r.n_month_events == len(items) and counts[r.item_id] >= 0.025 * len(items)
        assert counts[r.item_id] <= r.approx_events <= counts[r.item_id] + 0.025 * len(items)


def test_minhash_finds_overlapping_rater_sets(spark):
    rows = []
    base = list(range(200))
    rows += [(u, 1) for u in base]
    rows += [(u, 2) for u in base[:170] + list(range(500, 520))]   # overlap ~0.81 with item 1
    rows += [(u, 3) for u in range(1000, 1200)]                  # disjoint
    rows += [(u, 4) for u in base[:40] + list(range(2000, 2160))]  # overlap ~0.11 with item 1
    df = spark.createDataFrame(rows, "user_id long, item_id long")
    got = {(r.item_a, r.item_b): r.jaccard_est for r in minhash_pairs(df).collect()}
    assert (1, 2) in got and abs(got[(1, 2)] - 170 / 220) <= 0.1
    assert (1, 4) not in got and (1, 3) not in got


def test_sampled_cosine_pairs_are_exact_where_reported(spark):
    rnd = random.Random(2)
    rows = []
    for u in range(400):
        base = rnd.randint(1, 5)
        for i in range(8):
            if rnd.random() < 0.7:
                rows.append((u, i, float(base if i < 4 else rnd.randint(1, 5))))
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    exact = {(r.item_a, r.item_b): (r.score, r.support) for r in item_similarity(df).collect()}
    got = {(r.item_a, r.item_b): (r.score_est, r.support) for r in sampled_cosine_pairs(df).collect()}
    for pair, (s, n) in exact.items():
        if s >= 0.95 and n > 50:
            assert pair in got
    for pair, (s, n) in got.items():
        assert n == exact[pair][1] and abs(s - exact[pair][0]) < 1e-9 and n > 50 and s >= 0.85


def test_size_estimates_of_components_do_not_grow_with_the_passes(spark):
    chain = [(k, k + 1) for k in range(60)]
    found = connected_components(spark.createDataFrame(chain, "item_a long, item_b long"))
    assert {tuple(row) for row in found.select("component_id", "size").collect()} == {(0, 61)}
    # An estimate of two joined tables is the product of their sizes, below 2^80 for small ones.
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().bit_length() < 80


def test_biases_need_few_passes(spark):
    rnd = random.Random(4)
    # Users of one half hardly rate movies of the other, so biases spread slowly.
    rows = [(u, i, 2.0 + u % 2 * 2) for u in range(60) for i in range(40) if rnd.random() < (0.9 if u % 2 == i % 2 else 0.05)]
    storage_root(spark)
    mu, b_u, b_i = fit_biases(spark.createDataFrame(rows, "user_id long, item_id long, rating double"), max_passes=10)
    assert b_u.count() == 60 and b_i.count() == 40
