"""The factor model on ratings made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from neighborly.operators import models
from neighborly.operators.models import factor_predictions, numbered
from neighborly.plans import model_jobs, similarity_jobs
from neighborly.session import storage_root
from neighborly.streaming.jobs import EVENT_SCHEMA

RATINGS = "user_id long, item_id long, rating double"
BIG = 2**62


def test_factors_add_to_the_baseline_for_any_ids(spark):
    storage_root(spark)
    rng = random.Random(5)
    taste = {k: rng.choice([-1, 1]) for k in range(100)}
    rows = [
        (BIG - 3 * u, -BIG + 7 * i, 3.0 + taste[u] * taste[60 + i] * 1.5 + rng.gauss(0, 0.3))
        for u in range(60)
        for i in rng.sample(range(40), 20)
    ]
    rng.shuffle(rows)
    unknown = [(5, rows[0][1], 3.0), (rows[0][0], 5, 3.0)]
    train, test = (spark.createDataFrame(part, RATINGS) for part in (rows[:1000], rows[1000:] + unknown))
    found = factor_predictions(train, test, reg=0.05, rank=3).collect()
    assert sorted((row.user_id, row.item_id) for row in found) == sorted(row[:2] for row in rows[1000:])

    def rmse(name):
        return (sum((row[name] - row.actual) ** 2 for row in found) / len(found)) ** 0.5

    assert rmse("prediction") < 0.6 * rmse("baseline")


def test_numbers_have_no_gaps(spark):
    ids = spark.createDataFrame([(k * BIG // 500,) for k in range(-400, 400)] * 2, "id long")
    found = numbered(ids, "id", "number").select(F.collect_list("number"), F.count_distinct("id")).first()
    assert sorted(found[0]) == list(range(800)) and found[1] == 800


def test_suggested_movies_are_ranked_and_not_rated_yet(spark, small):
    found = model_jobs.als_user_top_n_job(spark, small).collect()
    rated = {(row.user_id, row.item_id) for row in similarity_jobs.current(spark, small).collect()}
    assert found and not rated & {(row.user_id, row.item_id) for row in found}
    lists = {}
    for row in sorted(found, key=lambda row: (row.user_id, row.rank)):
        lists.setdefault(row.user_id, []).append(row)
    for rows in lists.values():
        assert [row.rank for row in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 10
        assert [row.score for row in rows] == sorted((row.score for row in rows), reverse=True)


def test_implicit_factors_keep_ids_beyond_32_bits(spark, scratch):
    now = dt.datetime(2026, 1, 1)
    pairs = [(u, i) for u in range(8) for i in range(6) if (u + i) % 2]
    events = [(k, BIG + u, BIG - i, 4.0, now, now) for k, (u, i) in enumerate(pairs)]
    schema = "event_id long, user_id long, item_id long, rating double, rated_at timestamp, ingested_at timestamp"
    spark.createDataFrame(events, schema).write.parquet(f"{scratch}/ratings.parquet")
    found = model_jobs.implicit_feedback_factors_job(spark, scratch).collect()
    assert sorted((row.kind, row.id) for row in found) == sorted(
        {("user", BIG + u) for u, _ in pairs} | {("item", BIG - i) for _, i in pairs}
    )


def test_models_read_ratings_that_are_stored_once(spark, scratch):
    days = [dt.datetime(2026, month, 5) for month in (3, 9, 11, 12)]
    events = [(k, k % 5, k, 0.5 + k % 9 / 2, day, day) for k, day in enumerate(days * 5)]
    spark.createDataFrame(events, EVENT_SCHEMA).write.parquet(f"{scratch}/ratings.parquet")
    train, test = model_jobs._split(spark, scratch)
    files = {*train.inputFiles(), *test.inputFiles()}
    assert files and all("/model_ratings/" in name for name in files)
    for part, months in ((train, (3, 9)), (test, (11, 12))):
        expected = [(user, item, rating) for _, user, item, rating, day, _ in events if day.month in months]
        assert sorted(tuple(row) for row in part.select("user_id", "item_id", "rating").collect()) == sorted(expected)


def test_best_unrated_movies_equal_a_full_ranking(spark, monkeypatch):
    storage_root(spark)
    for name, size in (("USERS_PER_BLOCK", 7), ("ITEMS_PER_BLOCK", 40), ("ITEMS_PER_STEP", 8)):
        monkeypatch.setattr(models, name, size)
    rng = random.Random(8)
    # Small whole numbers make many scores equal.
    users, items = ({side * BIG + 3 * k: [float(rng.randint(-2, 2)) for _ in range(3)] for k in range(count)} for side, count in ((1, 30), (-1, 90)))
    # One user rated all movies but four, and one movie has no vector.
    rated = {(u, i) for u in users for i in rng.sample(sorted(items), 6)} | {(BIG, i) for i in sorted(items)[4:]} | {(BIG + 3, 5)}
    found = models.best_unrated(
        spark.createDataFrame(list(users.items()), "user_id long, features array<float>"),
        spark.createDataFrame(list(items.items()), "item_id long, features array<float>"),
        spark.createDataFrame(sorted(rated), "user_id long, item_id long"),
        5,
    )
    expected = []
    for u, p in users.items():
        scores = sorted((-sum(x * y for x, y in zip(p, q, strict=True)), i) for i, q in items.items() if (u, i) not in rated)
        expected += [(u, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
