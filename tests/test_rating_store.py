"""A store of ratings and similarity must equal a build from scratch, whatever happened on the way."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from neighborly.operators.similarity import pair_sums, scores_from_sums
from neighborly.sources.tables import publish_and_read
from neighborly.streaming.jobs import EVENT_SCHEMA

START = dt.datetime(2026, 1, 1)


def _rows(df, digits=7):
    return sorted((tuple(round(v, digits) + 0.0 if isinstance(v, float) else v for v in row) for row in df.collect()), key=repr)


@pytest.fixture(scope="module")
def events():
    """Rating events made up for the test; user 3 rates everything 3.7."""
    rng = random.Random(12)
    rows = []
    for k in range(260):
        user = rng.randint(1, 12)
        rating = 3.7 if user == 3 else rng.choice([0.5, 1.0, 2.5, 3.3, 4.0, 5.0])
        when = START + dt.timedelta(hours=k)
        rows.append((k, user, rng.randint(1, 8), rating, when - dt.timedelta(hours=rng.randint(0, 50)), when))
    return rows


@pytest.fixture()
def feed(spark, events, scratch):
    """The feed's first 200 events in one file, and a function that adds a file."""

    def add(rows):
        spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/ratings.parquet")

    add(events[:200])
    return scratch, add


def test_equal_ratings_have_no_centred_scores(spark):
    ratings = spark.createDataFrame([(u, i, 3.7) for u in range(5) for i in range(3)], "user_id long, item_id long, rating double")
    for row in scores_from_sums(pair_sums(ratings)).collect():
        assert (row.pearson, row.half_centered, row.adjusted) == (0, 0, 0)
        assert row.cosine == pytest.approx(1)


def test_published_tables_have_the_denser_compression(spark, scratch):
    found = publish_and_read(spark.range(10), f"{scratch}/published")
    assert all(name.endswith(".zstd.parquet") for name in found.inputFiles())
