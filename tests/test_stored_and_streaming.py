"""Stored tables and streams must end equal to the batch jobs.

The stream tests split the events into several files so that micro-batch
boundaries fall between copies of re-delivered events and between re-ratings.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from neighborly.plans import similarity_jobs
from neighborly.streaming import jobs as stream_jobs


def _rows(df, digits=9):
    out = []
    for r in df.collect():
        out.append(tuple(round(v, digits) if isinstance(v, float) else v for v in r))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def split_feed(spark, small, tmp_path_factory):
    """The small events table rewritten as four files in ingestion order."""
    folder = str(tmp_path_factory.mktemp("feed"))
    ev = spark.read.parquet(os.path.join(small, "ratings.parquet"))
    parts = ev.withColumn("part", F.ntile(4).over(Window.orderBy("ingested_at", "event_id")))
    for i in range(1, 5):
        parts.where(F.col("part") == i).drop("part").coalesce(1).write.parquet(f"{folder}/events/part{i}")
    return folder


def _stream_over(spark, folder, job, monkeypatch, tag=""):
    """Run a stream job over the split feed, one file per micro-batch."""
    real = stream_jobs.event_stream

    def files_in_order(spark_, folder_, name="ratings", max_files_per_trigger=None):
        return (
            spark_.readStream.schema(stream_jobs.EVENT_SCHEMA)
            .option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true")
            .parquet(f"{folder}/events")
        )

    monkeypatch.setattr(stream_jobs, "event_stream", files_in_order)
    monkeypatch.setattr(stream_jobs, "_home", lambda s, f, j: f"{folder}/state{tag}/{j}")
    try:
        return job(spark, folder)
    finally:
        monkeypatch.setattr(stream_jobs, "event_stream", real)


def test_stream_dedup_and_upsert(spark, small, split_feed, monkeypatch):
    ev = spark.read.parquet(os.path.join(small, "ratings.parquet"))
    out = _stream_over(spark, split_feed, stream_jobs.stream_dedup_events_job, monkeypatch)
    assert sorted(map(repr, map(tuple, out.collect()))) == sorted(
        map(repr, map(tuple, ev.dropDuplicates(["event_id"]).collect()))
    )
    cur = _stream_over(spark, split_feed, stream_jobs.stream_current_ratings_upsert_job, monkeypatch)
    assert _rows(cur) == _rows(similarity_jobs.current(spark, small))
    # A second run resumes from its checkpoint and changes nothing.
    again = _stream_over(spark, split_feed, stream_jobs.stream_current_ratings_upsert_job, monkeypatch)
    assert _rows(again) == _rows(cur)


def test_stream_pair_moments_and_neighbors(spark, small, split_feed, monkeypatch):
    moments = _stream_over(spark, split_feed, stream_jobs.stream_pair_moments_job, monkeypatch)
    assert _rows(moments, 6) == _rows(similarity_jobs.pair_moments_job(spark, small), 6)
    top = _stream_over(spark, split_feed, stream_jobs.stream_target_neighbors_job, monkeypatch)
    assert _rows(top) == _rows(similarity_jobs.top_k_neighbors_job(spark, small))
    means = _stream_over(spark, split_feed, stream_jobs.stream_user_means_job, monkeypatch)
    assert _rows(means) == _rows(similarity_jobs.user_means_job(spark, small))


def test_stream_windows_and_sessions(spark, small, split_feed, monkeypatch):
    ev = spark.read.parquet(os.path.join(small, "ratings.parquet"))
    counted = stream_jobs._counted(ev).dropDuplicates(["event_id"])
    daily = _stream_over(spark, split_feed, stream_jobs.stream_item_daily_counts_job, monkeypatch)
    want = counted.groupBy("item_id", F.date_trunc("day", "rated_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_events"), F.avg("rating").alias("mean_rating")
    )
    assert _rows(daily) == _rows(want)
    sessions = _stream_over(spark, split_feed, stream_jobs.stream_user_sessions_job, monkeypatch)
    assert sessions.agg(F.sum("n_events")).collect()[0][0] == counted.count()
    late = _stream_over(spark, split_feed, stream_jobs.stream_late_events_quarantine_job, monkeypatch)
    lag = (F.unix_micros("ingested_at") - F.unix_micros("rated_at")) / 1e6
    assert late.count() == ev.where(F.col("rated_at").isNotNull() & (lag > 86400)).select("event_id").distinct().count()


def test_sessions_match_a_sorted_scan(spark):
    import datetime as dt
    import random

    rnd = random.Random(8)
    t0 = dt.datetime(2025, 5, 1)
    rows = []
    eid = 0
    for u in range(6):
        t = t0
        for _ in range(rnd.randint(1, 60)):
            t += dt.timedelta(minutes=rnd.choice([1, 5, 29, 30, 31, 90, 600]))
            eid += 1
            rows.append((eid, u, rnd.randint(1, 5), 3.0, t, t))
    df = spark.createDataFrame(rows, stream_jobs.EVENT_SCHEMA)
    got = sorted(tuple(r) for r in stream_jobs.sessions(df).collect())
    want = []
    for u in range(6):
        evs = sorted((t, i) for _, uu, i, _, t, _ in rows if uu == u)
        cur = [evs[0]]
        for prev, nxt in zip(evs, evs[1:]):
            if (nxt[0] - prev[0]) > dt.timedelta(minutes=30):
                want.append((u, cur[0][0], cur[-1][0], len(cur), len({i for _, i in cur})))
                cur = []
            cur.append(nxt)
        want.append((u, cur[0][0], cur[-1][0], len(cur), len({i for _, i in cur})))
    assert got == sorted(want)


def test_a_rating_dated_in_the_future_closes_no_other_day(spark, scratch):
    # Made-up events: the first file holds one that claims to be from 2031.
    def event(number, rated, ingested=None):
        return (number, number, 7, 4.0, dt.datetime(*rated), dt.datetime(*(ingested or rated)))

    files = [
        [event(1, (2025, 1, 1)), event(2, (2031, 1, 1), (2025, 1, 1))],
        [event(3, (2025, 1, 1)), event(4, (2025, 1, 2))],
        [event(5, (2025, 1, 2)), event(3, (2025, 1, 1))],
    ]
    for rows in files:
        table = spark.createDataFrame(rows, stream_jobs.EVENT_SCHEMA).coalesce(1)
        table.write.mode("append").parquet(f"{scratch}/ratings.parquet")
        daily = stream_jobs.stream_item_daily_counts_job(spark, scratch)
    assert sorted((r.window_start.isoformat()[:10], r.n_events) for r in daily.collect()) == [
        ("2025-01-01", 2), ("2025-01-02", 2), ("2031-01-01", 1),
    ]
    weekly = stream_jobs.stream_trending_items_job(spark, scratch).collect()
    counts = {r.window_start.isoformat()[:10]: r.n_events for r in weekly}
    assert len(weekly) == 15 and counts["2024-12-26"] == 2 and counts["2024-12-27"] == 4 and counts["2025-01-02"] == 2


def test_merge_on_read_current_with_compaction(spark, small, split_feed, scratch):
    ev = spark.read.parquet(os.path.join(small, "ratings.parquet"))
    stream = (
        spark.readStream.schema(stream_jobs.EVENT_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true")
        .parquet(f"{split_feed}/events")
    )
    sink = stream_jobs.CurrentRatingsSink(f"{scratch}/mor", compact_every=2)
    stream_jobs.run_until_caught_up(stream, f"{scratch}/mor", sink)
    want = _rows(similarity_jobs.current(spark, small))
    assert _rows(sink.read(spark)) == want
    # Four batches, compacted after batches 1 and 3; before batch 0 nothing is there.
    assert stream_jobs.latest_batch_version(spark, sink.current.base)[0] == 3
    assert sink.read(spark, upto=-1).count() == 0
    assert ev.count() > 0
    again = stream_jobs.CurrentRatingsSink(f"{scratch}/mor", compact_every=2)
    stream_jobs.run_until_caught_up(stream, f"{scratch}/mor", again)
    assert _rows(again.read(spark)) == want


@pytest.fixture()
def growing_feed(spark, small, scratch):
    """A ratings folder of three files, and a function that adds the fourth, which holds older events."""
    ev = spark.read.parquet(os.path.join(small, "ratings.parquet"))
    parts = ev.withColumn("part", F.pmod(F.xxhash64("event_id"), F.lit(4)))

    def add(i: int) -> None:
        parts.where(F.col("part") == i).drop("part").coalesce(1).write.mode("append").parquet(f"{scratch}/ratings.parquet")

    for i in range(3):
        add(i)
    return scratch, lambda: add(3)


def test_streams_read_a_folder_and_go_on_when_files_arrive(spark, growing_feed):
    folder, grow = growing_feed
    home = stream_jobs._home(spark, folder, "events")
    before = stream_jobs.stream_current_ratings_upsert_job(spark, folder)
    assert before.count() > 0
    assert _rows(before) == _rows(similarity_jobs.current(spark, folder))
    grow()
    assert stream_jobs._home(spark, folder, "events") == home
    after = stream_jobs.stream_current_ratings_upsert_job(spark, folder)
    assert _rows(after) == _rows(similarity_jobs.current(spark, folder))


def test_pair_sums_of_one_batch_are_read_without_a_shuffle(spark, small):
    found = stream_jobs.stream_pair_moments_job(spark, small)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == found.select("item_a", "item_b").distinct().count() > 0
