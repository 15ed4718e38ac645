"""Current ratings from a feed with copies, re-ratings, ties and bad values.

The events are invented for the test.
"""

from __future__ import annotations

import datetime as dt

from neighborly.operators.current import (
    current_ratings,
    duplicate_events,
    merge_current,
    rating_event_validation,
)

T0 = dt.datetime(2025, 3, 1, 12, 0)
H = dt.timedelta(hours=1)
NAN = float("nan")
INF = float("inf")

EVENTS = [
    # event_id, user, item, rating, rated_at, ingested_at
    (1, 1, 10, 4.0, T0, T0),
    (1, 1, 10, 4.0, T0, T0),              # re-delivered copy
    (2, 1, 10, 2.0, T0 + H, T0 + 2 * H),  # later re-rating wins
    (3, 1, 20, 3.0, T0, T0),
    (4, 1, 20, 5.0, T0, T0 + H),          # same time: larger event id wins
    (5, 2, 10, NAN, T0, T0),              # NaN: invalid
    (6, 2, 10, INF, T0, T0),              # infinite: invalid
    (7, 2, 10, 45.0, T0, T0),             # out of range: kept
    (8, 2, None, 3.0, T0, T0),            # no movie
    (9, 2, 20, None, T0, T0),             # no rating
    (10, 2, 30, 3.0, None, T0),           # no time
    (11, 3, 30, 1.0, T0 + 3 * H, T0),     # arrives before an older event
    (12, 3, 30, 5.0, T0, T0 + 9 * H),
]
SCHEMA = "event_id long, user_id long, item_id long, rating double, rated_at timestamp, ingested_at timestamp"


def test_current_ratings(spark):
    rows = {(r.user_id, r.item_id): r for r in current_ratings(spark.createDataFrame(EVENTS, SCHEMA)).collect()}
    assert set(rows) == {(1, 10), (1, 20), (2, 10), (3, 30)}
    assert (rows[(1, 10)].rating, rows[(1, 10)].event_id, rows[(1, 10)].n_events) == (2.0, 2, 2)
    assert (rows[(1, 20)].rating, rows[(1, 20)].event_id, rows[(1, 20)].n_events) == (5.0, 4, 2)
    assert (rows[(2, 10)].rating, rows[(2, 10)].n_events) == (45.0, 1)
    assert (rows[(3, 30)].rating, rows[(3, 30)].event_id) == (1.0, 11)


def test_merge_of_disjoint_slices_equals_whole(spark):
    ev = spark.createDataFrame(EVENTS, SCHEMA)
    first = ev.where("ingested_at < timestamp'2025-03-01 13:00:00'")
    rest = ev.where("ingested_at >= timestamp'2025-03-01 13:00:00'")
    merged = merge_current(current_ratings(first), rest)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, current_ratings(ev).collect()))


def test_validation_and_duplicates(spark):
    ev = spark.createDataFrame(EVENTS, SCHEMA)
    reasons = {r.event_id: (r.reason, r.kept) for r in rating_event_validation(ev).collect()}
    assert reasons == {
        5: ("non_finite_rating", False),
        6: ("non_finite_rating", False),
        7: ("out_of_range", True),
        8: ("null_item_id", False),
        9: ("null_rating", False),
        10: ("null_rated_at", False),
    }
    assert [(r.event_id, r.copies) for r in duplicate_events(ev).collect()] == [(1, 2)]
