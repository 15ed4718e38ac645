"""Text readers: layouts, dirty lines and the quarantine."""

from __future__ import annotations

import datetime as dt

from neighborly.sources.catalogs import (
    colon_catalog,
    duplicate_ids,
    parse_colon_catalog,
    parse_pipe_catalog,
    pipe_catalog,
)
from neighborly.sources.text_ratings import parse_colon_ratings, parse_whitespace_ratings, read_text_lines

# Invented export lines for the test, clean and dirty.
WHITESPACE_LINES = [
    "1 10 5 880000000",
    "\t2\t20  3.5\t880000001\r",
    "3 30 4",
    "4 40 4.0 880000002 junk junk",
    "5  50 2 notanumber",
    "",
    "user item rating timestamp",
    "123.5 10 4 880000003",
    "id77 10 4 880000003",
    "6 60 nan 880000004",
    "7 70 3,0 880000005",
    "8 80",
    "9\t90\t\t880000006",
]


def _lines(spark, lines):
    return spark.createDataFrame(list(enumerate(lines, start=1)), "line_no long, line string")


def test_whitespace_ratings(spark):
    parsed = parse_whitespace_ratings(_lines(spark, WHITESPACE_LINES))
    good = {r.line_no: r for r in parsed.good.collect()}
    bad = {r.line_no: r.reason for r in parsed.bad.collect()}
    assert set(good) | set(bad) == set(range(1, len(WHITESPACE_LINES) + 1))
    assert not set(good) & set(bad)
    assert (good[1].user_id, good[1].item_id, good[1].rating) == (1, 10, 5.0)
    assert good[1].rated_at == dt.datetime(1997, 11, 20, 4, 26, 40)
    assert (good[2].user_id, good[2].rating) == (2, 3.5)
    assert good[3].rated_at is None
    assert good[4].rating == 4.0
    assert good[5].rated_at is None
    # An empty rating field collapses, so the timestamp becomes the rating.
    assert good[13].rating == 880000006.0 and good[13].rated_at is None
    assert bad[6] == "too_few_fields" and bad[12] == "too_few_fields"
    assert bad[7] == "bad_user_id" and bad[8] == "bad_user_id" and bad[9] == "bad_user_id"
    assert bad[10] == "bad_rating" and bad[11] == "bad_rating"


def test_colon_ratings(spark):
    lines = [
        "1::10::5::880000000",
        "2::20::4.0::880000001\r",
        " 3 :: 30 :: 2 ",
        "4::40::3::880000002::extra",
        "UserID::MovieID::Rating::Timestamp",
        "5:10:4:880000003",
        "6\t10\t4\t880000003",
        "7::70",
        "8::80::four::1",
        "9::90::::1",
        "",
    ]
    parsed = parse_colon_ratings(_lines(spark, lines))
    good = {r.line_no: r for r in parsed.good.collect()}
    bad = {r.line_no for r in parsed.bad.collect()}
    assert sorted(good) == [1, 2, 3, 4]
    assert bad == set(range(5, 12))
    assert good[2].rated_at == dt.datetime(1997, 11, 20, 4, 26, 41)
    assert (good[3].user_id, good[3].item_id, good[3].rating, good[3].rated_at) == (3, 30, 2.0, None)


def test_pipe_catalog(spark):
    flags = "|".join(["1", "1"] + ["0"] * 16 + ["1"])
    lines = [
        f"10|Alpha (1990)|01-Jan-1990||http://x/10|{flags}",
        f"11|Café Noir (1950)|||| {flags}\r",
        f'12|"Quoted" Tale: Two, The (1960)||||{flags}',
        "13|Short|01-Jan-1990||",
        f"14|Bad flag||||{flags[:-1]}2",
        f"10|Alpha again (1991)||||{flags}",
        "",
    ]
    parsed = parse_pipe_catalog(_lines(spark, lines))
    assert sorted(r.line_no for r in parsed.good.collect()) == [1, 2, 3, 6]
    assert {r.line_no: r.reason for r in parsed.bad.collect()} == {
        4: "too_few_fields", 5: "bad_flag", 7: "too_few_fields"
    }
    movies = {r.item_id: r for r in pipe_catalog(_lines(spark, lines)).collect()}
    assert movies[11].title == "Caf Noir (1950)"
    assert movies[12].title == '"Quoted" Tale: Two, The (1960)'
    assert movies[10].title == "Alpha again (1991)" and movies[10].line_no == 6
    assert movies[10].flags == [1, 1] + [0] * 16 + [1]
    dups = duplicate_ids(parsed.good, "pipe").collect()
    assert [(r.item_id, r.n_lines, r.first_line_no, r.last_line_no, r.titles) for r in dups] == [
        (10, 2, 1, 6, ["Alpha (1990)", "Alpha again (1991)"])
    ]


def test_colon_catalog(spark):
    lines = [
        "MovieID::Title::Genres",
        "10::Alpha (1990)::Action|War\r",
        "11::Beta (1991)::Drama  ",
        "12::Gamma (1992)::",
        "13::Delta: Part::Two (1993)::Comedy",
        "14::Eps (1994)::War|War",
        "",
    ]
    parsed = parse_colon_catalog(_lines(spark, lines))
    assert {r.line_no for r in parsed.bad.collect()} == {1, 7}
    movies = {r.item_id: r for r in colon_catalog(_lines(spark, lines)).collect()}
    assert movies[10].genres == ["Action", "War"]
    assert movies[11].genres == ["Drama"]
    assert movies[12].genres == [""]
    assert movies[13].title == "Delta: Part" and movies[13].genres == ["Two (1993)"]
    assert movies[14].genres == ["War", "War"]


def test_text_file_round_trip(spark, scratch):
    path = f"{scratch}/ratings_txt"
    spark.createDataFrame([(line,) for line in WHITESPACE_LINES], "value string").coalesce(1).write.text(path)
    lines = read_text_lines(spark, path)
    parsed = parse_whitespace_ratings(lines)
    assert parsed.good.count() + parsed.bad.count() == len(WHITESPACE_LINES)
    assert lines.select("line_no").distinct().count() == len(WHITESPACE_LINES)


def test_stored_split_keeps_every_line_once(spark, scratch):
    from neighborly.sources.text_ratings import store_parsed

    stored = store_parsed(parse_whitespace_ratings(_lines(spark, WHITESPACE_LINES)), f"{scratch}/split")
    good = {r.line_no for r in stored.good.collect()}
    bad = {r.line_no: r.line for r in stored.bad.collect()}
    assert good.isdisjoint(bad) and good | set(bad) == set(range(1, len(WHITESPACE_LINES) + 1))
    assert all(bad[n] == WHITESPACE_LINES[n - 1] for n in bad)


def test_colon_text_file_round_trip(spark, scratch):
    from neighborly.plans.file_jobs import ratings_from_text

    # Invented export lines for the test.
    lines = ["1::10::5::880000000", "UserID::MovieID::Rating::Timestamp", "2::20::4.0::880000001\r", ""]
    path = f"{scratch}/ratings_dat"
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(path)
    parsed = ratings_from_text(spark, path, "colons")
    good = sorted((r.user_id, r.item_id, r.rating) for r in parsed.good.collect())
    assert good == [(1, 10, 5.0), (2, 20, 4.0)]
    assert parsed.bad.count() == 2
