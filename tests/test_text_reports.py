"""Reports from small text files made up for the test, against a plain Python version."""

from __future__ import annotations

import random
from collections import defaultdict
from dataclasses import replace
from math import sqrt

import pytest

from neighborly.plans import file_jobs
from neighborly.plans.text_reports import REPORTS, reports_from_text_files

LOW = {"pearson": (0.1, 3), "cosine_flags": (0.9, 5), "half_centered_flags": (0.02, 5), "cosine_genres": (0.9, 5)}
CHOSEN = [replace(r, target=3, min_score=LOW[r.name][0], min_support=LOW[r.name][1]) for r in REPORTS]
GENRES = ["Drama", "Comedy", "War", "Noir"]


@pytest.fixture(scope="module")
def made():
    rng = random.Random(9)
    ratings = [(user, item, rng.choice([1, 2, 3, 3.5, 4, 5])) for user in range(60) for item in rng.sample(range(1, 16), 8)]
    ratings += ratings[:5]
    flags = {item: [rng.randint(0, 1) for _ in range(19)] for item in range(1, 15)}
    genres = {item: rng.choices(GENRES, k=rng.randint(1, 3)) for item in range(1, 15)}
    return ratings, flags, genres


def _score(measure, pairs):
    if measure == "pearson":
        mx, my = (sum(p[k] for p in pairs) / len(pairs) for k in (0, 1))
        pairs = [(x - mx, y - my) for x, y in pairs]
    over = sqrt(sum(x * x for x, _ in pairs)) * sqrt(sum(y * y for _, y in pairs))
    return sum(x * y for x, y in pairs) / over if over > 1e-9 else 0.0


def _expected(report, made, k=10):
    ratings, flags, genres = made
    own = defaultdict(list)
    for user, item, rating in ratings:
        own[user].append((item, rating))
    pairs = defaultdict(list)
    for rated in own.values():
        mean = sum(r for _, r in rated) / len(rated)
        for a, x in rated:
            for b, y in rated:
                if a < b and report.target in (a, b):
                    y = y - mean if report.measure == "half_centered" else y
                    pairs[a if b == report.target else b].append((x, y))
    scored = [(-round(_score(report.measure, p), 9), -len(p), item) for item, p in pairs.items()]
    top = sorted(s for s in scored if -s[0] > report.min_score and -s[1] > report.min_support)[:k]
    rows = []
    for rank, (score, support, item) in enumerate(top, 1):
        content = None
        if report.genres:
            content = sum(a == b for a in genres[report.target] for b in genres.get(item, []))
        elif report.flags:
            first, last = report.flags
            content = sum(flags[report.target][i] * flags[item][i] for i in range(first, last + 1)) if item in flags else 0
        rows.append([rank, None, item, f"Film {item}" if item < 15 else None, -score, -support, content])
    if report.flags or report.genres:
        for final, row in enumerate(sorted(rows, key=lambda row: (-row[6], row[0])), 1):
            row[1] = final
    return [(report.name, report.target, f"Film {report.target}", *row) for row in rows]


@pytest.fixture(scope="module")
def files(made, tmp_path_factory):
    """Ratings in two files out of order; titles with a Latin-1 byte, a UTF-8 letter, and an older line before."""
    ratings, flags, genres = made
    home = tmp_path_factory.mktemp("text")
    spaced = [f"{u} \t{i} {r} 900000000" for u, i, r in ratings] + ["", "user item rating", "7 x 3"]
    colons = [f"{u}::{i}::{r}::900000000" for u, i, r in ratings] + ["1::2"]
    random.Random(1).shuffle(spaced)
    for name, lines in (("spaced", spaced), ("colons", colons)):
        (home / name).mkdir()
        (home / name / "a.txt").write_text("\r\n".join(lines[:100]) + "\r\n")
        (home / name / "b.txt").write_text("\r".join(lines[100:]))

    def pipe(item, title):
        return b"|".join([str(item).encode(), title, b"", b"", b"", *(str(f).encode() for f in flags[item])])

    def colon(item, title):
        return b"::".join([str(item).encode(), title, "|".join(genres[item]).encode()])

    for name, line in (("pipes", pipe), ("names", colon)):
        old = [line(item, b"Old title") for item in flags]
        new = [line(item, f"Film {item}".encode() + (b"\xe9" if item % 2 else "é".encode())) for item in flags]
        (home / name).write_bytes(b"\n".join([*old, *new]))
    return [str(home / name) for name in ("spaced", "pipes", "colons", "names")]


def _rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in df.collect()), key=repr)


@pytest.mark.parametrize("partitions, split", [(100, 134_217_728), (3, 200)])
def test_reports_equal_plain_python(spark, made, files, partitions, split):
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        found = _rows(reports_from_text_files(spark, *files, reports=CHOSEN, user_partitions=partitions))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [row for report in CHOSEN for row in _expected(report, made)]
    assert {row[0] for row in expected} == {report.name for report in REPORTS}
    assert found == sorted(expected, key=repr)


@pytest.mark.parametrize(
    "name, job",
    [
        ("half_centered_flags", file_jobs.half_centered_flags_reranked_report_job),
        ("cosine_genres", file_jobs.cosine_genres_reranked_report_job),
    ],
)
def test_reports_from_tables_equal_plain_python(spark, made, files, scratch, name, job):
    for table, path in zip(["rating_lines", "movie_lines", "rating_dat_lines", "movie_dat_lines"], files, strict=True):
        lines = file_jobs.read_text_lines(spark, path).coalesce(1)
        lines.write.parquet(f"{scratch}/{table}.parquet")
    report = next(report for report in CHOSEN if report.name == name)
    found = job(spark, scratch, target=report.target, min_score=report.min_score, min_support=report.min_support)
    columns = ["target_id", "sim_rank", "final_rank", "item_id", "title", "score", "support", "content_score"]
    expected = [(row[1], *row[3:]) for row in _expected(report, made)]
    assert _rows(found.select(columns)) == sorted(expected, key=repr) != []
