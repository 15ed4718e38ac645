"""Phrase mining against counts made phrase by phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from neighborly.llm import phrases
from neighborly.llm.phrases import mine_collocations

DOCS = "doc_id long, text string, lang string, word string, prefix string"


def _expected(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang if lang is not None else "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        often = [p for p, a in f.items() if len(p) > 1 and a >= least]
        inside = {
            longer[i:j]
            for longer in often
            for i in range(len(longer))
            for j in range(i + 2, len(longer) + 1)
            if j - i < len(longer) and f[longer] >= f[longer[i:j]]
        }
        rows = []
        for p in often:
            if p not in inside:
                cuts = [(1000 * f[p] * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                rows.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = ["the", "a", "a", "New", "york", "city", "hall", "é", "日本", "of", "x\x1cy", "�"]
    made = []
    for k in range(400):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", ". ", "\n", ",", "  "]) for _ in range(60))
        made.append((k, text + rng.choice(["", " new york city hall tour"]), rng.choice(["en", "fr", None]), "w", "p"))
    return [*made, made[0], (900, None, "en", None, None), (901, "", None, None, None), (902, "a " * 30_000, "en", "", "")]


@pytest.mark.parametrize("tokens, share, top", [(1 << 20, 1000, 2000), (500, 5, 7)])
def test_collocations_equal_brute_force(spark, rows, monkeypatch, tokens, share, top):
    monkeypatch.setattr(phrases, "TOKENS", tokens)
    monkeypatch.setattr(phrases, "HOT_SHARE", share)
    found = mine_collocations(spark.createDataFrame(rows, DOCS).repartition(3), min_count=20, top=top)
    assert sorted(map(tuple, found.collect())) == _expected(rows, 20, top)


def test_scores_stay_exact_beyond_64_bits(spark):
    big = 3_000_000_000_000_000
    row = spark.createDataFrame([(big + 1, 7 * big + 3, big + 5, big + 7)], "a long, n long, l long, r long")
    made = phrases.score_cuts(row).first()
    assert made.score == 1000 * (big + 1) * (7 * big + 3) // ((big + 5) * (big + 7))


def test_no_documents_no_phrases(spark):
    assert mine_collocations(spark.createDataFrame([], DOCS)).collect() == []
