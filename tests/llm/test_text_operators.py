"""Operators on single texts against direct or brute-force versions."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from neighborly.llm import fingerprints, main_text, token_counts, warc
from neighborly.llm.bpe import ChunkCodec
from neighborly.llm.jobs import tokenizer_file
from neighborly.llm.shingles import shingle_hashes


@pytest.fixture(scope="module")
def codec():
    return ChunkCodec(tokenizer_file())


def test_chunked_bpe_equals_the_tokenizer(codec):
    rng = random.Random(1)
    letters = "abcdetinorsh"
    texts = [
        "",
        " \n\t",
        "<|endoftext|> Hi<|EndOfText|>it's  'really \x1c!\x1d!",
        "Straße İstanbul ΣΑΣ é e\u0301 日本語",
        "the same passage of words again and again " * 200,
        "".join(rng.choice(letters) for _ in range(9000)),
        "a" * 5000,
        "漢字仮名" * 1500,
        " ".join("".join(rng.choice(letters + "ÉÄ.,!'") for _ in range(rng.randint(1, 9))) for _ in range(3000)),
    ]
    plain = Tokenizer.from_file(tokenizer_file())
    for text in texts * 2:  # the second time from memory
        ids = plain.encode(text, add_special_tokens=False).ids
        found = codec.encode(text).tolist()
        assert found == ids
        assert codec.decode(found) == plain.decode(ids, skip_special_tokens=False)


def test_longest_match_counts_equal_a_plain_search():
    rng = random.Random(3)

    def greedy(word, pieces):
        at = count = 0
        split = any(piece.startswith(b"##") for piece in pieces)
        while at < len(word):
            for end in range(len(word), at, -1):
                piece = word[at:end]
                if (b"##" + piece if split and at else piece) in pieces:
                    break
            else:
                return 1
            at, count = end, count + 1
        return count

    for trial in range(400):
        pieces = {bytes(rng.choice(b"abc") for _ in range(rng.randint(1, 5))) for _ in range(rng.randint(1, 12))}
        if trial % 2:
            pieces = {(b"##" if rng.random() < 0.5 else b"") + piece for piece in pieces}
        automaton = token_counts.LongestMatch(pieces)
        for _ in range(10):
            word = bytes(rng.choice(b"abc") for _ in range(rng.randint(0, 12)))
            assert automaton.count(word) == greedy(word, pieces)


def test_fingerprints_estimate_containment_and_merge():
    words = [f"w{k}" for k in range(6000)]

    def mark(part):
        return fingerprints.pack(fingerprints.trim(shingle_hashes(" ".join(part))))

    whole, half = mark(words), mark(words[:3000])
    assert fingerprints.merge(half, mark(words[2996:])) == whole
    assert fingerprints.share_found(half, whole) == 1.0
    assert abs(fingerprints.share_found(whole, half) - 0.5) < 0.08
    assert fingerprints.share_found(mark(words[:40]), whole) == pytest.approx(1.0, abs=0.3)
    assert fingerprints.share_found(mark([]), whole) == 0.0
    assert fingerprints.share_found("", "") == 1.0


def test_page_text_leaves_out_everything_around_the_article():
    # Made up for the test: one layout with each kind of unwanted part.
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><header>Top</header>"
        "<nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies</div>"
        "<div class='content'><article><h1>Head &amp; line</h1><p>First  <b>bold</b>\npart<br>next<p>Second"
        "<div class=ad>Buy</div><form>Mail</form></article></div><aside>More</aside>"
        "<section id=comments><p>A long reader comment that says many things</p></section><footer>End</footer>"
    )
    best = max(main_text.path_scores(page).items(), key=lambda x: x[1])[0]
    assert best == "html>body>div.content>article"
    for path in (best, "html>body>elsewhere", None):
        assert main_text.text_at(page, path) == "Head & line\n\nFirst bold part next\n\nSecond"
    assert main_text.text_at("", best) == ""
    # An apostrophe in an unquoted value ends with its tag.
    assert main_text.text_at("<p title=don't>One isn't <a href='x>y'>two</a></p>", None) == "One isn't two"


@pytest.mark.parametrize(
    "container", ["article class='post category-menu tag-social'", "div class='content with-sidebar'", "div id=post-form"]
)
def test_an_article_stays_when_its_names_mention_other_parts(container):
    # Made up for the test.
    page = (
        f"<body><div class=menu>Start</div><{container}><p>The article has a few words<div class=sidebar>More</div></"
        f"{container.split()[0]}><div id=comments class=comments-area><p>{'A long comment of a reader. ' * 9}</div>"
    )
    assert main_text.text_at(page, None) == "The article has a few words"


ARTICLE = "<p>These words are the article, and they are not many"
COMMENTS = "<p>A long comment of a reader" * 20


@pytest.mark.parametrize(
    "page",
    [
        f"<form action=x><nav><a>Home</a></nav><div class=content>{ARTICLE}</div><footer>Imprint</footer></form>",
        f"<div class=sidebar-right><div class=menu><a>Home</a></div><div class=content>{ARTICLE}</div></div>",
        f"<div class=header-fixed><header>Site</header><article>{ARTICLE}</article></div><p>Imprint",
        f"<div class=text>{ARTICLE}</div><div class=post-comments>{COMMENTS}</div>",
        f"<div class=text>{ARTICLE}</div><div id=user-comments>{COMMENTS}</div>",
        f"<article>{ARTICLE}<div class=entry-comments><article>{COMMENTS}</article></div></article>",
        f"<div class=text>{ARTICLE}</div><div class=cookie-notice>{COMMENTS}</div>",
    ],
)
def test_frames_around_the_article_stay_and_comments_go(page):
    # Made up for the test.
    assert main_text.text_at(f"<html><head><title>T</title></head><body>{page}</body></html>") == ARTICLE[3:]


def test_an_article_keeps_its_own_header_but_not_that_of_the_page():
    page = f"<header><h1>Site</h1></header><article><header class=entry-header><h1>Headline</h1></header>{ARTICLE}</article>"
    assert main_text.text_at(page) == "Headline\n\n" + ARTICLE[3:]
    assert main_text.text_at(f"<div class=comments>{ARTICLE}</div>") == ARTICLE[3:]  # nothing else on the page


def test_each_layout_of_a_host_keeps_its_article(spark):
    # Made up for the test: most pages have news, one has a recipe below a teaser in the place of the news.
    news = "<body><div class=news><p>{}</div></body>"
    pages = [(k, "http://a.example/", news.format(f"Report {k} has these words")) for k in range(5)]
    recipe = "Take flour and water, and bake for an hour. " * 5
    pages.append((9, "http://a.example/", f"<body><div class=news><p>Teaser</div><div class=recipe><p>{recipe}</div></body>"))
    found = main_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    texts = {row.page_id: row.text for row in found.collect()}
    assert texts == {k: f"Report {k} has these words" for k in range(5)} | {9: recipe.strip()}


def test_archive_derivatives_refer_to_their_source():
    body = "<html><title>A &amp; b</title><body><p>One<p>Two <a href='/x'>link</a>".encode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + body
    # A made-up response record.
    record = (
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://a.example/\r\n"
        b"Content-Length: %d\r\n\r\n" % len(http) + http + b"\r\n\r\n"
    )
    found = [dict(zip(warc.SCHEMA.names, row, strict=True)) for row in warc.derive(record)]
    assert [row["warc_type"] for row in found] == ["metadata", "conversion"]
    assert {row["refers_to"] for row in found} == {"<urn:uuid:1>"}
    assert {row["source_digest"] for row in found} == {warc.digest(body)}
    assert found[1]["block"] == "One\nTwo link"
    assert '"links": ["/x"]' in found[0]["block"]
    assert warc.as_warc(found[1]).endswith(b"Content-Length: 12\r\n\r\nOne\nTwo link\r\n\r\n")
    assert len(warc.derive(record.replace(b"Content-Length: ", "Content-Length: \u00b2".encode()))) == 2
    assert warc.derive(None) == warc.derive(b"broken") == []


def test_tokenizer_files_stay_outside_the_library():
    assert os.path.isfile(tokenizer_file())
    assert shingle_hashes(None).dtype == np.uint64
