"""Main text of web pages by consensus over each host.

Pages of one host mostly share a layout.  Each page's containers are scored by
the text they hold outside links.  A container's path is the tags and classes
from the root down to it, with digits generalised, so the article of every page
of a layout has one path.  The pages of a host vote for their paths with those
scores, and each page's text is then taken from the first of the host's winning
paths that scores near the best on that page.  A page without such a path uses
its own best container.

Menus, page headers and footers, sidebars, notices, adverts, forms and comments
of readers don't count as main text.  Tags, roles, classes and ids hint at them,
but many sites also wrap the whole page in a form or in a "sidebar-right".  So a
marked container that holds most of the page's text stays if the article seems
to lie inside: it has the headline or all article elements, or no other text
stands outside.  Comments, which are often longer than the article, go whatever
their length, unless the headline lies inside or the page has nothing else.  The
header of an article element, with its headline, is part of the article.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from neighborly.llm.frames import free_name, row_mapper

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe|object|select|button)\b"
    r"[^>]*?(?:/>|>.*?(?:</\1\s*>|\Z))"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)""",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
CONTAINERS = frozenset(
    "html body div main article section table tbody tr td th center aside nav header footer form dialog fieldset "
    "ul ol dl figure details".split()
)
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption hr address summary".split())
UNWANTED_TAGS = frozenset("head nav header footer aside form dialog fieldset menu".split())
UNWANTED_ROLES = frozenset(
    "navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar".split()
)
UNWANTED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising adbox adsense banner sponsor sponsored promo promotion cookie "
    "cookies consent gdpr notice notification alert popup modal overlay sidebar menu nav navbar navigation breadcrumb "
    "breadcrumbs footer header masthead share sharing social related recommended "
    "newsletter subscribe subscription signup login search widget toolbar pagination pager form".split()
)
COMMENT_NAMES = frozenset("comment comments disqus reply replies".split())
STATES = frozenset("with has no open closed".split())  # "with-sidebar" tells how a container looks, not what it holds
ARTICLE_NAMES = frozenset("article content post entry story main body text".split())
LISTS = frozenset("ul ol dl table tbody tr td th figure details".split())
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
SMALL = 0.5
NEAR = 0.8  # share of the page's best score that a host's path needs
WINNERS = 8
OUTWARD = 0.9  # share of a container's score that its parent gets


@dataclass
class Mark:
    """A container that may not belong to the article."""

    kind: str  # "comments", "part" of the page's frame, or "mention" if a name only has a word for one in it
    headlines: int = 0  # h1 and main elements inside
    articles: int = 0  # article elements inside
    size: int = 0  # characters inside, but outside links and comments


def _container(tag: str, attributes: str, in_article: bool) -> tuple[str, str | None]:
    """Path step of a container, and the kind of its mark if it has one."""
    found = {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(attributes)} if attributes else {}
    classes = sorted(set(found.get("class", "").split()))
    step = ".".join([tag, *(re.sub(r"\d+", "#", name) for name in classes)])
    if tag in ("main", "body", "html"):
        return step, None
    names = [[part.lower() for part in NAME_PARTS.findall(name)] for name in (*classes, found.get("id", ""))]
    names = [parts for parts in names if parts and STATES.isdisjoint(parts)]
    if tag == "article":
        return step, "comments" if any(parts[0] in COMMENT_NAMES for parts in names) else None
    if any(not COMMENT_NAMES.isdisjoint(parts) for parts in names):
        return step, "comments"
    own_header = {"header"} if in_article else set()
    if tag in UNWANTED_TAGS - own_header or found.get("role", "").lower() in UNWANTED_ROLES:
        return step, "part"
    unwanted = UNWANTED_NAMES - own_header
    if names and all(parts[0] in unwanted for parts in names):
        return step, "part"
    return step, "mention" if any(not unwanted.isdisjoint(parts) for parts in names) else None


Block = tuple[tuple[str, ...], str, int]


def _wanted(found: list[tuple[Block, tuple[int, ...]]], marks: list[Mark], articles: int) -> list[Block]:
    """The blocks outside all marked containers but those that hold the article.

    ``found`` has each block with the places in ``marks`` of the containers around it.
    """
    comments = {k for k, mark in enumerate(marks) if mark.kind == "comments" and not mark.headlines}
    clean = [(block, around) for block, around in found if comments.isdisjoint(around)]
    weights = [max(0, len(text) - linked) for (_, text, linked), _ in clean]
    for weight, (_, around) in zip(weights, clean, strict=True):
        for k in around:
            marks[k].size += weight
    kept: set[int] = set()

    def alone() -> bool:
        return not any(weight and kept.issuperset(around) for weight, (_, around) in zip(weights, clean, strict=True))

    nothing_else = alone()
    for k, mark in enumerate(marks):  # outer containers come first
        if mark.size > SMALL * sum(weights) and (
            mark.kind == "mention" or mark.headlines or 0 < mark.articles == articles or nothing_else
        ):
            kept.add(k)
            nothing_else = nothing_else and alone()
    wanted = [block for block, around in clean if kept.issuperset(around)]
    if wanted or not comments:
        return wanted
    # The page has nothing but comments.
    return [block for block, around in found if all(k in comments or k in kept for k in around)]


def blocks(html: str) -> list[Block]:
    """The wanted text blocks of a page in order: path of containers, text, characters inside links."""
    out: list[tuple[Block, tuple[int, ...]]] = []
    marks: list[Mark] = []
    stack: list[tuple[str, str, tuple[int, ...]]] = []  # tag, step, marks of the containers from the root down to it
    text: list[str] = []
    linked, in_link, last, articles = 0, False, 0, 0

    def flush() -> None:
        nonlocal linked
        if text:
            joined = " ".join(unescape("".join(text)).split())
            if joined:
                out.append(((tuple(step for _, step, _ in stack), joined, linked), stack[-1][2] if stack else ()))
            text.clear()
        linked = 0

    def take(piece: str) -> None:
        nonlocal linked
        if piece and not (stack and stack[-1][0] == "head"):
            text.append(piece)
            if in_link:
                linked += len(piece)

    for match in TOKEN.finditer(html):
        take(html[last : match.start()])
        last = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            take(" ")
        elif tag == "a":
            in_link = not match[2]
        elif tag in CONTAINERS or tag in UNWANTED_TAGS:
            flush()
            in_link = False
            if not match[2]:
                if not match[4].endswith("/"):
                    around = stack[-1][2] if stack else ()
                    step, kind = _container(tag, match[4], any(open_tag == "article" for open_tag, _, _ in stack))
                    for k in around:
                        marks[k].headlines += tag == "main"
                        marks[k].articles += tag == "article" and not kind
                    articles += tag == "article" and not kind
                    if kind:
                        around += (len(marks),)
                        marks.append(Mark(kind))
                    stack.append((tag, step, around))
            elif any(open_tag == tag for open_tag, _, _ in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag in BLOCKS:
            flush()
            if tag == "h1" and not match[2] and stack:
                for k in stack[-1][2]:
                    marks[k].headlines += 1
    take(html[last:])
    flush()
    return _wanted(out, marks, articles)


def path_scores(html: str) -> dict[str, float]:
    """Each container path's share of the page's best score."""
    return _scores(blocks(html))


def _scores(found: list[Block]) -> dict[str, float]:
    own: dict[tuple[str, ...], float] = {}
    for path, text, linked in found:
        while path and path[-1].split(".")[0] in LISTS:
            path = path[:-1]
        own[path] = own.get(path, 0.0) + max(0, len(text) - 2 * linked)
    total: dict[tuple[str, ...], float] = {}
    for path, score in own.items():
        for depth in range(len(path), 0, -1):
            total[path[:depth]] = total.get(path[:depth], 0.0) + score * OUTWARD ** (len(path) - depth)
    for path in total:
        tag, *classes = path[-1].split(".")
        names = {part.lower() for name in classes for part in NAME_PARTS.findall(name)}
        if tag in ("article", "main") or (tag not in ("html", "body") and names & ARTICLE_NAMES):
            total[path] *= 1.5
    best = max(total.values(), default=0.0)
    return {">".join(path): score / best for path, score in total.items()} if best else {}


def text_at(html: str, *paths: str | None) -> str:
    """Text blocks inside the first of ``paths`` that scores near the page's best, or else inside its best container."""
    found = blocks(html)
    scores = _scores(found)
    # What encloses an earlier path only stands for the whole page.
    tried = [path for k, path in enumerate(paths) if path and not any(p and p.startswith(path + ">") for p in paths[:k])]
    path = next((path for path in tried if scores.get(path, 0.0) >= NEAR), None)
    steps = tuple((path or max(scores, key=scores.get)).split(">")) if scores else ()
    return "\n\n".join(text for at, text, _ in found if at[: len(steps)] == steps)


def host_of(url: Column) -> Column:
    """The host in a URL, in lower case; empty for null or anything else."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^\s*[A-Za-z][\w+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def host_paths(pages: DataFrame) -> DataFrame:
    """host and paths: the container paths that win the vote of each host's pages, best first.

    Ties go to the path that comes first in the alphabet.
    """
    schema = pa.schema([("host", pa.string()), ("path", pa.string()), ("score", pa.float64())])

    def make():
        def of_row(host, html):
            scores = path_scores(html or "")
            best = max(scores, key=scores.get, default="")
            for path, score in scores.items():
                # What encloses the best would win on a host with several layouts.
                if score >= NEAR and not best.startswith(path + ">"):
                    yield host, path, score

        return of_row

    votes = pages.select(host_of(F.col("url")).alias("host"), "html").mapInArrow(
        row_mapper(make, schema), "host string, path string, score double"
    )
    sums = votes.groupBy("host", "path").agg(F.round(F.sum("score"), 6).alias("score"))
    place = F.row_number().over(Window.partitionBy("host").orderBy(F.desc("score"), "path"))
    winners = sums.withColumn("place", place).where(F.col("place") <= WINNERS)
    ordered = F.array_sort(F.collect_list(F.struct("place", "path")))
    return winners.groupBy("host").agg(ordered["path"].alias("paths"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars, one row per input row.

    ``pages`` has page_id, url and html.  Character references are decoded,
    white space within a block becomes one space, and blocks are joined by an
    empty line.  A null or empty page has an empty text.
    """
    paths = host_paths(pages)
    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())]
    )

    def make():
        def of_row(page_id, url, html, paths):
            text = text_at(html or "", *(paths or ()))
            yield page_id, url, text, len(text)

        return of_row

    key = free_name(pages, "page_host")
    return (
        pages.select("page_id", "url", "html", host_of(F.col("url")).alias(key))
        .join(paths.withColumnRenamed("host", key), key, "left")
        .select("page_id", "url", "html", "paths")
        .mapInArrow(row_mapper(make, schema, 1000), "page_id long, url string, text string, n_chars long")
    )
