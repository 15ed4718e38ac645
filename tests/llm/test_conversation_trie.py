"""Shared beginnings of conversations, against sets of members made prefix by prefix."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from neighborly.llm import conversation_trie
from neighborly.llm.conversation_trie import gather_turns, shared_beginnings
from neighborly.llm.radix_tree import Node, from_top, insert

CONVERSATIONS = "conv_id long, turns array<struct<role:string,text:string>>, path string"


def _expected(rows):
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns, *_ in rows:
        if conv_id is not None:
            path = tuple((role or "", text or "") for role, text in turns or [])
            ends[path].append(conv_id)
            for depth in range(len(path) + 1):
                members[path[:depth]].append(conv_id)
    below = defaultdict(list)
    for path in members:
        for depth in range(len(path) + 1):
            below[path[:depth]].append(path)
    found = []
    for path, ids in members.items():
        children = [p for p in below[path] if len(p) == len(path) + 1]
        found.append(
            (
                min(ids),
                len(path),
                min(members[path[:-1]]) if path else None,
                len(ids),
                len(children),
                sum(len(below[p]) == 1 for p in below[path]),
                sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below[path] if p),
                hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest(),
            )
        )
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def rows():
    """Conversations made up for the test."""
    rng = random.Random(4)
    said = [("system", "Be kind."), ("user", "hi"), ("user", None), (None, "hi"), ("user", "é" * 300), ("assistant", "")]
    said += [("user", f"question {k}") for k in range(300)]
    made = []
    for k in range(900):
        turns = [rng.choice(said[:6]) for _ in range(rng.randint(0, 5))]
        made.append((k, [*turns, *rng.choices(said, k=rng.choice([0, 0, 1, 2]))], "p"))
    made += [(1000 + k, [("system", "Be kind."), ("user", "hi")], None) for k in range(300)]
    return [*made, (2000, None, None), (2001, [], None), (None, [("user", "hi")], None), (2002, [("user", "again")] * 300, "")]


@pytest.mark.parametrize("size, ids", [(20_000, 50_000), (7, 10)])
def test_nodes_equal_brute_force(spark, rows, monkeypatch, size, ids):
    monkeypatch.setattr(conversation_trie, "TREE_PATHS", size)
    monkeypatch.setattr(conversation_trie, "IDS", ids)
    found = shared_beginnings(spark.createDataFrame(rows, CONVERSATIONS).repartition(3))
    assert sorted(map(tuple, found.collect()), key=str) == _expected(rows)


@pytest.mark.parametrize("few", [[], [(5, None, None)], [(5, [("user", "hi")], None)]])
def test_hardly_any_conversations(spark, few):
    found = shared_beginnings(spark.createDataFrame(few, CONVERSATIONS))
    assert sorted(map(tuple, found.collect()), key=str) == _expected(few)


def test_turns_are_gathered_in_order(spark):
    turns = [(1, 2, "b", "y"), (1, None, None, "x"), (1, 2, "a", None), (None, 1, "a", "lost"), (1, 2, "b", "y")]
    made = gather_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert [(row.conv_id, [tuple(t) for t in row.turns]) for row in made] == [
        (1, [("", "x"), ("a", ""), ("b", "y"), ("b", "y")])
    ]


def test_tree_grows_through_all_layouts():
    rng = random.Random(6)
    paths = {bytes([rng.randrange(256), rng.randrange(40), rng.randrange(256)]) for _ in range(20_000)}
    root = Node(b"", 0)
    for path in paths:
        insert(root, path, 3).value = path
    assert {type(node.children).__name__ for _, node in from_top(root)} == {"Few", "Some", "Many"}
    assert {node.value for _, node in from_top(root) if node.value} == paths
    assert all(insert(root, path, 3).value == path for path in paths)
