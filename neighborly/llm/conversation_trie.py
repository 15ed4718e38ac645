"""What conversations share: a trie of their common beginnings.

Every turn gets an id of ``WIDTH`` bytes: the length of its text, big-endian, and
a digest of role and text.  A conversation is the path of its turn ids.  Sorted
paths are dealt to tasks in ranges, and each task puts them into adaptive radix
trees, from which it reads one node for each whole turn.

A range ends somewhere inside the trie, so the nodes along the first and the last
path of a tree are not complete: their neighbours in other ranges go on with them.
They leave the task as two branches per tree with the sums found so far, and a
tree of all branches completes them.  Everything else is final at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neighborly.llm.frames import slices, stored
from neighborly.llm.radix_tree import Node, common, from_top, insert

WIDTH = 16
LENGTH = 4  # bytes of a turn id that hold the length of its text
TREE_PATHS = 20_000  # different paths that one tree holds
IDS = 50_000  # conversation ids in one row
NOBODY = sha256(b"").hexdigest()

NODE_FIELDS = [
    ("conv_id", pa.int64()),
    ("depth", pa.int64()),
    ("parent_conv_id", pa.int64()),
    ("n_convs", pa.int64()),
    ("n_children", pa.int64()),
    ("n_leaves", pa.int64()),
    ("saved_tokens", pa.int64()),
    ("ends_sha256", pa.string()),
    ("key", pa.binary()),
    ("parent_key", pa.binary()),
]
# What a branch knows about one of its nodes, leaving out children on branches.
PART = pa.struct(
    [(name, pa.int64()) for name in ("convs", "first", "children", "leaves", "saved")] + [("ends", pa.string())]
)
SCHEMA = pa.schema([*NODE_FIELDS, ("path", pa.binary()), ("start", pa.int32()), ("parts", pa.list_(PART))])
COLUMNS = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, key binary, parent_key binary, path binary, start int, "
    "parts array<struct<convs:long,first:long,children:long,leaves:long,saved:long,ends:string>>"
)


class Sums:
    """What is known about the members and the subtree of a place in the tree."""

    __slots__ = ("convs", "first", "children", "leaves", "saved", "ends", "rows")

    def __init__(self, convs=0, first=None, children=0, leaves=0, saved=0, ends=None):
        self.convs, self.first, self.children, self.leaves, self.saved = convs, first, children, leaves, saved
        self.ends = ends
        self.rows = []  # finished children that wait for their parent

    def add(self, other: Sums) -> None:
        self.convs += other.convs
        if self.first is None or (other.first is not None and other.first < self.first):
            self.first = other.first
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved
        self.ends = self.ends or other.ends
        self.rows += other.rows


def _key(path: bytes, depth: int) -> bytes:
    return blake2b(path[: depth * WIDTH], digest_size=16).digest()


def read_tree(root: Node, edges: list[bytes], keyed: bool) -> Iterator[tuple]:
    """The finished nodes of a tree, and its branches along the paths in ``edges``.

    Rows are those of ``SCHEMA``.  ``keyed`` nodes tell their key, as children
    found earlier may ask for it.
    """
    parts: list[dict[int, Sums]] = [{} for _ in edges]
    order, shared = [], {}
    for parent, node in from_top(root):
        # How far the node follows each edge.
        above = shared[id(parent)] if parent else [0] * len(edges)
        reached = parent.end if parent else 0
        shared[id(node)] = [
            common(node.path, edge, reached, min(node.end, len(edge))) if far == reached <= len(edge) else far
            for far, edge in zip(above, edges, strict=True)
        ]
        order.append((parent, node))
    sums: dict[int, Sums] = {}
    for parent, node in reversed(order):
        here = sums.pop(id(node), None) or Sums()
        if node.value is not None:
            here.add(node.value)
        far = shared[id(node)]
        for depth in range(node.end // WIDTH, (parent.end // WIDTH if parent else -1), -1):
            edge = next((k for k, reached in enumerate(far) if depth * WIDTH <= reached), None)
            if edge is not None:
                parts[edge][depth] = here
                for row in here.rows:
                    row[9] = _key(node.path, depth)
                    yield (*row, None, None, None)
                here = Sums()
                break
            children = here.children + len(here.rows)
            here.leaves = here.leaves if children else 1
            if depth:
                start = (depth - 1) * WIDTH
                here.saved += (here.convs - 1) * int.from_bytes(node.path[start : start + LENGTH])
            for row in here.rows:
                row[2] = here.first
                yield (*row, None, None, None)
            row = [here.first, depth, None, here.convs, children, here.leaves, here.saved, here.ends or NOBODY, None, None]
            if keyed:
                row[8] = _key(node.path, depth)
            here.rows, here.children, here.ends = [row], 0, None
        if parent:
            sums.setdefault(id(parent), Sums()).add(here)
        else:
            yield from ((*row, None, None, None) for row in here.rows)
    begun = 0
    for edge, known in zip(edges, parts, strict=True):
        whole = [known.get(depth) or Sums() for depth in range(begun, len(edge) // WIDTH + 1)]
        listed = [
            {"convs": s.convs, "first": s.first, "children": s.children + len(s.rows), "leaves": s.leaves, "saved": s.saved, "ends": s.ends}
            for s in whole
        ]
        yield (*[None] * len(NODE_FIELDS), edge, begun, listed)
        begun = common(edges[0], edges[-1], 0, min(map(len, edges))) // WIDTH + 1


def _grow(branches: Iterable[tuple[bytes, int, list[Sums]]], last: bool, keyed: bool) -> Iterator[pa.RecordBatch]:
    """Put sorted branches into trees and read these; the ``last`` tree completes all nodes."""

    def read() -> Iterator[pa.RecordBatch]:
        rows = []
        for row in read_tree(root, [] if last else list(dict.fromkeys([first, path])), keyed):
            rows.append(row)
            if len(rows) == TREE_PATHS:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)

    root, held = Node(b"", 0), 0
    first = path = b""
    for path, start, parts in branches:
        first = first if held else path
        for depth, part in enumerate(parts, start):
            node = insert(root, path, depth * WIDTH)
            if node.value is None:
                node.value = part
            else:
                node.value.add(part)
        held += 1
        if held == TREE_PATHS and not last:
            yield from read()
            root, held = Node(b"", 0), 0
    if held:
        yield from read()


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), SCHEMA, strict=True)], schema=SCHEMA
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for part in slices(batches):
        yield from zip(*(column.to_pylist() for column in part.columns), strict=True)


def _with_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per path, or several for a path with many conversations, with their ids as text."""
    out: list[tuple] = []
    names = ["path", "first", "convs", "ids"]
    types = [pa.binary(), pa.int64(), pa.int64(), pa.string()]

    def batch() -> pa.RecordBatch:
        columns = [pa.array(column, kind) for column, kind in zip(zip(*out, strict=True), types, strict=True)]
        return pa.RecordBatch.from_arrays(columns, names)

    held, ids = None, []
    for path, conv_id in _rows(batches):
        if ids and (path != held or len(ids) == IDS):
            out.append((held, ids[0], len(ids), ",".join(map(str, ids))))
            ids = []
            if len(out) == 1000:
                yield batch()
                out = []
        held = path
        ids.append(conv_id)
    if ids:
        out.append((held, ids[0], len(ids), ",".join(map(str, ids))))
        yield batch()


def _first_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def whole_paths() -> Iterator[tuple[bytes, int, list[Sums]]]:
        held, part, digest = None, None, None
        for path, first, convs, ids in _rows(batches):
            if path == held:
                digest.update(b",")
                part.convs += convs
            else:
                if part is not None:
                    part.ends = digest.hexdigest()
                    yield held, len(held) // WIDTH, [part]
                held, part, digest = path, Sums(convs, first), sha256()
            digest.update(ids.encode())
        if part is not None:
            part.ends = digest.hexdigest()
            yield held, len(held) // WIDTH, [part]

    return _grow(whole_paths(), last=False, keyed=False)


def _later_trees(last: bool):
    def grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        branches = ((path, start, [Sums(*part.values()) for part in parts]) for path, start, parts in _rows(batches))
        return _grow(branches, last, keyed=True)

    return grown


def _turn_id(turn: Column) -> Column:
    """Hexadecimal id of a turn: the length of its text in bytes, and a digest."""
    role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
    said = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    length = F.lpad(F.hex(F.octet_length(text)), 2 * LENGTH, "0")
    return F.concat(length, F.substring(F.sha2(said, 256), 1, 2 * (WIDTH - LENGTH)))


def gather_turns(turns: DataFrame) -> DataFrame:
    """conv_id and its ``turns``, an array of role and text, from one row per turn.

    Rows are put in order of ``turn``, null first, and ties in order of role
    and text.  A null role or text becomes empty, and repeated rows stay.  Rows
    without conv_id belong to no conversation and are left out.
    """
    said = F.struct("turn", *(F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text")))
    gathered = turns.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    return gathered.select("conv_id", F.transform("turns", lambda turn: turn.dropFields("turn")).alias("turns"))


def shared_beginnings(conversations: DataFrame) -> DataFrame:
    """One row for each different beginning of the conversations, from the empty one on.

    ``conversations`` has conv_id and ``turns``, an array of role and text in
    order.  Those without turns (null or an empty array) belong to the empty
    beginning only; a null role or text counts as empty; conversations without
    conv_id are left out.  Repeated rows count each time.  Without conversations
    there are no rows.

    Returns conv_id (the smallest that begins so), depth (turns), parent_conv_id
    (conv_id of the beginning one turn shorter), n_convs, n_children, n_leaves
    (beginnings in the subtree that no conversation continues), saved_tokens
    (bytes of text that the subtree stores once instead of in each
    conversation) and ends_sha256 (digest of the ids of the conversations that
    end here, in rising order with commas).  A conversation is one row, so it
    must fit a task's memory; the number of equal ones doesn't matter.
    """
    ids = F.transform(F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType)), _turn_id)
    paths = conversations.where(F.col("conv_id").isNotNull()).select(
        F.unhex(F.array_join(ids, "")).alias("path"), F.col("conv_id").cast("long").alias("conv_id")
    )
    # Equal conversations become a few rows in order of their ids before they meet.
    joined = (
        paths.repartitionByRange("conv_id")
        .sortWithinPartitions("path", "conv_id")
        .mapInArrow(_with_ids, "path binary, first long, convs long, ids string")
    )
    dealt = joined.repartitionByRange("path").sortWithinPartitions("path", "first")
    found = stored(dealt.mapInArrow(_first_trees, COLUMNS), "beginnings")
    fields = [name for name, _ in NODE_FIELDS]
    nodes = found.where(F.col("path").isNull()).select(fields)
    branches = found.where(F.col("path").isNotNull()).select("path", "start", "parts")
    later = []
    while (count := branches.count()) > TREE_PATHS:
        dealt = branches.repartitionByRange(count // TREE_PATHS + 1, "path").sortWithinPartitions("path")
        found = stored(dealt.mapInArrow(_later_trees(last=False), COLUMNS), "beginnings")
        later.append(found.where(F.col("path").isNull()).select(fields))
        branches = found.where(F.col("path").isNotNull()).select("path", "start", "parts")
    # At most TREE_PATHS branches are left, whatever the number of conversations.
    completed = stored(branches.coalesce(1).mapInArrow(_later_trees(last=True), COLUMNS), "beginnings").select(fields)
    for more in later:
        completed = completed.unionByName(more)
    parents = completed.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("found_conv_id"))
    return (
        nodes.unionByName(completed)
        .join(parents, "parent_key", "left")
        .select(
            "conv_id",
            "depth",
            F.coalesce("parent_conv_id", "found_conv_id").alias("parent_conv_id"),
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            "ends_sha256",
        )
    )
