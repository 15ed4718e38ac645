"""An adaptive radix tree over paths of fixed-width turn ids.

Nodes stand only where paths part or end (path compression): a node keeps a
reference to one path through it and the byte at which it ends.  Its children are
kept by their next byte in a layout that grows with their number: a short sorted
list, an index of 256 places into a list, or 256 places.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

SMALL, MEDIUM = 16, 48  # most children of the first two layouts


class Few:
    """Up to ``SMALL`` children beside their sorted bytes."""

    def __init__(self):
        self.keys, self.nodes = bytearray(), []

    def get(self, key: int):
        at = self.keys.find(key)
        return self.nodes[at] if at >= 0 else None

    def put(self, key: int, node) -> Few | Some:
        at = bisect_left(self.keys, key)
        if at < len(self.keys) and self.keys[at] == key:
            self.nodes[at] = node
        elif len(self.keys) < SMALL:
            self.keys.insert(at, key)
            self.nodes.insert(at, node)
        else:
            grown = Some()
            for old, child in zip(self.keys, self.nodes, strict=True):
                grown.put(old, child)
            return grown.put(key, node)
        return self

    def all(self) -> list:
        return self.nodes


class Some:
    """Up to ``MEDIUM`` children, found through an index of 256 bytes."""

    def __init__(self):
        self.index, self.nodes = bytearray(256), []

    def get(self, key: int):
        at = self.index[key]
        return self.nodes[at - 1] if at else None

    def put(self, key: int, node) -> Some | Many:
        if at := self.index[key]:
            self.nodes[at - 1] = node
        elif len(self.nodes) < MEDIUM:
            self.nodes.append(node)
            self.index[key] = len(self.nodes)
        else:
            grown = Many()
            for old in range(256):
                grown.slots[old] = self.get(old)
            return grown.put(key, node)
        return self

    def all(self) -> list:
        return [self.nodes[at - 1] for at in self.index if at]


class Many:
    """A place for each of the 256 bytes."""

    def __init__(self):
        self.slots = [None] * 256

    def get(self, key: int):
        return self.slots[key]

    def put(self, key: int, node) -> Many:
        self.slots[key] = node
        return self

    def all(self) -> list:
        return [node for node in self.slots if node is not None]


class Node:
    __slots__ = ("path", "end", "children", "value")

    def __init__(self, path: bytes, end: int, value=None):
        self.path, self.end, self.value = path, end, value
        self.children = Few()

    def add(self, node: Node) -> None:
        """Make ``node``, which lies below, a child; it replaces one with the same next byte."""
        self.children = self.children.put(node.path[self.end], node)


def common(a: bytes, b: bytes, start: int, end: int) -> int:
    """The first place from ``start`` on where the two differ, or ``end``."""
    apart = int.from_bytes(a[start:end]) ^ int.from_bytes(b[start:end])
    return end - (apart.bit_length() + 7) // 8


def insert(root: Node, path: bytes, end: int) -> Node:
    """The node at the first ``end`` bytes of ``path``, made where it is missing."""
    node = root
    while node.end < end:
        child = node.children.get(path[node.end])
        if child is None:
            child = Node(path, end)
            node.add(child)
            return child
        limit = min(child.end, end)
        parting = common(child.path, path, node.end, limit)
        if parting < child.end:
            fork = Node(child.path, parting)
            fork.add(child)
            node.add(fork)
            child = fork
        node = child
    return node


def from_top(root: Node) -> Iterator[tuple[Node | None, Node]]:
    """Every node with its parent, parents first."""
    waiting = [(None, root)]
    while waiting:
        parent, node = waiting.pop()
        yield parent, node
        waiting.extend((node, child) for child in node.children.all())
