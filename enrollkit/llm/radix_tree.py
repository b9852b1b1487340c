"""An adaptive radix tree over byte strings.

Every node holds the bytes that lead to it (path compression), and keeps its children
in the smallest layout that fits: a short list of first bytes, then a table that maps
bytes to places in a list, then one slot for each byte.
"""

from __future__ import annotations

from collections.abc import Iterator

#: Most children of the first two layouts.
LISTED, INDEXED = 16, 48


class Children:
    """Child nodes by the first byte of their path."""

    __slots__ = ("firsts", "index", "nodes")

    def __init__(self) -> None:
        self.firsts: bytearray | None = bytearray()
        self.index: bytearray | None = None
        self.nodes: list[Node | None] = []

    def get(self, byte: int) -> Node | None:
        if self.firsts is not None:
            at = self.firsts.find(byte)
            return self.nodes[at] if at >= 0 else None
        if self.index is not None:
            at = self.index[byte]
            return self.nodes[at - 1] if at else None
        return self.nodes[byte]

    def put(self, byte: int, node: Node) -> None:
        """Add the child for ``byte``, or replace it."""
        if self.firsts is not None:
            at = self.firsts.find(byte)
            if at >= 0:
                self.nodes[at] = node
            elif len(self.nodes) < LISTED:
                self.firsts.append(byte)
                self.nodes.append(node)
            else:
                self.index = bytearray(256)
                for place, first in enumerate(self.firsts, 1):
                    self.index[first] = place
                self.firsts = None
                self.put(byte, node)
        elif self.index is not None:
            if self.index[byte]:
                self.nodes[self.index[byte] - 1] = node
            elif len(self.nodes) < INDEXED:
                self.nodes.append(node)
                self.index[byte] = len(self.nodes)
            else:
                self.nodes = [self.nodes[place - 1] if place else None for place in self.index]
                self.index = None
                self.put(byte, node)
        else:
            self.nodes[byte] = node

    def __iter__(self) -> Iterator[Node]:
        return (node for node in self.nodes if node is not None)


class Node:
    """A branching point or the end of a key; ``values`` belong to keys that end here."""

    __slots__ = ("path", "children", "values")

    def __init__(self, path: bytes) -> None:
        self.path = path
        self.children = Children()
        self.values: list = []


def insert(root: Node, key: bytes, value: object) -> None:
    """Add ``value`` under ``key`` to the tree below ``root``, whose own path is empty."""
    node, at = root, 0
    while at < len(key):
        child = node.children.get(key[at])
        if child is None:
            child = Node(key[at:])
            node.children.put(key[at], child)
        elif not key.startswith(child.path, at):
            # The key leaves the child's path or ends inside it, so the path is cut there.
            rest = key[at : at + len(child.path)]
            same = next((i for i, (a, b) in enumerate(zip(rest, child.path)) if a != b), len(rest))
            upper = Node(child.path[:same])
            child.path = child.path[same:]
            upper.children.put(child.path[0], child)
            node.children.put(key[at], upper)
            child = upper
        node, at = child, at + len(child.path)
    node.values.append(value)
