"""A Patricia trie of byte strings that can spill whole subtrees to stay within a memory budget."""

from collections.abc import Iterator
from typing import Any

import numpy as np

# Estimated memory overhead per key, on top of its own bytes: two nodes and the owner.
ENTRY_BYTES = 800

#: A key, its minimum owner and its occurrence count.
Entry = tuple[bytes, Any, int]


class _Node:
    __slots__ = ("label", "children", "owner", "count", "size", "is_spilled")

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[int, _Node] = {}
        self.owner = None
        self.count = 0
        self.size = 0
        self.is_spilled = False


class RadixTrie:
    """A path-compressed trie. Single-child chains form one edge, so an insert compares the key's bytes once."""

    def __init__(self):
        self._root = _Node(b"")

    @property
    def size(self) -> int:
        """An upper estimate of memory usage, in bytes."""
        return self._root.size

    def insert(self, key: bytes, owner: Any, count: int) -> bool:
        """Add to a key's count and keep its minimum owner. Return False if the key is in a spilled subtree."""
        node, depth, path = self._root, 0, [self._root]
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = node.children[key[depth]] = _Node(key[depth:])
            elif child.is_spilled:
                return False
            elif not key.startswith(child.label, depth):
                child = node.children[key[depth]] = _split(child, key, depth)
            node, depth = child, depth + len(child.label)
            path.append(node)
        if not node.count:
            for path_node in path:
                path_node.size += len(key) + ENTRY_BYTES
        node.owner = min(node.owner, owner) if node.count else owner
        node.count += count
        return True

    def entries(self) -> Iterator[Entry]:
        """Iterate over all entries in the trie."""
        return _iter_entries(self._root, b"")

    def spill(self) -> list[Entry]:
        """Remove a large subtree and return its entries. Later inserts into that subtree are rejected.

        At least one key always remains, so the result is empty if the trie holds only one.
        """
        path = [self._root]
        while path[-1].size * 2 > self.size and (
            nonempty := [c for c in path[-1].children.values() if c.size]
        ):
            path.append(max(nonempty, key=lambda child: child.size))
        *ancestors, subtree = path
        if subtree.size == self.size:
            return []
        tombstone = ancestors[-1].children[subtree.label[0]] = _Node(subtree.label[:1])
        tombstone.is_spilled = True
        for node in ancestors:
            node.size -= subtree.size
        return list(_iter_entries(subtree, b"".join(node.label for node in ancestors)))


def _split(child: _Node, key: bytes, depth: int) -> _Node:
    """Split ``child`` where its label diverges from the key, and return the new parent node."""
    length = min(len(child.label), len(key) - depth)
    mismatches = np.frombuffer(child.label, np.uint8, length) != np.frombuffer(
        key, np.uint8, length, depth
    )
    first_mismatch = int(mismatches.argmax())
    prefix_length = first_mismatch if mismatches[first_mismatch] else length
    parent = _Node(child.label[:prefix_length])
    child.label = child.label[prefix_length:]
    parent.children[child.label[0]] = child
    parent.size = child.size
    return parent


def _iter_entries(root: _Node, prefix: bytes) -> Iterator[Entry]:
    stack = [(root, prefix)]
    while stack:
        node, parent_key = stack.pop()
        key = parent_key + node.label
        if node.count:
            yield key, node.owner, node.count
        stack.extend((child, key) for child in node.children.values())
