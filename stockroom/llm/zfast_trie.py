"""A z-fast trie (Belazzougui, Boldi and Vigna, 2010) of sequences represented by their prefix hashes.

The trie is compacted: one ``Edge`` covers a range of depths in which no key branches or ends. Each edge is
indexed by its handle, the prefix at the range's 2-fattest depth (the depth with the most trailing zero
bits). A fat binary search, which always probes the 2-fattest depth in its range, then finds where a
sequence exits the trie in a number of probes logarithmic in its length.
"""

from collections import defaultdict
from collections.abc import Hashable, Sequence
from dataclasses import dataclass, field
from operator import itemgetter
from typing import Protocol


class Key(Protocol):
    """A sequence that can be inserted into the trie. ``prefixes[i]`` identifies its first ``i + 1`` items."""

    prefixes: Sequence[Hashable]


@dataclass(eq=False, slots=True)
class Edge:
    """A compacted path covering the depths (``top``, ``bottom``]. ``witness`` is a key that passes through it."""

    parent: "Edge | None"
    top: int
    bottom: int
    witness: Key | None
    #: Outgoing edges of the bottom node, keyed by their first prefix.
    children: dict[Hashable, "Edge"] = field(default_factory=dict)
    #: The keys that end at the bottom node.
    ends: list[Key] = field(default_factory=list)


def two_fattest(low: int, high: int) -> int:
    """Return the integer in (``low``, ``high``] that is divisible by the highest power of two."""
    return high & -1 << (low ^ high).bit_length() - 1


class ZFastTrie:
    """A compacted trie with a hash table that maps handles to edges."""

    def __init__(self):
        self.root = Edge(None, 0, 0, None)
        self.handles: dict[Hashable, Edge] = {}

    def exit_of(self, prefixes: Sequence[Hashable]) -> tuple[Edge, int]:
        """Return the edge containing a sequence's longest matching prefix, and the length of that prefix."""
        edge, low, high = self.root, 0, len(prefixes)
        while low < high:
            depth = two_fattest(low, high)
            if matched_edge := self.handles.get(prefixes[depth - 1]):
                edge, low = matched_edge, matched_edge.bottom
            else:
                high = depth - 1
        # The search stops at the parent if the sequence diverges from the child edge before its handle.
        if edge.bottom < len(prefixes):
            edge = edge.children.get(prefixes[edge.bottom], edge)
        low = edge.top
        high = min(edge.bottom, len(prefixes))
        while low < high:
            depth = two_fattest(low, high)
            low, high = (
                (depth, high)
                if prefixes[depth - 1] == edge.witness.prefixes[depth - 1]
                else (low, depth - 1)
            )
        return edge, low

    def insert(self, batch: Sequence[Key]) -> None:
        """Insert a batch of keys: find all their exit points in the current trie, then split the edges there.

        If several keys need the same new branch, one creates it and the rest are deferred to the next pass.
        """
        while batch:
            exits_by_edge = defaultdict(list)
            for key in batch:
                edge, depth = self.exit_of(key.prefixes)
                exits_by_edge[edge].append((depth, key))
            batch = []
            for edge, exits in exits_by_edge.items():
                for depth, key in sorted(exits, key=itemgetter(0)):
                    parent = self._split(edge, depth)
                    if depth == len(key.prefixes):
                        parent.ends.append(key)
                    elif key.prefixes[depth] in parent.children:
                        batch.append(key)
                    else:
                        self._link(
                            Edge(parent, depth, len(key.prefixes), key, ends=[key])
                        )

    def edges(self) -> list[Edge]:
        """Return all edges except the root in breadth-first order, so parents precede their children."""
        result = list(self.root.children.values())
        for edge in result:
            result.extend(edge.children.values())
        return result

    def _split(self, edge: Edge, depth: int) -> Edge:
        """Return the edge that ends at ``depth``, splitting ``edge`` if needed. ``edge`` becomes the lower part."""
        if depth == edge.bottom:
            return edge
        if depth > edge.top:
            edge.parent, edge.top = (
                Edge(edge.parent, edge.top, depth, edge.witness),
                depth,
            )
            # One of the two parts inherits the old handle, so relinking both leaves no stale entry.
            self._link(edge.parent)
            self._link(edge)
        return edge.parent

    def _link(self, edge: Edge) -> None:
        edge.parent.children[edge.witness.prefixes[edge.top]] = edge
        self.handles[edge.witness.prefixes[two_fattest(edge.top, edge.bottom) - 1]] = (
            edge
        )
