"""A compressed radix trie of byte strings (Morrison, 1968) that can spill entire subtrees."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field

# Approximate memory overhead per stored key, excluding the key's own bytes.
ENTRY_BYTES = 512


@dataclass(slots=True)
class Terminal:
    """Aggregate state for one key: its smallest id, occurrence count and contributing members."""

    smallest_id: int | None = None
    copies: int = 0
    members: list[int | None] = field(default_factory=list)
    # Whether more occurrences of the key may exist elsewhere.
    is_partial: bool = False

    def add(self, member: int | None, smallest_id: int | None, copies: int) -> None:
        """Record a member's occurrences. The smallest id stays null until a non-null id is seen."""
        if self.smallest_id is None or (
            smallest_id is not None and smallest_id < self.smallest_id
        ):
            self.smallest_id = smallest_id
        self.copies += copies
        self.members.append(member)


@dataclass(slots=True)
class _Node:
    label: bytes
    # Estimated memory usage of the keys in this subtree, counting each at its full length.
    weight: int = 0
    children: dict[int, _Node] = field(default_factory=dict)
    terminal: Terminal | None = None
    is_spilled: bool = False


class PatriciaTrie:
    """Radix trie that stores common prefixes once. Only byte-identical keys share a terminal."""

    def __init__(self) -> None:
        self._root = _Node(b"")

    def insert(self, key: bytes) -> Terminal | None:
        """Get or create the terminal for `key`, or return None if its subtree was spilled."""
        path, depth = [self._root], 0
        while depth < len(key):
            siblings = path[-1].children
            first_byte = key[depth]
            node = siblings.get(first_byte)
            if node is None:
                node = siblings[first_byte] = _Node(key[depth:])
            elif node.is_spilled:
                return None
            elif not key.startswith(node.label, depth):
                node = siblings[first_byte] = _split_node(node, key, depth)
            path.append(node)
            depth += len(node.label)
        if path[-1].terminal is None:
            path[-1].terminal = Terminal()
            for node in path:
                node.weight += len(key) + ENTRY_BYTES
        return path[-1].terminal

    def items(self) -> Iterator[tuple[bytes, Terminal]]:
        """Iterate over the (key, terminal) pairs still in memory."""
        return _items(b"", self._root)

    def spill(self, max_bytes: int) -> Iterator[tuple[bytes, Terminal]]:
        """Evict large subtrees, yielding their entries, until the trie fits `max_bytes` or one key remains.

        A spilled subtree rejects all later inserts, so any key still in memory has a complete count.
        """
        while self._root.weight > max_bytes and (path := self._heavy_path()):
            *ancestors, subtree = path
            yield from _items(b"".join(node.label for node in ancestors), subtree)
            ancestors[-1].children[subtree.label[0]] = _Node(
                subtree.label[:1], is_spilled=True
            )
            for node in ancestors:
                node.weight -= subtree.weight

    def _heavy_path(self) -> list[_Node]:
        """Return the path to a large proper subtree, or an empty list if there is none."""
        path = [self._root]
        total_weight = self._root.weight
        while 2 * path[-1].weight > total_weight:
            nonempty_children = [
                child for child in path[-1].children.values() if child.weight
            ]
            if not nonempty_children:
                break
            path.append(max(nonempty_children, key=lambda child: child.weight))
        return path if path[-1].weight < total_weight else []


def _split_node(node: _Node, key: bytes, depth: int) -> _Node:
    """Split a node where its label diverges from `key[depth:]` and return the new parent."""
    label = node.label
    prefix_len = bisect_left(
        range(len(label)),
        True,
        key=lambda end: not key.startswith(label[: end + 1], depth),
    )
    node.label = label[prefix_len:]
    return _Node(label[:prefix_len], node.weight, {label[prefix_len]: node})


def _items(prefix: bytes, subtree: _Node) -> Iterator[tuple[bytes, Terminal]]:
    stack = [(prefix, subtree)]
    while stack:
        parent_key, node = stack.pop()
        key = parent_key + node.label
        if node.terminal:
            yield key, node.terminal
        stack.extend((key, child) for child in node.children.values())
