"""A compressed radix trie of byte strings that can spill subtrees to limit memory use."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

_NODE_BYTES = 400


class Terminal(NamedTuple):
    """The value stored for a key: its smallest identifier and its occurrence count."""

    owner: tuple
    copies: int


@dataclass(slots=True)
class _Node:
    label: bytes
    size: int
    children: dict = field(default_factory=dict)
    terminal: Terminal | None = None


class PatriciaTrie:
    """Maps byte-string keys to terminals. A ``None`` child marks a spilled subtree."""

    def __init__(self) -> None:
        self._root = _Node(b"", 0)
        self._strings = 0

    @property
    def size(self) -> int:
        """The estimated memory usage in bytes."""
        return self._root.size

    def insert(self, key: bytes, terminal: Terminal) -> bool:
        """Insert a key or merge it into its existing entry. Return False if its subtree was spilled."""
        node = self._root
        position = 0
        path = [self._root]
        added_bytes = 0
        while position < len(key):
            next_byte = key[position]
            if next_byte not in node.children:
                node.children[next_byte] = _Node(key[position:], 0)
                added_bytes += len(key) - position + _NODE_BYTES
            child = node.children[next_byte]
            if child is None:
                return False
            if not key.startswith(child.label, position):
                prefix_length = _common_prefix_length(
                    child.label, key[position : position + len(child.label)]
                )
                split_node = _Node(
                    child.label[:prefix_length],
                    child.size,
                    {child.label[prefix_length]: child},
                )
                child.label, child.size = (
                    child.label[prefix_length:],
                    child.size - prefix_length,
                )
                child = node.children[next_byte] = split_node
            node = child
            position = position + len(child.label)
            path.append(node)
        for path_node in path:
            path_node.size += added_bytes
        if existing := node.terminal:
            terminal = Terminal(
                min(existing.owner, terminal.owner), existing.copies + terminal.copies
            )
        else:
            self._strings += 1
        node.terminal = terminal
        return True

    def spill(self, max_size: int) -> Iterator[tuple[bytes, Terminal]]:
        """Evict subtrees and yield their entries until within ``max_size``, keeping at least one key."""
        while self.size > max_size and (candidate := self._subtree_to_spill()):
            path, subtree = candidate
            num_keys = sum(1 for _ in _iter_terminals(subtree, b""))
            if num_keys == self._strings:
                return
            path[-1].children[subtree.label[0]] = None
            for node in path:
                node.size -= subtree.size
            self._strings -= num_keys
            yield from _iter_terminals(subtree, b"".join(node.label for node in path))

    def _subtree_to_spill(self) -> tuple[list[_Node], _Node] | None:
        """Descend through the largest children to a leaf or a subtree at most half the trie's size."""
        path, node = [], self._root
        while 2 * node.size > self.size and any(node.children.values()):
            path.append(node)
            node = max(
                filter(None, node.children.values()), key=lambda child: child.size
            )
        return (path, node) if path else None

    def items(self) -> Iterator[tuple[bytes, Terminal]]:
        return _iter_terminals(self._root, b"")


def _iter_terminals(root: _Node, prefix: bytes) -> Iterator[tuple[bytes, Terminal]]:
    stack = [(root, prefix)]
    while stack:
        node, prefix = stack.pop()
        key = prefix + node.label
        if node.terminal:
            yield key, node.terminal
        stack.extend((child, key) for child in node.children.values() if child)


def _common_prefix_length(label: bytes, key: bytes) -> int:
    mismatches = np.frombuffer(label, np.uint8, len(key)) != np.frombuffer(
        key, np.uint8
    )
    return int(mismatches.argmax()) if mismatches.any() else len(key)
