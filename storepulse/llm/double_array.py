"""A double-array trie (Aoe, 1989) over byte strings, with vectorised lookup from many start positions at once."""

from collections import deque
from collections.abc import Mapping
from itertools import count, groupby

import numpy as np

# Sentinel that marks the end of a text segment. It cannot occur in any key.
TERMINATOR = 256
NO_VALUE = -1


class DoubleArrayTrie:
    """A trie in which ``child = base[node] + byte`` is a valid transition if ``check[child] == node``. Root is 0."""

    def __init__(self, entries: Mapping[bytes, int]):
        occupied = bytearray(b"\1" * TERMINATOR + bytes(TERMINATOR))
        nodes = []
        first_free = TERMINATOR
        queue = deque([(0, NO_VALUE, 0, sorted(entries), NO_VALUE)])
        while queue:
            node, parent, depth, keys, value = queue.popleft()
            if keys and len(keys[0]) == depth:
                value, keys = entries[keys[0]], keys[1:]
            branches = [
                (byte, list(branch))
                for byte, branch in groupby(keys, lambda key: key[depth])
            ]
            first_free = occupied.find(0, first_free)
            base = (
                self._first_fit(occupied, first_free, [byte for byte, _ in branches])
                if branches
                else 0
            )
            nodes.append((node, base, parent, value))
            for byte, branch in branches:
                occupied[base + byte] = 1
                queue.append((base + byte, node, depth + 1, branch, value))
        slots, *fields = np.array(nodes, np.int32).T
        arrays = np.full((3, slots.max() + TERMINATOR + 1), NO_VALUE, np.int32)
        arrays[:, slots] = fields
        # Each node stores the value of the longest key that is a prefix of its path.
        self._base, self._check, self._value = arrays

    @staticmethod
    def _first_fit(occupied: bytearray, slot: int, labels: list[int]) -> int:
        """Return the smallest base that maps all ``labels`` (sorted ascending) to free slots at or after ``slot``."""
        while True:
            if slot + 2 * TERMINATOR > len(occupied):
                occupied.extend(bytes(len(occupied)))
            if not any(occupied[slot + label - labels[0]] for label in labels):
                return slot - labels[0]
            slot = occupied.find(0, slot + 1)

    def longest_matches(self, symbols: np.ndarray) -> np.ndarray:
        """Return the value of the longest key starting at each position. ``symbols`` must end with ``TERMINATOR``."""
        deepest_nodes = np.zeros(len(symbols), np.int32)
        starts = np.arange(len(symbols))
        nodes = deepest_nodes.copy()
        for depth in count():
            next_nodes = self._base.take(nodes) + symbols[depth:].take(starts)
            active = np.flatnonzero(self._check.take(next_nodes) == nodes)
            if not len(active):
                break
            starts = starts.take(active)
            nodes = next_nodes.take(active)
            deepest_nodes[starts] = nodes
        return self._value.take(deepest_nodes)
