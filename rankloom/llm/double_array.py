"""A byte-level double-array trie (Aoe, 1989) with vectorized matching from all start positions of a text."""

from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

_BYTE_VALUES = 256


def _find_free_base(occupied: bytearray, labels: list[int], start: int) -> int:
    """Return the first base at which the slots of all ``labels`` are free, searching from slot ``start``."""
    slot = max(start, labels[0] + 1)
    while True:
        slot = occupied.find(0, slot)
        if len(occupied) < slot + 2 * _BYTE_VALUES:
            occupied.extend(bytes(2 * _BYTE_VALUES))
        base = slot - labels[0]
        if not any(occupied[base + label] for label in labels):
            return base
        slot += 1


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A trie where byte ``c`` transitions from node ``s`` to ``t = base[s] + c`` if ``check[t] == s``.

    The root is node 0. ``value`` holds the value of the key ending at each node, or -1 if there is none.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, entries: Mapping[bytes, int]) -> "DoubleArrayTrie":
        """Build a trie from non-empty keys and non-negative values."""
        occupied = bytearray(2 * _BYTE_VALUES)
        bases = {}
        parents = {}
        values = {}
        # Resume the free-slot search where it last succeeded for a node with the same number of children.
        last_slot_by_fanout: dict[int, int] = {}
        queue = deque([(0, 0, sorted(entries))])
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                values[node] = entries[keys.pop(0)]
            children = {
                label: list(group)
                for label, group in groupby(keys, lambda key, index=depth: key[index])
            }
            if not children:
                continue
            labels = list(children)
            bases[node] = base = _find_free_base(
                occupied, labels, last_slot_by_fanout.get(len(labels), 1)
            )
            last_slot_by_fanout[len(labels)] = base + labels[0]
            for label, group in children.items():
                occupied[base + label], parents[base + label] = 1, node
                queue.append((base + label, depth + 1, group))

        def to_dense_array(by_node: dict[int, int], default: int) -> np.ndarray:
            array = np.full(len(occupied), default, np.int32)
            array[list(by_node)] = list(by_node.values())
            return array

        return cls(
            to_dense_array(bases, 0),
            to_dense_array(parents, -1),
            to_dense_array(values, -1),
        )

    def matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield (starts, ends, values) arrays for keys in ``data`` that begin at a start and end within its limit."""
        nodes = np.zeros(len(starts), np.int32)
        positions = starts
        while len(nodes):
            next_nodes = self.base[nodes] + data[positions]
            has_transition = self.check[next_nodes] == nodes
            values = self.value[next_nodes]
            positions = positions + 1
            matched = np.flatnonzero(has_transition & (values >= 0))
            yield np.stack(
                [starts[matched], positions[matched], values[matched]], dtype=np.int32
            )
            active = np.flatnonzero(has_transition & (positions < limits))
            nodes = next_nodes[active]
            starts = starts[active]
            positions = positions[active]
            limits = limits[active]
