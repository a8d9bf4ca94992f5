"""Best-fit bin packing, backed by an AVL tree keyed by remaining capacity."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple


class _Node(NamedTuple):
    left: _Node | None
    entry: tuple[int, int]
    right: _Node | None
    height: int


class BestFitBins:
    """Bins with integer ids, supporting best-fit lookup and placement in O(log n) time."""

    def __init__(self, bin_capacities: Iterable[tuple[int, int]] = ()):
        self.root: _Node | None = None
        for bin_id, capacity in bin_capacities:
            self.add(bin_id, capacity)

    def add(self, bin_id: int, capacity: int) -> None:
        """Add a bin with the given remaining capacity."""
        self.root = _insert(self.root, (capacity, bin_id))

    def put_in_tightest(self, size: int) -> int | None:
        """Place an item in the best-fit bin (lowest id on ties) and return its id, or None if none fits."""
        node, best = self.root, None
        while node:
            node, best = (
                (node.left, node.entry) if node.entry[0] >= size else (node.right, best)
            )
        return self._fill(best, size) if best else None

    def put_in_roomiest(self, size: int) -> int:
        """Place an item in the bin with the most remaining capacity, even if it overflows, and return its id."""
        return self._fill(_last(self.root), size)

    def _fill(self, entry: tuple[int, int], size: int) -> int:
        capacity, bin_id = entry
        self.root = _insert(_remove(self.root, entry), (capacity - size, bin_id))
        return bin_id


def _insert(node: _Node | None, entry: tuple[int, int]) -> _Node:
    if node is None:
        return _make_node(None, entry, None)
    if entry < node.entry:
        return _rebalance(_insert(node.left, entry), node.entry, node.right)
    return _rebalance(node.left, node.entry, _insert(node.right, entry))


def _remove(node: _Node, entry: tuple[int, int]) -> _Node | None:
    if entry < node.entry:
        return _rebalance(_remove(node.left, entry), node.entry, node.right)
    if entry > node.entry:
        return _rebalance(node.left, node.entry, _remove(node.right, entry))
    if node.left is None:
        return node.right
    predecessor = _last(node.left)
    return _rebalance(_remove(node.left, predecessor), predecessor, node.right)


def _last(node: _Node) -> tuple[int, int]:
    return _last(node.right) if node.right else node.entry


def _rebalance(
    left: _Node | None, entry: tuple[int, int], right: _Node | None
) -> _Node:
    """Join two subtrees whose heights differ by at most two, rotating if needed to restore balance."""
    if _height(left) > _height(right) + 1:
        outer, child_entry, inner, _ = left
        if _height(outer) >= _height(inner):
            return _make_node(outer, child_entry, _make_node(inner, entry, right))
        return _make_node(
            _make_node(outer, child_entry, inner.left),
            inner.entry,
            _make_node(inner.right, entry, right),
        )
    if _height(right) > _height(left) + 1:
        inner, child_entry, outer, _ = right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, entry, inner), child_entry, outer)
        return _make_node(
            _make_node(left, entry, inner.left),
            inner.entry,
            _make_node(inner.right, child_entry, outer),
        )
    return _make_node(left, entry, right)


def _make_node(
    left: _Node | None, entry: tuple[int, int], right: _Node | None
) -> _Node:
    return _Node(left, entry, right, 1 + max(_height(left), _height(right)))


def _height(node: _Node | None) -> int:
    return node.height if node else 0
