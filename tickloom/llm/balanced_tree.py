"""An ordered set backed by an AVL tree, with the two operations needed for best-fit packing."""

from typing import Any, NamedTuple


class _Node(NamedTuple):
    left: "_Node | None"
    key: Any
    right: "_Node | None"
    height: int


class BalancedTree:
    """A sorted collection of keys with O(log n) insertion and removal."""

    def __init__(self):
        self._root = None

    @property
    def height(self) -> int:
        return _height(self._root)

    def add(self, key) -> None:
        self._root = _insert(self._root, key)

    def take_at_least(self, lower_bound):
        """Remove and return the smallest key >= `lower_bound`, or None if there is none."""
        self._root, key = _remove_ceiling(self._root, lower_bound)
        return key


def _insert(node: _Node | None, key) -> _Node:
    if node is None:
        return _joined(None, key, None)
    if key < node.key:
        return _rebalance(_insert(node.left, key), node.key, node.right)
    return _rebalance(node.left, node.key, _insert(node.right, key))


def _remove_ceiling(node: _Node | None, lower_bound) -> tuple[_Node | None, Any]:
    if node is None:
        return None, None
    if node.key < lower_bound:
        right, removed = _remove_ceiling(node.right, lower_bound)
        return (
            node if removed is None else _rebalance(node.left, node.key, right)
        ), removed
    left, removed = _remove_ceiling(node.left, lower_bound)
    if removed is not None:
        return _rebalance(left, node.key, node.right), removed
    right, successor = _remove_ceiling(node.right, lower_bound)
    return (left if successor is None else _rebalance(left, successor, right)), node.key


def _rebalance(left: _Node | None, key, right: _Node | None) -> _Node:
    """Join two subtrees whose heights differ by at most two, rotating if they differ by two."""
    if _height(left) > _height(right) + 1:
        inner = left.right
        if _height(left.left) >= _height(inner):
            return _joined(left.left, left.key, _joined(inner, key, right))
        lower = _joined(left.left, left.key, inner.left)
        upper = _joined(inner.right, key, right)
        return _joined(lower, inner.key, upper)
    if _height(right) > _height(left) + 1:
        inner = right.left
        if _height(right.right) >= _height(inner):
            return _joined(_joined(left, key, inner), right.key, right.right)
        lower = _joined(left, key, inner.left)
        upper = _joined(inner.right, right.key, right.right)
        return _joined(lower, inner.key, upper)
    return _joined(left, key, right)


def _joined(left: _Node | None, key, right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _height(node: _Node | None) -> int:
    return 0 if node is None else node.height
