"""Best-fit-decreasing bin packing on a histogram of sizes.

Equal-sized items go into the same bin until no more fit, so they are placed in bulk. Running time
scales with the number of distinct sizes and bins, not the number of items.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from typing import NamedTuple

# (size, item count) pairs, in descending order of size.
Histogram = Sequence[tuple[int, int]]
# (remaining capacity, bin ID).
OpenBin = tuple[int, int]


class Placement(NamedTuple):
    """An assignment of the next ``n_items`` items, in descending order of size, to ``bin``."""

    bin: int
    n_items: int


def best_fit_decreasing(
    histogram: Histogram, capacity: int, min_bins: int = 0
) -> Iterator[Placement]:
    """Assign each item to the fullest bin that can hold it, or else to a new bin.

    An item larger than ``capacity`` gets its own bin, as do the last items if ``min_bins`` would
    not be reached otherwise. Ties go to the lowest bin ID.
    """
    open_bins, n_bins = None, 0
    n_remaining = sum(count for _, count in histogram)
    for size, count in histogram:
        while count:
            n_unreserved = n_remaining - max(0, min_bins - n_bins)
            best_fit = _ceiling(open_bins, (size, 0)) if n_unreserved > 0 else None
            if best_fit:
                open_bins = _remove(open_bins, best_fit)
            else:
                best_fit = (capacity, n_bins)
                n_bins = n_bins + 1
                n_unreserved = n_unreserved + 1
            free_space, bin_id = best_fit
            n_items = max(1, min(count, free_space // size, n_unreserved))
            if free_space > n_items * size:
                open_bins = _insert(open_bins, (free_space - n_items * size, bin_id))
            count, n_remaining = count - n_items, n_remaining - n_items
            yield Placement(bin_id, n_items)


def find_balanced_capacity(histogram: Histogram, n_bins: int) -> int:
    """Find a near-minimal capacity that fits the items into ``n_bins`` bins, as in MULTIFIT.

    Items larger than the average bin load get their own bins and do not increase the capacity.
    """

    def fits(capacity: int) -> bool:
        return all(
            placement.bin < n_bins
            for placement in best_fit_decreasing(histogram, capacity)
        )

    remaining_size = sum(size * count for size, count in histogram)
    n_shared_bins = n_bins
    for size, count in histogram:
        if size * n_shared_bins <= remaining_size:
            break
        remaining_size = remaining_size - size * count
        n_shared_bins = n_shared_bins - count
    lower_bound = max(1, -(-remaining_size // n_shared_bins))
    slack = 0
    while not fits(lower_bound + slack):
        slack = 4 * slack + 1
    return lower_bound + bisect_left(
        range(lower_bound, lower_bound + slack), True, key=fits
    )


class _Node(NamedTuple):
    """A node in the AVL tree of open bins."""

    key: OpenBin
    left: "_Node | None"
    right: "_Node | None"
    height: int


def _ceiling(tree: _Node | None, key: OpenBin) -> OpenBin | None:
    candidate = None
    while tree:
        candidate, tree = (
            (tree.key, tree.left) if tree.key >= key else (candidate, tree.right)
        )
    return candidate


def _insert(tree: _Node | None, key: OpenBin) -> _Node:
    if not tree:
        return _make_node(key, None, None)
    if key < tree.key:
        return _rebalance(tree.key, _insert(tree.left, key), tree.right)
    return _rebalance(tree.key, tree.left, _insert(tree.right, key))


def _remove(tree: _Node, key: OpenBin) -> _Node | None:
    if key < tree.key:
        return _rebalance(tree.key, _remove(tree.left, key), tree.right)
    if key > tree.key:
        return _rebalance(tree.key, tree.left, _remove(tree.right, key))
    successor = _ceiling(tree.right, key)
    return (
        _rebalance(successor, tree.left, _remove(tree.right, successor))
        if successor
        else tree.left
    )


def _height(tree: _Node | None) -> int:
    return tree.height if tree else 0


def _make_node(key: OpenBin, left: _Node | None, right: _Node | None) -> _Node:
    return _Node(key, left, right, 1 + max(_height(left), _height(right)))


def _rebalance(key: OpenBin, left: _Node | None, right: _Node | None) -> _Node:
    if _height(left) > _height(right) + 1:
        if _height(left.right) > _height(left.left):
            left = _rotate_left(left.key, left.left, left.right)
        return _rotate_right(key, left, right)
    if _height(right) > _height(left) + 1:
        if _height(right.left) > _height(right.right):
            right = _rotate_right(right.key, right.left, right.right)
        return _rotate_left(key, left, right)
    return _make_node(key, left, right)


def _rotate_left(key: OpenBin, left: _Node | None, right: _Node) -> _Node:
    return _make_node(right.key, _make_node(key, left, right.left), right.right)


def _rotate_right(key: OpenBin, left: _Node, right: _Node | None) -> _Node:
    return _make_node(left.key, left.left, _make_node(key, left.right, right))
