"""Best-fit-decreasing bin packing of one shard's segments."""

from __future__ import annotations

from collections import defaultdict

import numpy as np


class CapacitySegmentTree:
    """Index of open bins by remaining capacity.

    Each node of the segment tree stores the largest remaining capacity available in its subtree.
    The tree's height depends on the bin capacity, not on the number of bins.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins = defaultdict(list)

    def put(self, bin_id: int, remaining: int) -> None:
        self._bins[remaining].append(bin_id)
        self._offer(remaining, remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``length``; return its ID and remaining capacity, or None."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._largest[2 * node] >= length else 2 * node + 1
        remaining = node - self._leaves
        bin_id = self._bins[remaining].pop()
        if not self._bins[remaining]:
            self._offer(remaining, 0)
        return bin_id, remaining

    def _offer(self, leaf_index: int, value: int) -> None:
        node = self._leaves + leaf_index
        self._largest[node] = value
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return the bin ID assigned to each item.

    Lengths must be between 1 and ``capacity``. Items of equal length are placed in input order.
    """
    tree, num_bins = CapacitySegmentTree(capacity), 0
    bin_ids = np.empty(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for index, length in zip(order.tolist(), lengths[order].tolist()):
        bin_id, remaining = tree.take_tightest(length) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        bin_ids[index] = bin_id
        if remaining > length:
            tree.put(bin_id, remaining - length)
    return bin_ids
