"""Binary trees for hierarchical softmax (Morin and Bengio, 2005): one Huffman tree per class of vocabulary entries."""

from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np

from stallwise.llm.kernels.arrays import sizes_to_offsets, concat_ranges


class TreePaths(NamedTuple):
    """Paths between class roots and vocabulary entries, concatenated and delimited by ``offsets``.

    For each step, ``forks`` holds the internal node, ``signs`` the branch taken (1 or -1), and ``log_odds`` that
    branch's count-based prior log-odds.
    """

    forks: np.ndarray
    signs: np.ndarray
    log_odds: np.ndarray
    offsets: np.ndarray


class HierarchicalSoftmaxTree:
    """Per-class Huffman trees with one leaf per vocabulary entry.

    The branch probabilities along an entry's path multiply to its relative frequency within its class.
    """

    def __init__(self, classes: np.ndarray, counts: np.ndarray):
        # Leaves are numbered first, then internal nodes. A parent branch is encoded as 2 * internal node index + side.
        num_leaves = len(counts)
        parent_branch = np.full(2 * num_leaves, -1, np.int32)
        odds = []
        for class_id in np.unique(classes):
            members = np.flatnonzero(classes == class_id)
            heapify(heap := list(zip(counts[members].tolist(), members.tolist())))
            while len(heap) > 1:
                (left_count, left), (right_count, right) = heappop(heap), heappop(heap)
                parent_branch[left], parent_branch[right] = len(odds), len(odds) + 1
                heappush(heap, (left_count + right_count, num_leaves + len(odds) // 2))
                odds += [left_count / right_count, right_count / left_count]
        self.forks = len(odds) // 2
        self._log_odds = np.log(odds).astype(np.float32)

        levels = []
        depths = np.zeros(num_leaves, np.int64)
        entries = np.arange(num_leaves)
        branches = parent_branch[:num_leaves]
        while (has_parent := branches >= 0).any():
            entries = entries[has_parent]
            branches = branches[has_parent]
            levels.append((entries, branches))
            depths[entries] += 1
            branches = parent_branch[num_leaves + branches // 2]
        self._offsets = sizes_to_offsets(depths)
        self._branches = np.empty(depths.sum(), np.int32)
        for level, (entries, branches) in enumerate(levels):
            self._branches[self._offsets[entries] + level] = branches

    def paths(self, entries: np.ndarray) -> TreePaths:
        """Return each entry's tree path. The path is empty if the entry is the only one in its class."""
        starts = self._offsets[entries]
        depths = self._offsets[entries + 1] - starts
        branches = self._branches[concat_ranges(starts, depths)]
        signs = 1 - 2 * (branches & 1).astype(np.float32)
        return TreePaths(
            branches >> 1,
            signs,
            self._log_odds.take(branches),
            sizes_to_offsets(depths),
        )
