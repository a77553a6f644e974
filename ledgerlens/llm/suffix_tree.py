"""Suffix trees of number sequences, and how far two suffixes agree."""

from __future__ import annotations

import numpy as np

_END = -1  # closes every sequence; smaller than any of its numbers


def build_tree(numbers: list[int]) -> tuple[list[dict[int, int] | None], list[int], list[int]]:
    """Ukkonen's suffix tree of a sequence with ``_END`` at its end.

    Returns each node's children by first number (None for a leaf), and where
    the edge to the node begins and ends in the sequence.
    """
    size = len(numbers)
    children: list[dict[int, int] | None] = [{}]
    begin, end, link = [0], [0], [0]
    node = edge = length = waiting = 0
    for at, number in enumerate(numbers):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = at
            own = children[node]
            below = own.get(numbers[edge])
            if below is None:
                own[numbers[edge]] = len(begin)
                children.append(None)
                begin.append(at)
                end.append(size)
                link.append(0)
                above = node
            else:
                first = begin[below]
                span = min(end[below], at + 1) - first
                if length >= span:
                    edge += span
                    length -= span
                    node = below
                    continue
                if numbers[first + length] == number:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                above = len(begin)
                own[numbers[edge]] = above
                children += ({numbers[first + length]: below, number: above + 1}, None)
                begin += (first, at)
                end += (first + length, size)
                link += (0, 0)
                begin[below] = first + length
            if unlinked:
                link[unlinked] = above
            unlinked = above
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = at - waiting + 1
    return children, begin, end


class CommonPrefixes:
    """Length of the longest common prefix of any two suffixes, in constant time.

    The Euler tour of the suffix tree passes the lowest common ancestor of two
    leaves at the least depth between them.  ``rank`` has each suffix's place among the leaves.
    """

    def __init__(self, numbers: np.ndarray):
        sequence = [*numbers.tolist(), _END]
        children, begin, end = build_tree(sequence)
        self.size = size = len(numbers)
        leaves, depths = [], []
        least = 0  # depth of the highest node since the last leaf
        # A node, the depth of its parent, and whether an elder sibling comes before it.
        tour = [(0, 0, False)]
        while tour:
            node, depth, later = tour.pop()
            if later:
                least = depth
            below = children[node]
            if below is None:
                leaves.append(begin[node] - depth)
                depths.append(least)
                continue
            depth += end[node] - begin[node]
            order = sorted(below, reverse=True)
            tour += [(below[number], depth, True) for number in order[:-1]]
            tour.append((below[order[-1]], depth, False))
        self.rank = np.empty(size + 1, np.int64)
        self.rank[leaves] = np.arange(size + 1)
        # Row k has the least depth of 2**k neighbours.
        self._least = [np.array(depths, np.int32)]
        while 2 << (len(self._least) - 1) <= size + 1:
            last, step = self._least[-1], 1 << (len(self._least) - 1)
            self._least.append(np.minimum(last[:-step], last[step:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For different positions ``a`` and ``b``, each at most the sequence's length."""
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(low), np.int64)
        for k in np.unique(level):
            own, least = level == k, self._least[k]
            found[own] = np.minimum(least[low[own]], least[high[own] - (1 << int(k))])
        return found
