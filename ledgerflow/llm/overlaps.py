"""Grouping sets by the share of elements that they have in common, through inverted lists."""

import numpy as np


def most_missing(size: int, percent: int) -> int:
    """The most elements of a set of this size that a linked set can lack."""
    return size * (100 - percent) // 100


def _spread(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All whole numbers from each ``low`` up to its ``high``, exclusive."""
    n = high - low
    return np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())


def _inverted(values: np.ndarray, edges: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The elements of some sets in order, and the set of each: one list after another."""
    at = _spread(edges[rows], edges[rows + 1])
    order = np.argsort(values[at], kind="stable")
    return values[at][order], np.repeat(rows, edges[rows + 1] - edges[rows])[order]


def linked_groups(values: np.ndarray, edges: np.ndarray, percent: int) -> np.ndarray:
    """The first member of each set's group; sets that share ``percent`` of their union are linked.

    Set i is ``values[edges[i]:edges[i + 1]]``, sorted and without repeats. Two linked sets share one of
    the rarest elements of either, so only the lists of these are scanned. Lists hold only sets
    without a group and are made anew whenever half of them have found one, so the many sets of a
    large group are not scanned again for each of its members.
    """
    sizes = np.diff(edges)
    root, left = np.full(len(sizes), -1), len(sizes)
    (elements, owners), listed = _inverted(values, edges, np.arange(left)), left
    for first in range(len(sizes)):
        if root[first] >= 0:
            continue
        root[first], left, queue = first, left - 1, [first]
        while queue and left:
            if 2 * left < listed:
                (elements, owners), listed = _inverted(values, edges, np.flatnonzero(root < 0)), left
            one = queue.pop()
            own = values[edges[one] : edges[one + 1]]
            low, high = np.searchsorted(elements, own), np.searchsorted(elements, own, "right")
            rare = np.argsort(high - low, kind="stable")[: most_missing(len(own), percent) + 1]
            near = np.unique(owners[_spread(low[rare], high[rare])])
            near = near[(root[near] < 0) & (100 * np.minimum(sizes[near], len(own)) >= percent * np.maximum(sizes[near], len(own)))]
            if not len(near):
                continue
            theirs = values[_spread(edges[near], edges[near + 1])]
            met = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
            both = np.add.reduceat(met, np.cumsum(sizes[near]) - sizes[near], dtype=np.int64)
            near = near[100 * both >= percent * (sizes[near] + len(own) - both)]
            root[near], left = first, left - len(near)
            queue += near.tolist()
    return root
