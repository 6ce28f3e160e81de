"""Prefix tree of shingle sets, searched for sets that overlap enough."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class Branch:
    """Sets ``first`` to ``last`` - 1, which agree in their shingles up to place ``depth``."""

    first: int
    last: int
    above: int
    depth: int
    smallest: int
    largest: int
    children: list[Branch] = field(default_factory=list)


class ShingleTrie:
    """Sets of shingles, each sorted by one global order: the most frequent first.

    Similar sets then share long paths from the root, and the overlap with a shared path
    is counted once for all sets below it.
    """

    def __init__(self, sets: list[np.ndarray]) -> None:
        shingles, which, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.empty(len(shingles), np.uint32)
        rank[np.argsort(-counts, kind="stable")] = np.arange(len(shingles), dtype=np.uint32)
        ranked = [np.sort(part) for part in np.split(rank[which], np.cumsum([len(s) for s in sets])[:-1])]
        self.order = sorted(range(len(sets)), key=lambda k: ranked[k].astype(">u4").tobytes())
        self.sets = [ranked[k] for k in self.order]
        self.sizes = np.array([len(s) for s in self.sets])
        self.held = np.zeros(len(shingles), bool)
        self.root = self._grow()

    def _grow(self) -> Branch:
        shared = np.zeros(len(self.sets), np.int64)
        for k in range(1, len(self.sets)):
            a, b = self.sets[k - 1], self.sets[k]
            size = min(len(a), len(b))
            differ = a[:size] != b[:size]
            shared[k] = differ.argmax() if differ.any() else size

        def branch(first: int, last: int, above: int) -> Branch:
            depth = int(shared[first + 1 : last].min()) if last - first > 1 else int(self.sizes[first])
            sizes = self.sizes[first:last]
            return Branch(first, last, above, depth, int(sizes.min()), int(sizes.max()))

        root = branch(0, len(self.sets), 0)
        grown = [root]
        while grown:
            node = grown.pop()
            if node.last - node.first == 1:
                continue
            inner = node.first + 1 + np.flatnonzero(shared[node.first + 1 : node.last] == node.depth)
            cuts = [node.first, *inner.tolist(), node.last]
            node.children = [
                branch(a, b, node.depth) for a, b in zip(cuts, cuts[1:]) if b - a > 1 or self.sizes[a] > node.depth
            ]
            grown += node.children
        return root

    def components(self, percent: int) -> np.ndarray:
        """For each set the number of its component, linked by similar sets.

        Two sets are linked if they share ``percent`` or more of their union. A subtree is
        skipped if all its sets belong to the searching set's component already, or if
        even a full overlap of what remains could not make any of them similar.
        """
        component = np.arange(len(self.sets))
        for k, own in enumerate(self.sets):
            self.held[own] = True
            waiting = [(self.root, 0)]
            while waiting:
                node, overlap = waiting.pop()
                if node.last <= k + 1 or (component[node.first : node.last] == component[k]).all():
                    continue
                path = self.sets[node.first][node.above : node.depth]
                overlap += int(np.count_nonzero(self.held[path]))
                left = len(own) - int(np.searchsorted(own, path[-1], side="right")) if len(path) else len(own)
                size = min(max(node.depth + left, node.smallest), node.largest)
                if (100 + percent) * (overlap + min(left, size - node.depth)) < percent * (len(own) + size):
                    continue
                if self.sizes[node.first] == node.depth and node.first > k:
                    if (100 + percent) * overlap >= percent * (len(own) + node.depth):
                        component[component == component[node.first]] = component[k]
                waiting += [(child, overlap) for child in node.children]
            self.held[own] = False
        found = np.empty_like(component)
        found[self.order] = np.array(self.order)[component]
        return found
