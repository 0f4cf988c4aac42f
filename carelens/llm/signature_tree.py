"""Similarity links inside one group of sets, found with a signature tree.

Every set is a bitmap over the tokens that occur in the group more than once.  Tree nodes
hold the OR of their sets' bitmaps and the range of their sizes.  Two trees are walked
together: a pair of nodes is left out as soon as the largest overlap that it allows is
too small for any link, or when all its sets are already connected.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LEAF = 16


class Node(NamedTuple):
    start: int
    end: int
    bits: np.ndarray
    smallest: int
    largest: int
    children: tuple["Node", ...]


class SignatureTree:
    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray, percent: int):
        """``percent``: sets link when intersection size is at least that share of the
        union size.  ``sizes`` are those of the whole sets."""
        self.percent, self.sizes = percent, sizes
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        tokens, place, times = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = np.cumsum(times > 1) - 1
        keep = times[place] > 1
        owner, place = owner[keep], shared[place[keep]]
        width = (int((times > 1).sum()) + 63) // 64 or 1
        self.bits = np.zeros((len(sets), width), np.uint64)
        np.bitwise_or.at(self.bits, (owner, place // 64),
                         np.uint64(1) << (place % 64).astype(np.uint64))
        self.group = np.arange(len(sets))

    def _build(self, start: int, end: int) -> Node:
        if end - start <= LEAF:
            sizes = self.sizes[start:end]
            return Node(start, end, np.bitwise_or.reduce(self.bits[start:end]),
                        sizes.min(), sizes.max(), ())
        middle = (start + end) // 2
        a, b = self._build(start, middle), self._build(middle, end)
        return Node(start, end, a.bits | b.bits, min(a.smallest, b.smallest),
                    max(a.largest, b.largest), (a, b))

    def _may_link(self, a: Node, b: Node) -> bool:
        overlap = min(int(np.bitwise_count(a.bits & b.bits).sum()), a.largest, b.largest)
        if overlap * (100 + self.percent) < self.percent * (a.smallest + b.smallest):
            return False
        group = self.group[a.start]
        return not ((self.group[a.start:a.end] == group).all()
                    and (self.group[b.start:b.end] == group).all())

    def _compare(self, a: Node, b: Node) -> None:
        left, right = self.bits[a.start:a.end], self.bits[b.start:b.end]
        overlap = np.array([np.bitwise_count(row & right).sum(axis=1) for row in left], np.int64)
        union = self.sizes[a.start:a.end, None] + self.sizes[None, b.start:b.end] - overlap
        for i, j in np.argwhere(100 * overlap >= self.percent * union):
            one, other = self.group[a.start + i], self.group[b.start + j]
            if one != other:
                self.group[self.group == max(one, other)] = min(one, other)

    def connect(self, split: int | None = None) -> np.ndarray:
        """For each set the first set that it is connected with.

        With ``split`` only the sets before that place are compared with those after it.
        """
        n = len(self.sizes)
        if split is None:
            root = self._build(0, n)
            open_ = [(root, root)]
        else:
            open_ = [(self._build(0, split), self._build(split, n))]
        while open_:
            a, b = open_.pop()
            if not self._may_link(a, b):
                continue
            if not a.children and not b.children:
                self._compare(a, b)
            elif a is b:
                one, other = a.children
                open_ += [(one, other), (other, other), (one, one)]
            elif not b.children or a.children and a.end - a.start >= b.end - b.start:
                open_ += [(child, b) for child in a.children]
            else:
                open_ += [(a, child) for child in b.children]
        return self.group
