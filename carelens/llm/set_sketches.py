"""Short bitmaps of token sets that tell which sets may link.

A set of n tokens has a bitmap of 2n to 4n bits, some thirty times shorter than the tokens.
A bit that one set has and the other lacks stands for a token that they don't share, so two
bitmaps give an upper bound of the overlap: what they rule out is no link.
"""

from __future__ import annotations

import numpy as np

WORD = 64


def sketches(tokens: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bitmaps of all sets in a row, as 64-bit words, and how many words each has."""
    words = 1 << np.ceil(np.log2(np.maximum(2 * sizes, WORD) / WORD)).astype(np.int64)
    start = np.cumsum(words) - words
    place = tokens & np.repeat(words * WORD - 1, sizes).astype(np.uint64)
    bits = np.zeros(words.sum(), np.uint64)
    np.bitwise_or.at(bits, np.repeat(start, sizes) + (place // WORD).astype(np.int64),
                     np.uint64(1) << place % np.uint64(WORD))
    return bits, words


def may_link(found: list[bytes], sizes: np.ndarray, percent: int,
             split: int | None = None) -> np.ndarray:
    """For each set the first one that it is connected with by possible links.

    ``sizes`` ascend.  With ``split`` they ascend on either side of that place, and only sets
    before it are compared with those after it.
    """
    rows = [np.frombuffer(x, np.uint64) for x in found]
    width = min(map(len, rows))
    # Places are remainders of powers of two, so a longer bitmap folds into a shorter one.
    bits = np.array([np.bitwise_or.reduce(row.reshape(-1, width)) for row in rows])
    # Tokens that share their bit with another one of the set may be in any overlap.
    hidden = sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
    group, first = np.arange(len(rows)), split or 0
    largest = np.searchsorted(sizes[first:], sizes * 100 // percent, "right") + first
    smallest = np.searchsorted(sizes[first:], -(-sizes * percent // 100)) + first
    for i in range(len(rows) if split is None else split):
        others = slice(max(i + 1, smallest[i]), largest[i])
        common = np.bitwise_count(bits[others] & bits[i]).sum(axis=1, dtype=np.int64)
        overlap = common + np.minimum(hidden[others], hidden[i])
        linked = overlap * (100 + percent) >= percent * (sizes[others] + sizes[i])
        groups = np.unique(np.append(group[others][linked], group[i]))
        if len(groups) > 1:
            group[np.isin(group, groups)] = groups[0]
    return group
