"""Suffix arrays by Lyndon grouping, in numpy.

The Lyndon prefix of a suffix is its longest prefix that is smaller than all suffixes
of its own; it ends where the next smaller suffix starts. Grouping suffixes by Lyndon
prefix nearly sorts them (Baier, "Linear-time suffix sorting", 2016):

1. Groups are formed from the highest first letter to the lowest. The prefix of a suffix
   is its first letter followed by the prefixes of the suffixes it covers, which all have
   been grouped by then. Smaller neighbours are found by pointers that skip what is covered.
2. Groups are put in order from the lowest to the highest. Suffixes of one group differ
   only by what follows their common prefix, a smaller suffix whose place is known.

All suffixes with the same first letter are handled at once. No text is renamed and
sorted again.
"""

from __future__ import annotations

import numpy as np


def _refine(rank: np.ndarray, at: np.ndarray, stop: np.ndarray | None, value: np.ndarray,
            following: np.ndarray) -> np.ndarray:
    """Split groups of equal rank by the values met from ``at`` on, until ``stop``; an earlier stop is smaller.

    The rank of a group is the number of elements in smaller groups.
    """
    rank = rank.copy()
    left = np.arange(len(rank))
    while len(left):
        key = value[at] + 1
        if stop is not None:
            key[at == stop] = 0
        pairs = rank[left] << 32 | key
        order = np.argsort(pairs)
        pairs = pairs[order]
        new = np.r_[True, pairs[1:] != pairs[:-1]]
        first = np.flatnonzero(new)
        old = pairs >> 32
        group = np.flatnonzero(np.r_[True, old[1:] != old[:-1]])
        sizes = np.diff(np.r_[first, len(pairs)])
        offset = first - group[np.searchsorted(group, first, side="right") - 1]
        left, at = left[order], at[order]
        rank[left] = old + np.repeat(offset, sizes)
        open_ = np.repeat(sizes > 1, sizes) & (pairs & 0xFFFFFFFF > 0)
        left, at = left[open_], following[at[open_]]
        if stop is not None:
            stop = stop[order][open_]
    return rank


def _skip_greater(smaller: np.ndarray, members: np.ndarray, order: np.ndarray, letters: np.ndarray, letter: int) -> None:
    """Move the pointer of each member to the next position of smaller order, or of a smaller letter."""
    left, to = members, smaller[members]
    while True:
        greater = (letters[to] == letter) & (order[to] > order[left])
        left = left[greater]
        if not len(left):
            return
        smaller[left] = smaller[to[greater]]
        to = smaller[left]


def suffix_order(letters: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in ascending order.

    ``letters`` holds texts one after the other, each ended by a 0; all other letters are positive. A suffix
    ends with its text. Equal suffixes are ordered by position. At most 2**31 letters.
    """
    n = len(letters)
    by_letter = np.argsort(letters, kind="stable")
    values, starts = np.unique(letters[by_letter], return_index=True)
    bounds = [*starts.tolist(), n]
    place = np.zeros(n, dtype=np.int64)  # of the group, later of the suffix
    place[by_letter[:bounds[1]]] = np.arange(bounds[1])
    smaller, block, order, following = (np.zeros(n, dtype=np.int64) for _ in range(4))

    alive, alive_letters = np.arange(n), letters
    for k in range(len(values) - 1, 0, -1):
        here = alive_letters == values[k]
        found = np.flatnonzero(here)
        members, after = alive[found], alive[found + 1]
        chained = alive_letters[found + 1] == values[k]
        alive, alive_letters = alive[~here], alive_letters[~here]
        # the letter with all greater ones behind it
        prefix = _refine(np.zeros(len(members), dtype=np.int64), members + 1, after, place, smaller)
        smaller[members] = after
        if chained.any():
            block[members], following[members] = prefix, after
            last = after.copy()
            going = np.flatnonzero(chained)
            while len(going):
                last[going] = following[last[going]]
                going = going[letters[last[going]] == values[k]]
            order[members] = _refine(prefix, after, last, block, following)
            _skip_greater(smaller, members[chained], order, letters, values[k])
            prefix = _refine(prefix, after, smaller[members], block, following)
        place[members] = bounds[k] + prefix

    for k in range(1, len(values)):
        members = by_letter[bounds[k]:bounds[k + 1]]
        place[members] = bounds[k] + _refine(place[members] - bounds[k], smaller[members], None, place, smaller)
    out = np.empty(n, dtype=np.int64)
    out[place] = np.arange(n)
    return out
