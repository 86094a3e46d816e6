"""Longest common extensions of two places in a sequence, after sorting few of its suffixes.

Only the suffixes that start at places of a difference cover are sorted. For any two
places, some step of fewer than `PERIOD` numbers leads both of them to such starts. So a
comparison looks at those few numbers, and takes the rest from the sorted suffixes: it is
the least common prefix between their ranks, which a sparse table holds.
"""

from __future__ import annotations

import numpy as np

#: Every difference modulo PERIOD is one of two members of the cover.
PERIOD, COVER = 13, (0, 1, 3, 9)

_SLOT = np.full(PERIOD, -1)
_SLOT[list(COVER)] = range(len(COVER))
#: _STEP[a, b]: the step that leads places of remainders a and b to members of the cover.
_STEP = np.array(
    [[next(s for s in range(PERIOD) if {(a + s) % PERIOD, (b + s) % PERIOD} <= set(COVER)) for b in range(PERIOD)] for a in range(PERIOD)]
)


def _equal_start(x: np.ndarray, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """How many of the first `most` numbers from places `a` and `b` of `x` are equal."""
    found = np.zeros(len(a), np.int64)
    going = np.arange(len(a))
    for step in range(most):
        going = going[x[a[going] + step] == x[b[going] + step]]
        if not len(going):
            break
        found[going] += 1
    return found


def _ranks(keys: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The rank of each row of `keys` (numbers by column), equal rows alike; `order` sorts them."""
    new = np.ones(len(order), bool)
    new[1:] = (keys[:, order[1:]] != keys[:, order[:-1]]).any(axis=0)
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(new) - 1
    return ranks


class CommonExtensions:
    """Answers how far two places of a sequence agree, for many pairs at once."""

    def __init__(self, numbers: np.ndarray):
        """`numbers` are zero or more; the end of the sequence equals nothing."""
        n = len(numbers)
        end = -1 - np.arange(2 * PERIOD, dtype=np.int64)
        self.x = np.concatenate((numbers.astype(np.int64), end)).astype(np.int32)
        blocks = np.arange(0, n + PERIOD, PERIOD)
        starts = (blocks[:, None] + np.array(COVER)).ravel()
        starts = starts[starts <= n]
        keys = np.stack([self.x[starts + i] for i in range(PERIOD)])
        levels = [_ranks(keys, np.lexsort(keys[::-1]))]
        del keys
        ahead = len(COVER)  # the start that lies as far ahead as the ranks reach
        while levels[-1].max() + 1 < len(starts):
            last = levels[-1]
            following = np.full(len(last), -1, np.int32)
            following[: max(0, len(last) - ahead)] = last[ahead:]
            keys = np.stack([last, following])
            levels.append(_ranks(keys, np.lexsort(keys[::-1])))
            ahead *= 2
        self.rank = levels[-1]
        self._table = [self._neighbours(starts, levels)]
        width = 1
        while 2 * width <= len(starts):
            last = self._table[-1]
            self._table.append(np.minimum(last[:-width], last[width:]))
            width *= 2

    def _neighbours(self, starts: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """The common prefix of each sorted suffix and the one before it."""
        order = np.argsort(self.rank)
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(a), np.int64)
        for level in range(len(levels) - 2, -1, -1):  # the last level tells all suffixes apart
            same = levels[level][a] == levels[level][b]
            a[same] += len(COVER) << level
            b[same] += len(COVER) << level
            common[same] += PERIOD << level
        common += _equal_start(self.x, starts[a], starts[b], PERIOD)
        return np.concatenate(([0], common)).astype(np.int32)

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of equal numbers from places a[i] and b[i] on; a[i] and b[i] differ."""
        step = _STEP[a % PERIOD, b % PERIOD]
        found = _equal_start(self.x, a, b, PERIOD)
        far = np.flatnonzero(found >= step)
        a, b = a[far] + step[far], b[far] + step[far]
        ranks = [self.rank[place // PERIOD * len(COVER) + _SLOT[place % PERIOD]] for place in (a, b)]
        low, high = np.minimum(*ranks) + 1, np.maximum(*ranks) + 1  # neighbours low..high - 1
        level = np.frexp((high - low).astype(float))[1] - 1
        for i in np.unique(level):
            at = np.flatnonzero(level == i)
            row = self._table[i]
            found[far[at]] = step[far[at]] + np.minimum(row[low[at]], row[high[at] - (1 << int(i))])
        return found
