"""Common extensions of a sequence from its run-length grammar, in numpy.

Recompression shortens a sequence step by step.  One step writes each run of
equal symbols as one new symbol; the next splits the symbols into two random
halves and writes each pair of a left and a right symbol as one.  Equal stretches
are shortened alike, up to their edges, so two positions are compared by climbing
from both as long as their symbols agree, then descending to the first element
that differs: a few steps a level, for all queries at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Level(NamedTuple):
    """One step's symbols and the symbols of the step before that each of them covers.

    ``first[i] : first[i + 1]`` are those of symbol ``i``, ``parent`` leads back; ``pairs`` tells the kind of step.
    """

    symbols: np.ndarray
    first: np.ndarray
    parent: np.ndarray
    pairs: bool


def _level(first: np.ndarray, keys: np.ndarray, size: int, pairs: bool) -> Level:
    """Equal ``keys`` become equal symbols."""
    first = np.append(first, size)
    symbols = np.unique(keys, return_inverse=True)[1]
    return Level(symbols, first, np.repeat(np.arange(len(symbols)), np.diff(first)), pairs)


def grammar(sequence: np.ndarray) -> list[Level]:
    """Levels of the grammar, up to the first without equal symbols.

    The first and the last element must occur nowhere else.
    """
    rng = np.random.default_rng(7)
    x = np.unique(sequence, return_inverse=True)[1]
    levels = [Level(x, x[:0], x[:0], False)]
    while (names := x.max(initial=-1) + 1) < len(x):
        new = np.append(True, x[1:] != x[:-1])
        if not new.all():
            first = np.flatnonzero(new)
            size = np.diff(np.append(first, len(x)))
            levels.append(_level(first, x[first] * (size.max() + 1) + size, len(x), False))
        else:
            left = rng.random(names) < 0.5
            opens, closes = left[x[:-1]] & ~left[x[1:]], ~left[x[:-1]] & left[x[1:]]
            joined = max(opens, closes, key=np.count_nonzero)
            if not joined.any():
                continue
            first = np.flatnonzero(np.append(True, ~joined))
            second = np.append(np.where(joined, x[1:] + 1, 0), 0)
            levels.append(_level(first, x[first] * (names + 1) + second[first], len(x), True))
        x = levels[-1].symbols
    return levels


def mirrored(levels: list[Level]) -> list[Level]:
    """The grammar of the reversed sequence."""
    out = [levels[0]._replace(symbols=levels[0].symbols[::-1])]
    for level in levels[1:]:
        out.append(Level(level.symbols[::-1], level.first[-1] - level.first[::-1], len(level.symbols) - 1 - level.parent[::-1], level.pairs))
    return out


def common_extension(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many elements from each ``a`` on equal those from ``b`` on; ``a`` and ``b`` differ everywhere."""
    begin, a, b = a, a.copy(), b.copy()
    height = np.zeros(len(a), np.int64)
    live = np.arange(len(a))
    for h, level in enumerate(levels):
        x, y = a[live], b[live]
        same = level.symbols[x] == level.symbols[y]
        live, x, y = live[same], x[same], y[same]
        if not len(live):
            break
        up = levels[h + 1]
        p, q = up.parent[x], up.parent[y]
        # pass what is left of a symbol above that starts before one of the two positions
        inside = (up.first[p] != x) | (up.first[q] != y)
        step = np.where(inside, np.minimum(up.first[p + 1] - x, up.first[q + 1] - y), 0)
        x, y = x + step, y + step
        a[live], b[live] = x, y
        same = level.symbols[x] == level.symbols[y]
        live, x, y = live[same], x[same], y[same]
        a[live], b[live] = up.parent[x], up.parent[y]
        height[live] = h + 1
    for h in range(int(height.max(initial=0)), 0, -1):
        at = np.flatnonzero(height >= h)
        level, below = levels[h], levels[h - 1].symbols
        x, y = level.first[a[at]], level.first[b[at]]
        shared = 1 if level.pairs else np.minimum(level.first[a[at] + 1] - x, level.first[b[at] + 1] - y)
        step = np.where(below[x] == below[y], shared, 0)
        a[at], b[at] = x + step, y + step
    return a - begin
