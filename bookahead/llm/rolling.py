"""Prefix polynomial hashes over bytes, modulo 2**64, in numpy.

``prefix[i]`` is the sum of ``value[byte j] * BASE**j`` for ``j < i``, so the
hash of any substring is a difference of two prefixes scaled back by a power
of the base's inverse: two substrings compare in constant time, and the length
of their common extension is found by binary search.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)

_VALUES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64, kept between calls."""
    have = _powers[base]
    if len(have) < n:
        have = np.full(max(n, 2 * len(have)), base, np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        _powers[base] = have
    return have[:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * powers(BASE, len(data)), out=out[1:])
    return out


def window_hashes(prefix: np.ndarray, width: int) -> np.ndarray:
    """Mixed hash of every ``width``-byte substring, by start."""
    n = len(prefix) - width
    if n <= 0:
        return np.empty(0, np.uint64)
    return mix((prefix[width:] - prefix[:n]) * powers(INVERSE, n))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every input bit."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def same(prefix: np.ndarray, inverse: np.ndarray, a: np.ndarray, b: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Whether the ``n`` bytes from ``a`` and from ``b`` have equal hashes."""
    return (prefix[a + n] - prefix[a]) * inverse[a] == (prefix[b + n] - prefix[b]) * inverse[b]


def common_extension(prefix: np.ndarray, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
    """How many bytes from ``a`` and from ``b`` agree, up to ``limit``, by binary search.

    ``limit`` bytes must follow every position.
    """
    inverse = powers(INVERSE, len(prefix))
    low = np.zeros(len(a), np.int64)
    step = 1 << (limit.bit_length() - 1)
    while step:
        longer = low + step
        ok = longer <= limit
        fits = np.where(ok, step, 0)
        ok &= same(prefix, inverse, a + low, b + low, fits)
        low = np.where(ok, longer, low)
        step >>= 1
    return low
