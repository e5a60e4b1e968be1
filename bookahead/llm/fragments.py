"""Encode many texts by their distinct space-separated fragments.

Arrow splits the texts and numbers the distinct fragments, only those are
encoded, and numpy lays the ids of all fragments out again in text order.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Remembered(dict):
    """Ids by fragment; a full table becomes the older one, which still answers until the next is full."""

    def __init__(self, encode: Callable[[str], bytes], limit: int = 300_000, longest: int = 40):
        super().__init__()
        self._encode, self._limit, self._longest = encode, limit, longest
        self._older: dict[str, bytes] = {}

    def __missing__(self, text: str) -> bytes:
        found = self._older.get(text)
        if found is None:
            found = self._encode(text)
        if len(text) <= self._longest:
            if len(self) >= self._limit:
                self._older = dict(self)
                self.clear()
            self[text] = found
        return found


def encode_split(texts: pa.Array, first: Callable[[str], bytes], later: Callable[[str], bytes], kind) -> list[np.ndarray]:
    """Ids of every text of a large-string array without nulls, split at each space.

    ``first`` encodes the fragment a text begins with, ``later`` one that follows a space.
    """
    parts = pc.split_pattern(texts, " ")
    coded = parts.flatten().dictionary_encode()
    bounds = parts.offsets.to_numpy()
    bounds = bounds - bounds[0]
    which = coded.indices.to_numpy().astype(np.int64)
    words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    starts = bounds[:-1]
    if first is not later and len(starts):
        opening, place = np.unique(which[starts], return_inverse=True)
        which[starts] = len(words) + place
        heads = [first(words[i]) for i in opening]
        spaced = np.zeros(len(words) + len(heads), bool)
        spaced[which] = True
        ids = [later(w) if used else b"" for w, used in zip(words, spaced.tolist(), strict=False)] + heads
    else:
        ids = list(map(later, words))
    width = np.dtype(kind).itemsize
    sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // width
    table = np.frombuffer(b"".join(ids), kind)
    begin = np.cumsum(sizes) - sizes
    n = sizes[which]
    ends = np.concatenate([[0], np.cumsum(n)])
    flat = table[np.repeat(begin[which] - ends[:-1], n) + np.arange(ends[-1])]
    cuts = ends[bounds]
    return [flat[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
