"""Find stretches of words that repeat with a fixed period, and write each period once.

A *run* is a stretch of words with smallest period ``q`` that is at least
``repeats`` times as long as ``q`` and at least ``shortest`` words, and that no
neighbouring word extends: text stuck in a loop, as broken crawls and language
models produce it.

In a run, word ``i`` equals word ``i + q`` for at least ``repeats - 1`` periods on
end.  So for every ``q`` it is enough to look at each ``(repeats - 1) * q``-th
word, which takes about ``n log n`` looks for ``n`` words.  Where the two words
are equal, the grammar of the text (see ``recompression``) gives the exact
extension to both sides.  Short texts share one grammar; what one worker holds is
bounded by its longest text.

Words are what ASCII white space separates.  A null or empty text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookahead.llm import recompression

# bytes of texts that share a grammar, and candidates extended at once
BLOCK = 1 << 19
CANDIDATES = 1 << 19


def split_words(texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """All words of ``texts`` on end, and where each text's words start (with the end)."""
    texts = pc.fill_null(texts, "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    solid = (data != 32) & ((data < 9) | (data > 13))
    # a word starts at a solid byte after white space or at the start of a text
    starts = solid.copy()
    starts[1:] &= ~solid[:-1]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[edges] = solid[edges]
    at = np.flatnonzero(starts)
    ends = np.append((np.cumsum(solid) - solid)[at], np.count_nonzero(solid)).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(ends), pa.py_buffer(data[solid]))
    return words, np.searchsorted(at, offsets)


def _candidates(x: np.ndarray, longest: int, spacing: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions on the grid of each period whose element recurs one period on, about ``CANDIDATES`` at a time."""
    found, size = [], 0
    for period in range(1, longest + 1):
        step = spacing * period
        at = np.flatnonzero(x[: -period : step] == x[period::step]) * step
        if len(at):
            found.append((at, period))
            size += len(at)
        if found and (size >= CANDIDATES or period == longest):
            yield np.concatenate([a for a, _ in found]), np.repeat([p for _, p in found], [len(a) for a, _ in found])
            found, size = [], 0
    if found:
        yield np.concatenate([a for a, _ in found]), np.repeat([p for _, p in found], [len(a) for a, _ in found])


def runs_of(sizes: np.ndarray, words: np.ndarray, repeats: int = 4, shortest: int = 6) -> np.ndarray:
    """``(text, start, length, period)`` rows of all runs in texts of ``sizes`` numbered ``words``, in that order."""
    # a mark of its own before every text and after the last
    marks = np.cumsum(np.append(0, sizes + 1))
    x = np.empty(len(words) + len(marks), np.int64)
    between = np.ones(len(x), bool)
    between[marks] = False
    x[between] = words
    x[marks] = words.max(initial=0) + 1 + np.arange(len(marks))
    forward = recompression.grammar(x)
    backward = recompression.mirrored(forward)
    found = np.empty((0, 3), np.int64)
    for at, period in _candidates(x, int(sizes.max(initial=0)) // repeats, repeats - 1):
        stop = at + period + recompression.common_extension(forward, at, at + period)
        start = at - recompression.common_extension(backward, len(x) - at - period, len(x) - at)
        fits = stop - start >= np.maximum(shortest, repeats * period)
        found = np.concatenate([found, np.stack([start, stop, period], 1)[fits]])
        # a run is found with every multiple of its period: the smallest counts
        found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
        found = found[np.append(True, (found[1:, :2] != found[:-1, :2]).any(1))[: len(found)]]
    text = np.searchsorted(marks, found[:, 0], "right") - 1
    out = np.stack([text, found[:, 0] - marks[text] - 1, found[:, 1] - found[:, 0], found[:, 2]], 1)
    return out[np.lexsort((out[:, 3], out[:, 1], out[:, 0]))]


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def collapse_texts(texts: pa.LargeStringArray, repeats: int, shortest: int) -> pa.StructArray:
    """``(runs, collapsed)`` of every text; all texts share one grammar."""
    words, bounds = split_words(texts)
    coded = words.dictionary_encode().indices.to_numpy(zero_copy_only=False)
    text, start, length, period = runs_of(np.diff(bounds), coded, repeats, shortest).T
    # words after the first period of a run go
    change = np.zeros(len(coded) + 1, np.int64)
    np.add.at(change, bounds[text] + start + period, 1)
    np.add.at(change, bounds[text] + start + length, -1)
    kept = np.cumsum(change)[:-1] == 0
    left = np.append(0, np.cumsum(kept))[bounds]
    collapsed = pc.binary_join(pa.ListArray.from_arrays(left.astype(np.int32), words.filter(pa.array(kept)).cast(pa.string())), " ")
    rows = pa.StructArray.from_arrays([pa.array(c) for c in (start, length, period)], fields=list(RUN))
    runs = pa.ListArray.from_arrays(np.searchsorted(text, np.arange(len(bounds))).astype(np.int32), rows)
    return pa.StructArray.from_arrays([runs, collapsed], ["runs", "collapsed"])


def _blocks(texts: pa.Array) -> Iterator[pa.LargeStringArray]:
    """Neighbouring texts of about ``BLOCK`` bytes together."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + BLOCK, "right")))
        yield texts.slice(first, last - first).cast(pa.large_string())
        first = last


def with_runs(docs: DataFrame, text_col: str = "text", out_col: str = "loops", repeats: int = 4, shortest: int = 6) -> DataFrame:
    """``docs`` with a structure of the text's ``runs`` (``start``, ``length``, ``period`` in words, in order) and
    its ``collapsed`` words, joined by one space.  A column named ``out_col`` is replaced."""
    if repeats < 2:
        raise ValueError("a run repeats at least twice")

    @F.arrow_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def loops(texts: pa.Array) -> pa.Array:
        if not len(texts):
            return collapse_texts(texts.cast(pa.large_string()), repeats, shortest)
        return pa.concat_arrays([collapse_texts(b, repeats, shortest) for b in _blocks(texts)])

    return docs.withColumn(out_col, loops(F.col(text_col).cast("string")))


def run_report(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Per document the number of runs, the one with most repeats (ties: first, then shortest period) and digests of
    all runs and of the collapsed text."""
    found = with_runs(docs.select(F.col(id_col), F.col(text_col).alias("text")), "text", "loops").select(id_col, "loops.*")
    best = F.reduce("runs", F.element_at("runs", 1), lambda best, r: F.when(
        r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("*", F.when(F.size("runs") > 0, best).alias("best")).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), "best.*",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
