"""Periodic runs against brute force, and grammar extensions against comparing element by element."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from bookahead.llm import periodic_runs, recompression


def brute(words: list[str]) -> list[tuple[int, int, int]]:
    """Every run, by extending each stretch of equal words a period apart."""
    best: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                best.setdefault((i, j + q), q)
            i = max(j, i + 1)
    return sorted((a, b - a, q) for (a, b), q in best.items())


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    texts: list[str | None] = [None, "", " \n", "one", "a a a a a", "a a a a a a", "a b " * 9, "é x é x " * 3 + "\té x é x"]
    for _ in range(150):
        parts = []
        for _ in range(rng.randrange(1, 6)):
            piece = [rng.choice("abc") for _ in range(rng.randrange(1, 9))]
            parts += piece * rng.choice([1, 1, 2, 4, 7])
        texts.append(rng.choice(["", " "]) + "".join(w + rng.choice([" ", "\n", "\x0b ", "  "]) for w in parts))
    return [*texts, "x " * 5000 + "y", " ".join(rng.choice("ab") for _ in range(2000))]


def test_agrees_with_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, loops string")
    got = {r.doc_id: r for r in periodic_runs.run_report(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = brute(words)
        gone = {j for start, length, q in runs for j in range(start + q, start + length)}
        kept = " ".join(w for j, w in enumerate(words) if j not in gone)
        top = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None, None, None))
        exponent = 1000 * top[1] // top[2] if runs else None
        assert tuple(got[i])[1:] == (
            len(runs), *top, exponent,
            hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest(),
            hashlib.sha256(kept.encode()).hexdigest()), text


@pytest.mark.parametrize("letters", [1, 2, 5, 1000])
def test_extensions_equal_plain_comparison(letters):
    rng = np.random.default_rng(letters)
    x = np.concatenate([[-1], np.tile(rng.integers(0, letters, 37), 9), rng.integers(0, letters, 300), [-2]])
    a, b = rng.integers(1, len(x) - 1, (2, 4000))
    a, b = a[a != b], b[a != b]
    levels = recompression.grammar(x)

    def plain(seq, i, j):
        n = 0
        while seq[i + n] == seq[j + n]:
            n += 1
        return n

    assert recompression.common_extension(levels, a, b).tolist() == [plain(x, i, j) for i, j in zip(a, b, strict=True)]
    back = x[::-1]
    assert recompression.common_extension(recompression.mirrored(levels), a, b).tolist() == [plain(back, i, j) for i, j in zip(a, b, strict=True)]


def test_extra_columns_stay_and_empty_tables_work(spark):
    docs = spark.createDataFrame([(1, "a " * 8, 5)], "doc_id long, text string, runs int")
    row = periodic_runs.with_runs(docs).first()
    assert (row.doc_id, row.runs, row.loops.collapsed, [tuple(r) for r in row.loops.runs]) == (1, 5, "a", [(0, 8, 1)])
    assert periodic_runs.run_report(docs.limit(0)).count() == 0
