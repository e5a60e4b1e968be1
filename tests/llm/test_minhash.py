"""Near-duplicate groups against all pairs compared by brute force."""

from __future__ import annotations

import random
import re

import pytest

from bookahead.llm import minhash


def shingle_set(text: str | None, words: int) -> frozenset:
    w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return frozenset(tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))) if w else frozenset()


def brute(texts: dict[int, str | None], words: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {i: shingle_set(t, words) for i, t in texts.items()}
    label = {i: i for i in texts}
    root = lambda i: i if label[i] == i else root(label[i])
    for a in texts:
        for b in texts:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                label[y] = x
    return {i: (len(sets[i]), root(i)) for i in texts}


def made_up_texts() -> dict[int, str | None]:
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(300)] + ["Été", "x ", "ÀB"]
    texts: list[str | None] = [None, "", " \t\n", "one", "ONE", "one two", "one  two", "two one", "a b c d", "a b c d e"]
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.randrange(5, 150))]
        for _ in range(10):
            t = list(base)
            for _ in range(rng.randrange(6)):
                t[rng.randrange(len(t))] = rng.choice(vocabulary)
            texts.append(rng.choice([" ", "\n", " \t "]).join(w.upper() if w.isascii() and rng.random() < 0.3 else w for w in t))
    rng.shuffle(texts)
    return dict(enumerate(texts, 3))


@pytest.mark.parametrize("words", [4, 5])
def test_agrees_with_all_pairs(spark, words):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, node int")
    got = minhash.near_duplicates(docs, words).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute(texts, words, 80)
    assert len(got) == len(texts) and all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_survivors_keep_their_columns(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame(
        [(5, text, "a"), (2, text + " end", "b"), (2, text + " end", "b"), (None, "no id here", "c"), (9, None, "d"), (8, "", None)],
        "doc_id long, text string, label string")
    got = minhash.drop_near_duplicates(docs)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(2, text + " end", "b"), (None, "no id here", "c"), (9, None, "d"), (8, "", None)], key=str)
    assert minhash.near_duplicates(docs.limit(0)).count() == 0
