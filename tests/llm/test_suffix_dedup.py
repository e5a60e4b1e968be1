"""Passage removal against a brute-force count of every window."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bookahead.llm import suffix_dedup

LENGTH = 80


def brute(texts: list[str | None]) -> list[tuple[int, int, int, str]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - LENGTH + 1):
            if seen[d[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = b"\x01" * LENGTH
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out.append((len(d), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


def made_up_texts() -> list[str | None]:
    rng = random.Random(4)
    prose = lambda n: "".join(rng.choice("abcdefgh é\n") for _ in range(n))
    passage, base = prose(150), prose(900)
    texts: list[str | None] = [None, "", "short", prose(LENGTH), base, base, base[:400] + "X" + base[401:]]
    texts += [prose(rng.randrange(200)) + passage[rng.randrange(40) :] + prose(rng.randrange(200)) for _ in range(25)]
    for _ in range(15):  # near copies with edits, pieces in another order, and runs of one character
        t = list(base)
        for _ in range(rng.randrange(1, 9)):
            t[rng.randrange(len(t))] = rng.choice("xyz")
        texts.append("".join(t))
    texts += [base[500:] + base[:500], "a" * 300, "a" * 79, "ab" * 200, passage + passage, prose(3000)]
    return texts


@pytest.mark.parametrize("sort_limit", [256, 3])
def test_agrees_with_brute_force(spark, sort_limit):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, start string")
    got = suffix_dedup.removal_report(docs, LENGTH, sort_limit).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == brute(texts)


def test_null_ids_repeated_ids_and_empty_table(spark):
    text = "made up for this test " * 10
    docs = spark.createDataFrame([(None, text), (7, text), (7, "other"), (7, None)], "doc_id long, text string")
    got = {(r.doc_id, r.n_bytes): r.n_removed for r in suffix_dedup.removal_report(docs, LENGTH).collect()}
    assert got == {(None, 220): 220, (7, 220): 220, (7, 5): 0, (7, 0): 0}
    assert suffix_dedup.removal_report(docs.limit(0), LENGTH).count() == 0


def test_text_is_cut_and_other_columns_stay(spark):
    passage = "é" * 100
    docs = spark.createDataFrame([(1, "one " + passage, 5), (2, passage + " two", None), (3, None, 1)], "doc_id long, text string, _spans int")
    docs = docs.withColumns({"_row": F.col("_spans") + 1, "key": F.col("_spans") + 2})
    got = suffix_dedup.drop_repeated_passages(docs, LENGTH)
    assert got.columns == docs.columns
    assert {tuple(r) for r in got.collect()} == {(1, "one ", 5, 6, 7), (2, " two", None, None, None), (3, None, 1, 2, 3)}


def test_passages_are_measured_in_words(spark):
    rng = random.Random(6)
    some = lambda n, size: " ".join("".join(rng.choice("abcdefghij") for _ in range(size)) for _ in range(n))
    short, long, left, right = some(51, 2), some(50, 12), some(30, 9), some(30, 9)
    unspaced = "".join(chr(0x4E00 + rng.randrange(5000)) for _ in range(60))
    texts = {
        1: f"One {short} a", 2: f"Two\n{short.replace(' ', chr(10), 9)}\nb",  # 51 short words, wrapped in another way
        3: f"Three {long} c", 4: f"Four {long} d",  # 50 long words
        5: f"Five {left} {right} e", 6: f"Six {left} f", 7: f"Seven {right} g",  # two short repeats side by side
        8: f"Eight {unspaced} h", 9: f"Nine {unspaced} i", 10: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.text for r in suffix_dedup.drop_repeated_word_passages(docs, 51).collect()}
    assert got == texts | {1: "One  a", 2: "Two\n\nb", 8: "Eight  h", 9: "Nine  i"}
