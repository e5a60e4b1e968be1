"""The classifiers by held-out accuracy, mixing by its targets."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bookahead.llm import langid, logistic, minhash, mixing, quality

SOUNDS = {"aa": ["ther", "ing", "ough", "and", "wh"], "bb": ["schen", "ung", "über", "keit", "zw"], "cc": ["ción", "que", "los", "ñe", "dor"]}


def prose(rng: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(rng.choice(SOUNDS[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(n))


def test_languages_of_held_out_and_switching_texts(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, lang, rng.randrange(3, 90)), lang) for i, lang in enumerate(list(SOUNDS) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = langid.fit_languages(docs.where("doc_id % 4 <> 0"), sample_rows=90)
    got = langid.with_language(docs, model).where("doc_id % 4 = 0").collect()
    assert np.mean([r.lang == r.lang_pred for r in got]) > 0.95 and all(0 <= r.score <= 1 for r in got)
    odd = [(0, None), (1, ""), (2, "12 !? \n"), (3, prose(rng, "aa", 300) + " " + prose(rng, "bb", 100)), (4, prose(rng, "cc", 20_000))]
    told = {r.doc_id: r for r in langid.with_language(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()}
    assert [told[i].lang_pred for i in range(5)] == ["und", "und", "und", "aa", "cc"]
    assert told[3].score == pytest.approx(0.75, abs=0.05)
    none = langid.fit_languages(docs.limit(0))
    assert {r.lang_pred for r in langid.with_language(docs, none).collect()} == {"und"}


def test_forward_backward_sums_over_all_paths():
    rng = np.random.default_rng(2)
    evidence, step = rng.standard_normal((5, 3)), rng.standard_normal((3, 3))
    rows = np.full((1, langid.STRETCH), -1)
    rows[0, :5] = range(5)
    want = np.zeros((5, 3))
    for path in np.ndindex(*[3] * 5):
        weight = np.exp(sum(evidence[i, s] for i, s in enumerate(path)) + sum(step[a, b] for a, b in zip(path, path[1:])))
        for i, s in enumerate(path):
            want[i, s] += weight
    assert np.allclose(langid.forward_backward(evidence, rows, step)[0], want / want.sum(axis=1, keepdims=True))


def test_calibration_settles_on_separable_classes():
    rng = np.random.default_rng(0)
    for gap in (0.0, 0.05, 3.0):
        side = rng.random(4000) < 0.9
        value = np.where(side, gap, -gap) + rng.standard_normal(4000) * 0.05
        x = np.column_stack([np.ones(4000), value, value * np.abs(value), value**2])
        p = logistic.probability(x, logistic.fit(x, side))
        assert p.mean() == pytest.approx(side.mean(), abs=0.01)
        assert p[side].mean() >= p[~side].mean()


def test_quality_of_held_out_texts(spark):
    rng = random.Random(2)
    poor = lambda: " | ".join(prose(rng, "aa", 1).upper() + "!!" for _ in range(rng.randrange(20, 200)))
    rows = [(i, prose(rng, "aa", rng.randrange(20, 300)) if i % 3 else poor(), int(i % 3 > 0)) for i in range(600)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, ""), (902, "x" * 200_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(5, None), (None, 1)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels.where("doc_id % 4 <> 0 or doc_id is null"))
    got = {r.doc_id: r.score for r in quality.with_quality(docs, model).collect()}
    assert len(got) == 603 and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] >= 0.5) == bool(q) for i, _, q in rows if i % 4 == 0]) > 0.95
    assert quality.with_quality(docs, quality.fit_quality(docs, labels.limit(0))).select("score").distinct().count() == 1


def test_sample_meets_its_targets(spark):
    rng = random.Random(3)
    rows = [(i, "word " * rng.randrange(1, 60), rng.choice(["a", "a", "a", "a", "b", None]), rng.choice(["x", "x", "y"]), i) for i in range(12_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, tokens long")
    wanted = {
        "source": spark.createDataFrame([("a", 0.5), ("b", 0.3), ("(none)", 0.2)], "source string, target double"),
        "lang": spark.createDataFrame([("x", 0.5), ("y", 0.5)], "lang string, target double")}
    got = mixing.mix_to_targets(docs, 0.4, targets=wanted, out_col="mix")
    assert got.columns == [*docs.columns, "mix"]
    total = docs.agg(F.sum(mixing.token_estimate("text"))).first()[0]
    sums = lambda c: {r[0]: r[1] / total / 0.4 for r in got.groupBy(c).agg(F.sum("mix.tokens")).collect()}
    assert sums("source") == pytest.approx({"a": 0.5, "b": 0.3, None: 0.2}, abs=0.03)
    assert sums("lang") == pytest.approx({"x": 0.5, "y": 0.5}, abs=0.03)
    assert mixing.mix_to_targets(docs.limit(0)).count() == 0


def test_rare_values_leave_their_part_to_others(spark):
    sizes = {("a", "x", "p"): 700_000, ("a", "y", "p"): 90_000, ("b", "x", "p"): 120_000, ("b", "x", "q"): 60_000, ("c", "y", "q"): 20_000, ("c", "x", "r"): 10_000}
    cells = spark.createDataFrame([(*k, n) for k, n in sizes.items()], "source string, lang string, topic string, tokens long")
    for keep in (0.5, 0.8):
        targets = {d: mixing.smoothed_targets(cells, d, 0.7) for d in mixing.DIMENSIONS}
        got = mixing.fit_shares(cells, targets, keep).collect()
        assert all(0 <= r.share <= 1 for r in got)
        assert sum(r.tokens * r.share for r in got) == pytest.approx(keep * 1_000_000, rel=1e-6)
    room, asked = {"a": 900, "b": 80, "c": 20}, {"a": 0.6, "b": 0.3, "c": 0.1}
    cells = spark.createDataFrame([(s, v, n // 2) for s, n in room.items() for v in "xy"], "source string, lang string, tokens long")
    targets = {"source": spark.createDataFrame(list(asked.items()), "source string, target double"),
               "lang": spark.createDataFrame([("x", 0.55), ("y", 0.45)], "lang string, target double")}
    got = mixing.fit_shares(cells, targets, 0.5).collect()
    sums = lambda d: {v: sum(r.tokens * r.share for r in got if r[d] == v) for v in {r[d] for r in got}}
    assert sums("source") == pytest.approx({"a": 400, "b": 80, "c": 20}, rel=0.03)
    assert sums("lang") == pytest.approx({"x": 275, "y": 225}, rel=0.03)


def test_columns_of_the_input_are_never_lost(spark):
    names = ["_share", "_tokens", "_topic", "_language", "tokens", "row", "_row"]
    docs = spark.createDataFrame([(i, "some text here", "x", "aa", *range(i, i + 7)) for i in range(40)],
                                 f"doc_id long, text string, source string, lang string, {', '.join(f'{n} int' for n in names)}")
    rows = {tuple(r) for r in docs.collect()}
    mixed = mixing.mix_to_targets(docs, 1.0)
    assert mixed.columns == docs.columns and {tuple(r) for r in mixed.collect()} == rows
    told = langid.with_language(docs.withColumn("score", F.lit("old")), langid.fit_languages(docs.limit(0)))
    assert told.columns == [*docs.columns, "lang_pred", "score"]
    assert {tuple(r)[:-2] for r in told.collect()} == rows
    kept = minhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and [tuple(r) for r in kept.collect()] == [min(rows)]


def test_every_language_is_sampled(spark):
    rows = [(i, f"text {i}", f"l{i % 250 if i < 2000 else 0}") for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    taken = langid.training_sample(docs, 800, "text", "lang", "doc_id").groupBy("lang").count().collect()
    assert len(taken) == 250 and {r["count"] for r in taken} == {langid.LEAST_TEXTS}
