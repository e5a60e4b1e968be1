"""Vector search and vector dedup against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from bookahead.llm import embedding_dedup, neighbours

NAN = float("nan")


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = np.random.default_rng(5)
    base = rng.standard_normal((600, 24))
    near = base[:60].repeat(3, axis=0) + rng.standard_normal((180, 24)) * 0.12
    vectors = [*base.tolist(), *near.tolist(), *base[:20].tolist(), *(base[:5] * 3).tolist()]
    labels = [i % 3 for i in range(600)] + [i % 3 for i in range(60) for _ in range(3)] + [i % 3 for i in range(20)] + [0, 1, 2, 1, 2]
    out = [(i, v, n) for i, (v, n) in enumerate(zip(vectors, labels, strict=True))]
    odd = [None, [], [0.0] * 24, [NAN] + [1.0] * 23, [None] + [1.0] * 23, [float("inf")] * 24, [1.0, 2.0]]
    return out + [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, base[0].tolist(), None)]


def usable(v) -> bool:
    return v is not None and len(v) == 24 and None not in v and bool(np.isfinite(v).all()) and any(v)


def test_search_finds_the_nearest(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = neighbours.nearest_neighbours(df, df.where("vec_id % 20 = 0"), 10).collect()
    good = [(i, np.array(v)) for i, v, _ in rows if usable(v)]
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    asked = [(i, v) for i, v in good if i % 20 == 0]
    assert set(found) == {i for i, _ in asked}
    hits = 0
    for q, v in asked:
        want = sorted((float(np.sqrt(((x - v) ** 2).sum())), i) for i, x in good if i != q)[:10]
        assert len(found[q]) == 10 and [s for _, s in found[q]] == sorted(s for _, s in found[q])
        hits += len({i for _, i in want} & {i for i, _ in found[q]})
    assert hits / len(asked) / 10 >= 0.95


def test_search_finds_the_nearest_without_clusters():
    rng = np.random.default_rng(8)
    for n in (500, 2000, 5000):
        vectors = rng.standard_normal((n, 64))
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        lines, hits = neighbours.SortedLines(np.arange(n), vectors), 0
        for q in range(50):
            distance = ((vectors - vectors[q]) ** 2).sum(axis=1)
            distance[q] = np.inf
            hits += len(set(np.argsort(distance)[:10].tolist()) & {i for i, _ in lines.nearest(q, vectors[q], 10)})
        assert hits / 500 >= 0.98


def test_search_returns_all_of_a_few(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [1.0, 0.0]), (4, None)], "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(df, df).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [(1, 1, 2, 0.0), (1, 2, 3, 0.0), (2, 1, 1, 0.0), (2, 2, 3, 0.0), (3, 1, 1, 0.0), (3, 2, 2, 0.0)]
    assert neighbours.nearest_neighbours(df.limit(0), df).count() == 0


def test_links_agree_with_all_pairs(spark, rows):
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, node string")
    got = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(df).collect()}
    assert set(got) == {r[0] for r in rows}
    good = [(i, np.array(v) / np.linalg.norm(v), n) for i, v, n in rows if usable(v) and n is not None]
    links = {(a, b) for a, x, n in good for b, y, m in good if a < b and n == m and x @ y >= 0.93 - 1e-12}
    assert len(links) > 200
    count, label = dict.fromkeys(got, 0), {i: i for i in got}
    for a, b in links:
        count[a], count[b] = count[a] + 1, count[b] + 1
    for _ in range(10):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert {i: (r.n_links, r.component_id, r.kept) for i, r in got.items()} == {i: (count[i], label[i], label[i] == i) for i in got}


@pytest.mark.parametrize("common", [0.5, 0.8, 0.9])
def test_links_of_vectors_with_a_common_part(spark, common):
    rng = np.random.default_rng(9)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    own = unit(rng.standard_normal((500, 63)))
    other = unit(rng.standard_normal((500, 63)))
    turn = 1 - 0.065 / (1 - common)  # pairs have a cosine of about 0.935
    near = unit(turn * own + np.sqrt(1 - turn**2) * other)
    x = np.column_stack([np.full(1000, np.sqrt(common)), np.sqrt(1 - common) * np.vstack([own, near])])
    df = spark.createDataFrame([(i, v, 1) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>, label int")
    found = sum(r.n_links for r in embedding_dedup.near_duplicate_vectors(df).collect())
    links = int((x @ x.T >= 0.93).sum()) - 1000
    assert links > 500 and 0.98 * links <= found <= links


def test_tables_stay_selective_as_vectors_grow():
    """Ten times the vectors: each still meets about as many others, and near copies are still found."""
    rng = np.random.default_rng(12)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    met = []
    for n in (4000, 40_000):
        own = unit(rng.standard_normal((n, 64)))
        near = unit(0.935 * own[:500] + np.sqrt(1 - 0.935**2) * unit(rng.standard_normal((500, 64))))
        x = np.vstack([own, near])
        sample = x[rng.permutation(len(x))[:5000]]
        rotation = embedding_dedup.learn_rotation(sample)
        share = embedding_dedup.differing_share(x, rotation, 0.93)
        width, tables = embedding_dedup.choose_tables(len(x), float(np.quantile(share, 0.95)), rotation.bits)
        more = -(-tables // (rotation.bits // width))
        parts = embedding_dedup.parts(x, [rotation] + [embedding_dedup.learn_rotation(sample, seed=3 + i) for i in range(1, more)], width, tables)
        changes, _ = embedding_dedup.search_range(share, rotation.bits, width, tables)
        alike = lambda a, b, changes=changes, parts=parts: np.bitwise_count((parts[a] ^ parts[b]).view(np.uint64)) <= changes[a, None]
        links = np.flatnonzero((own[:500] * near).sum(axis=1) >= 0.93)
        assert len(links) > 250 and alike(links, links + n).any(axis=1).mean() >= 0.99
        met.append(np.mean([alike(np.full(len(x), a), np.arange(len(x))).sum() for a in range(600, 640)]))
    assert met[1] < 2 * met[0] and met[1] < 0.01 * 40_000


def test_dedup_of_nothing(spark):
    df = spark.createDataFrame([(1, None, 1), (None, [0.0], None)], "vec_id long, embedding array<float>, label int")
    assert sorted(map(tuple, embedding_dedup.near_duplicate_vectors(df).collect()), key=str) == [(1, 0, 1, True), (None, 0, None, True)]
    assert embedding_dedup.near_duplicate_vectors(df.limit(0)).count() == 0
