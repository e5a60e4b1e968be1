"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

Vectors become binary codes: their main directions are turned by a rotation
learned to lose as little as possible when only signs are kept, which also
balances the bits.  Codes are cut into parts, each looked up in a table of its
own with every change of a bit or more.  Codes that meet and are close enough
are compared by the cosine of the original vectors.

The more vectors a label has, the longer the parts, so that a vector meets about
as many others by chance in a large table as in a small one.  Longer parts agree less often,
which more tables make up for; their parts come from further rotations, each
learned from another start.

Codes are made of what sets a vector apart from the mean.  The smaller that is,
the wider the angle between two near duplicates as seen from the mean, so such
vectors are looked up with changes of more bits.  Those too close to the mean
for any code to help are compared with all vectors of their label.

Equal vectors of one label are one entry until the result, so a large group of
copies is never paired up.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from math import ceil, comb, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookahead.llm.components import connected_components
from bookahead.llm.frames import stored
from bookahead.llm.vectors import comparable, usual_length

BITS = 64
SAMPLE_ROWS = 20_000
# longest part of a code
MAX_WIDTH = 32
# most bits changed in a part, and the share of links at the threshold that may miss each other in all tables
MAX_CHANGES = 3
MISSED = 0.005


@dataclass(frozen=True)
class Rotation:
    centre: np.ndarray
    turn: np.ndarray

    @property
    def bits(self) -> int:
        return self.turn.shape[1]


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def learn_rotation(sample: np.ndarray, bits: int = BITS, rounds: int = 40, seed: int = 3) -> Rotation:
    """Principal directions, then a rotation that brings the projections close to their signs."""
    x = _unit(sample)
    centre = x.mean(axis=0)
    bits = min(bits, x.shape[1])
    main = np.linalg.eigh(np.cov(x - centre, rowvar=False).reshape(x.shape[1], -1))[1][:, ::-1][:, :bits] if len(x) > 1 else np.eye(x.shape[1])[:, :bits]
    low = (x - centre) @ main
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, bits)))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.where(low @ turn >= 0, 1.0, -1.0).T @ low)
        turn = (u @ v).T
    return Rotation(centre, main @ turn)


def codes(vectors: np.ndarray, rotation: Rotation) -> np.ndarray:
    on = (_unit(vectors) - rotation.centre) @ rotation.turn >= 0
    return (on.astype(np.uint64) << np.arange(rotation.bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64).view(np.int64)


def _keys(width: int, changes: int) -> int:
    """How many parts differ from a given one in at most ``changes`` bits."""
    return sum(comb(width, k) for k in range(changes + 1))


def _meet(width: int, changes: int, share):
    """Chance that two parts differ in at most ``changes`` bits when each bit differs with chance ``share``."""
    return sum(comb(width, k) * share**k * (1 - share) ** (width - k) for k in range(changes + 1))


def choose_tables(vectors: int, share: float, bits: int) -> tuple[int, int]:
    """Bits of a part and number of tables with which a vector looks up and meets the fewest rows.

    ``vectors`` is the size of the largest label, ``share`` the part of all bits in which a link's codes differ.
    """
    def plan(width: int, changes: int) -> tuple[float, int, int]:
        missed = max(1 - _meet(width, changes, share), 1e-12)
        tables = max(1, ceil(log(MISSED) / log(min(missed, 1 - 1e-12))))
        return tables * _keys(width, changes) * (1 + vectors / 2**width), width, tables

    widths = range(min(2, bits), min(bits, MAX_WIDTH) + 1)
    return min(plan(w, c) for w in widths for c in range(1, MAX_CHANGES + 1) if c < max(w, 2))[1:]


def parts(vectors: np.ndarray, rotations: list[Rotation], width: int, tables: int) -> np.ndarray:
    """``tables`` parts of ``width`` bits for every vector, as many from each rotation as it has bits for."""
    each = rotations[0].bits // width
    mask = np.uint64((1 << width) - 1)
    found = [codes(vectors, r).view(np.uint64) >> np.uint64(i * width) & mask for r in rotations for i in range(each)]
    return np.stack(found[:tables], axis=1).view(np.int64)


def differing_share(vectors: np.ndarray, rotation: Rotation, threshold: float) -> np.ndarray:
    """For each vector the share of bits in which its code and that of a vector at the threshold differ."""
    apart = np.linalg.norm(_unit(vectors) - rotation.centre, axis=1)
    # two unit vectors at the threshold are this far from each other, wherever they are seen from
    distance = np.sqrt(2 * (1 - np.clip(threshold, -1, 1)))
    return 2 * np.arcsin(np.minimum(1, distance / 2 / np.maximum(apart, 1e-12))) / np.pi


def search_range(share: np.ndarray, bits: int, width: int, tables: int) -> tuple[np.ndarray, np.ndarray]:
    """For each vector the bits to change in a part (-1: compare with all) and the most bits in which a link's codes differ."""
    changes = np.full(len(share), -1, np.int32)
    for n in range(min(MAX_CHANGES, width), -1, -1):
        changes[(1 - _meet(width, n, share)) ** tables <= MISSED] = n
    # the bits that differ on average, and four standard deviations more
    return changes, np.ceil(bits * share + 4 * np.sqrt(bits * share * (1 - share)) + 1).astype(np.int32)


def _cosine(a: str, b: str) -> Column:
    """In double precision; vectors are scaled first, so that squares neither vanish nor overflow."""
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v)
    x, y = F.col(a), F.col(b)
    return dot(x, y) / F.sqrt(dot(x, x)) / F.sqrt(dot(y, y))


def _scaled(vector: str) -> Column:
    most = F.array_max(F.transform(vector, lambda v: F.abs(v.cast("double"))))
    return F.transform(vector, lambda v: v.cast("double") / most)


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """Per vector ``n_links`` (others linked directly), ``component_id`` (smallest id reachable) and ``kept``.

    Vectors of one label link when their cosine is at least ``threshold``.
    Rows without a label, and vectors that are null, zero, of an unusual length
    or not finite, link with nothing.  The rotation is learned from at most
    ``SAMPLE_ROWS`` vectors; all vectors are coded and compared.
    """
    length = usual_length(vectors, vector_col)
    usable = comparable(vector_col) & (F.size(vector_col) == length) & F.col(label_col).isNotNull()
    slim = vectors.select(
        F.col(id_col).alias("id"), F.when(usable, F.xxhash64(label_col, vector_col)).alias("node"),
        F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    nodes = slim.where("node is not null").groupBy("node").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("least"))
    once = slim.where("node is not null").dropDuplicates(["node"]).select("node", "label", "vector")
    sample = once.orderBy(F.xxhash64("node")).limit(SAMPLE_ROWS).select("vector").collect()
    if not sample:
        return slim.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    known = np.array([r[0] for r in sample], np.float64)
    first = learn_rotation(known)
    largest = once.groupBy("label").count().agg(F.max("count")).first()[0]
    # nineteen vectors in twenty are as far from the mean as this asks, the others change more bits
    width, tables = choose_tables(largest, float(np.quantile(differing_share(known, first, threshold), 0.95)), first.bits)
    rotations = [first] + [learn_rotation(known, seed=3 + i) for i in range(1, ceil(tables / (first.bits // width)))]

    @F.pandas_udf("code long, parts array<long>, changes int, reach int")
    def code(v: pd.Series) -> pd.DataFrame:
        x = np.stack(v.to_numpy()).astype(np.float64) if len(v) else np.ones((0, length))
        changes, reach = search_range(differing_share(x, first, threshold), first.bits, width, tables)
        return pd.DataFrame({"code": codes(x, first), "parts": list(parts(x, rotations, width, tables)), "changes": changes, "reach": reach})

    coded = stored(once.select("node", "label", _scaled("vector").alias("vector"), code("vector").alias("at")).select("node", "label", "vector", "at.*"), "codes")
    masks = [sum(1 << j for j in on) for n in range(min(MAX_CHANGES, width) + 1) for on in combinations(range(width), n)]
    wanted = F.element_at(F.array(*[F.lit(_keys(width, n)) for n in range(MAX_CHANGES + 1)]), F.col("changes") + 1)
    changed = F.slice(F.lit(masks).cast("array<bigint>"), 1, wanted)
    index = coded.select(F.col("node").alias("b"), "label", F.col("code").alias("code_b"), F.posexplode("parts").alias("table", "part"))
    probes = coded.where("changes >= 0").select(
        F.col("node").alias("a"), "label", F.col("code").alias("code_a"), "reach", changed.alias("masks"), F.posexplode("parts").alias("table", "part"),
    ).select("a", "label", "code_a", "reach", "table", F.explode(F.transform("masks", lambda m: F.col("part").bitwiseXOR(m))).alias("part"))
    met = probes.join(index, ["label", "table", "part"]).where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("code_a").bitwiseXOR(F.col("code_b"))) <= F.col("reach"))).select("a", "b").distinct()
    central = coded.where("changes < 0").select(F.col("node").alias("a"), "label")
    if central.limit(1).count():
        met = met.unionByName(central.join(coded.select(F.col("node").alias("b"), "label"), "label").where("a <> b").select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))).distinct()
    of = lambda side: coded.select(F.col("node").alias(side), F.col("vector").alias(f"of_{side}"))
    links = stored(met.join(of("a"), "a").join(of("b"), "b").where(_cosine("of_a", "of_b") >= threshold).select("a", "b"), "vector-links")

    copies = nodes.select("node", "copies")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    linked = both.join(copies.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.sum("copies").alias("others"))
    placed = nodes.join(connected_components(links).withColumnRenamed("label", "component"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    found = placed.join(named, "component").join(linked, "node", "left").select(
        "node", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), "component_id")
    component = F.coalesce("component_id", "id")
    return slim.select("id", "node").join(found, "node", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
