"""Nearest neighbours by collision counting over query-centred hash windows.

Every vector is projected on ``PROJECTIONS`` random lines, and each line keeps
its vectors in sorted order.  Around a query's own projections windows open on
every line; a vector collides once for each window that holds it.  All windows
widen together (virtual rehashing: no new hash is computed), and vectors that
have collided on at least ``THRESHOLD`` of the lines are measured by their true
distance.  The search ends when the windows reach ``REACH`` times as far as the
last of the best measured: a nearer vector has then been met with a probability
of over 99 %.

The sorted lines are built for blocks of vectors, each searched by blocks of
queries; a query's best finds in all blocks are ranked in the end.  The index
holds every vector.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookahead.llm.vectors import comparable, usual_length

PROJECTIONS = 96
THRESHOLD = 0.6
# half a window's width over the distance of the last neighbour wanted; on a random line, a vector at that
# distance lies inside with a probability of 0.73, so it misses the threshold once in 300 times
REACH = 1.1
WIDEN = 1.25
BLOCK_ROWS, QUERY_ROWS = 20_000, 20_000


class SortedLines:
    """The sorted projections of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 7):
        self.ids, self.vectors = ids, vectors
        self.lines = np.random.default_rng(seed).standard_normal((PROJECTIONS, vectors.shape[1]))
        placed = self.lines @ vectors.T
        self.order = np.argsort(placed, axis=1, kind="stable")
        self.placed = np.take_along_axis(placed, self.order, axis=1)
        # a first window that holds about a twentieth of a line
        self.width = max(float((placed.max(axis=1) - placed.min(axis=1)).mean()) / 40, 1e-12)

    def nearest(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, float]]:
        """The ``k`` nearest vectors found, without the query's own row; ties to the smaller id."""
        centre = self.lines @ query
        n = len(self.ids)
        low = high = np.array([np.searchsorted(p, c) for p, c in zip(self.placed, centre, strict=True)])
        hits, width, need = np.zeros(n, np.int64), self.width, math.ceil(THRESHOLD * PROJECTIONS)
        open_ = self.ids != query_id
        wanted = min(k, int(open_.sum()))
        at, distance = np.empty(0, np.int64), np.empty(0)
        while wanted:
            left = np.array([np.searchsorted(p, c - width) for p, c in zip(self.placed, centre, strict=True)])
            right = np.array([np.searchsorted(p, c + width, "right") for p, c in zip(self.placed, centre, strict=True)])
            left, right = np.minimum(left, low), np.maximum(right, high)
            new = [o[a:b] for o, l, a, b, r in zip(self.order, left, low, high, right, strict=True) for a, b in ((l, a), (b, r))]
            hits += np.bincount(np.concatenate(new), minlength=n)
            low, high = left, right
            met = np.flatnonzero(open_ & (hits >= need))
            open_[met] = False
            at = np.concatenate([at, met])
            distance = np.concatenate([distance, np.sqrt(((self.vectors[met] - query) ** 2).sum(axis=1))])
            enough = REACH * np.partition(distance, wanted - 1)[wanted - 1] if len(at) >= wanted else math.inf
            if width >= enough or not open_.any():
                break
            width = min(width * WIDEN, enough)
        best = np.lexsort((self.ids[at], distance))[:k]
        return list(zip(self.ids[at][best].tolist(), distance[best].tolist(), strict=True))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors found nearest to each query by Euclidean distance.

    Queries search all of ``vectors`` but rows with their own id.  Vectors that
    are null, zero, or hold null or non-finite components take no part, nor do
    those of another length than most, nor rows without an id.
    """
    length = usual_length(vectors, vector_col)
    usable = comparable(vector_col) & (F.size(vector_col) == length) & F.col(id_col).isNotNull()
    slim = lambda df: df.where(usable).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    base, asked = slim(vectors), slim(queries).dropDuplicates(["id"])
    blocks = max(1, math.ceil(base.count() / BLOCK_ROWS))
    query_blocks = max(1, math.ceil(asked.count() / QUERY_ROWS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block_of = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    base = base.withColumn("block", block_of(blocks)).withColumn("query_block", every(query_blocks))
    asked = asked.withColumn("query_block", block_of(query_blocks)).withColumn("block", every(blocks))

    def search(held: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(held) and len(wanted):
            lines = SortedLines(held.id.to_numpy(), np.stack(held.vector.to_numpy()).astype(np.float64))
            for q, v in zip(wanted.id, wanted.vector, strict=True):
                rows += [(q, i, d) for i, d in lines.nearest(q, np.asarray(v, np.float64), k)]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    found = base.groupBy("block", "query_block").cogroup(asked.groupBy("block", "query_block")).applyInPandas(
        search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
