"""Near-duplicate documents by circulant MinHash, confirmed on their full shingle sets.

A document is its set of distinct runs of ``words`` words.  One permutation
scatters the shingles; a second one, shifted by one place for each coordinate,
gives all coordinates of the signature.  ``rows`` coordinates make a band, and
documents that agree in a band are compared exactly:

1. Documents with the same set are one node from the start.
2. In every group that shares a band, each node is compared with one node
   only, the one that meets most others; what links there is one component.
3. Nodes whose groups still hold different components are compared across
   components, wherever their rarest shingles leave a link possible.  What is
   left out could change nothing.

With 24 bands of 4 rows a pair at 0.8 similarity shares no band once in
300,000 times.  Sets are compared by 64-bit shingle hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookahead.llm import rolling
from bookahead.llm.components import connected_components
from bookahead.llm.frames import free_name, row_key, small_batches, stored

BANDS, ROWS = 24, 4
BLOCK = 1 << 16
# bytes of text split into words at once; a batch of long texts takes no more memory than one of short ones
TEXT_BLOCK = 1 << 18
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_GAP = np.zeros(256, bool)
_GAP[[32, *range(9, 14)]] = True


def shingles(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every text.

    Words are runs of bytes other than space and ``\\t \\n \\v \\f \\r``, with
    A-Z in lower case.  A text of fewer words is one shingle; one without
    words has none.
    """
    out, block, size = [], [], 0
    for t in texts:
        block.append((t or "").encode())
        size += len(block[-1])
        if size >= TEXT_BLOCK:
            out += _block_shingles(block, words)
            block, size = [], 0
    return out + _block_shingles(block, words) if block else out


def _block_shingles(coded: list[bytes], words: int) -> list[np.ndarray]:
    data = _LOWER[np.frombuffer(b" ".join(coded) + b" ", np.uint8)]
    gap = _GAP[data]
    edge = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    if not gap[0]:
        edge = np.append(0, edge)
    start, stop = edge[::2], edge[1::2]
    if not len(start):
        return [np.empty(0, np.uint64) for _ in coded]
    prefix = rolling.prefix_hashes(data)
    inverse = rolling.powers(rolling.INVERSE, len(prefix))
    word = rolling.mix((prefix[stop] - prefix[start]) * inverse[start] + (stop - start).astype(np.uint64))
    factor = rolling.powers(rolling.BASE, words + 1)[1:]
    runs = np.zeros(max(0, len(word) - words + 1), np.uint64)
    for i in range(words):
        runs += word[i : i + len(runs)] * factor[i]
    runs = rolling.mix(runs)
    ends = np.cumsum([len(c) + 1 for c in coded])
    bound = np.concatenate([[0], np.searchsorted(start, ends)])
    out = []
    for a, b in zip(bound[:-1].tolist(), bound[1:].tolist(), strict=True):
        if b - a >= words:
            out.append(np.unique(runs[a : b - words + 1]))
        else:
            out.append(rolling.mix((word[a:b] * factor[: b - a]).sum(keepdims=True) + np.uint64(b - a)) if b > a else word[:0])
    return out


def signatures(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """Circulant MinHash of non-empty sets, one row each."""
    out = np.full((len(sets), coordinates), np.iinfo(np.uint64).max, np.uint64)
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    at = 0
    while at < len(sets):
        # whole sets of about BLOCK shingles, so that the passes below stay in the CPU's cache
        to = max(at + 1, int(np.searchsorted(ends, ends[at] - sizes[at] + BLOCK, "right")))
        scattered = rolling.mix(np.concatenate(sets[at:to]) ^ np.uint64(0xA5A5F00DD00FA5A5))
        begin = ends[at:to] - sizes[at:to] - (ends[at] - sizes[at])
        x, y = np.empty_like(scattered), np.empty_like(scattered)
        for k in range(coordinates):
            np.add(scattered, np.uint64(k), out=x)
            for shift, factor in ((32, 0xD6E8FEB86659FD93), (29, 0x94D049BB133111EB)):
                np.right_shift(x, np.uint64(shift), out=y)
                np.bitwise_xor(x, y, out=x)
                np.multiply(x, np.uint64(factor), out=x)
            out[at:to, k] = np.minimum.reduceat(x, begin)
        at = to
    return out


def _signed(words: int, bands: int, rows: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            sets = shingles(b.text.tolist(), words)
            full = np.flatnonzero([len(s) > 0 for s in sets])
            signature = signatures([sets[i] for i in full], bands * rows).reshape(len(full), bands, rows)
            factor = rolling.powers(rolling.BASE, rows + 1)[1:]
            keys = rolling.mix((signature * factor).sum(axis=2) + np.arange(bands, dtype=np.uint64)).view(np.int64)
            node, buckets = [None] * len(sets), [None] * len(sets)
            for row, i in zip(keys, full, strict=True):
                node[i] = xxhash.xxh3_64_intdigest(sets[i].tobytes()) - (1 << 63)
                buckets[i] = row
            yield pd.DataFrame({"id": b.id, "key": b.key, "n": [len(s) for s in sets], "node": pd.array(node, "Int64"), "buckets": buckets})
    return run


def _sets(words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"node": b.node, "shingles": [s.view(np.int64) for s in shingles(b.text.tolist(), words)]})
    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs(a, b)`` whose sets are similar enough, in whole numbers."""
    first = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    second = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(first, "a").join(second, "b").where(
        shared * (100 + percent) >= percent * (F.size("of_a") + F.size("of_b"))).select("a", "b")


def _possible_links(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of ``nodes(node, label)`` with different labels that may be similar enough; none is missed.

    A node's shingles are put in order, the rarest first.  Similar sets must
    share one near the front, and what follows it in both must leave room for
    the intersection they need.  Copies with many changes start with rare
    shingles, so few of them are paired.
    """
    each = sets.join(nodes, "node").select("node", "label", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    known = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("nodes"))
    place = F.row_number().over(Window.partitionBy("node").orderBy("nodes", "shingle"))
    front = each.join(known, "shingle").withColumn("after", F.col("n") - place).where(
        ((F.col("after") + 1) * 100 >= F.col("n") * percent) & (F.col("nodes") > 1))
    front = stored(front.select("node", "label", "n", "shingle", "after"), "fronts")
    side = lambda x: front.select("shingle", *[F.col(c).alias(f"{c}_{x}") for c in ("node", "label", "n", "after")])
    return side("a").join(side("b"), "shingle").where(
        (F.col("label_a") < F.col("label_b"))
        & (F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
        & ((F.least("after_a", "after_b") + 1) * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent)
    ).select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, bands: int = BANDS, rows: int = ROWS,
    text_col: str = "text", id_col: str = "doc_id",
) -> DataFrame:
    """Per document ``n_shingles``, ``component_id`` (smallest id reachable by links) and ``kept``.

    Sets link when their intersection is at least ``percent`` of their union.
    Documents without words link with nothing.  A document without an id takes
    part, but a component is named by the ids it has; alone it has none and is
    kept.  Rows that repeat an id are compared by their own texts.
    """
    small_batches(docs.sparkSession)
    slim = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), row_key(id_col, text_col).alias("key"))
    signed = stored(slim.mapInPandas(_signed(words, bands, rows), "id long, key long, n int, node long, buckets array<long>"), "signatures")

    members = signed.where("node is not null").select("node", F.explode("buckets").alias("bucket")).distinct()
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("nodes")).where("nodes > 1")
    members = stored(members.join(shared, "bucket"), "buckets")
    # the node that meets most others is likeliest to link with them
    weight = members.groupBy("node").agg(F.sum("nodes").alias("weight"))
    heads = members.select("bucket", "node").join(weight, "node").groupBy("bucket").agg(F.max(F.struct("weight", "node")).alias("top"))
    wanted = members.select("node").distinct().join(signed.groupBy("node").agg(F.min("key").alias("key")), "node")
    sets = stored(slim.select("key", "text").join(wanted, "key").mapInPandas(
        _sets(words), "node long, shingles array<long>").dropDuplicates(["node"]), "shingles")

    to_head = members.join(heads, "bucket").where("node <> top.node").select(F.col("node").alias("a"), F.col("top.node").alias("b")).distinct()
    links = stored(_confirmed(to_head, sets, percent), "confirmed")
    labels = connected_components(links)

    placed = members.join(labels, "node", "left").select("bucket", "node", F.coalesce("label", "node").alias("label"))
    open_ = placed.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("bucket")
    across = _possible_links(placed.join(open_, "bucket").select("node", "label").distinct(), sets, percent)
    late = stored(_confirmed(across, sets, percent), "confirmed")
    if late.limit(1).count():
        labels = connected_components(links.unionByName(late))

    nodes = signed.where("node is not null").groupBy("node").agg(F.min("id").alias("least")).join(labels, "node", "left").select(
        "node", "least", F.coalesce("label", "node").alias("label"))
    named = nodes.groupBy("label").agg(F.min("least").alias("component_id"))
    components = nodes.join(named, "label").select("node", "component_id")
    component = F.coalesce("component_id", "id")
    return signed.join(components, "node", "left").select(
        F.col("id").alias(id_col), F.col("key").alias("_row"), F.col("n").cast("long").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, component.isNull()).alias("kept"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id.

    Rows that repeat this id stay once if they are the same text.
    """
    key = free_name(docs, "_row")
    found = near_duplicates(docs, words, percent, text_col=text_col, id_col=id_col).where("kept").select(F.col("_row").alias(key)).distinct()
    return docs.withColumn(key, row_key(id_col, text_col)).join(found, key, "left_semi").dropDuplicates([key]).select(*docs.columns)
