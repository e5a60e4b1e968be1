"""Remove long passages that occur more than once in a corpus, by a hash-compared suffix sort.

A byte goes when some ``length``-byte string covering it also starts anywhere
else, in the same document or another one.  Sorting the suffixes of a whole
corpus would move every byte many times, so the sort is confined to places
that can match:

1. Every ``length``-byte window has an *anchor*: the position inside it whose
   short fingerprint is smallest.  Equal windows have equal fingerprints at
   equal distances, so windows are compared only within one fingerprint.
   Neighbouring windows share their anchor, which leaves about one row for
   150 bytes of text.
2. The stretch of text that an anchor's windows span is its *context*.
   Contexts that occur twice as a whole are repeated in every window and are
   settled by counting; a large group of copies is one row from there on.
3. Where one fingerprint has several different contexts, the suffixes that
   start at their windows are sorted.  Prefix polynomial hashes and a binary
   search give the length that two suffixes share, so one comparison in the
   mergesort costs the logarithm of ``length``.  Neighbours that share
   ``length`` bytes are repeats, confirmed on the bytes themselves.
4. A fingerprint with more than ``sort_limit`` different contexts (a passage
   quoted all over the corpus) is not sorted in one task: its windows are
   counted by 64-bit hashes in Spark instead, with the same result.

Passages can also be measured in words.  Every word is then written as a code of
``CODE`` bytes and the same search runs over the codes, so a passage repeats when
its words do, whatever their length and the white space between them.

Matches never cross documents.  A null text is empty.  Rows that repeat an id
are documents of their own; equal rows give equal results.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookahead.llm import rolling
from bookahead.llm.fragments import Remembered
from bookahead.llm.frames import free_name, row_key, small_batches, stored

# bytes of text hashed at once; the arrays of one block stay in the CPU's cache
BLOCK = 1 << 18
MIN_LENGTH = 64
# neighbouring windows counted together where a fingerprint has too many contexts to sort
RUN = 8
# bytes that stand for a word
CODE = 4
# scripts written without spaces: Thai, Lao, Burmese, Khmer, kana and Chinese characters
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORD = re.compile(rf"[{_UNSPACED}]|[^\s{_UNSPACED}]+")


@functools.cache
def _code_of() -> Remembered:
    return Remembered(lambda word: xxhash.xxh32_digest(word.encode()))


def word_codes(text: str) -> bytes:
    """``CODE`` bytes for every word; in scripts without spaces each character is one."""
    return b"".join(map(_code_of().__getitem__, WORD.findall(text)))


def _blocks(texts: list[bytes], length: int) -> Iterator[list[int]]:
    """Indexes of texts long enough to hold a match, in groups of about ``BLOCK`` bytes."""
    block, size = [], 0
    for i, t in enumerate(texts):
        if len(t) >= length:
            block.append(i)
            size += len(t)
            if size >= BLOCK:
                yield block
                block, size = [], 0
    if block:
        yield block


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Position of the leftmost smallest hash in every run of ``width`` hashes."""
    bits = np.uint64(max(1, int(len(hashes)).bit_length()))
    where = np.arange(len(hashes), dtype=np.uint64)
    keyed = (hashes >> bits << bits) | where
    n = len(keyed) - width + 1
    padded = np.full(-(-len(keyed) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(keyed)] = keyed
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    best = np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])
    return (best & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def anchors(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``(text, start, windows, before, fingerprint, context)`` arrays of every anchor's context.

    ``start`` is the first window's start, ``windows`` their number and
    ``before`` the distance from ``start`` to the anchor.
    """
    print_width = length // 4
    for block in _blocks(texts, length):
        joined = b"".join(texts[i] for i in block)
        sizes = np.array([len(texts[i]) for i in block])
        ends = np.cumsum(sizes)
        data = np.frombuffer(joined, np.uint8)
        prints = rolling.window_hashes(rolling.prefix_hashes(data), print_width)
        at = _sliding_argmin(prints, length - print_width + 1)
        owner = np.repeat(np.arange(len(block)), sizes)[: len(at)]
        inside = np.arange(len(at)) + length <= ends[owner]
        starts = np.flatnonzero(inside)
        new = np.ones(len(starts), bool)
        new[1:] = (at[starts[1:]] != at[starts[:-1]]) | (owner[starts[1:]] != owner[starts[:-1]])
        first = np.flatnonzero(new)
        count = np.diff(np.append(first, len(starts)))
        start, anchor = starts[first], at[starts[first]]
        context = np.fromiter(
            (xxhash.xxh3_64_intdigest(joined[a : a + n + length - 1]) for a, n in zip(start.tolist(), count.tolist(), strict=True)),
            np.uint64, len(start))
        doc = owner[start]
        yield (np.array(block)[doc], start - (ends - sizes)[doc], count, anchor - start, prints[anchor], context)


def _anchor_rows(length: int, coded: Callable[[str], bytes]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            texts = [coded(t or "") for t in b.text]
            keys = b.key.to_numpy()
            for text, start, count, before, fingerprint, context in anchors(texts, length):
                yield pd.DataFrame({
                    "key": keys[text], "start": start.astype(np.int32), "windows": count.astype(np.int16 if length < 30000 else np.int32),
                    "before": before.astype(np.int16 if length < 30000 else np.int32),
                    "fingerprint": fingerprint.view(np.int64), "context": context.view(np.int64)})
    return run


def _merge_sorted(data: np.ndarray, prefix: np.ndarray, order: np.ndarray, begin: np.ndarray, size: np.ndarray, length: int) -> np.ndarray:
    """Mergesort every group of suffixes ``order[begin : begin + size]`` at once.

    All groups take part in each level; in a level, every suffix finds its
    place in the neighbouring run by binary search.  Suffixes agreeing in
    ``length`` bytes are equal.
    """
    group = np.repeat(np.arange(len(size)), size)
    local = np.arange(len(order)) - begin[group]
    last = size[group]
    width = 1
    while width < size.max(initial=0):
        live = np.flatnonzero(last > width)
        g, i, n = begin[group[live]], local[live], last[live]
        run = i // width
        right = run % 2 == 1
        other = np.where(right, run - 1, run + 1) * width
        low = np.minimum(other, n)
        high = np.minimum(other + width, n)
        base = low.copy()
        me = order[live]
        while True:
            open_ = np.flatnonzero(low < high)
            if not len(open_):
                break
            mid = (low[open_] + high[open_]) // 2
            them = order[g[open_] + mid]
            mine = me[open_]
            shared = rolling.common_extension(prefix, mine, them, length)
            more = shared < length
            a = data[np.where(more, mine + shared, 0)]
            b = data[np.where(more, them + shared, 0)]
            # of equal suffixes those of the left run come first
            after = np.where(more, b < a, right[open_])
            low[open_] = np.where(after, mid + 1, low[open_])
            high[open_] = np.where(after, high[open_], mid)
        place = g + (run - run % 2) * width + (i - run * width) + (low - base)
        order[place] = me
        width *= 2
    return order


def repeated_windows(contexts: list[bytes], before: np.ndarray, windows: np.ndarray, prints: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every context the first and last of its windows that another context holds too (-1: none).

    Contexts are different from each other; only those with equal ``prints``
    can share a window, at the same distance from their anchors.
    """
    first, last = np.full(len(contexts), -1), np.full(len(contexts), -1)
    if not contexts:
        return first, last
    data = np.frombuffer(b"".join(contexts), np.uint8)
    prefix = rolling.prefix_hashes(data)
    base = np.cumsum([0] + [len(c) for c in contexts[:-1]])
    owner = np.repeat(np.arange(len(contexts)), windows)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    suffix = base[owner] + nth
    distance = before[owner] - nth
    by = np.lexsort((distance, prints[owner]))
    suffix, owner, nth, distance = suffix[by], owner[by], nth[by], distance[by]
    new = np.ones(len(by), bool)
    new[1:] = (distance[1:] != distance[:-1]) | (prints[owner[1:]] != prints[owner[:-1]])
    begin = np.flatnonzero(new)
    size = np.diff(np.append(begin, len(by)))
    # back from a suffix to its context and window
    of = np.empty(len(data), np.int64)
    of[suffix] = np.arange(len(suffix))
    order = _merge_sorted(data, prefix, suffix.copy(), begin, size, length)
    pair = np.flatnonzero(~new[1:])
    left, right = order[pair], order[pair + 1]
    alike = rolling.same(prefix, rolling.powers(rolling.INVERSE, len(prefix)), left, right, np.full(len(left), length))
    left, right = left[alike], right[alike]
    # confirm on the bytes: windows of the same two contexts lie side by side, so their union is compared once
    a, b = owner[of[left]], owner[of[right]]
    by = np.lexsort((nth[of[left]], b, a))
    left, right, a, b = left[by], right[by], a[by], b[by]
    cut = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]) | (left[1:] != left[:-1] + 1)))
    stop = np.append(cut[1:], len(left)) - 1
    for x, y in zip(cut.tolist(), stop.tolist(), strict=True):
        if x > y:
            continue
        n = y - x + length
        if not np.array_equal(data[left[x] : left[x] + n], data[right[x] : right[x] + n]):
            continue
        for side in (left, right):
            c = owner[of[side[x]]]
            lo, hi = nth[of[side[x]]], nth[of[side[y]]]
            first[c] = lo if first[c] < 0 else min(first[c], lo)
            last[c] = max(last[c], hi)
    return first, last


def _context_bytes(length: int, coded: Callable[[str], bytes]):
    """Cut the wanted contexts out of each text."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for text, cuts in zip(b.text, b.cuts, strict=True):
                data = coded(text or "")
                rows += [(c["fingerprint"], c["context"], c["before"], c["windows"], bool(c["large"]),
                          data[c["start"] : c["start"] + c["windows"] + length - 1]) for c in cuts]
            yield pd.DataFrame(rows, columns=["fingerprint", "context", "before", "windows", "large", "bytes"])
    return run


def _sort_contexts(length: int):
    """Sort the suffixes of a partition, which holds all contexts of its fingerprints side by side."""
    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        first, last = repeated_windows(
            rows.bytes.tolist(), rows.before.to_numpy(np.int64), rows.windows.to_numpy(np.int64),
            rows.fingerprint.to_numpy(), length)
        found = first >= 0
        return pd.DataFrame({"fingerprint": rows.fingerprint[found], "context": rows.context[found],
                             "first": first[found].astype(np.int32), "last": last[found].astype(np.int32)})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for b in batches:
            held = b if held is None else pd.concat([held, b], ignore_index=True)
            if len(held) < 1000:
                continue
            # the last fingerprint may go on in the next batch
            whole = held.fingerprint != held.fingerprint.iloc[-1]
            if whole.any():
                yield settle(held[whole].reset_index(drop=True))
                held = held[~whole].reset_index(drop=True)
        if held is not None and len(held):
            yield settle(held)
    return run


def _hashes(data: bytes, starts: range, width: int) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(data[i : i + width]) for i in starts), np.uint64, len(starts)).view(np.int64)


def _run_rows(length: int):
    """Runs of up to ``RUN`` neighbouring windows, cut at equal distances from the anchor in every context.

    ``core`` is the hash of the bytes that all windows of a full run share,
    ``whole`` that of all its bytes (null for a run at a context's edge).
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for r in b.itertuples():
                # window number w starts `before - w` bytes ahead of the anchor
                for at in range((r.before - r.windows + 1) // RUN, r.before // RUN + 1):
                    first, last = r.before - at * RUN - RUN + 1, r.before - at * RUN
                    low, high = max(first, 0), min(last, r.windows - 1)
                    core = xxhash.xxh3_64_intdigest(r.bytes[last : first + length])
                    text = r.bytes[low : high + length]
                    whole = xxhash.xxh3_64_intdigest(text) - (1 << 63) if high - low + 1 == RUN else None
                    rows.append((r.fingerprint, r.context, at, core - (1 << 63), whole, low, high, text))
            out = pd.DataFrame(rows, columns=["fingerprint", "context", "run", "core", "whole", "low", "high", "bytes"])
            out["whole"] = pd.array([x[4] for x in rows], "Int64")
            yield out
    return run


def _window_rows(length: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for r in b.itertuples():
                n = r.high - r.low + 1
                yield pd.DataFrame({
                    "fingerprint": r.fingerprint, "context": r.context, "nth": np.arange(r.low, r.high + 1, dtype=np.int32),
                    "hash": _hashes(r.bytes, range(n), length)})
    return run


def _count_windows(pieces: DataFrame, length: int) -> DataFrame:
    """First and last repeated window of each context by counting hashes, whatever the number of contexts.

    Runs of windows are counted before single ones: a run whose common bytes
    occur once holds no repeat, and one that occurs twice as a whole holds
    nothing else.  Only the runs in between are taken apart.
    """
    runs = stored(pieces.mapInPandas(
        _run_rows(length), "fingerprint long, context long, run int, core long, whole long, low int, high int, bytes binary"), "runs")
    often = lambda kind: runs.where(F.col(kind).isNotNull()).groupBy("fingerprint", "run", kind).agg(
        F.count(F.lit(1)).alias(f"{kind}_n")).where(f"{kind}_n > 1")
    live = runs.join(often("core"), ["fingerprint", "run", "core"]).join(often("whole"), ["fingerprint", "run", "whole"], "left")
    settled = live.where("whole_n is not null").select("fingerprint", "context", F.col("low").alias("first"), F.col("high").alias("last"))
    # one run stands for its copies, so that windows at the edge of a run find theirs in it
    apart = live.where("whole_n is null").unionByName(live.where("whole_n is not null").dropDuplicates(["fingerprint", "run", "whole"]))
    windows = stored(apart.select("fingerprint", "context", "low", "high", "bytes").mapInPandas(
        _window_rows(length), "fingerprint long, context long, nth int, hash long"), "windows")
    common = windows.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    single = windows.join(common, "hash").groupBy("fingerprint", "context").agg(F.min("nth").alias("first"), F.max("nth").alias("last"))
    return settled.unionByName(single)


def repeated_spans(docs: DataFrame, length: int = 400, sort_limit: int = 256, coded: Callable[[str], bytes] = str.encode) -> DataFrame:
    """``(key, spans)``: byte ranges ``[start, stop)`` of each text of ``docs(key, text)`` that repeat, unmerged.

    ``coded`` gives the bytes of a text, at most four for a character.
    """
    if length < MIN_LENGTH:
        raise ValueError(f"length must be at least {MIN_LENGTH}")
    small_batches(docs.sparkSession)
    found = stored(docs.where(F.length("text") * 4 >= length).mapInPandas(
        _anchor_rows(length, coded),
        "key long, start int, windows int, before int, fingerprint long, context long"), "anchors")
    contexts = found.groupBy("fingerprint", "context").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("key", "start", "windows", "before")).alias("one"))
    groups = contexts.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("contexts"), F.sum("copies").alias("n"))
    # one row per different context of a fingerprint that occurs more than once
    contexts = stored(contexts.join(groups.where("n > 1"), "fingerprint").select(
        "fingerprint", "context", "copies", "contexts", "one"), "contexts")

    whole = contexts.where("copies > 1").select(
        "fingerprint", "context", F.lit(0).alias("first"), (F.col("one.windows") - 1).alias("last"))
    partly = contexts.where("contexts > 1").select(
        F.col("one.key").alias("key"), F.struct(
            "fingerprint", "context", "one.start", "one.windows", "one.before",
            (F.col("contexts") > sort_limit).alias("large")).alias("cut"))
    cuts = partly.groupBy("key").agg(F.collect_list("cut").alias("cuts"))
    pieces = stored(docs.join(cuts, "key").select("text", "cuts").mapInPandas(
        _context_bytes(length, coded),
        "fingerprint long, context long, before int, windows int, large boolean, bytes binary"
    ).dropDuplicates(["fingerprint", "context"]), "pieces")

    by_sort = pieces.where("not large").repartition("fingerprint").sortWithinPartitions("fingerprint").mapInPandas(
        _sort_contexts(length), "fingerprint long, context long, first int, last int")
    by_count = _count_windows(pieces.where("large"), length)

    # written first, so that the join below has a plain shuffle on both sides and a context with very many copies is split
    settled = stored(whole.unionByName(by_sort).unionByName(by_count).groupBy("fingerprint", "context").agg(
        F.min("first").alias("first"), F.max("last").alias("last")), "settled")
    return found.join(settled, ["fingerprint", "context"]).groupBy("key").agg(F.collect_list(F.struct(
        (F.col("start") + F.col("first")).alias("start"),
        (F.col("start") + F.col("last") + length).alias("stop"))).alias("spans"))


def merge_spans(spans) -> list[tuple[int, int]]:
    """Sorted, joined where they overlap or touch."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted((s["start"], s["stop"]) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], stop))
        else:
            out.append((start, stop))
    return out


def cut_text(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    at, kept = 0, []
    for start, stop in spans:
        kept.append(data[at:start])
        at = stop
    kept.append(data[at:])
    return b"".join(kept)


def _with_spans(
    docs: DataFrame, length: int, sort_limit: int, text_col: str, id_col: str, coded: Callable[[str], bytes] = str.encode,
) -> tuple[DataFrame, str]:
    """``docs`` with the spans of each text, and the name of that column, which no column of ``docs`` has."""
    key, found = free_name(docs, "_row"), free_name(docs, "_spans")
    keyed = docs.select("*", row_key(id_col, text_col).alias(key))
    spans = repeated_spans(keyed.select(F.col(key).alias("key"), F.col(text_col).alias("text")), length, sort_limit, coded)
    return keyed.join(spans.select(F.col("key").alias(key), F.col("spans").alias(found)), key, "left").drop(key), found


def removal_report(docs: DataFrame, length: int = 400, sort_limit: int = 256, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Per document what goes and a digest of what stays: ``n_bytes, n_removed, n_spans, kept_sha256``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for text, spans in zip(b.text, b.spans, strict=True):
                data = (text or "").encode()
                merged = merge_spans(spans) if spans is not None else []
                rows.append((len(data), sum(y - x for x, y in merged), len(merged),
                             hashlib.sha256(cut_text(data, merged)).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])
            out.insert(0, "id", b.id)
            yield out

    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = slim.schema["id"].dataType.simpleString()
    out, found = _with_spans(slim, length, sort_limit, "text", "id")
    return out.select("id", "text", F.col(found).alias("spans")).mapInPandas(
        run, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string").withColumnRenamed("id", id_col)


def drop_repeated_passages(docs: DataFrame, length: int = 400, sort_limit: int = 256, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` with repeated passages cut out of the text; every other column stays.

    A character that is cut in part goes whole.
    """
    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([
            t if s is None or t is None else cut_text(t.encode(), merge_spans(s)).decode("utf-8", "ignore")
            for t, s in zip(texts, spans, strict=True)])

    out, found = _with_spans(docs, length, sort_limit, text_col, id_col)
    return out.withColumn(text_col, F.when(F.col(found).isNull(), F.col(text_col)).otherwise(
        cut(F.col(text_col), F.col(found)))).select(*docs.columns)


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words that ``spans`` of its codes hold whole; white space around them stays."""
    words = [m.span() for m in WORD.finditer(text)]
    at, kept = 0, []
    for start, stop in spans:
        # codes of the words beside a passage may share a byte with those of its copy
        first, last = -(-start // CODE), stop // CODE - 1
        kept.append(text[at : words[first][0]])
        at = words[last][1]
    return "".join([*kept, text[at:]])


def drop_repeated_word_passages(docs: DataFrame, words: int = 51, sort_limit: int = 256, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the passages of ``words`` words or more that occur more than once; every other column stays."""
    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if s is None or t is None else cut_words(t, merge_spans(s)) for t, s in zip(texts, spans, strict=True)])

    out, found = _with_spans(docs, words * CODE, sort_limit, text_col, id_col, word_codes)
    return out.withColumn(text_col, F.when(F.col(found).isNull(), F.col(text_col)).otherwise(
        cut(F.col(text_col), F.col(found)))).select(*docs.columns)
