"""Language of texts that may switch between languages, by a linear-chain conditional random field.

Every word has a language.  How well each language suits a word is a sum of
learned weights over its letter n-grams (those that touch a word's edge are
its affixes) and over the word as a whole (the lexicon), all hashed into one
table.  Learned transitions say how likely a switch is from one word to the
next, and the forward-backward algorithm gives each word's probabilities.  A
text's language is the one with the largest share of its words.

Words are runs of letters.  Long texts are read in stretches of ``STRETCH``
words; every word counts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookahead.llm import rolling
from bookahead.llm.frames import free_name, small_batches

STRETCH = 64
TABLE_BITS = 17
ORDERS = (1, 2, 3, 4)
UNKNOWN = "und"
# training texts of a language, however many languages share the sample
LEAST_TEXTS = 4
_LETTER = re.compile(r"[^\W\d_]")
# bytes that belong to words: letters of ASCII and all parts of longer characters
_WORD = np.array([b if chr(b).isalpha() and b < 128 or b > 127 else 32 for b in range(256)], np.uint8)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    table: np.ndarray
    transitions: np.ndarray


class _Words:
    """Words of a block of texts with the table slots of their features."""

    def __init__(self, texts: list[str]):
        coded = [t.lower().encode() for t in texts]
        data = _WORD[np.frombuffer(b"  " + b"  ".join(coded) + b"     ", np.uint8)]
        gap = data == 32
        start = np.flatnonzero(~gap[1:] & gap[:-1]) + 1
        stop = np.flatnonzero(gap[1:] & ~gap[:-1]) + 1
        ends = np.cumsum([len(c) + 2 for c in coded])
        self.bound = np.concatenate([[0], np.searchsorted(start, ends + 1)])
        self.n = len(start)
        # n-grams start at the space before a word or inside it, and may take in the space after it
        self.first = start - 1
        length = stop - self.first
        self.at = np.repeat(self.first - np.cumsum(length) + length, length) + np.arange(length.sum())
        self.word_of = np.cumsum(length) - length
        self.slots = []
        gram = np.zeros(len(data) - max(ORDERS), np.uint32)
        for order in range(1, max(ORDERS) + 1):
            gram = (gram << np.uint32(8)) | data[order - 1 : order - 1 + len(gram)]
            if order in ORDERS:
                self.slots.append(((gram[self.at] * np.uint32(2654435761) + np.uint32(order * 40503)) >> np.uint32(32 - TABLE_BITS)).astype(np.int32))
        prefix = rolling.prefix_hashes(data)
        whole = rolling.mix((prefix[stop] - prefix[start]) * rolling.powers(rolling.INVERSE, len(prefix))[start])
        self.lexicon = (whole >> np.uint64(64 - TABLE_BITS)).astype(np.int32) + (1 << TABLE_BITS)

    def evidence(self, table: np.ndarray) -> np.ndarray:
        """Log evidence of each word for each language."""
        if not self.n:
            return np.zeros((0, table.shape[1]), np.float32)
        total = table[self.slots[0]]
        for s in self.slots[1:]:
            total += table[s]
        return np.add.reduceat(total, self.word_of, axis=0) + table[self.lexicon]

    def slope(self, error: np.ndarray, size: int) -> np.ndarray:
        """Sum of the words' errors at every table slot they use."""
        spread = np.repeat(error, np.diff(np.append(self.word_of, len(self.at))), axis=0)
        return np.column_stack([
            sum(np.bincount(s, spread[:, k], size) for s in self.slots) + np.bincount(self.lexicon, error[:, k], size)
            for k in range(error.shape[1])])

    def stretches(self) -> np.ndarray:
        """Word numbers in rows of ``STRETCH``, filled up with -1; no row crosses a text."""
        count = np.diff(self.bound)
        rows = -(-count // STRETCH)
        begin = np.repeat(self.bound[:-1] - STRETCH * (np.cumsum(rows) - rows), rows) + STRETCH * np.arange(rows.sum())
        out = begin[:, None] + np.arange(STRETCH)
        return np.where(out < np.repeat(self.bound[1:], rows)[:, None], out, -1)


def forward_backward(evidence: np.ndarray, rows: np.ndarray, transitions: np.ndarray, switches: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Each word's probabilities; with ``switches`` also the expected number of each transition."""
    live = rows >= 0
    e = evidence[rows]
    e = np.exp(e - e.max(axis=2, keepdims=True)).transpose(1, 0, 2).copy()
    step = np.exp(transitions).astype(e.dtype)
    ahead = np.empty_like(e)
    for t in range(len(e)):
        a = e[t] if t == 0 else (ahead[t - 1] @ step) * e[t]
        ahead[t] = a / a.sum(axis=1, keepdims=True)
    behind = np.ones_like(e[0])
    out = np.empty_like(evidence)
    expected = np.zeros_like(step, np.float64)
    for t in range(len(e) - 1, -1, -1):
        if t < len(e) - 1:
            next_ = e[t + 1] * behind
            on = live[:, t + 1]
            if switches:
                joint = ahead[t][:, :, None] * step * next_[:, None, :]
                expected += (joint / joint.sum(axis=(1, 2), keepdims=True))[on].sum(axis=0)
            b = next_ @ step.T
            behind = np.where(on[:, None], b / b.sum(axis=1, keepdims=True), 1).astype(e.dtype)
        p = ahead[t] * behind
        p /= p.sum(axis=1, keepdims=True)
        out[rows[live[:, t], t]] = p[live[:, t]]
    return out, expected if switches else None


def train(texts: list[str], labels: list[str], rounds: int = 15, seed: int = 1) -> LanguageModel:
    """Maximise the likelihood of the labels by adaptive gradient steps.

    Documents have one label each, which would teach that languages never
    switch; so half of the stretches get their second half from another one.
    """
    languages = tuple(sorted(set(labels)))
    size = 2 << TABLE_BITS
    table = np.zeros((size, len(languages)), np.float32)
    transitions = np.zeros((len(languages), len(languages)))
    words = _Words(texts)
    if not words.n or len(languages) < 2:
        return LanguageModel(languages, table, transitions)
    truth = np.repeat([languages.index(v) for v in labels], np.diff(words.bound))
    rows, rng = words.stretches(), np.random.default_rng(seed)
    full = np.flatnonzero(rows[:, -1] >= 0)
    mixed = full[rng.random(len(full)) < 0.5]
    rows[mixed, STRETCH // 2 :] = rows[rng.permutation(mixed), STRETCH // 2 :]
    pair = rows[:, 1:] >= 0
    seen = np.zeros_like(transitions)
    np.add.at(seen, (truth[rows[:, :-1][pair]], truth[rows[:, 1:][pair]]), 1)
    wanted = np.eye(len(languages), dtype=np.float32)[truth]
    past, past_t = np.full_like(table, 1e-6), np.full_like(transitions, 1e-6)
    for _ in range(rounds):
        found, expected = forward_backward(words.evidence(table), rows, transitions, True)
        slope = words.slope((wanted - found) / words.n, size) - 1e-7 * table
        past += slope**2 * 1e4
        table += (0.3 * 100 * slope / np.sqrt(past)).astype(np.float32)
        slope_t = (seen - expected) / words.n
        past_t += slope_t**2
        transitions += 0.3 * slope_t / np.sqrt(past_t)
    return LanguageModel(languages, table, transitions)


def predict(texts: list[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """Language and the share of words in it; ``und`` and 0 for texts without a letter."""
    found, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
    spoken = [i for i, t in enumerate(texts) if t and _LETTER.search(t)]
    if not model.languages:
        return found, score
    block, size = [], 0
    for n, i in enumerate(spoken):
        block.append(i)
        size += len(texts[i])
        if size < 1 << 18 and n < len(spoken) - 1:
            continue
        words = _Words([texts[i] for i in block])
        share = forward_backward(words.evidence(model.table), words.stretches(), model.transitions)[0]
        total = np.concatenate([np.zeros((1, share.shape[1])), np.cumsum(share, axis=0, dtype=np.float64)])
        count = np.diff(words.bound)
        part = (total[words.bound[1:]] - total[words.bound[:-1]]) / np.maximum(count, 1)[:, None]
        for i, p in zip(block, part, strict=True):
            found[i], score[i] = model.languages[int(p.argmax())], min(1.0, float(p.max()))
        block, size = [], 0
    return found, score


def training_sample(docs: DataFrame, sample_rows: int, text_col: str, lang_col: str, id_col: str) -> DataFrame:
    """Texts of every language, as many of each as ``sample_rows`` allows but at least ``LEAST_TEXTS``, chosen by a hash of their id."""
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & (F.col(lang_col) != UNKNOWN)).select(
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.pmod(F.xxhash64(F.lit("sample"), F.col(id_col)), F.lit(1 << 30)).alias("order"))
    count = known.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    each = max(LEAST_TEXTS, sample_rows // max(1, count.count()))
    # a little more than needed passes the hash test, before any text is moved, so that no language is ranked whole;
    # the counts have one row a language, far less than the model, which is broadcast too
    likely = known.join(F.broadcast(count), "lang").where(F.col("order") * F.col("n") < (1 << 30) * (each * 1.3 + 20))
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("order", "text"))
    return likely.withColumn("nth", nth).where(F.col("nth") <= each).orderBy("order", "text").select("text", "lang")


def fit_languages(docs: DataFrame, sample_rows: int = 800, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> LanguageModel:
    """Fit on a sample of about ``sample_rows`` documents with a language, the same number of each language as far as it
    has them, and at least ``LEAST_TEXTS``.  No language is left out."""
    rows = training_sample(docs, sample_rows, text_col, lang_col, id_col).collect()
    if not rows:
        return LanguageModel((), np.zeros((1, 0), np.float32), np.zeros((0, 0)))
    return train([r.text for r in rows], [r.lang for r in rows])


def with_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """``docs`` with the predicted language and its share of the words.  Columns of these names are replaced."""
    small_batches(docs.sparkSession)
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def tell(texts: pd.Series) -> pd.DataFrame:
        found, score = predict(texts.tolist(), held.value)
        return pd.DataFrame({"lang": found, "score": score})

    told = free_name(docs, "_language")
    own = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in (lang_col.lower(), score_col.lower())]
    return docs.withColumn(told, tell(F.col(text_col))).select(*own, F.col(f"{told}.lang").alias(lang_col), F.col(f"{told}.score").alias(score_col))
