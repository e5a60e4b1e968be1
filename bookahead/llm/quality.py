"""Text quality from how well a text compresses with good and with bad examples at hand.

Two zstandard dictionaries are built from labelled text, one from good and one
from bad documents.  A text is compressed with each; the difference of the two
sizes, relative to the larger one, says which it resembles.  The difference
means less in a text that repeats itself or is very short, so the calibration
that turns it into a probability also sees how far the text shrinks at all.

A text is compressed in pieces, all of them, so that the dictionaries count as
much at the end of a long text as at its start.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookahead.llm import logistic
from bookahead.llm.frames import small_batches

PIECE = 2000
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    weights: tuple[float, ...]


@lru_cache(maxsize=8)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    held = zstandard.ZstdCompressionDict(dictionary)
    held.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=held, write_content_size=False, write_checksum=False, write_dict_id=False)


def _pieces(text: str) -> list[bytes]:
    data = text.encode()
    return [data[i : i + PIECE] for i in range(0, len(data), PIECE)] or [b""]


def _features(texts: list[str | None], good: bytes, bad: bytes) -> np.ndarray:
    like_good, like_bad = _compressor(good), _compressor(bad)
    rows = []
    for t in texts:
        parts = _pieces(t or "")
        rows.append((sum(map(len, parts)), sum(len(like_good.compress(p)) for p in parts), sum(len(like_bad.compress(p)) for p in parts)))
    size, g, b = np.array(rows, np.float64).reshape(-1, 3).T
    difference = (b - g) / (np.maximum(g, b) + 40)
    shrunk = np.log((np.minimum(g, b) + 40) / (size + 100))
    return np.column_stack([np.ones(len(size)), difference, difference * np.abs(difference), shrunk, shrunk**2, difference * shrunk])


def train(texts: list[str | None], labels: list[int], dictionary_bytes: int = 65536) -> QualityModel:
    """Dictionaries from every other text of a class, calibration on the rest.

    With fewer than 20 texts of a class there is nothing to build on: every
    score is then the share of good ones.
    """
    label = np.array(labels)
    turn = np.zeros(len(label), int)
    for v in (0, 1):
        turn[label == v] = np.arange((label == v).sum())
    rest = turn % 2 == 1
    made = []
    for v in (1, 0):
        parts = [p for t, own in zip(texts, (label == v) & ~rest, strict=True) if own for p in _pieces(t or "") if len(p) > 20]
        if (label == v).sum() < 20 or len(parts) < 10:
            share = min(max(label.mean() if len(label) else 0.5, 0.01), 0.99)
            return QualityModel(b"", b"", (float(np.log(share / (1 - share))),))
        # an even choice of pieces, of a hundred times the dictionary's size at most
        parts = parts[:: max(1, sum(map(len, parts)) // (100 * dictionary_bytes))]
        room = min(dictionary_bytes, sum(map(len, parts)) // 4)
        try:
            made.append(zstandard.train_dictionary(room, parts).as_bytes())
        except zstandard.ZstdError:  # too little to find common parts in: the text itself serves
            made.append(b"".join(parts)[:room])
    x = _features([t for t, r in zip(texts, rest, strict=True) if r], *made)
    return QualityModel(*made, tuple(logistic.fit(x, label[rest]).tolist()))


def scores(texts: list[str | None], model: QualityModel) -> np.ndarray:
    if len(model.weights) == 1:
        return np.full(len(texts), 1 / (1 + np.exp(-model.weights[0])))
    return logistic.probability(_features(texts, model.good, model.bad), np.array(model.weights))


def fit_quality(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 8000,
    text_col: str = "text", id_col: str = "doc_id", label_col: str = "quality",
) -> QualityModel:
    """Fit on at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    Only their ids are sent to the executors and only their texts come back.
    Labels other than 0 and 1 are left out.
    """
    chosen = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label")).distinct()
    chosen = chosen.orderBy(F.xxhash64("_id"), "_label").limit(sample_rows)
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    rows = sorted(texts.join(F.broadcast(chosen), "_id").select("_id", "_label", "_text").collect(), key=lambda r: (r[0], r[1], r[2] or ""))
    return train([r[2] for r in rows], [r[1] for r in rows])


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability that a text is a good one; a null text counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(scores(texts.tolist(), model))

    return score(text)


def with_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    small_batches(docs.sparkSession)
    return docs.withColumn(score_col, quality_score(F.col(text_col), model))
