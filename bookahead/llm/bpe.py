"""Byte-level BPE encoding and decoding with forced boundaries.

A merge only ever produces a vocabulary token, so two bytes that stand side by
side in no token can never end up in one: the text may be cut between them and
the fragments encoded on their own.  Two kinds of cut are used:

* before the space that follows a word, which splits a text into short
  fragments that recur and are looked up once encoded;
* inside a fragment, between every two bytes that no token holds side by side,
  after the tokenizer's own pre-splitting.

The ids are those the tokenizer's library gives for the whole text with
``add_special_tokens=False``; strings of added tokens in a text become their
ids, as there.  A null text has no ids.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from array import array
from collections.abc import Iterator
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bookahead.llm.fragments import Remembered, encode_split
from bookahead.llm.frames import small_batches

# marks that end a word and are a piece of their own after it
ENDINGS = ",.;:!?)"
BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")
WHITE = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevelCodec:
    """Encoder and decoder of one ``tokenizers`` file with byte-level BPE."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        if spec["normalizer"] or spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        library = Tokenizer.from_file(path)
        self._model, self._split = library.model, library.pre_tokenizer
        vocab, added = spec["model"]["vocab"], {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = max([*vocab.values(), *added.values()]) + 1
        self.added = tuple(added)
        byte_of = byte_of_char()
        self._chars = {b: c for c, b in byte_of.items()}
        self._bytes = [b""] * self.size
        for token, i in vocab.items():
            if token not in added:
                self._bytes[i] = bytes(byte_of[c] for c in token)
        for token, i in added.items():
            self._bytes[i] = token.encode()
        self._added = {t: np.array([i], np.uint32).tobytes() for t, i in added.items()}
        self._any_added = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self._joined = {t[i : i + 2] for t in vocab if t not in added for i in range(len(t) - 1)}
        space = next(c for c, b in byte_of.items() if b == 32)
        white = {c for c, b in byte_of.items() if chr(b).isspace() or b > 127}
        # a space after a word starts a fragment only if no token runs across that place
        self._cut_at_spaces = not any(p[1] == space and p[0] not in white for p in self._joined)
        # texts that hold an added token, or white space before a space, are split with more care
        self._not_split = "|".join([WHITE + " ", *(re.escape(t) for t in added)])
        # ids of recent fragments, without and with a space before
        self._known = {lead: Remembered(functools.partial(self._parts, lead)) for lead in ("", " ")}

    def _encode_pieces(self, text: str) -> bytes:
        """Ids of a fragment: the tokenizer's own pieces, cut again between bytes that no token joins."""
        if text.lstrip(" ").isalpha() and not text.startswith("  "):
            pieces = [text.encode().decode("latin-1").translate(self._chars)]
        else:
            pieces = [p for p, _ in self._split.pre_tokenize_str(text)]
        ids = array("I")
        for piece in pieces:
            start = 0
            if self._joined.issuperset(map(add, piece, piece[1:])):
                ids.extend([t.id for t in self._model.tokenize(piece)])
                continue
            for i in range(1, len(piece)):
                if piece[i - 1 : i + 1] not in self._joined:
                    ids.extend([t.id for t in self._model.tokenize(piece[start:i])])
                    start = i
            ids.extend([t.id for t in self._model.tokenize(piece[start:])])
        return ids.tobytes()

    def _parts(self, lead: str, text: str) -> bytes:
        """Ids of ``lead + text``; what ends or breaks a word is taken off, so that the word itself is looked up."""
        if len(text) > 1 and not text.isalpha():
            if text[-1] in ENDINGS and text[:-1].isalpha():
                return self._known[lead][text[:-1]] + self._known[""][text[-1]]
            left, line, right = text.partition("\n")
            if left and right and not left[-1].isspace() and not right[0].isspace():
                return self._known[lead][left] + self._known[""][line] + self._known[""][right]
        return self._encode_pieces(lead + text)

    def _plain(self, text: str) -> bytes:
        if not self._cut_at_spaces:
            return self._encode_pieces(text)
        return b"".join([self._known[""][p] for p in BEFORE_SPACE.split(text) if p])

    def _alone(self, text: str) -> np.ndarray:
        parts = self._any_added.split(text) if self._any_added else [text]
        return np.frombuffer(b"".join([self._added.get(p) or self._plain(p) for p in parts if p]), np.uint32)

    def encode_all(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of every text."""
        column = pa.array([t or "" for t in texts], pa.large_string())
        special = pc.match_substring_regex(column, self._not_split) if self._cut_at_spaces else pa.repeat(True, len(texts))
        special = special.to_numpy(zero_copy_only=False)
        first, later = self._known[""].__getitem__, self._known[" "].__getitem__
        split = iter(encode_split(column.filter(pa.array(~special)), first, later, np.uint32))
        return [self._alone(t) if alone else next(split) for t, alone in zip(texts, special.tolist(), strict=True)]

    def encode(self, text: str | None) -> np.ndarray:
        return self.encode_all([text])[0]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self._bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def codec(path: str) -> ByteLevelCodec:
    """The codec of a file, loaded once in each Python worker."""
    return ByteLevelCodec(path)


def encode_texts(docs: DataFrame, tokenizer: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with the token ids of every whole text as ``array<int>``; the file must be readable on the executors."""
    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        c = codec(tokenizer)
        return pd.Series([ids.view(np.int32) for ids in c.encode_all(texts.tolist())], dtype=object)

    small_batches(docs.sparkSession)
    return docs.withColumn(ids_col, encode(F.col(text_col)))


def decode_ids(encoded: DataFrame, tokenizer: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``encoded`` with the text its ids stand for; null ids are an empty text."""
    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        c = codec(tokenizer)
        return pd.Series(["" if i is None else c.decode(i) for i in ids], dtype=object)

    small_batches(encoded.sparkSession)
    return encoded.withColumn(text_col, decode(F.col(ids_col)))


def round_trip_digests(docs: DataFrame, tokenizer: str, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Encode and decode every text in one pass and return digests of the ids and of the decoded text."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        c = codec(tokenizer)
        decimal = [str(i) for i in range(c.size)]
        for b in batches:
            rows = []
            for ids in c.encode_all(b.text.tolist()):
                listed = ",".join(map(decimal.__getitem__, ids.tolist()))
                rows.append((len(ids), hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(c.decode(ids).encode()).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "id", b.id)
            yield out

    small_batches(docs.sparkSession)
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = slim.schema["id"].dataType.simpleString()
    return slim.mapInPandas(run, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string").withColumnRenamed("id", id_col)
