"""Token ids of a corpus in Arrow files of equal-length sequences.

The corpus is one stream of ids in ascending document order, each document
closed by an end id.  A shard file holds the stream of a range of documents,
cut into sequences of equal length: every record batch has a fixed-size-list
column ``ids`` and a fixed-size-list column ``mask`` (false where the last
sequence is padded).  Fixed-size lists have no offsets, so a reader maps the
file and finds any token by arithmetic, without copying or parsing.  A second
file beside it lists the shard's documents with their place in the stream.

Shards are written under names of their own, and a manifest names those that
belong to the corpus: a task that runs twice leaves an unlisted file, never a
torn or doubled one.
"""

from __future__ import annotations

import functools
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bookahead.llm.bpe import byte_of_char
from bookahead.llm.fragments import Remembered, encode_split
from bookahead.llm.frames import small_batches
from bookahead.sources import filestore

SEQUENCE = 2048
BATCH_SEQUENCES = 256


class WordEncoder:
    """Encodes with a ``tokenizers`` file, remembering words where the tokenizer drops the white space between them."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.kind = np.uint16 if self._tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        whole = lambda t: self._tokenizer.encode(t, add_special_tokens=False).ids
        # probes: words encode alike alone and in a text only if white space leaves no trace
        self._by_word = all(whole(a + gap + b) == whole(a) + whole(b) for a in ("it's", "A,", "7") for b in ("s", "'s", "9!") for gap in (" ", "\n", "  \n"))
        self._known = Remembered(self._word)
        bpe, chars = self._tokenizer.model, {b: c for c, b in byte_of_char().items()}
        self._model = lambda t: [x.id for x in bpe.tokenize(t.encode().decode("latin-1").translate(chars))]
        self._lowers = all(whole(w) == self._model(w.lower()) for w in ("word", "Word", "É")) and whole("Word,") == self._model("word") + self._model(",")

    def _word(self, word: str) -> bytes:
        """Ids of one word; a plain one goes to the model as the tokenizer would pass it on, in lower case."""
        if not word:
            return b""
        if self._lowers and max(word) < "\u0100":
            low = word.lower()
            if word.isalpha():
                if low != word:
                    return self._known[low]
                return np.array(self._model(word), self.kind).tobytes()
            if word[-1] in ",.;:!?" and word[:-1].isalpha():
                return self._known[low[:-1]] + self._known[word[-1]]
        return np.array(self._tokenizer.encode(word, add_special_tokens=False).ids, self.kind).tobytes()

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        if not self._by_word:
            found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            return [np.array(e.ids, self.kind) for e in found]
        column = pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " ")
        word = self._known.__getitem__
        return encode_split(column, word, word, self.kind)


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


class ShardWriter:
    """Cuts a stream of ids into sequences and writes them batch by batch."""

    def __init__(self, sink, kind, length: int):
        self._length, self._kind = length, kind
        self._schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length))])
        self._writer = pa.ipc.new_file(sink, self._schema)
        self._held: list[np.ndarray] = []
        self._size = 0
        self.written = 0

    def add(self, ids: np.ndarray) -> None:
        self._held.append(ids)
        self._size += len(ids)
        self.written += len(ids)
        if self._size >= BATCH_SEQUENCES * self._length:
            self._flush(self._length * BATCH_SEQUENCES)

    def _flush(self, unit: int) -> None:
        stream = np.concatenate(self._held) if self._held else np.empty(0, self._kind)
        whole = len(stream) // unit * unit
        for at in range(0, whole, unit):
            self._write(stream[at : at + unit], unit)
        self._held, self._size = [stream[whole:]], len(stream) - whole

    def _write(self, ids: np.ndarray, valid: int) -> None:
        mask = pa.array(np.arange(len(ids)) < valid)
        self._writer.write_batch(pa.record_batch([
            pa.FixedSizeListArray.from_arrays(pa.array(ids), self._length),
            pa.FixedSizeListArray.from_arrays(mask, self._length)], schema=self._schema))

    def close(self) -> None:
        self._flush(self._length * BATCH_SEQUENCES)
        rest = np.concatenate(self._held)
        if len(rest):
            self._write(np.pad(rest, (0, -len(rest) % self._length)), len(rest))
        self._writer.close()


class ShardReader:
    """Random access to the ids of a shard file by their place in its stream."""

    def __init__(self, source):
        self._file = pa.ipc.open_file(source)
        self._length = self._file.schema.field("ids").type.list_size
        self._batch = BATCH_SEQUENCES * self._length
        self._last: tuple[int, np.ndarray] = (-1, np.empty(0))

    def _ids(self, batch: int) -> np.ndarray:
        if self._last[0] != batch:
            self._last = (batch, self._file.get_batch(batch).column("ids").values.to_numpy(zero_copy_only=True))
        return self._last[1]

    def tokens(self, start: int, stop: int) -> np.ndarray:
        parts = []
        while start < stop:
            batch, at = divmod(start, self._batch)
            part = self._ids(batch)[at : at + stop - start]
            parts.append(part)
            start += len(part)
        return parts[0] if len(parts) == 1 else np.concatenate(parts) if parts else np.empty(0, np.uint16)

    def sequence(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``n``-th sequence and its mask."""
        batch = self._file.get_batch(n // BATCH_SEQUENCES)
        at = slice(n % BATCH_SEQUENCES * self._length, (n % BATCH_SEQUENCES + 1) * self._length)
        return self._ids(n // BATCH_SEQUENCES)[at], batch.column("mask").values.slice(at.start, self._length).to_numpy(zero_copy_only=False)


MANIFEST = "part int, name string, docs long, tokens long"


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, length: int = SEQUENCE,
    text_col: str = "text", id_col: str = "doc_id",
) -> DataFrame:
    """Encode every whole text of ``docs`` into shard files under ``path``; returns the manifest.

    A null text is a document of the end id alone.  Ids ascend, nulls first;
    rows that repeat an id follow one another.
    """
    small_batches(docs.sparkSession)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        enc = encoder(tokenizer)
        part, name = TaskContext.get().partitionId(), uuid.uuid4().hex
        fs, folder = filestore.filesystem(path)
        fs.create_dir(folder, recursive=True)
        places = []
        with fs.open_output_stream(f"{folder}/{name}.arrow") as sink:
            shard = ShardWriter(sink, enc.kind, length)
            end = np.array([end_id], enc.kind)
            for b in batches:
                at = []
                for ids in enc.encode_all([t or "" for t in b.text]):
                    at.append((shard.written, len(ids) + 1))
                    shard.add(ids)
                    shard.add(end)
                places.append(pa.RecordBatch.from_arrays([pa.array(b.id, pa.int64(), from_pandas=True), *map(pa.array, zip(*at, strict=True))], ["id", "start", "n_tokens"]))
            shard.close()
        if places:
            with fs.open_output_stream(f"{folder}/{name}.docs.arrow") as sink, pa.ipc.new_file(sink, places[0].schema) as out:
                for p in places:
                    out.write_batch(p)
            yield pd.DataFrame({"part": [part], "name": [name], "docs": [sum(map(len, places))], "tokens": [shard.written]})

    ordered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInPandas(write, MANIFEST).write.parquet(f"{path}/manifest")
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Per document, from the files: its id, ``start`` in the corpus's stream, ``n_tokens`` and the checksum of its ids.

    The manifest has one row for each file; the files themselves are read by tasks.
    """
    shards = spark.read.schema(MANIFEST).parquet(f"{path}/manifest").orderBy("part").collect()
    before, rows = 0, []
    for s in shards:
        rows.append((s.name, before))
        before += s.tokens

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, folder = filestore.filesystem(path)
        for b in batches:
            for name, base in zip(b.name, b.base, strict=True):
                with open_mapped(fs, f"{folder}/{name}.arrow") as data, open_mapped(fs, f"{folder}/{name}.docs.arrow") as places:
                    shard, index = ShardReader(data), pa.ipc.open_file(places)
                    for i in range(index.num_record_batches):
                        d = index.get_batch(i).to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get)
                        sums = [zlib.crc32(shard.tokens(s, s + n).astype("<u4").tobytes()) for s, n in zip(d.start, d.n_tokens, strict=True)]
                        yield pd.DataFrame({"id": d.id, "start": d.start + base, "n_tokens": d.n_tokens, "ids_crc32": sums})

    kind = "id long, start long, n_tokens long, ids_crc32 long"
    files = spark.createDataFrame(rows, "name string, base long")
    return files.repartition(max(1, len(rows)), "name").mapInPandas(read, kind).withColumnRenamed("id", id_col)


def open_mapped(fs, path: str):
    """Map a local file; open one in a remote store for reading at any place."""
    return pa.memory_map(path) if fs.type_name == "local" else fs.open_input_file(path)
