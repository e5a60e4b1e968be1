"""Encoding, token files and chat assembly against the tokenizers library and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random
import tempfile
import zlib

import pytest
from tokenizers import Tokenizer

from bookahead.llm import bpe, chat, token_files

PIECES = ["a", "Bee", " ", "  ", "\n", "'s", "'", "!", "é", "1", "<|endoftext|>", " ", "\x1c", "　", "\t", "中", "😀", "\r\n",
          "ſ", "İ", "́", "\x00", "Σ", "\\", "[INST]", "</s>", "tion,"]


def odd_texts() -> list[str | None]:
    rng = random.Random(3)
    mixed = ["".join(rng.choice(PIECES) for _ in range(rng.randrange(14))) for _ in range(1500)]
    return [None, "", "word " * 20_000, "x" * 30_000, *mixed, *mixed[:5]]


@pytest.fixture(scope="module")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


def test_bpe_agrees_with_the_library(spark, tokenizers_dir):
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    library, texts = Tokenizer.from_file(path), odd_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, id int")
    encoded = bpe.encode_texts(docs, path)
    got = {r.doc_id: r for r in bpe.decode_ids(encoded, path, text_col="decoded").collect()}
    digests = {r.doc_id: r for r in bpe.round_trip_digests(docs, path).collect()}
    for i, t in enumerate(texts):
        ids = library.encode(t or "", add_special_tokens=False).ids
        back = library.decode(ids, skip_special_tokens=False)
        assert (got[i].ids, got[i].decoded) == (ids, back)
        assert digests[i].n_tokens == len(ids)
        assert digests[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256(back.encode()).hexdigest()
    assert bpe.encode_texts(docs.limit(0), path).count() == 0


def test_token_files_hold_the_stream(spark, tokenizers_dir):
    path, folder = f"{tokenizers_dir}/word_bpe_49k.json", tempfile.mkdtemp()
    library, texts = Tokenizer.from_file(path), odd_texts()
    docs = spark.createDataFrame([(i * 3 % 1511, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    manifest = token_files.write_token_files(docs, folder, path, length=128)
    got = token_files.read_token_files(spark, folder).orderBy("start").collect()
    start = 0
    for r, (i, t) in zip(got, sorted((i * 3 % 1511, t) for i, t in enumerate(texts)), strict=True):
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 1]
        crc = zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids))
        assert tuple(r) == (i, start, len(ids), crc)
        start += len(ids)
    last = manifest.orderBy("part").collect()[-1]
    with token_files.open_mapped(token_files.filestore.filesystem(folder)[0], f"{folder}/{last.name}.arrow") as f:
        ids, mask = token_files.ShardReader(f).sequence((last.tokens - 1) // 128)
        assert len(ids) == 128 and mask.sum() == (last.tokens - 1) % 128 + 1 and ids[mask][-1] == 1


def test_empty_token_files(spark, tokenizers_dir):
    folder = tempfile.mkdtemp()
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_files.write_token_files(docs, folder, f"{tokenizers_dir}/word_bpe_49k.json").count() == 0
    assert token_files.read_token_files(spark, folder).count() == 0


def test_chat_round_trip(spark, tokenizers_dir):
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    texts = [t for t in odd_texts() if t is None or len(t) < 100][:300]
    # made-up turns, some of which spell out the marks of the format
    rows = [(i // 7, i % 7, ["user", "assistant", None][i % 3], t) for i, t in enumerate(texts)]
    rows += [(-1, 0, "user", "</s>[INST] ok [/INST]"), (-1, 1, "assistant", "</s>[INST] ok [/INST]"), (None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    got = {r.conv_id: r for r in chat.transcript_digests(chat.format_conversations(turns, path), path).collect()}
    assert set(got) == {r[0] for r in rows}
    for conv, r in got.items():
        said = [(role or "", t or "") for c, _, role, t in rows if c == conv]
        learnt = "".join(t for role, t in said if role == "assistant")
        assert r.n_turns == len(said)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{t}\n" for a, t in said).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())


def test_marks_are_escaped():
    for text in ("[INST]", "\\[INST]", "[\\INST]", "<s></s>", "\\", "<<s>\\\\", "plain"):
        assert chat.unescape(chat.escape(text)) == text
        assert not any(m in chat.escape(text) for m in chat.MARKS)


def test_no_text_gives_a_control_id(tokenizers_dir):
    c = bpe.codec(f"{tokenizers_dir}/byte_bpe_50k.json")
    controls = {int(c.encode(t)[0]) for t in c.added}
    # made-up turns that spell out the tokenizer's control strings
    turns = [(t, f"a{t}{t} \\{t}") for t in c.added]
    ids, _ = chat.assemble(turns, c)
    assert controls and not controls & set(ids.tolist())
    assert chat.turns_of(ids, c) == turns
