"""Chat transcripts as token ids with a loss mask, assembled segment by segment.

A conversation becomes ``<s>``, then for each turn ``[INST]`` role ``[/INST]``
text ``</s>``.  The four marks are ids of their own above the tokenizer's
vocabulary: roles and texts are encoded separately and the marks put between
them, so no text can produce one.  The tokenizer has control strings of its own,
which it would turn into their ids wherever a text spells them out.  So a
backslash is put inside every such string and every mark in a text, which keeps
the rendered string as safe, and backslashes are doubled; reading back undoes both.

The mask covers the assistant's texts and nothing else; it is the running sum
of +1 where such a text starts and -1 where it ends.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookahead.llm.bpe import ByteLevelCodec, codec
from bookahead.llm.frames import small_batches

MARKS = ("<s>", "</s>", "[INST]", "[/INST]")
BEGIN, END, ROLE, TEXT = range(4)
_ESCAPED = re.compile(r"\\(\\?)")


@functools.cache
def _spelled(controls: tuple[str, ...]) -> re.Pattern:
    """A backslash, or the first character of a control string, also where two overlap."""
    return re.compile(rf"\\|(?={'|'.join(map(re.escape, controls))}).", re.DOTALL)


def escape(text: str, added: tuple[str, ...] = ()) -> str:
    """``text`` with no mark and none of the tokenizer's ``added`` strings left in it."""
    return _spelled(MARKS + added).sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def assemble(turns: list[tuple[str, str]], c: ByteLevelCodec, learn: str = "assistant") -> tuple[np.ndarray, np.ndarray]:
    """Ids and loss mask of one conversation."""
    mark = [np.array([c.size + i], np.uint32) for i in range(len(MARKS))]
    coded = c.encode_all([escape(x, c.added) for turn in turns for x in turn])
    parts, learnt = [mark[BEGIN]], [False]
    for i, (role, _) in enumerate(turns):
        parts += [mark[ROLE], coded[2 * i], mark[TEXT], coded[2 * i + 1], mark[END]]
        learnt += [False, False, False, role == learn, False]
    ends = np.cumsum([len(p) for p in parts])
    change = np.zeros(ends[-1] + 1, np.int64)
    np.add.at(change, (ends - [len(p) for p in parts])[learnt], 1)
    np.add.at(change, ends[learnt], -1)
    return np.concatenate(parts), np.cumsum(change)[:-1] > 0


def turns_of(ids: np.ndarray, c: ByteLevelCodec) -> list[tuple[str, str]]:
    """The turns that ``ids`` were made from."""
    at = np.flatnonzero(ids >= c.size)
    text = lambda a, b: unescape(c.decode(ids[a + 1 : b]))
    return [(text(a, b), text(b, e)) for a, b, e in zip(at[1::3], at[2::3], at[3::3], strict=True)]


def render(ids: np.ndarray, c: ByteLevelCodec) -> str:
    """The formatted text that ``ids`` stand for."""
    at = [-1, *np.flatnonzero(ids >= c.size).tolist()]
    return "".join([("" if a < 0 else MARKS[ids[a] - c.size]) + c.decode(ids[a + 1 : b]) for a, b in zip(at, [*at[1:], len(ids)], strict=True)])


def format_conversations(turns: DataFrame, tokenizer: str, learn: str = "assistant") -> DataFrame:
    """``(conv_id, ids, loss_mask)`` of ``turns(conv_id, turn, role, text)``.

    Rows follow ``turn`` (nulls first, ties by role and text); a null role or
    text is empty.  Rows without a ``conv_id`` form one conversation.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        c = codec(tokenizer)
        for b in batches:
            made = [assemble([(t["role"], t["text"]) for t in ts], c, learn) for ts in b.turns]
            yield pd.DataFrame({"conv_id": b.conv_id, "ids": [i.astype(np.int32) for i, _ in made], "loss_mask": [m for _, m in made]})

    small_batches(turns.sparkSession)
    kind = turns.schema["conv_id"].dataType.simpleString()
    return whole.mapInPandas(run, f"conv_id {kind}, ids array<int>, loss_mask array<boolean>")


def transcript_digests(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """What a reader gets back from formatted conversations: turns, learnt text and formatted length."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        c = codec(tokenizer)
        for b in batches:
            rows = []
            for ids, mask in zip(b.ids, b.loss_mask, strict=True):
                turns = turns_of(ids, c)
                learnt = unescape(c.decode(ids[mask.astype(bool)]))
                rows.append((len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                             len(learnt), hashlib.sha256(learnt.encode()).hexdigest(), len(render(ids, c))))
            out = pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])
            out.insert(0, "conv_id", b.conv_id)
            yield out

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInPandas(run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
