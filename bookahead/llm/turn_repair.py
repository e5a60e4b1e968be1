"""Repair the turn order of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by one or
more pairs of a user and an assistant turn.  A turn can be kept, given the role
``user`` or ``assistant`` (cost 3) or deleted (4), and an empty turn of either
role can be inserted anywhere (3).  Blank turns and repeats of an earlier turn
must go; a turn that breaks off in mid-sentence costs 3 more unless it is deleted.

The cheapest edits depend only on the roles and faults of the turns, so each
conversation is written as a *signature* of one character a turn, and equal
signatures are solved once.  Different signatures often end alike: those with a
common ending share the automaton nodes of that ending.  Every node holds, for
each state of the grammar, the cost of repairing what is left and the first
edit of the best way to do it; the next node has the edit after it.  Signatures
are sorted by their ending, so that a task meets every node of its range once
and keeps only the nodes of one signature.

A null role or text counts as one space.  Turns follow ``turn`` (nulls first,
ties by role and text).  Rows without a ``conv_id`` form one conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookahead.llm.frames import stored

WHITE = " \t\n\x0b\x0c\r"
RENAME, DELETE, INSERT, BROKEN_OFF = 3, 4, 3, 3
# states of the grammar: nothing yet, after a system turn, after a user's, after an assistant's
START, SYSTEM, USER, ASSISTANT = range(4)
# the role that each state waits for, and the state that it leads to
AWAITED = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
# one frequent signature is spread over this many rows
SALTS = 64


class Step(NamedTuple):
    """The best edit in a state: what all edits from here on cost, this edit's initial, and the state after it."""

    cost: float
    edit: str
    state: int


def _with_inserts(steps: list[Step]) -> list[Step]:
    """Let every state insert the turn it waits for, where that is cheaper or as cheap and first in order."""
    for _ in steps:
        steps = [min(s, Step(INSERT + steps[AWAITED[i][1]].cost, "I", AWAITED[i][1])) for i, s in enumerate(steps)]
    return steps


# a conversation may end before its first turn or after an assistant's
END = _with_inserts([Step(0, "", START), Step(float("inf"), "", SYSTEM), Step(float("inf"), "", USER), Step(0, "", ASSISTANT)])


def node(turn: str, after: list[Step]) -> list[Step]:
    """The automaton node of ``turn`` before the ending that ``after`` solves.

    ``turn`` is a role's initial, in upper case if the text breaks off, or ``x`` if the turn must go.
    """
    steps = []
    for state, (role, then) in AWAITED.items():
        ways = [Step(DELETE + after[state].cost, "D", state)]
        if turn != "x":
            broken = BROKEN_OFF if turn.isupper() else 0
            ways.append(Step(RENAME + broken + after[then].cost, "R", then))
            if turn.lower() == role[0]:
                ways.append(Step(broken + after[then].cost, "K", then))
            elif turn.lower() == "s" and state == START:
                ways.append(Step(broken + after[SYSTEM].cost, "K", SYSTEM))
        steps.append(min(ways))
    return _with_inserts(steps)


def best_edits(nodes: list[list[Step]]) -> tuple[str, list[tuple[list[str], str, str | None, list[str]]]]:
    """The edits' initials in order, and for each turn ``(inserted before, edit, new role, inserted after)``.

    ``nodes`` are those of a signature's endings, the empty one first.
    """
    audit, turns, inserted, state = [], [], [], START
    for steps in reversed(nodes):
        while steps[state].edit == "I":
            audit.append("I")
            inserted.append(AWAITED[state][0])
            state = steps[state].state
        edit = steps[state].edit
        if edit:
            audit.append(edit)
            turns.append((inserted, edit, AWAITED[state][0] if edit == "R" else None, []))
            inserted, state = [], steps[state].state
    if turns:
        turns[-1][3].extend(inserted)
    return "".join(audit), turns


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Walk signatures in the order of their endings; the nodes of a shared ending stay."""
    ending, nodes = "", [END]
    solved = (END[START].cost, *best_edits(nodes))
    for b in batches:
        rows = []
        for e in b.ending:
            if e != ending:
                shared = next((i for i, (x, y) in enumerate(zip(e, ending, strict=False)) if x != y), min(len(e), len(ending)))
                del nodes[shared + 1 :]
                for turn in e[shared:]:
                    nodes.append(node(turn, nodes[-1]))
                ending, solved = e, (int(nodes[-1][START].cost), *best_edits(nodes))
            rows.append(solved)
        out = pd.DataFrame(rows, columns=["cost", "audit", "edits"])
        yield pd.concat([b.reset_index(drop=True), out], axis=1)


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``turns(conv_id, turn, role, text)`` with each one's place, its first fault and its character in the signature.

    ``key`` holds the ``conv_id``; unlike a bare null, a structure with a null in it can be joined on.
    """
    by_turn = Window.partitionBy("key").orderBy(F.asc_nulls_first("turn"), "role", "text")
    alike = Window.partitionBy("key", "role", "text").orderBy("place")
    ended = F.rtrim("text", F.lit(WHITE))
    initial = F.substring("role", 1, 1)
    fault = F.when(ended == "", "blank").when(F.row_number().over(alike) > 1, "duplicate").when(
        ~F.right(ended, F.lit(1)).isin(".", "!", "?"), "truncated")
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return turns.select(
        F.struct("conv_id").alias("key"), "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    ).select(
        "*", F.row_number().over(by_turn).alias("place"), F.concat(F.lag(initial).over(by_turn), initial).alias("pair"),
        (F.col("turn") != F.coalesce(F.lag("turn").over(by_turn), F.col("turn") - 1)).alias("new_turn"),
    ).withColumn("fault", fault).withColumn("sign", F.when(F.col("fault").isin("blank", "duplicate"), "x").when(
        F.col("fault") == "truncated", F.upper(known)).otherwise(known))


def structure_faults(placed: DataFrame) -> DataFrame:
    """Per conversation how many turns are missing or faulty, and its signature from the last turn to the first."""
    signs = F.sort_array(F.collect_list(F.struct("place", "sign")), asc=False)
    return placed.groupBy("key").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")),
        F.count_if(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
        F.array_join(F.transform(signs, lambda t: t["sign"]), "").alias("ending"))


def plan_repairs(placed: DataFrame) -> DataFrame:
    """``structure_faults`` with the cheapest repair of each conversation.

    ``audit`` holds the initials of Keep, Rerole, Delete and Insert in order; of
    equally cheap repairs the one whose audit comes first in ASCII order counts.
    """
    faults = stored(structure_faults(placed).withColumn("salt", F.pmod(F.xxhash64("key"), F.lit(SALTS))), "turn-faults")
    distinct = faults.select("ending", "salt").distinct().repartitionByRange("ending", "salt").sortWithinPartitions("ending")
    solved = distinct.mapInPandas(_solve, (
        "ending string, salt long, cost long, audit string, "
        "edits array<struct<before: array<string>, edit: string, role: string, after: array<string>>>"))
    return faults.join(solved, ["ending", "salt"]).drop("ending", "salt")


def repaired_turns(placed: DataFrame, plans: DataFrame) -> DataFrame:
    """``(key, place, nth, role, text)``: the turns of every repaired conversation, in the order of ``place`` and ``nth``."""
    empty = lambda role: F.struct(role.alias("role"), F.lit("").alias("text"))
    own = F.struct(F.coalesce("edit.role", "role").alias("role"), F.col("text").alias("text"))
    edited = placed.join(plans.select("key", "edits"), "key").select(
        "key", "place", "role", "text", F.element_at("edits", F.col("place")).alias("edit"))
    return edited.select("key", "place", F.posexplode(F.concat(
        F.transform("edit.before", empty),
        F.filter(F.array(own), lambda _: F.col("edit.edit") != "D"),
        F.transform("edit.after", empty))).alias("nth", "said")).select("key", "place", "nth", "said.role", "said.text")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation its faults, the cheapest repair and a digest of the repaired ``role:text`` lines.

    ``conversations(conv_id)`` names conversations to report on even if they have no turn left.
    """
    placed = ordered_turns(turns)
    plans = stored(plan_repairs(placed), "turn-repairs")
    line = F.struct("place", "nth", F.concat_ws(":", "role", "text").alias("line"))
    lines = repaired_turns(placed, plans).groupBy("key").agg(F.sort_array(F.collect_list(line)).alias("lines"))
    out = plans.drop("edits").join(lines, "key", "left")
    if conversations is not None:
        out = conversations.select(F.struct("conv_id").alias("key")).distinct().join(out, "key", "left")
    text = F.array_join(F.transform("lines", lambda x: x["line"]), "\n")
    zero = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return out.select("key.conv_id", *zero, F.coalesce("audit", F.lit("")).alias("audit"), F.sha2(F.coalesce(text, F.lit("")), 256).alias("repaired_sha256"))
