"""Conversation repair against an exhaustive search for the cheapest edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from bookahead.llm import turn_repair

SOUND = re.compile(r"(s?(ua)+)?")


def search(rows: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """The cheapest edits by trying all of them in order of cost, then of their initials."""
    seen, signs = set(), []
    for role, text in rows:
        body = text.strip(" \t\n\x0b\x0c\r")
        signs.append("gone" if not body or (role, text) in seen else "sound" if body[-1] in ".!?" else "broken")
        seen.add((role, text))
    queue = [(0, "", 0, ())]
    while True:
        cost, audit, at, lines = heapq.heappop(queue)
        roles = "".join(x[:1] for x in lines)
        if at == len(rows) and SOUND.fullmatch(roles):
            return cost, audit, list(lines)
        if not SOUND.fullmatch(roles) and not any(SOUND.fullmatch(roles + more) for more in ("a", "ua")):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 3, audit + "I", at, (*lines, f"{role}:")))
        if at < len(rows):
            (role, text), sign = rows[at], signs[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, lines))
            if sign != "gone":
                more = 3 * (sign == "broken")
                heapq.heappush(queue, (cost + more, audit + "K", at + 1, (*lines, f"{role}:{text}")))
                for other in ("user", "assistant"):
                    heapq.heappush(queue, (cost + more + 3, audit + "R", at + 1, (*lines, f"{other}:{text}")))


def test_cheapest_edits_equal_an_exhaustive_search(spark):
    # made-up chat turns, many of them faulty
    rng = random.Random(8)
    talks = {i: [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool"]), rng.choice(["Yes.", "No!", "Well", " \n", "So?\t", "é."]))
                 for _ in range(rng.randrange(1, 7))] for i in range(150)}
    rows = [(i, t, role, text, "x") for i, talk in talks.items() for t, (role, text) in enumerate(talk)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    got = {r.conv_id: r for r in turn_repair.repair_report(turns).collect()}
    assert got.keys() == talks.keys()
    for i, talk in talks.items():
        cost, audit, lines = search(talk)
        assert (got[i].cost, got[i].audit) == (cost, audit), talk
        assert got[i].repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_nulls_ties_and_missing_conversations(spark):
    # made-up chat turns
    rows = [
        (1, None, "user", "Hi."), (1, 4, "assistant", "Ho."), (1, 4, "assistant", "Ho."), (1, 7, None, "Hm."), (1, 8, "user", None),
        (None, 0, "user", "Hi."), (None, 1, "assistant", "Ho."), (2, None, "user", None),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    named = spark.createDataFrame([(1,), (2,), (3,), (None,), (None,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:8] for r in turn_repair.repair_report(turns, named).collect()}
    assert got == {
        1: (2, 1, 1, 0, 3, 12, "KKDDD"), None: (0, 0, 0, 0, 0, 0, "KK"), 2: (0, 1, 0, 0, 0, 4, "D"), 3: (0, 0, 0, 0, 0, 0, ""),
    }
    assert turn_repair.repair_report(turns.limit(0)).count() == 0


def test_equal_endings_share_nodes():
    import pandas as pd

    made = []
    plain = turn_repair.node
    turn_repair.node = lambda turn, after: made.append(turn) or plain(turn, after)
    try:
        list(turn_repair._solve(iter([pd.DataFrame({"ending": ["auau", "auau", "auaus", "auuu"], "salt": [0, 1, 0, 0]})])))
    finally:
        turn_repair.node = plain
    assert "".join(made) == "auau" + "s" + "uu"
