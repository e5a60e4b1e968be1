"""Scan texts for secrets, helped by an inverted index of trigrams.

A rule's pattern mostly demands certain strings: without ``tok``, ``oke`` and
``ken`` there is no ``token``.  From each pattern a Boolean query over trigrams is
derived, the index tells which texts satisfy it, and only those are searched with
the pattern itself.  A pattern that demands no trigram is tried on every text.

The index holds one row for each text and each trigram that some rule asks for,
which is a small part of the texts' size.  Once stored it also serves later scans
with rules over the same trigrams.  Trigrams are in lower case, so that one index
answers rules for either case; a match is always confirmed by the pattern.

Positions count characters, ends are exclusive.  A null text is empty.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce
from itertools import product
from operator import and_, or_
from re import _constants as kind
from re import _parser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookahead.llm.frames import row_key, stored


class Rule(NamedTuple):
    """Matches of ``pattern`` whose ``group`` has at least ``shortest`` characters; letters in either case if ``any_case``."""

    name: str
    pattern: str
    shortest: int
    group: int = 0
    any_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | re.IGNORECASE if self.any_case else re.ASCII)


# assigned passwords and keys, cloud access keys and long hexadecimal strings
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}", 24),
)
# published formats of private keys, signed web tokens and tokens of code hosts and chat services
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----", 1),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("host_token", r"gh[opsur]_[A-Za-z0-9]+", 40),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", 15),
)
RULES = BASE_RULES + FORMAT_RULES

# a character class or a set of alternatives beyond this size demands nothing
MOST = 64

# every member is a set of alternatives, each of them a set of trigrams that occur together
Query = list[frozenset[frozenset[str]]]


def _demands(strings: Iterable[str]) -> Query:
    """What a text must hold if one of ``strings`` is in it."""
    grams = frozenset(frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings)
    return [] if frozenset() in grams else [grams]


def _strings(item) -> set[str] | None:
    """All strings that a piece of a pattern matches in lower case, or None if they are many or unknown."""
    what, value = item
    if what is kind.LITERAL:
        return {chr(value).lower()}
    if what is kind.IN and all(x is kind.LITERAL for x, _ in value):
        return {chr(c).lower() for _, c in value}
    if what is kind.SUBPATTERN:
        return _joined(value[3])
    if what is kind.BRANCH:
        each = [_joined(b) for b in value[1]]
        return None if None in each else set().union(*each)
    if what is kind.MAX_REPEAT and value[1] == 1:
        once = _joined(value[2])
        return None if once is None else once | {""}
    return None


def _joined(items) -> set[str] | None:
    strings = {""}
    for item in items:
        more = _strings(item)
        if more is None or len(strings) * len(more) > MOST:
            return None
        strings = {a + b for a, b in product(strings, more)}
    return strings


def trigram_query(items) -> Query:
    """The trigrams that every match of a parsed pattern holds; empty if it demands none."""
    query, strings = [], {""}
    for item in items:
        more = _strings(item)
        if more is not None and len(strings) * len(more) <= MOST:
            strings = {a + b for a, b in product(strings, more)}
            continue
        query += _demands(strings)
        strings = more or {""}
        what, value = item
        if more is None and what is kind.SUBPATTERN:
            query += trigram_query(value[3])
        elif more is None and what is kind.MAX_REPEAT and value[0] > 0:
            query += trigram_query(value[2])
    return query + _demands(strings)


def rule_query(rule: Rule) -> Query:
    return trigram_query(_parser.parse(rule.pattern))


def trigram_index(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Postings ``(trigram, doc)`` of every trigram that ``rules`` ask for; ``doc`` is the text's ``row_key``."""
    grams = sorted({g for rule in rules for ways in rule_query(rule) for way in ways for g in way})
    text = docs.select(row_key(id_col, text_col).alias("doc"), F.lower(text_col).alias("text"))
    held = F.array(*(F.when(F.contains("text", F.lit(g)), g) for g in grams)).cast("array<string>")
    return text.select(F.explode(F.array_compact(held)).alias("trigram"), "doc")


def _holds(grams: str, query: Query) -> Column:
    """Whether a text with these ``grams`` satisfies ``query``."""
    every = lambda way: reduce(and_, [F.array_contains(grams, g) for g in sorted(way)])
    return reduce(and_, [reduce(or_, [every(way) for way in sorted(ways, key=sorted)]) for ways in query])


def candidates(index: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``(doc, rules)``: the texts that may match, and by which of the ``rules`` that demand trigrams."""
    queries = {rule.name: query for rule in rules if (query := rule_query(rule))}
    wanted = {g for query in queries.values() for ways in query for way in ways for g in way}
    held = index.where(F.col("trigram").isin(wanted)).groupBy("doc").agg(F.collect_set("trigram").alias("grams"))
    names = F.array_compact(F.array(*(F.when(_holds("grams", query), name) for name, query in queries.items())).cast("array<string>"))
    return held.select("doc", names.alias("rules")).where(F.size("rules") > 0)


def find_spans(text: str, rules: Iterable[Rule]) -> list[tuple[str, int, int]]:
    """``(rule, start, end)`` of all matches by start, then in the order of the rules."""
    found = [(m.start(), i, rule.name, m.end()) for i, rule in enumerate(rules) for m in rule.compiled().finditer(text)
             if len(m[rule.group]) >= rule.shortest]
    return [(name, start, end) for start, _, name, end in sorted(found)]


def with_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text", id_col: str = "doc_id", out_col: str = "secrets",
) -> DataFrame:
    """``docs`` with an array of the secrets in each text: ``rule``, ``start`` and ``end``.  A column named ``out_col`` is replaced."""
    unindexed = [rule.name for rule in rules if not rule_query(rule)]

    @F.pandas_udf("array<struct<rule: string, start: long, end: long>>")
    def search(texts: pd.Series, names: pd.Series) -> pd.Series:
        tried = lambda n: [r for r in rules if r.name in unindexed or (n is not None and r.name in n)]
        return pd.Series([find_spans(t or "", tried(n)) for t, n in zip(texts, names, strict=True)])

    found = candidates(stored(trigram_index(docs, rules, text_col, id_col), "trigrams"), rules)
    # the user's columns travel in one structure, so that no name can clash
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != out_col)).alias("row"), row_key(id_col, text_col).alias("doc"))
    return rows.join(found, "doc", "left").select("row.*", search(F.col(f"row.{text_col}"), F.col("rules")).alias(out_col))


def secret_report(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Per document the number of secrets by base rule, a digest of those, and all spans as ``rule:start:end``."""
    found = with_secrets(docs.select(F.col(id_col), F.col(text_col).alias("text")), text_col="text", id_col=id_col)
    shown = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["rule"], s["start"], s["end"])), ",")
    base = [rule.name for rule in BASE_RULES]
    count = lambda name: F.size(F.filter("secrets", lambda s: s["rule"] == name)).cast("long").alias(f"n_{name}")
    return found.select(
        id_col, *map(count, base), F.sha2(shown(F.filter("secrets", lambda s: s["rule"].isin(base))), 256).alias("base_sha256"),
        shown("secrets").alias("spans"))
