"""Sample a corpus to target shares of source, language and topic at once.

Token counts are summed for every combination of the three.  Iterative
proportional fitting then rakes the share to keep of each combination: to the
targets by source, then by language, then by topic, and again until all hold.
A share cannot pass 1, so documents are never repeated; where a target asks for
more than there is, everything is kept and the others take over what is missing.
Each document stays with its combination's share as its probability, decided by
a hash of the document.

Only the table of combinations takes part in the fitting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookahead.llm.frames import stored

DIMENSIONS = ("source", "lang", "topic")
NONE = "(none)"


def token_estimate(text: str) -> Column:
    """About four bytes a token, whatever the script and the white space; at least 1."""
    return F.greatest(F.lit(1), F.coalesce(F.octet_length(text), F.lit(0)) / 4).cast("long")


def topic_of(text: str) -> Column:
    """A coarse topic by what a text holds: licence terms, contact details, links, tables, or prose."""
    t = F.coalesce(F.col(text), F.lit(""))
    return (
        F.when(t.contains("icense") | t.contains("opyright"), "legal")
        .when(t.contains("@"), "contact")
        .when(t.contains("://"), "web")
        .when(t.contains(" | "), "tables")
        .otherwise("prose"))


def smoothed_targets(cells: DataFrame, dimension: str, power: float) -> DataFrame:
    """Each value's share of all tokens raised to ``power`` and scaled to sum to 1: less than 1 lifts rare values."""
    sums = cells.groupBy(dimension).agg(F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias("weight"))
    total = sums.agg(F.sum("weight")).first()[0] or 1.0
    return sums.select(dimension, (F.col("weight") / total).alias("target"))


def common_factor(rows: DataFrame, claim: Column, room: Column, total: float) -> float:
    """The factor at which the claims, none of them granted beyond its room, come to ``total``, or to all there is.

    Each pass finds the claims that the last factor grants in full and shares out the rest.
    """
    factor = 0.0
    while True:
        full = claim * F.lit(factor) >= room
        granted, open_ = rows.agg(F.sum(F.when(full, room)), F.sum(F.when(~full, claim))).first()
        better = (total - (granted or 0)) / open_ if open_ else factor
        if better <= factor * (1 + 1e-9):
            return factor
        factor = better


def fit_shares(cells: DataFrame, targets: dict[str, DataFrame], keep: float, rounds: int = 8) -> DataFrame:
    """``cells`` with the ``share`` of each to keep, so that ``keep`` of all tokens meet the targets.

    A value without a target is not kept.  What a value has too little of goes to
    the others of its dimension in proportion to their targets.  Where the targets
    contradict each other, ``keep`` is met and the targets nearly.
    """
    budget = keep * (cells.agg(F.sum("tokens")).first()[0] or 0)
    shares = cells.withColumn("share", F.lit(float(keep)))
    for dimension, target in targets.items():
        asked = cells.groupBy(dimension).agg(F.sum("tokens").alias("room")).join(target.select(dimension, "target"), dimension)
        factor = common_factor(asked, F.col("target"), F.col("room"), budget)
        wanted = asked.select(dimension, F.least("room", F.col("target") * F.lit(factor)).alias(f"{dimension}_wanted"))
        shares = shares.join(wanted, dimension, "left")
    shares = stored(shares, "shares")
    kept = F.col("tokens") * F.col("share")
    for _ in range(rounds):
        for dimension in targets:
            have = shares.groupBy(dimension).agg(
                F.sum(F.when(F.col("share") >= 1, kept).otherwise(0.0)).alias("whole"), F.sum(F.when(F.col("share") < 1, kept).otherwise(0.0)).alias("part"))
            want = F.coalesce(F.col(f"{dimension}_wanted"), F.lit(0.0))
            # combinations that are kept whole can give no more, so the others make up for them
            factor = F.when(want < F.col("whole") + F.col("part"), want / (F.col("whole") + F.col("part"))).when(
                F.col("part") > 0, (want - F.col("whole")) / F.col("part")).otherwise(1.0)
            # the sums and the shares both read the table, so each step is written: the plan would double with every one
            shares = stored(shares.join(have, dimension).withColumn("share", F.least(F.lit(1.0), F.col("share") * factor)).drop("whole", "part"), "shares")
    factor = common_factor(shares, kept, F.col("tokens"), budget)
    return shares.withColumn("share", F.least(F.lit(1.0), F.col("share") * F.lit(factor)))


def mix_to_targets(
    docs: DataFrame, keep: float = 0.5, power: float = 0.7, targets: dict[str, DataFrame] | None = None,
    dimensions: Sequence[str] = DIMENSIONS, text_col: str = "text", id_col: str = "doc_id", seed: int = 11, out_col: str | None = None,
) -> DataFrame:
    """The sampled rows of ``docs``.

    ``out_col`` names a structure to add: the row's value of each dimension, its
    ``tokens`` and its ``share``, the probability of being sampled.  A column of
    that name is replaced.  ``targets`` gives ``(dimension, target)`` tables by
    dimension; others are smoothed from the corpus.  ``topic`` is worked out from
    the text.  A null value is one of its own, ``(none)``.  Rows that repeat an id
    and text are kept or dropped together.
    """
    value = lambda d: topic_of(text_col) if d == "topic" else F.coalesce(F.col(d).cast("string"), F.lit(NONE))
    told = docs.select(F.struct("*").alias("row"), *(value(d).alias(d) for d in dimensions), token_estimate(text_col).alias("tokens"))
    cells = stored(told.groupBy(*dimensions).agg(F.sum("tokens").alias("tokens")), "cells")
    wanted = {d: (targets or {}).get(d) or smoothed_targets(cells, d, power) for d in dimensions}
    shares = fit_shares(cells, wanted, keep).select(*dimensions, "share")
    drawn = F.pmod(F.xxhash64(F.lit(seed), F.col(f"row.{id_col}"), F.col(f"row.{text_col}")), F.lit(1 << 40)) / float(1 << 40)
    kept = told.join(shares, list(dimensions)).where(drawn < F.col("share"))
    if out_col is None:
        return kept.select("row.*")
    own = [F.col(f"row.`{c}`") for c in docs.columns if c.lower() != out_col.lower()]
    return kept.select(*own, F.struct(*dimensions, "tokens", "share").alias(out_col))
