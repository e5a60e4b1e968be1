"""Which embeddings can be compared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def comparable(vector: str) -> Column:
    """True for vectors with only finite components, one of them not zero; never null."""
    x = F.col(vector)
    finite = F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(x, lambda v: v != 0), F.lit(False))


def usual_length(df: DataFrame, vector: str) -> int:
    """The number of components that most comparable vectors have (0 if there are none)."""
    top = df.where(comparable(vector)).groupBy(F.size(vector).alias("d")).count().orderBy(F.desc("count"), "d").first()
    return top["d"] if top else 0
