"""Exact order statistics without gathering a group into one task.

A city can hold a third of all rows, so "sort the city's values and pick the
k-th" would put that third on one task.  Instead the values are counted per
(group, bucket) -- a small table after map-side partial aggregation -- and the
bucket holding rank k is found with a running sum over the buckets; only the
values of that one bucket are then counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _running(counts: DataFrame, keys: list[str], order: str) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("upto", F.sum("cnt").over(w))


def kth_of_counts(counts: DataFrame, keys: list[str], value: str, ranks: DataFrame) -> DataFrame:
    """Like :func:`kth_smallest` over values already counted per group (column ``cnt``)."""
    run = _running(counts, keys, value)
    hit = run.join(ranks, keys).where((F.col("upto") >= F.col("k")) & (F.col("upto") - F.col("cnt") < F.col("k")))
    return hit.select(*keys, "name", F.col(value).alias("value"))


def kth_smallest(values: DataFrame, keys: list[str], value: str, ranks: DataFrame, bucket_width: float | None = None) -> DataFrame:
    """The value of 1-based rank ``k`` within each group.

    ``values`` holds ``keys`` and ``value``; ``ranks`` holds ``keys``, a
    ``name`` for the statistic and its rank ``k``.  Returns ``keys``, ``name``
    and ``value``.  With ``bucket_width`` the search is done in two passes
    (bucket, then exact value within the one bucket); without it the values
    are counted directly, which suits small integer domains.
    """
    if bucket_width is None:
        counts = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("cnt"))
        return kth_of_counts(counts, keys, value, ranks)

    b = F.floor(F.col(value) / F.lit(bucket_width)).alias("bucket")
    bucketed = values.select(*keys, value, b)
    bcounts = bucketed.groupBy(*keys, "bucket").agg(F.count(F.lit(1)).alias("cnt"))
    brun = _running(bcounts, keys, "bucket")
    target = (
        brun.join(ranks, keys)
        .where((F.col("upto") >= F.col("k")) & (F.col("upto") - F.col("cnt") < F.col("k")))
        .select(*keys, "name", "bucket", (F.col("k") - (F.col("upto") - F.col("cnt"))).alias("k_in"))
    )
    inside = bucketed.join(target, [*keys, "bucket"])
    vcounts = inside.groupBy(*keys, "name", "k_in", value).agg(F.count(F.lit(1)).alias("cnt"))
    vrun = _running(vcounts, [*keys, "name"], value)
    return vrun.where((F.col("upto") >= F.col("k_in")) & (F.col("upto") - F.col("cnt") < F.col("k_in"))).select(
        *keys, "name", F.col(value).alias("value")
    )
