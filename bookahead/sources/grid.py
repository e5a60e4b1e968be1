"""Parquet laid out by two or more keys at once, so that a lookup by any of them opens few files.

Each key's values are cut into ``side`` stretches with about the same number of
rows.  One folder holds the rows of one stretch of every key, like a cell of a
grid: a lookup by one of two keys opens one row or column of it, a lookup by both a
single cell.  Within a cell, Bloom filters let the reader pass over parts of a
file that can't hold the value.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookahead.sources.parquet_store import current_run, new_run, point_to

SIDE = 8


def _cell(key: str) -> str:
    return f"cell_{key}"


def _stretch(key: str, cuts: list) -> F.Column:
    """The number of ``cuts`` up to the key's value."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.col(key)))


def write_grid(df: DataFrame, path: str, keys: Sequence[str], side: int = SIDE) -> None:
    """Write a new version of the table and point to it; a cell too large for one task gets several files."""
    name, run = new_run(path)
    # an empty table has no files to tell its columns
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema), *(f"{_cell(k)} int" for k in keys)])
    cuts = df.agg(F.lit(schema).alias("schema"), *(F.percentile_approx(k, [i / side for i in range(1, side)]).alias(k) for k in keys))
    cuts.coalesce(1).write.parquet(f"{run}/cuts")
    cuts = df.sparkSession.read.parquet(f"{run}/cuts").first()
    cell = {_cell(k): _stretch(k, cuts[k] or []) for k in keys}
    writer = df.withColumns(cell).hint("rebalance", *cell).write.partitionBy(*cell)
    for k in keys:
        writer = writer.option(f"parquet.bloom.filter.enabled#{k}", "true")
    writer.parquet(f"{run}/data")
    point_to(path, name)


def lookup_grid(spark: SparkSession, path: str, **values) -> DataFrame:
    """Rows in which every named key has the given value; only the cells that can hold it are listed and read."""
    run = current_run(path)
    if run is None:
        raise FileNotFoundError(f"no table has been written at {path}")
    cuts = spark.read.parquet(f"{run}/cuts").first()
    rows = spark.read.schema(cuts["schema"]).parquet(f"{run}/data")
    for key, value in values.items():
        rows = rows.where((F.col(_cell(key)) == bisect_right(cuts[key] or [], value)) & (F.col(key) == F.lit(value)))
    return rows.drop(*(_cell(k) for k in cuts.asDict()))
