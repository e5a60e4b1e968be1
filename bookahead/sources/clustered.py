"""Parquet laid out by listing id, with a file index for point lookups.

The history is range-partitioned on ``listing_id`` and sorted by listing and
stay date within each partition, so each file covers a key range disjoint from
every other file's.  A small index (one row per file with its smallest and
largest listing id) is written beside it: a lookup of one listing reads the
index, then opens only the files whose range holds the id; within them the
Parquet reader skips row groups by their statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookahead.functions.keys import key_from_file_name
from bookahead.sources.parquet_store import current_run, new_run, point_to


def write_clustered(df: DataFrame, path: str, key: str = "listing_id", order: tuple[str, ...] = ("date",)) -> None:
    """Write a new version of the clustered table (data and file index) and point to it."""
    name, run = new_run(path)
    (
        df.repartitionByRange(key)
        .sortWithinPartitions(key, *order)
        .write.mode("errorifexists")
        .parquet(f"{run}/data")
    )
    spark = df.sparkSession
    index = spark.read.parquet(f"{run}/data").groupBy(
        key_from_file_name(F.col("_metadata.file_path")).alias("file")).agg(
        F.min(key).alias("min_key"), F.max(key).alias("max_key"), F.count(F.lit(1)).alias("rows")
    )
    index.coalesce(1).write.mode("errorifexists").parquet(f"{run}/index")
    point_to(path, name)


def _run(path: str) -> str:
    run = current_run(path)
    if run is None:
        raise FileNotFoundError(f"no clustered table has been written at {path}")
    return run


def read_clustered(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{_run(path)}/data")


def lookup_clustered(spark: SparkSession, path: str, value: int, key: str = "listing_id") -> DataFrame:
    """Rows with ``key == value``, reading only files whose range can hold it."""
    run = _run(path)
    files = [
        r["file"]
        for r in spark.read.parquet(f"{run}/index")
        .where((F.col("min_key") <= value) & (F.col("max_key") >= value))
        .select("file").collect()
    ]
    if not files:
        return spark.read.parquet(f"{run}/data").where(F.lit(False))
    return spark.read.parquet(*files).where(F.col(key) == value)
