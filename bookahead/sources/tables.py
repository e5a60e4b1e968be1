"""Access to the raw tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``:
``calendar_rows``, ``listing_rows``, ``cities``, ``index_pages``, ``archives``
and ``visits``.  The folder may be any Hadoop path (local, HDFS, object store).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table; columns are pruned and filters pushed down by the scan."""
    return spark.read.parquet(table_path(root, name))


def calendar_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "calendar_rows")


def listing_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listing_rows")


def cities(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cities")


def index_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "index_pages")


def archives(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "archives")


def visits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "visits")
