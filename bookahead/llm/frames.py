"""Small DataFrame helpers shared by the training-data operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookahead.plans.workspace import shared_dir

# rows per Arrow batch handed to Python; texts can be long, so batches are short
TEXT_BATCH_ROWS = 512


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def small_batches(spark: SparkSession, rows: int = TEXT_BATCH_ROWS) -> None:
    """Bound the memory of Python workers that receive whole texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps read the files: nothing upstream is computed twice, and a lost
    executor takes no part of it along.
    """
    path = f"{shared_dir(df.sparkSession)}/bookahead-llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column (Spark ignores case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def row_key(id_col: str, text_col: str) -> Column:
    """A 64-bit key of a row's id and text; equal rows share it, nulls are allowed.

    A null and an empty text differ in the key but are the same (empty) text.
    """
    return F.xxhash64(F.col(id_col).cast("string"), F.lit("\x00"), F.col(text_col))
