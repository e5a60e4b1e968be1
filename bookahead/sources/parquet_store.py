"""Parquet tables written by the jobs, replaced by pointer rather than deletion.

Every write goes to a new run folder under the table's path, and the table
then points at it through the next numbered pointer file (written under a
temporary name and renamed into place).  A reader follows the newest pointer,
so a rerun replaces the table as a whole, a stopped write leaves the previous
version readable, and no job ever deletes files an earlier run made.
"""

from __future__ import annotations

import json
import uuid

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession

from bookahead.sources import filestore


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def _versions(path: str) -> tuple[pafs.FileSystem, str, int]:
    fs, local = filestore.filesystem(path.rstrip("/"))
    folder = f"{local}/_versions"
    sel = pafs.FileSelector(folder, allow_not_found=True)
    nums = [int(i.base_name[:-5]) for i in fs.get_file_info(sel)
            if i.base_name.endswith(".json") and i.base_name[:-5].isdigit()]
    return fs, folder, max(nums, default=0)


def current_run(path: str) -> str | None:
    """The run folder the table points at, or None before its first write."""
    fs, folder, n = _versions(path)
    if n == 0:
        return None
    with fs.open_input_stream(f"{folder}/{n}.json") as f:
        return f"{path.rstrip('/')}/{json.loads(f.read().decode('utf-8'))['run']}"


def point_to(path: str, run_name: str) -> None:
    """Make the table at ``path`` read the run folder ``run_name`` from now on."""
    fs, folder, n = _versions(path)
    body = json.dumps({"run": run_name}).encode("utf-8")
    if not filestore.publish(fs, folder, f"{n + 1}.json", [body]):
        raise RuntimeError(f"{path} was updated by another writer")


def new_run(path: str) -> tuple[str, str]:
    """A fresh run folder name and its full path under the table."""
    name = f"run-{uuid.uuid4().hex}"
    return name, f"{path.rstrip('/')}/{name}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the table's new version; returns the run folder."""
    name, run = new_run(path)
    if partition_by:
        # few files per partition folder; a folder too large for one task is split
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(run)
    point_to(path, name)
    return run


def has_table(path: str) -> bool:
    return current_run(path) is not None


def read_stored(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """The table's current version."""
    run = current_run(path)
    if run is None:
        raise FileNotFoundError(f"no table has been written at {path}")
    df = spark.read.parquet(run)
    return df.select(*columns) if columns else df
