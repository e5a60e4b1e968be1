"""Where jobs keep what they store.

Stored tables, the snapshot store and streaming checkpoints live under the
folder the cluster names in ``spark.checkpoint.dir``: a path every executor can
reach.  Each data folder gets its own deterministic sub-folder, so a rerun of a
job finds (and replaces or resumes) what an earlier run stored.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# bumped whenever what a job stores changes shape, so old stores and stream
# checkpoints are never resumed by a job that would read them differently
LAYOUT_VERSION = "v8"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder from ``spark.checkpoint.dir``, with the scheme of its file system.

    A path without a scheme lies where Spark looks for it, on the default file system.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(d.rstrip("/"))
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def work_dir(spark: SparkSession, root: str, *parts: str) -> str:
    """A stable folder for results derived from the data folder ``root``."""
    tag = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return "/".join([shared_dir(spark), "bookahead", LAYOUT_VERSION, tag, *parts])
