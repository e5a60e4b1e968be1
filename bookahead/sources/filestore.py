"""Small file-system helpers for executors, over ``pyarrow.fs``.

Executors publish snapshot files into the store with write-then-rename, so a
reader never sees a partial file, and they never replace a file that is
already there.  On a local disk two writers of one name can't both succeed; on
other file systems ``rename_new`` gives the same promise as far as Hadoop does.
"""

from __future__ import annotations

import os
import re
import uuid

import numpy as np
from py4j.protocol import Py4JJavaError
from pyarrow import fs as pafs
from pyspark.sql import SparkSession


def arrow_uri(root: str) -> str:
    """The URI under which Arrow knows a folder of Hadoop's object-store connectors."""
    return re.sub(r"^s3[an]://", "s3://", root)


def filesystem(root: str) -> tuple[pafs.FileSystem, str]:
    """The file system and in-filesystem path of a folder URI or local path."""
    if "://" in root:
        if root.startswith("file://"):
            return pafs.LocalFileSystem(), root[len("file://"):]
        return pafs.FileSystem.from_uri(arrow_uri(root))
    if root.startswith("file:"):
        return pafs.LocalFileSystem(), root[len("file:"):]
    return pafs.LocalFileSystem(), root


def file_name(key: str) -> str:
    """The one file name a key is stored under: a ``/`` in it makes no folder."""
    return key.replace("/", "%2F")


def exists(fs: pafs.FileSystem, path: str) -> bool:
    return fs.get_file_info(path).type != pafs.FileType.NotFound


def publish(fs: pafs.FileSystem, folder: str, name: str, chunks) -> bool:
    """Write ``chunks`` (bytes) to ``folder/name`` unless it exists; True if written.

    The bytes go to a hidden temporary name first and are renamed into place
    only once complete; if writing fails, the temporary file made here is
    removed and the error raised.
    """
    target = f"{folder}/{name}"
    if exists(fs, target):
        return False
    fs.create_dir(folder, recursive=True)
    tmp = f"{folder}/.{uuid.uuid4().hex}.tmp"
    try:
        with fs.open_output_stream(tmp) as out:
            for c in chunks:
                out.write(c)
        if isinstance(fs, pafs.LocalFileSystem):
            # unlike a move, a new link to the file never replaces another one
            try:
                os.link(tmp, target)
            except FileExistsError:
                return False
            finally:
                fs.delete_file(tmp)
            return True
        if exists(fs, target):
            fs.delete_file(tmp)
            return False
        fs.move(tmp, target)
        return True
    except BaseException:
        if exists(fs, tmp):
            fs.delete_file(tmp)
        raise


def rename_new(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a file unless ``target`` exists; True if renamed.

    HDFS decides this in one step.  An object store does so only as far as its connector can.
    """
    jvm, sc = spark.sparkContext._jvm, spark.sparkContext
    path = jvm.org.apache.hadoop.fs.Path
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(path(target).toUri(), sc._jsc.hadoopConfiguration())
    try:
        files.rename(path(source), path(target), sc._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0))
        return True
    except Py4JJavaError as e:
        if "FileAlreadyExistsException" in e.java_exception.getClass().getName():
            return False
        raise


def read_first_line(fs: pafs.FileSystem, path: str) -> str:
    """The first line of a UTF-8 text file, without its line break (read in chunks up to it)."""
    with fs.open_input_stream(path) as f:
        buf = b""
        while b"\n" not in buf:
            chunk = f.read(65536)
            if not chunk:
                break
            buf += chunk
    return buf.split(b"\n", 1)[0].rstrip(b"\r").decode("utf-8-sig")


def has_quoted_break(fs: pafs.FileSystem, path: str) -> bool:
    """Whether some quoted field of a CSV file holds a line break, so that the file can't be split at lines."""
    quotes = 0
    with fs.open_input_stream(path) as f:
        while chunk := f.read(1 << 20):
            data = np.frombuffer(chunk, np.uint8)
            inside = (np.cumsum(data == ord('"')) + quotes) % 2 == 1
            if (inside & ((data == 10) | (data == 13))).any():
                return True
            quotes += np.count_nonzero(data == ord('"'))
    return False


def remove_if_empty(fs: pafs.FileSystem, path: str) -> None:
    """Remove a folder this run made once it holds nothing."""
    if exists(fs, path) and not fs.get_file_info(pafs.FileSelector(path)):
        fs.delete_dir(path)
