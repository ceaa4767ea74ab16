"""Versioned folders: atomic replacement of a table's files without deleting them.

A versioned root holds one subfolder per version (``v-<id>``) and a small
``_CURRENT`` file naming the live one. A writer fills a new version folder
and then swaps the pointer with a single rename, so a reader that resolves
the pointer sees either the old files or the new ones, never a mix. Old
versions stay in place for readers still using them; removing them is an
operator's decision.

File operations go through Hadoop's FileSystem API, so the same code works on
local disks, HDFS and object stores.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

POINTER = "_CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def new_version_path(root: str) -> str:
    return f"{root.rstrip('/')}/v-{uuid.uuid4().hex}"


def current_version(spark: SparkSession, root: str) -> str | None:
    """The live version folder of ``root``, or None when nothing was published yet."""
    fs, _, jvm = _fs(spark, root)
    pointer = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{POINTER}")
    if not fs.exists(pointer):
        return None
    stream = fs.open(pointer)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        name = reader.readLine()
    finally:
        stream.close()
    return f"{root.rstrip('/')}/{name.strip()}"


def publish_version(spark: SparkSession, root: str, version_path: str) -> None:
    """Make ``version_path`` the live version of ``root`` with one atomic rename."""
    fs, _, jvm = _fs(spark, root)
    Path = jvm.org.apache.hadoop.fs.Path
    name = version_path.rstrip("/").rsplit("/", 1)[-1]
    tmp = Path(f"{root.rstrip('/')}/.{POINTER}-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(name.encode("utf-8")))
    finally:
        out.close()
    target = Path(f"{root.rstrip('/')}/{POINTER}")
    # FileContext.rename with OVERWRITE replaces the pointer atomically where
    # the file system supports it (local, HDFS).
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(tmp.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    opts = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    arr = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    arr[0] = opts
    fc.rename(tmp, target, arr)
