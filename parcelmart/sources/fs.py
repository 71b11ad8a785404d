"""Thin access to the cluster file system through Spark's Hadoop configuration.

PySpark has no file-system API of its own, so this uses Hadoop's
``FileSystem`` through the session's JVM gateway, as PySpark code commonly
does. It serves only metadata (existence, listing, modification times),
never row data, and works the same on local disk, HDFS or an object store.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str, dirs_only: bool = False) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(
        st.getPath().getName() for st in fs.listStatus(p) if (st.isDirectory() or not dirs_only)
    )


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (scheme included)."""
    fs, p = _fs_and_path(spark, path)
    return str(fs.makeQualified(p).toString())


def join(*parts: str) -> str:
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [r.strip("/") for r in rest])


def modification_time(spark: SparkSession, path: str) -> int | None:
    """Last modification time of ``path`` in milliseconds, or None if it does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    return int(fs.getFileStatus(p).getModificationTime())
