"""File-system checks through Spark's own Hadoop configuration.

Used only for metadata (does a folder exist, which snapshot versions are
complete) and to remove a run's own leftovers; data always moves through DataFrame readers and writers, so any
URI scheme Spark can open works here too.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when ``path`` does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; empty when ``path`` does not exist."""
    fs, p = _fs_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def total_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files under ``path``."""
    fs, p = _fs_path(spark, path)
    return fs.getContentSummary(p).getLength()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Full path, size and time of the newest file of ``path``, in any store that Spark can open."""
    fs, p = _fs_path(spark, path)
    status, size = fs.getFileStatus(p), fs.getContentSummary(p).getLength()
    newest = max([status.getModificationTime(), *(s.getModificationTime() for s in fs.listStatus(p))])
    return f"{status.getPath()}|{size}|{newest}"


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (and its parent folders)."""
    fs, p = _fs_path(spark, path)
    fs.create(p, True).close()


def read_text(spark: SparkSession, path: str) -> str:
    """The whole content of a small text file."""
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file; an existing one raises."""
    fs, p = _fs_path(spark, path)
    stream = fs.create(p, False)
    stream.write(bytearray(text.encode()))
    stream.close()


def remove_own(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the calling run created itself; never pass one that came from elsewhere."""
    fs, p = _fs_path(spark, folder)
    fs.delete(p, True)


def join(root: str, *parts: str) -> str:
    """Join path parts with ``/`` (works for any URI scheme)."""
    return "/".join([root.rstrip("/"), *parts])
