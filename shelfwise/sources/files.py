"""Small file-system helpers over Hadoop's FileSystem API (local, HDFS or object stores).

Used for what Spark's readers and writers do not offer: checking that a
path exists, listing sub-folders, and creating a small marker or commit file
that must not already exist.  Nothing here deletes but a hidden file of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def fs_path(spark: SparkSession, path: str):
    """The Hadoop file system and path object for ``path``."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:


    """Whether ``path`` exists."""
    fs, hadoop_path = fs_path(spark, path)
    return bool(fs.exists(hadoop_path))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Folders directly under ``path`` (names starting with ``_`` or ``.`` are skipped)."""
    fs, root = fs_path(spark, path)
    if not fs.exists(root) or not fs.getFileStatus(root).isDirectory():
        return []
    return sorted(st.getPath().toString() for st in fs.listStatus(root)
                  if st.isDirectory() and not st.getPath().getName().startswith(("_", ".")))


def create_new_file(spark: SparkSession, path: str, text: str) -> bool:
    """Create ``path`` holding ``text``; False (and nothing written) when it already exists.

    The text goes to a hidden file first, which is then renamed without
    overwriting.  So readers see either no file or the whole text, a writer that
    stops half-way leaves the path free, and of two writers one succeeds.
    """
    fs, hadoop_path = fs_path(spark, path)
    if fs.exists(hadoop_path):
        return False
    jvm = spark.sparkContext._jvm
    parent = hadoop_path.getParent()
    fs.mkdirs(parent)
    hidden = jvm.org.apache.hadoop.fs.Path(parent, f".{hadoop_path.getName()}.{uuid.uuid4().hex}")
    stream = fs.create(hidden, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        hadoop_path.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    no_options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        files.rename(fs.makeQualified(hidden), fs.makeQualified(hadoop_path), no_options)
    except Exception:
        fs.delete(hidden, False)
        if fs.exists(hadoop_path):
            return False
        raise
    return True


def data_files(spark: SparkSession, path: str) -> list[str]:
    """The files with content directly at ``path`` in name order (the path itself when it is a file).

    Names starting with ``_`` or ``.`` (markers, checksums) are skipped.
    """
    fs, root = fs_path(spark, path)
    if not fs.exists(root):
        return []
    if not fs.getFileStatus(root).isDirectory():
        return [root.toString()] if fs.getFileStatus(root).getLen() else []
    return sorted(st.getPath().toString() for st in fs.listStatus(root)
                  if st.isFile() and st.getLen() and not st.getPath().getName().startswith(("_", ".")))


def first_file(spark: SparkSession, path: str) -> str | None:
    """The first of the ``data_files`` at ``path``."""
    return next(iter(data_files(spark, path)), None)


def first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a text file, read without a Spark job."""
    jvm = spark.sparkContext._jvm
    fs, hadoop_path = fs_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file-system scheme and authority, for comparing paths written differently."""
    fs, hadoop_path = fs_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")
