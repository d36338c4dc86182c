"""Small file-system helpers through Hadoop's FileSystem API.

They work on any Hadoop-supported store (local, HDFS, object stores) and
are used only for commit markers and for removing folders that the same
run has just created.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, p = _fs_and_path(spark, src)
    _, q = _fs_and_path(spark, dst)
    parent = q.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(p, q))


def publish(spark: SparkSession, src: str, dst: str) -> bool:
    """Move a file to a name that must be free; False if another writer has taken it."""
    jvm = spark.sparkContext._jvm
    _, p = _fs_and_path(spark, src)
    _, q = _fs_and_path(spark, dst)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri())
    rule = jvm.org.apache.hadoop.fs.Options.Rename
    only_if_free = spark.sparkContext._gateway.new_array(rule, 1)
    only_if_free[0] = rule.NONE
    try:
        context.rename(p, q, only_if_free)
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" in str(error.java_exception):
            return False
        raise
    return True


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created (never call it on a caller's path)."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty marker entry (a folder; creating one is atomic and cheap)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.mkdirs(p):
        raise RuntimeError(f"could not create marker {path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file, replacing it."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")
