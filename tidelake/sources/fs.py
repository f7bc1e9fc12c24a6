"""Small file-system questions answered through the path's own Hadoop file system.

Each path is resolved against its own scheme (``s3a://``, ``hdfs://``, ``file:``), never the
default file system, so a missing path is told apart from one on another store.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether the path exists. Errors other than absence (permissions, bad scheme) propagate."""
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether the path names an existing file (not a directory)."""
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isFile())


def list_child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the directories directly under ``path``; empty when the path does not exist."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly under ``path``; empty when the path does not exist."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isFile())


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file (a completion marker), replacing none that exists."""
    fs, jpath = _fs_and_path(spark, path)
    fs.create(jpath, False).close()


def remove_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder and all it holds. Only for folders that the caller made itself in this run."""
    fs, jpath = _fs_and_path(spark, path)
    fs.delete(jpath, True)
