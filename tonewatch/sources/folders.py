"""Directory utilities for any Hadoop-compatible file system. None of them delete data."""

import time
import uuid

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or ``[]`` if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = (entry.getPath().getName() for entry in entries)
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` and its parent directories if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def new_hidden_path(parent: str, prefix: str) -> str:
    """Return a unique path under ``parent``. A leading underscore hides it from Spark readers."""
    return f"{parent}/_{prefix}-{uuid.uuid4().hex}"


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a directory, atomically if the file system supports it. Fail if the target exists."""
    fs, src_path = _resolve_hadoop_path(spark, path)
    _, dst_path = _resolve_hadoop_path(spark, new_path)
    if fs.exists(dst_path):
        raise FileExistsError(new_path)
    if not fs.rename(src_path, dst_path):
        raise OSError(f"could not rename {path} to {new_path}")


def set_mtimes_in_name_order(spark: SparkSession, path: str) -> None:
    """Assign increasing modification times to a directory's files in file name order."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    names = list_child_names(spark, path)
    keep_access_time = -1
    for mtime_ms, name in enumerate(names, time.time_ns() // 10**6 - len(names)):
        fs.setTimes(hadoop_path.suffix(f"/{name}"), mtime_ms, keep_access_time)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
