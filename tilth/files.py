"""File utilities for any Hadoop-compatible file system that Spark can access."""

import threading
import uuid
from datetime import UTC, datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# HDFS rejects a rename onto an existing file, but local disks and object stores may not. On those,
# this lock prevents name collisions only between threads of the same application.
_NAME_LOCK = threading.Lock()


def unique_name() -> str:
    """Generate a unique file or folder name that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dt%H%M%S}-{uuid.uuid4().hex[:8]}"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names directly under ``folder``, or return an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the relative paths under ``folder`` that match the glob ``pattern``."""
    fs, glob_path = resolve_hadoop_path(spark, f"{folder}/{pattern}")
    depth = pattern.count("/") + 1
    return [
        "/".join(status.getPath().toString().split("/")[-depth:])
        for status in fs.globStatus(glob_path) or ()
    ]


def move(spark: SparkSession, source: str, destination: str) -> bool:
    """Rename a file or folder. Return False if ``source`` is missing or ``destination`` already exists."""
    (fs, src_path), (_, dst_path) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, destination)
    with _NAME_LOCK:
        if not fs.exists(src_path) or fs.exists(dst_path):
            return False
        fs.mkdirs(dst_path.getParent())
        try:
            if fs.rename(src_path, dst_path):
                return True
        except Py4JJavaError:
            if fs.exists(src_path):
                raise
    if fs.exists(src_path) and not fs.exists(dst_path):
        raise OSError(f"could not move {source} to {destination}")
    return False


def delete(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or folder. Use only on paths created by the current run."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomic(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a small text file. Return False if ``path`` already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    with _NAME_LOCK:
        if not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path):
            return True
    fs.delete(temp_path, False)
    if not fs.exists(hadoop_path):
        raise OSError(f"could not create {path}")
    return False
